"""The report over a folder of text files, started with four paths."""

import os

import pytest
from pyspark.errors import AnalysisException

from lexiflow import __main__ as command
from lexiflow.plans.text_reports import folder_report
from lexiflow.sources.sinks import OutputExists
from lexiflow.sources.textfiles import CorpusNotFound


@pytest.fixture
def paths(scratch):
    os.makedirs(f"{scratch}/texts/sub.txt")
    for name, text in {"a.txt": "﻿The King's\rking\nQueen", "b +1.txt": "queen and", "_c.txt": "king", "d.TXT": "king",
                       "sub.txt/e.txt": "king"}.items():
        with open(f"{scratch}/texts/{name}", "w", newline="") as out:
            out.write(text)
    for name, text in {"patterns": "'s\n'\n\n", "stops": "the\nand\n"}.items():
        with open(f"{scratch}/{name}", "w") as out:
            out.write(text)
    return [f"{scratch}/{name}" for name in ("texts", "patterns", "stops", "out")]


def test_command_writes_one_list_per_document_and_the_total(spark, paths):
    command.main([*paths, "-k", "1"])
    read = lambda part: {r.value for r in spark.read.text(f"{paths[3]}/{part}", recursiveFileLookup=True).collect()}
    assert read("total") == {"king\t2"} and read("documents") == {"king\t2", "queen\t1"}
    assert {r.doc for r in spark.read.parquet(f"{paths[3]}/report").collect()} == {"a.txt", "b +1.txt", None}


@pytest.mark.parametrize("at,wrong,error", [(0, "missing", CorpusNotFound), (0, "texts/sub.txt/none", CorpusNotFound),
                                            (1, "missing", AnalysisException), (2, "missing", AnalysisException)])
def test_a_missing_input_fails_before_anything_is_written(spark, scratch, paths, at, wrong, error):
    paths[at] = f"{scratch}/{wrong}"
    with pytest.raises(error):
        folder_report(spark, *paths)
    assert not os.path.exists(paths[3])


def test_an_existing_output_is_refused(spark, paths):
    os.makedirs(paths[3])
    with pytest.raises(OutputExists):
        folder_report(spark, *paths)
