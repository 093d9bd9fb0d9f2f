"""Pattern-list checks on small lists built by the test."""

import pytest
from lexiflow.sources.lists import InvalidPatternList, pattern_list

ROWS = [
    (1, "good", 1, r"\."),
    (2, "good", 2, ""),            # blank
    (3, "good", 3, r"\."),         # repeat of line 1
    (4, "good", 4, "   "),         # whitespace only is a pattern, not blank
    (5, "good", 5, "a*"),          # matches the empty string
    (6, "good", 6, r"\p{Punct}"),  # a Java class name
    (7, "bad", 1, "("),            # unbalanced group
    (8, "bad", 2, "("),            # repeat of an invalid entry counts as duplicate
    (9, "bad", 3, "[a-"),          # unterminated class
    (10, "bad", 4, ","),
]


def patterns_frame(spark):
    return spark.createDataFrame(ROWS, "pattern_id bigint, list_name string, line_no int, pattern string")


def test_invalid_list_blocks_a_run(spark):
    frame = patterns_frame(spark)
    assert pattern_list(frame, "good") == [r"\.", "   ", "a*", r"\p{Punct}"]
    with pytest.raises(InvalidPatternList):
        pattern_list(frame, "bad")
    with pytest.raises(InvalidPatternList):
        pattern_list(frame, "missing")


def test_missing_stop_list_fails_and_files_are_read(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from lexiflow.sources.lists import InvalidPatternList, MissingStopList, read_pattern_file, read_stop_file, stop_list
    lists = spark.createDataFrame([("tiny", "the")], "list_name string, word string")
    assert stop_list(lists, "tiny").count() == 1
    with pytest.raises(MissingStopList):
        stop_list(lists, "tyni")
    for name, text in (("good", "[.,]\n\n-+\n"), ("bad", "[.,\n")):
        with open(f"{scratch}/{name}", "w") as out:
            out.write(text)
    assert read_pattern_file(spark, f"{scratch}/good") == ["[.,]", "-+"]
    assert [r.word for r in read_stop_file(spark, f"{scratch}/good").collect()] == ["[.,]", "", "-+"]
    with pytest.raises(InvalidPatternList):
        read_pattern_file(spark, f"{scratch}/bad")
    with pytest.raises(AnalysisException):
        read_stop_file(spark, f"{scratch}/none").count()
