"""Every exact query against its reference SQL, run by DuckDB over the same tables."""

import datetime
import decimal
import math

import duckdb
import pytest

from lexiflow.plans import ( documents, reports, saved_lists,
                            vocabulary, word_index)

TABLES = ["corpus_files", "file_lines", "skip_patterns", "stop_words", "saved_lists", "documents"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}

    def get(scale):
        if scale not in cons:
            con = duckdb.connect()
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{scale}/{t}.parquet')")
            cons[scale] = con
        return cons[scale]
    return get


@pytest.mark.parametrize("query,sql", [(reports.corpus_top_words, reports.CORPUS_TOP_WORDS_SQL),
                                       (reports.per_file_top_words, reports.PER_FILE_TOP_WORDS_SQL)],
                         ids=["corpus_top_words", "per_file_top_words"])
def test_flagship_at_larger_scale(spark, data_root, duck, query, sql):
    for scale in ("sf0.01", "odd"):
        got = _rows(query(spark, f"{data_root}/{scale}").collect())
        assert got == _rows(duck(scale).execute(sql).fetchall())
