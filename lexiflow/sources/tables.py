"""Typed readers for the corpus tables.

Each table is read with its declared schema.  The file footers are checked
against that schema before any job runs (a metadata read, no scan), so a
column of the wrong type fails the run instead of being silently cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("dir", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("deleted_at", T.TimestampNTZType()),
])

FILE_LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SKIP_PATTERNS_SCHEMA = T.StructType([
    T.StructField("pattern_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
])

STOP_WORDS_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("word", T.StringType()),
])

SAVED_LISTS_SCHEMA = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("scope", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("raw_line", T.StringType()),
    T.StructField("saved_at", T.TimestampNTZType()),
])

# A table of whole documents, one row each; only the columns the reports read.
DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
])

SCHEMAS = {
    "corpus_files": CORPUS_FILES_SCHEMA,
    "file_lines": FILE_LINES_SCHEMA,
    "skip_patterns": SKIP_PATTERNS_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "saved_lists": SAVED_LISTS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A table's stored columns differ from its declared schema."""


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one corpus table under ``root`` with its declared schema."""
    declared = SCHEMAS[name]
    stored = spark.read.parquet(table_path(root, name))
    check_schema(stored.schema, declared, name)
    return stored.select(*declared.fieldNames())
