"""From raw documents to token ids: filter, de-duplicate, decontaminate, mask secrets, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiflow.llm import stages
from lexiflow.session import materialize

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near duplicates", stages.drop_near_duplicates),
    ("benchmark decontamination", stages.drop_contaminated),
    ("secrets", stages.mask_secrets),
    ("token ids", stages.encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each one's result is written before the next begins."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
