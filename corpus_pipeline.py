"""Build a training corpus from a table of documents.

Quality rules, language detection, near-duplicate removal, source mixing and packing,
each written and read again before the next, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm import stages
from stockflow.llm.runs import written

STAGES = [
    ("quality rules", stages.good_documents),
    ("language", stages.known_language),
    ("near duplicates", stages.one_of_each_group),
    ("source mix", stages.mixed),
    ("packing", stages.packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
