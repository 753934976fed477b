"""Filters that turn a table of documents into a training corpus, one after another.

Each takes the session, the documents left so far and the folder with the tables that
it learns from. All but ``pack`` return rows with the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import language, mixing, near_duplicates, packing, quality, queries


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, and set ``lang`` of the others to the one detected."""
    whole = docs.select("text", F.struct("*").alias("_doc"))
    found = language.detect(whole, language.fit(docs), ["_doc"]).where(F.col("lang_pred") != language.UNKNOWN)
    return found.select(*(F.col("lang_pred").alias("lang") if c == "lang" else F.col("_doc")[c].alias(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest doc_id."""
    found = near_duplicates.group_near_duplicates(docs)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    left = docs.select(F.struct("*").alias("doc")).join(kept, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")))
    once = left.where("rows = 1").select("doc.*")
    if kept.where("rows > 1").isEmpty():
        return once
    return once.unionByName(left.where("rows > 1").select("doc.*").dropDuplicates(["doc_id", "text"]))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their share of the corpus."""
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    copies = mixing.mix(sized, queries.document_weights(spark, tables_dir), [5, 2, 1]).where("copies > 0").groupBy(
        "doc_id").agg(F.max("copies").alias("copies"))
    return (docs.select(F.struct("*").alias("doc")).join(copies, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the corpus into training sequences of at most 4096 tokens."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"), queries.END_ID)
