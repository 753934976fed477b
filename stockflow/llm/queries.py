"""Run each corpus operator over a folder of tables and return its result.

Every function takes the session and the folder; tokenizer files are read from the
folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import (
    centroid_clusters,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    token_alignment,
    token_counts,
    token_files,
    toxicity,
    web_archive,
)
from stockflow.sources.warehouse import new_run_dir

END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 4096 tokens."""
    docs = _table(spark, tables_dir, "documents")
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), END_ID)


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to seekable files and read every document back."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of all documents, and which exceed 4096 tokens."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), 4096)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read each record back."""
    path = new_run_dir(spark, "web_archive")
    web_archive.write_archive(_table(spark, tables_dir, "pages"), path)
    return web_archive.read_index(spark, path)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules on all documents."""
    judged = quality.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def document_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw weights by quality label: good 1, bad a quarter."""
    return _table(spark, tables_dir, "labels").select(
        "doc_id", F.when(F.col("quality") == 1, 1.0).when(F.col("quality") == 0, 0.25).alias("weight"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix(docs, document_weights(spark, tables_dir), [5, 2, 1]).select(
        "doc_id", "size", "source_size", "target", "taken")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    found = near_duplicates.group_near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _fold(of: int) -> Column:
    """The document's part when the corpus is dealt into ``of`` parts by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def detect_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents; learns from those outside the held-out third."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(_fold(3) == 1, F.lit(False)))
    model = language.fit(docs.where("NOT held_out"))
    return language.detect(docs, model, ["doc_id", "held_out"])


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; learns from labels outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(_fold(4) == 2, F.lit(False)))
    labels = _table(spark, tables_dir, "labels").where(_fold(4) != 2)
    model = toxicity.fit(docs.where("NOT held_out"), labels)
    return toxicity.score(docs, model, ["doc_id", "held_out"]).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors for every fiftieth vector, searched among all."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors in 40 clusters, with a digest of each cluster's final centroid."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return centroid_clusters.cluster(vectors).withColumn("centroid_sha256", digest).drop("centroid")


def align_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary correspond over all documents."""
    return token_alignment.align(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                 tokenizer_file("piece_bpe_32k.model"))


def group_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents whose fingerprints differ in at most 4 bits."""
    found = fingerprints.group_by_fingerprint(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
