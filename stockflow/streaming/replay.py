"""Replaying a stored feed through a streaming job.

A history table is written as a sequence of Parquet files in a given order, and
their modification times are set in that order, because the file source picks
up files oldest first. Streaming a backfill through the same job that serves the
live feed keeps one code path for both. The table is range-partitioned on the
order, so the files are written in parallel; no row is changed.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def replay_as_files(df: DataFrame, order_by: list[str | Column], out_dir: str, files: int = 8,
                    not_before_ms: int = 0) -> int:
    """Write ``df`` to the new folder ``out_dir`` as ``files`` Parquet files that
    a file stream reads in ``order_by`` order. Returns the last modification time
    set, in milliseconds; pass it as ``not_before_ms`` to the next installment so
    that its files sort after these."""
    spark = df.sparkSession
    df.repartitionByRange(files, *order_by).sortWithinPartitions(*order_by).write.parquet(out_dir)
    jpath, fs = _fs(spark, out_dir)
    parts = sorted(str(s.getPath().toString()) for s in fs.listStatus(jpath)
                   if s.getPath().getName().startswith("part-"))
    base = max(int(time.time() * 1000) - 1000 * (len(parts) + 1), not_before_ms + 1000)
    for i, p in enumerate(parts):
        fs.setTimes(spark._jvm.org.apache.hadoop.fs.Path(p), base + 1000 * i, -1)
    return base + 1000 * max(len(parts) - 1, 0)


def split_at_midpoint(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before and those from the midpoint of ``column``'s
    range, for replaying a feed in two installments with a restart between."""
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return df, df.limit(0)
    mid = lo + (hi - lo) / 2
    return df.filter(F.col(column) < F.lit(mid)), df.filter(F.col(column) >= F.lit(mid))
