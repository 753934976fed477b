"""Working tables of one run, and running sums over rows dealt out in buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.sources.warehouse import new_run_dir


def written(df: DataFrame, job: str, **options: str) -> DataFrame:
    """``df`` written below the session's shared folder and read back.

    Cuts the lineage: later steps, and recomputation after a lost executor, read
    these files instead of repeating the work before them.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_sum(df: DataFrame, keys: list[str], bucket: str, order: list[str | Column], value: str,
                name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows before this one.

    Rows stand in order of ``bucket``, then ``order``; the two must be unique
    within a key. Only the rows of one bucket are sorted together, so a key with a
    large share of all rows is spread over its buckets. Keys and bucket are not null.
    """
    sums = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(sums, [*keys, bucket])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_before"))
