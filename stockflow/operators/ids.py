"""Consecutive numbers in a global order without a single-task window.

Used for new keys (product, lot, movement, alert and report ids) and for the
``position`` and ``rank`` columns of ordered reports. Rows are range-partitioned
on the order, sorted within each partition and numbered in place with
``monotonically_increasing_id`` (partition index in the high bits, row index in
the low 33). One small aggregate gives each partition's row count, so each
partition's offset is known; those counts are one number per partition, a size
bounded by the partition count, not by the data. The numbered rows are
checkpointed before counting, because range boundaries are sampled and a second
evaluation could draw different ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.sources.warehouse import ensure_checkpoint_dir

_ROW_BITS = 33


def _numbered(df: DataFrame, order_by: list[str | Column], partitions: int | None):
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    return numbered, F.shiftright("_mono", _ROW_BITS), F.col("_mono").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))


def _offset_column(values: dict[int, int | float], part: Column, start, cast: str) -> Column:
    offsets, running = [], start
    for p in range(max(values, default=-1) + 1):
        offsets.append(running)
        running += values.get(p, 0)
    if not offsets:
        return F.lit(start).cast(cast)
    return F.element_at(F.array(*[F.lit(o).cast(cast) for o in offsets]), (part + 1).cast("int"))


def assign_ids(df: DataFrame, id_col: str, order_by: list[str | Column], start_after: int = 0,
               partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start_after`` + 1, + 2, ... following ``order_by``.

    ``order_by`` must be a unique order of the rows, so that numbers do not depend
    on how the input is split.
    """
    numbered, part, row_no = _numbered(df, order_by, partitions)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offset = _offset_column({r["_part"]: r["_n"] for r in counts}, part, start_after, "long")
    return numbered.withColumn(id_col, (offset + row_no + 1).cast("long")).drop("_mono")


def rank_with_running_sum(df: DataFrame, rank_col: str, sum_col: str, value: str,
                          order_by: list[str | Column], partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` (1, 2, ... in ``order_by``) and ``sum_col``, the sum of
    ``value`` over all rows ranked before the row (0 for the first)."""
    numbered, part, row_no = _numbered(df, order_by, partitions)
    stats = numbered.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")).collect()
    count_off = _offset_column({r["_part"]: r["_n"] for r in stats}, part, 0, "long")
    value_type = df.schema[value].dataType.simpleString()
    sum_type = "decimal(38,2)" if value_type.startswith("decimal") else "double"
    sum_off = _offset_column({r["_part"]: (r["_s"] or 0) for r in stats}, part, 0, sum_type)
    within = Window.partitionBy(part).orderBy("_mono").rowsBetween(Window.unboundedPreceding, -1)
    return (
        numbered.withColumn(rank_col, (count_off + row_no + 1).cast("long"))
        .withColumn(sum_col, sum_off + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_mono")
    )


def max_key(df: DataFrame, key: str) -> int:
    """Largest value of ``key``, 0 for an empty table."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
