"""Positions, previous and next values within a key's rows in order, without
sending a hot key's rows to one task.

Keys with more than ``chunk_rows`` rows are split into time chunks of about that
many rows (the chunk width comes from the key's count and time span). Windows
run per ``(key, chunk)``; a small per-chunk summary of the hot keys only (row
count, first and last values; one row per chunk) then carries positions and
boundary values across chunks. Keys below the limit take one chunk and need no
summary. Hot keys and summaries are written as tables, so that Spark plans their
joins by their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.sources.tables import write_snapshot
from stockflow.sources.warehouse import new_run_dir

CHUNK_ROWS_CONF = "stockflow.sequence.chunkRows"
DEFAULT_CHUNK_ROWS = 2_000_000


def epoch_seconds(c: str) -> F.Column:
    """Whole seconds since 1970 of a timestamp without zone, independent of the
    session time zone."""
    return (F.datediff(F.to_date(F.col(c)), F.lit("1970-01-01").cast("date")).cast("long") * 86400
            + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c))


def _ordinal(df: DataFrame, c: str) -> F.Column:
    """The column as a whole number that grows with it: seconds for a
    timestamp, the value itself for a number."""
    if df.schema[c].dataType.typeName().startswith("timestamp"):
        return epoch_seconds(c)
    return F.col(c).cast("long")


def time_chunks(df: DataFrame, key: str, ts_col: str, chunk_rows: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """``df`` with ``_chunk``: 0 for ordinary keys, the chunk of ``ts_col`` (a
    timestamp or a number) for keys with more than ``chunk_rows`` rows. Also
    returns the hot keys, None if there are none."""
    spark = df.sparkSession
    chunk_rows = chunk_rows or int(spark.conf.get(CHUNK_ROWS_CONF, str(DEFAULT_CHUNK_ROWS)))
    pos = _ordinal(df, ts_col)
    stats = (df.filter(F.col(ts_col).isNotNull()).groupBy(key)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(pos).alias("_t0"), F.max(pos).alias("_t1"))
             .filter(F.col("_n") > chunk_rows))
    width = F.ceil((F.col("_t1") - F.col("_t0") + 1) * F.lit(chunk_rows) / F.col("_n")).cast("long")
    hot = write_snapshot(stats.select(key, "_t0", width.alias("_width")), f"{new_run_dir(spark, 'hot_keys')}/keys")
    if hot.isEmpty():
        return df.withColumn("_chunk", F.lit(0).cast("long")), None
    place = F.floor((pos - F.col("_t0")) / F.col("_width"))
    chunked = df.join(hot, key, "left").withColumn("_chunk", F.coalesce(place, F.lit(0)).cast("long")).drop("_t0", "_width")
    return chunked, hot.select(key)


def in_key_order(df: DataFrame, key: str, order_cols: list[str], ts_col: str, position: str | None = None,
                 previous: dict[str, str] | None = None, following: dict[str, str] | None = None,
                 chunk_rows: int | None = None) -> DataFrame:
    """Add, per row and within its key in ``order_cols`` order: ``position``
    (1, 2, ...), ``previous[out]`` (the value of column ``previous[out]`` in the
    previous row, NULL for the first) and ``following[out]`` (in the next row,
    NULL for the last). ``ts_col``, the first order column, must not be NULL."""
    previous, following = previous or {}, following or {}
    x, hot = time_chunks(df, key, ts_col, chunk_rows)
    w = Window.partitionBy(key, "_chunk").orderBy(*order_cols)
    x = x.withColumn("_rn", F.row_number().over(w))
    for out, c in previous.items():
        x = x.withColumn(out, F.lag(c).over(w))
    for out, c in following.items():
        x = x.withColumn(out, F.lead(c).over(w))
    if hot is None:
        if position:
            x = x.withColumn(position, F.col("_rn"))
        return x.drop("_rn", "_chunk")
    order = F.struct(*order_cols)
    summary = x.join(hot, key, "left_semi").groupBy(key, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max_by(c, order).alias(f"_last_{out}") for out, c in previous.items()],
        *[F.min_by(c, order).alias(f"_first_{out}") for out, c in following.items()])
    cw = Window.partitionBy(key).orderBy("_chunk")
    summary = summary.withColumn("_before", F.coalesce(
        F.sum("_n").over(cw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    for out in previous:
        summary = summary.withColumn(f"_last_{out}", F.lag(f"_last_{out}").over(cw))
    for out in following:
        summary = summary.withColumn(f"_first_{out}", F.lead(f"_first_{out}").over(cw))
    summary = write_snapshot(summary, f"{new_run_dir(df.sparkSession, 'key_chunks')}/chunks")
    x = x.join(summary, [key, "_chunk"], "left")
    if position:
        x = x.withColumn(position, F.coalesce("_before", F.lit(0)) + F.col("_rn"))
    for out in previous:
        x = x.withColumn(out, F.when(F.col("_rn") == 1, F.col(f"_last_{out}")).otherwise(F.col(out)))
    for out in following:
        x = x.withColumn(out, F.when(F.col("_rn") == F.col("_n"), F.col(f"_first_{out}")).otherwise(F.col(out)))
    return x.drop("_rn", "_chunk", "_n", "_before", *[f"_last_{o}" for o in previous],
                  *[f"_first_{o}" for o in following])


def last_known(df: DataFrame, key: str, order_cols: list[str], ts_col: str, value: str, out: str,
               copies: list[str] | None = None, chunk_rows: int | None = None) -> DataFrame:
    """Add ``out``: the last value of ``value`` that is not NULL up to the row, within
    its key in ``order_cols`` order. With rows of two tables in ``df``, this is an
    as-of join in one sorted pass. Of rows equal in ``copies``, which must sort next
    to each other, only the first is kept."""
    x, hot = time_chunks(df, key, ts_col, chunk_rows)
    w = Window.partitionBy(key, "_chunk").orderBy(*order_cols)
    x = x.withColumn(out, F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    if copies:
        same = F.struct(*copies)
        x = x.withColumn("_again", same.eqNullSafe(F.lag(same).over(w))).filter(~F.col("_again")).drop("_again")
    if hot is None:
        return x.drop("_chunk")
    found = x.join(hot, key, "left_semi").groupBy(key, "_chunk").agg(F.max_by(out, F.struct(*order_cols)).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    found = found.select(key, "_chunk", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = write_snapshot(found, f"{new_run_dir(df.sparkSession, 'key_chunks')}/chunks")
    return x.join(found, [key, "_chunk"], "left").withColumn(out, F.coalesce(out, "_carried")).drop("_chunk", "_carried")


def running_total(df: DataFrame, key: str, order_cols: list[str], ts_col: str, totals: dict[str, F.Column],
                  chunk_rows: int | None = None) -> DataFrame:
    """Add each of ``totals``: the sum of its column over the key's rows up to and
    including this one, in ``order_cols`` order (which must be unique). Rows with a
    NULL ``ts_col`` come first."""
    x, hot = time_chunks(df, key, ts_col, chunk_rows)
    w = Window.partitionBy(key, "_chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    summed = x.select("*", *[F.sum(c).over(w).alias(name) for name, c in totals.items()])
    if hot is None:
        return summed.drop("_chunk")
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = x.join(hot, key, "left_semi").groupBy(key, "_chunk").agg(*[F.sum(c).alias(f"_{name}") for name, c in totals.items()])
    sums = sums.select(key, "_chunk", *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in totals])
    sums = write_snapshot(sums, f"{new_run_dir(df.sparkSession, 'key_chunks')}/chunks")
    out = summed.join(sums, [key, "_chunk"], "left")
    for name in totals:
        out = out.withColumn(name, F.col(name) + F.coalesce(f"_{name}", F.lit(0)))
    return out.drop("_chunk", *[f"_{name}" for name in totals])
