"""Structured Streaming jobs over the sales, order and stock-setting feeds.

Every job reads a file stream, keeps its progress in a checkpoint folder and
writes through ``foreachBatch`` into the tables of its sink, all of which one mark
commits together (see ``stockflow.sources.committed``). A micro-batch that is run
again after a failure writes anew if its mark is missing and nothing otherwise, so
each batch lands once. Results are read back with ``read_sink``.

* Ordered stock state (sales, orders, lot settings) is ``applyInPandasWithState``
  keyed by a bucket of products; it reuses the batch fold's kernel, keeps one balance
  (or the product's lot quantities) per product and never times out. The last
  processed key is part of the state, so redelivered copies are not applied again.
  Rows that arrive after later ones of their product were applied are not applied
  either; they are kept apart, and ``late_rows`` lists those that are no copies.
  Given the feed's ``lateness``, the sales job holds rows back in the state until an
  event-time timer says that no earlier row can follow, and applies them in order.
* The last setting of a lot and their number do not depend on the order of arrival,
  so the lot snapshot is a plain streaming aggregate.
* Windowed totals use a watermark on the week or day start, with a delay longer
  than the feed's lateness bound, and ``update`` output: a late sale re-emits
  its window's corrected total, and the latest emission per window is final.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupStateTimeout

from stockflow.functions.columns import LOW_STOCK_THRESHOLD, is_active, low_stock_message, week_start
from stockflow.operators import fold as fold_ops
from stockflow.operators.ids import assign_ids, max_key
from stockflow.operators.lots import set_stock
from stockflow.operators.orders import order_sales
from stockflow.operators.reports import payment_group
from stockflow.operators.sales import accepted_sales, movements_of, sale_rejections
from stockflow.schemas import RAW, SALES
from stockflow.sources.committed import commit_batch, read_batches
from stockflow.sources.warehouse import ensure_checkpoint_dir

LATENESS_DAYS = 45


def file_stream(spark: SparkSession, source_dir: str, table: str, max_files: int = 1) -> DataFrame:
    return spark.readStream.schema(RAW[table]).option("maxFilesPerTrigger", max_files).parquet(source_dir)


def _run(stream_writer, checkpoint: str):
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _sink(path: str, table: str = "rows"):
    def write(df: DataFrame, batch_id: int) -> None:
        commit_batch(df.sparkSession, path, batch_id, {table: df})
    return write


def read_sink(spark: SparkSession, path: str, schema: str, table: str = "rows") -> DataFrame:
    """All committed rows of one of a sink's tables, with their ``batch_id``."""
    return read_batches(spark, path, table, T._parse_datatype_string(schema))


def _static(df: DataFrame) -> DataFrame:
    """Materialize the static side of a stream-static join once, in the
    checkpoint folder, so micro-batches read it instead of recomputing it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The last emitted row of each key (greatest ``batch_id``)."""
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    out = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return out.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# Ingest ------------------------------------------------------------------------------------

def first_arrivals(batch: DataFrame, seen: DataFrame, key: str) -> DataFrame:
    """One row of ``batch`` for each ``key`` that ``seen`` lacks; null counts as a key.

    ``seen`` is large and ``batch`` is not, so the repeats are looked up in ``seen``
    first. The span of the batch's keys prunes the files read, and where the batch is too
    large to broadcast, Spark filters ``seen`` by a Bloom filter of the batch's keys before
    the exact join.
    """
    low, high = batch.agg(F.min(key), F.max(key)).first()
    near = seen.select(key).filter(F.col(key).between(F.lit(low), F.lit(high)))
    repeats = near.join(batch.select(key), key, "left_semi").unionByName(seen.select(key).filter(F.col(key).isNull()))
    repeats = repeats.distinct().withColumnRenamed(key, "_seen")
    return batch.dropDuplicates([key]).join(repeats, F.col(key).eqNullSafe(F.col("_seen")), "left_anti")


def ingest_sales_stream(spark: SparkSession, source_dir: str, products: DataFrame, sink: str, checkpoint: str,
                        max_files: int = 1):
    """Validate the sales feed as it arrives; accepted sales go to the sink's
    ``sales``, rejected ones with reasons to its ``quarantine``. Copies of a
    sale id are dropped across micro-batches, however far apart they arrive: the
    sink's ``ids`` lists all earlier ones, so the stream itself keeps no state."""
    ids = T.StructType([T.StructField("sale_id", T.LongType())])

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = first_arrivals(batch, read_batches(spark, sink, "ids", ids), "sale_id")
        checked = sale_rejections(new, products).persist()
        commit_batch(spark, sink, batch_id, {
            "sales": accepted_sales(checked), "quarantine": checked.filter(F.size("reasons") > 0),
            "ids": checked.select("sale_id").repartitionByRange("sale_id").sortWithinPartitions("sale_id")})
        checked.unpersist()
        batch.unpersist()

    return _run(file_stream(spark, source_dir, "sale_events", max_files).writeStream.foreachBatch(each), checkpoint)


# Ordered stock state -----------------------------------------------------------------------

_KNOWN = {"product_id": "int64", "balance": "float64", "last_ts": "int64", "last_key": "int64"}


def _with_clock(stream: DataFrame, at: str, lateness: str) -> DataFrame:
    """``stream`` with a watermark ``lateness`` behind ``at``, and ``_at_ms`` to compare with it.

    Spark drops rows behind the watermark without a trace. So each row comes as two: one
    only moves the clock on and goes no further, the other has no time that could be late.
    """
    row = F.struct("product_id", F.lit(None).cast("timestamp").alias("clock"))
    tick = F.struct(F.lit(0).cast("long").alias("product_id"), F.col(at).cast("timestamp").alias("clock"))
    return (stream.withColumn("_two", F.explode(F.array(row, tick)))
            .withColumns({"product_id": F.col("_two.product_id"), "_clock": F.col("_two.clock"),
                          "_at_ms": F.coalesce(F.unix_millis(F.col(at).cast("timestamp")), F.lit(0))}).drop("_two")
            .withWatermark("_clock", lateness).filter(F.col("_clock").isNull()))


#: Products share so many states: one call works on all rows of a bucket with array operations,
#: so a micro-batch makes that many calls at most. Checkpoints depend on the number.
BUCKETS = 256


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("product_id"), F.lit(BUCKETS)).cast("int")


def _packed(rows: pd.DataFrame) -> bytes:
    table, sink = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_pandas()


def _as_arrow(rows: pd.DataFrame, schema: pa.Schema) -> pa.Table:
    """``rows`` in the given columns; those it lacks are null."""
    return pa.Table.from_arrays([pa.array(rows[f.name], f.type, from_pandas=True) if f.name in rows
                                 else pa.nulls(len(rows), f.type) for f in schema], schema=schema)


def _micros(times: pd.Series) -> np.ndarray:
    return times.astype("datetime64[us]").astype("int64").to_numpy()


def _is_late(rows: pd.DataFrame, order: list[np.ndarray], last: pd.DataFrame, names: list[str]) -> np.ndarray:
    """Rows whose ``order`` is not after the ``last`` one processed for their product."""
    at = pd.Index(last["product_id"]).get_indexer(rows["product_id"])
    late = at >= 0
    if late.any():
        undecided = late.copy()
        for value, name in zip(order, names, strict=True):
            before = last[name].to_numpy()[at]
            late &= ~(undecided & (value > before))
            undecided &= value == before
    return late


def _state_fold(mode: str, order_col: str, key_col: str, pass_fields: list[T.StructField],
                out_schema: T.StructType, wait: bool = False):
    """A state function running the batch fold's kernel on the rows of a bucket of products.

    State: ``(known, waiting)``, where ``known`` has ``balance``, ``last_ts`` and ``last_key``
    of each product. The first rows applied to a product open its balance from the static
    header columns; later ones from the state. Rows at or before the last processed ``(order_col, key_col)`` are
    copies or late; they come out without a stock result. With ``wait``, rows not yet
    behind the watermark stay in ``waiting``, and a timer brings them back.
    """
    arrow_out = to_arrow_schema(out_schema)
    pass_names = [f.name for f in pass_fields]
    in_fields = pass_fields + [T.StructField("_kind", T.IntegerType()), T.StructField("_key", T.LongType())] + [
        T.StructField(n, t) for n, t in fold_ops._HEAD_FIELDS]
    arrow_in = to_arrow_schema(T.StructType(in_fields))

    nothing = pd.DataFrame({c: np.zeros(0, t) for c, t in _KNOWN.items()})
    used = [*pass_names, "_found", "_stock", "_open", *(["_at_ms"] if wait else [])]

    def fn(key, pdfs, state):
        known, waiting = state.get if state.exists else (None, None)
        known = nothing if known is None else _unpacked(known)
        parts = [p[used] for p in pdfs if len(p)] + ([_unpacked(waiting)] if waiting else [])
        pdf, later = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True), None
        if wait:
            clock = state.getCurrentWatermarkMs()
            early = pdf["_at_ms"] >= clock
            later, pdf = pdf[early], pdf[~early]
        ts, keys = _micros(pdf[order_col]), pdf[key_col].to_numpy()
        late = _is_late(pdf, [ts, keys], known, ["last_ts", "last_key"])
        if late.any():
            yield pdf.loc[late, pass_names].reindex(columns=out_schema.fieldNames())
        pdf = pdf.assign(_ts=ts)[~late].sort_values(["product_id", "_ts", key_col]).drop_duplicates(["product_id", key_col])
        if len(pdf):
            out, closing = fold(pdf, known)
            yield out
            known = pd.concat([known[~known["product_id"].isin(closing["product_id"])], closing], ignore_index=True)
        waits = later is not None and len(later) > 0
        state.update((_packed(known), _packed(later) if waits else None))
        if waits:
            state.setTimeoutTimestamp(max(int(later["_at_ms"].min()), clock + 1))

    def fold(pdf: pd.DataFrame, known: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Results of sorted rows, and where they leave their products."""
        first = pdf.drop_duplicates("product_id")
        at = pd.Index(known["product_id"]).get_indexer(first["product_id"])
        opening = first["_open"].astype("float64").to_numpy(copy=True)
        opening[at >= 0] = known["balance"].to_numpy()[at[at >= 0]]
        heads = pd.DataFrame({"product_id": first["product_id"], "_kind": 0, "_found": first["_found"].eq(True),
                              "_stock": first["_stock"], "_open": opening})
        rows = pdf[pass_names].assign(_kind=1, _key=pdf[key_col].astype("int64"))
        table = pa.concat_tables([_as_arrow(t, arrow_in) for t in (heads, rows)])
        order = np.argsort(np.concatenate([first["product_id"], pdf["product_id"]]), kind="stable")
        out = pa.Table.from_batches(list(fold_ops._step_batches(
            table.take(pa.array(order)).combine_chunks().to_batches(), mode, False, pass_names, arrow_out)),
            schema=arrow_out).to_pandas()
        after = out.drop_duplicates("product_id", keep="last")["balance_after"].astype("float64").to_numpy()
        last = pdf.drop_duplicates("product_id", keep="last")
        return out, pd.DataFrame({
            "product_id": last["product_id"].to_numpy(), "balance": np.where(np.isnan(opening) | np.isnan(after), opening, after),
            "last_ts": last["_ts"].to_numpy(), "last_key": last[key_col].to_numpy()})

    return fn


_FOLD_STATE = "known binary, waiting binary"


def record_sales_stream(spark: SparkSession, source_dir: str, products: DataFrame, lots: DataFrame,
                        sink: str, checkpoint: str, max_files: int = 1, lateness: str | None = None):
    """Apply streamed sales to stock, one running balance per product, with the
    batch fold's rules; per-sale results, movements and change alerts go to ``sink``.

    Sales are applied as they arrive. If they may arrive out of order, ``lateness`` says by
    how much ``received_at`` can be behind the newest one, such as ``2 days``; each sale then
    waits until all earlier ones are in. A row without a product only moves the time on,
    which releases the last sales of a feed that has gone quiet."""
    heads = _static(fold_ops._catalog_heads(products, lots, False))
    stream = file_stream(spark, source_dir, "sale_events", max_files)
    if lateness:
        stream = _with_clock(stream, "received_at", lateness)
    stream = stream.filter(F.col("product_id").isNotNull())
    pass_fields = list(RAW["sale_events"].fields)
    out_schema = T.StructType(pass_fields + [T.StructField("stock_id", T.LongType()),
                                             T.StructField("balance_after", T.IntegerType()),
                                             T.StructField("fulfilled", T.BooleanType())])
    fn = _state_fold(fold_ops.SALE, "received_at", "sale_id", pass_fields, out_schema, wait=bool(lateness))
    applied = stream.join(heads, "product_id", "inner").withColumn("_bucket", _bucket()).groupBy("_bucket").applyInPandasWithState(
        fn, out_schema, _FOLD_STATE, "append",
        GroupStateTimeout.EventTimeTimeout if lateness else GroupStateTimeout.NoTimeout)
    names = products.select("product_id", "name")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        applied_now = batch.filter("fulfilled IS NOT NULL")
        moved_at = F.coalesce("sold_at", "received_at")
        low = F.col("fulfilled") & F.col("stock_id").isNotNull() & (F.col("balance_after") < LOW_STOCK_THRESHOLD)
        commit_batch(spark, sink, batch_id, {
            "applied": applied_now,
            "skipped": batch.filter("fulfilled IS NULL").select("sale_id", "product_id", "received_at"),
            "movements": movements_of(applied_now.withColumn("moved_at", moved_at), "moved_at"),
            "change_alerts": applied_now.filter(low).join(names, "product_id", "left").select(
                "sale_id", "product_id", "stock_id", low_stock_message("name", "balance_after").alias("message"),
                moved_at.alias("alerted_at"))})
        batch.unpersist()

    return _run(applied.writeStream.foreachBatch(each), checkpoint)


def late_rows(skipped: DataFrame, applied: DataFrame, key: str) -> DataFrame:
    """Skipped rows that are no copies: they came after later ones of their product
    had been applied, so their effect on the stock is still to be settled."""
    return skipped.join(applied.select(key), key, "left_anti").dropDuplicates([key])


def decide_orders_stream(spark: SparkSession, source_dir: str, products: DataFrame, lots: DataFrame,
                         last_sale_id: int, sink: str, checkpoint: str, max_files: int = 1):
    """Decide streamed orders against running balances; every decision goes to the
    sink's ``decided`` and accepted orders, with new sale ids after ``last_sale_id``,
    to its ``sales``."""
    heads = _static(fold_ops._catalog_heads(products, lots, False))
    stream = file_stream(spark, source_dir, "order_requests", max_files).filter(F.col("product_id").isNotNull())
    pass_fields = list(RAW["order_requests"].fields)
    out_schema = T.StructType(pass_fields + [T.StructField("stock_id", T.LongType()),
                                             T.StructField("balance_after", T.IntegerType()),
                                             T.StructField("outcome", T.StringType()),
                                             T.StructField("second_deduction", T.BooleanType())])
    fn = _state_fold(fold_ops.ORDER, "ordered_at", "order_id", pass_fields, out_schema)
    decided = stream.join(heads, "product_id", "left").withColumn("_bucket", _bucket()).groupBy("_bucket").applyInPandasWithState(
        fn, out_schema, _FOLD_STATE, "append", GroupStateTimeout.NoTimeout)
    prices = products.select("product_id", F.col("price").alias("unit_price"))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        now = batch.filter("outcome IS NOT NULL")
        posted = order_sales(now.join(prices, "product_id", "left").withColumn(
            "amount", (F.col("unit_price") * F.col("quantity")).try_cast("decimal(10,2)"))).withColumnRenamed("sale_id", "order_id")
        last = max(last_sale_id, max_key(read_batches(spark, sink, "sales", SALES), "sale_id"))
        commit_batch(spark, sink, batch_id, {
            "decided": now, "skipped": batch.filter("outcome IS NULL").select("order_id", "product_id", "ordered_at"),
            "sales": assign_ids(posted, "sale_id", ["sold_at", "order_id"], last).select(SALES.fieldNames())})
        batch.unpersist()

    return _run(decided.writeStream.foreachBatch(each), checkpoint)


def apply_stock_updates_stream(spark: SparkSession, source_dir: str, lots: DataFrame, sink: str, checkpoint: str,
                               max_files: int = 1):
    """Keep each lot's last setting and the number of its settings. The state is one
    row for each lot that was set, whatever the order of arrival."""
    changes = set_stock(file_stream(spark, source_dir, "stock_updates", max_files), lots)
    last = F.max_by(F.struct("quantity", "changed_at"), F.struct("changed_at", "update_id"))
    kept = changes.groupBy("stock_id").agg(last.alias("last"), F.count(F.lit(1)).alias("updates")).select(
        "stock_id", "last.quantity", "last.changed_at", "updates")
    return _run(kept.writeStream.outputMode("update").foreachBatch(_sink(sink)), checkpoint)


def lots_from_updates(lots: DataFrame, kept: DataFrame) -> DataFrame:
    """The lot snapshot after the streamed settings, lots never set included;
    ``kept`` is the newest row per lot of ``apply_stock_updates_stream``."""
    new = kept.select("stock_id", F.col("quantity").alias("_new"), "changed_at", "updates")
    return lots.join(new, "stock_id", "left").select(
        "stock_id", "product_id", F.coalesce("_new", "quantity").alias("quantity"),
        F.greatest("updated_at", "changed_at").alias("updated_at"), "status",
        F.coalesce("updates", F.lit(0)).cast("long").alias("updates"))


def low_stock_alerts_stream(spark: SparkSession, source_dir: str, lots: DataFrame, products: DataFrame,
                            sink: str, checkpoint: str, threshold: int = 10, max_files: int = 1):
    """A change alert for every streamed setting that leaves a lot below
    ``threshold``; stateless, stream-static joins only."""
    changes = set_stock(file_stream(spark, source_dir, "stock_updates", max_files), lots)
    alerts = (changes.filter(F.col("quantity") < threshold)
              .join(products.select("product_id", "name"), "product_id", "left")
              .select("update_id", "stock_id", "product_id", "quantity",
                      low_stock_message("name", "quantity").alias("message"), "changed_at"))
    return _run(alerts.writeStream.foreachBatch(_sink(sink)), checkpoint)


def product_status_stream(spark: SparkSession, source_dir: str, lots: DataFrame, sink: str, checkpoint: str,
                          max_files: int = 1):
    """Keep each changed product's status in step with its active stock; the
    state is the quantity of each lot, for a bucket of products together."""
    lot_list = _static(lots.groupBy("product_id").agg(F.to_json(F.collect_list(F.struct(
        F.col("stock_id").cast("string").alias("s"), F.col("quantity").alias("q"),
        is_active("status").alias("a")))).alias("_lots")))
    changes = set_stock(file_stream(spark, source_dir, "stock_updates", max_files), lots) \
        .join(lot_list, "product_id", "inner")

    lot_columns, lasts = ["product_id", "stock_id", "held", "active"], ["last_ts", "last_id", "last_sid"]
    nothing = [pd.DataFrame({c: np.zeros(0, bool if c == "active" else "int64") for c in columns})
               for columns in (lot_columns, ["product_id", *lasts])]

    def fn(key, pdfs, state):
        pdf = pd.concat(list(pdfs), ignore_index=True)
        pdf["_ts"] = _micros(pdf["changed_at"])
        known, last = map(_unpacked, state.get) if state.exists else nothing
        order = ["_ts", "update_id", "stock_id"]
        pdf = pdf[~_is_late(pdf, [pdf[c].to_numpy() for c in order], last, lasts)].sort_values(["product_id", *order])
        if pdf.empty:
            return
        new = pdf[~pdf["product_id"].isin(last["product_id"])].drop_duplicates("product_id")
        opened = pd.DataFrame([(p, int(d["s"]), d["q"], d["a"]) for p, found in zip(new["product_id"], new["_lots"])
                               for d in json.loads(found)], columns=lot_columns)
        known = pd.concat([t for t in (known, opened) if len(t)], ignore_index=True)
        lot = ["product_id", "stock_id"]
        known = known.drop_duplicates(lot, keep="last").merge(
            pdf.drop_duplicates(lot, keep="last")[[*lot, "quantity"]], on=lot, how="left")
        known["held"] = known.pop("quantity").fillna(known["held"]).astype("int64")
        changed = pdf.drop_duplicates("product_id", keep="last")
        total = known[known["active"].astype(bool)].groupby("product_id")["held"].sum().reindex(changed["product_id"]).to_numpy()
        last = pd.concat([last[~last["product_id"].isin(changed["product_id"])],
                          changed[["product_id", *order]].set_axis(["product_id", *lasts], axis=1)], ignore_index=True)
        state.update((_packed(known), _packed(last)))
        yield pd.DataFrame({"product_id": changed["product_id"].to_numpy(), "status": np.where(total > 0, "active", "inactive"),
                            "active_total": pd.array(total, "Int64"), "last_changed_at": changed["changed_at"].to_numpy()})

    out = changes.withColumn("_bucket", _bucket()).groupBy("_bucket").applyInPandasWithState(
        fn, "product_id long, status string, active_total long, last_changed_at timestamp_ntz",
        "lots binary, last binary", "append", GroupStateTimeout.NoTimeout)
    return _run(out.writeStream.foreachBatch(_sink(sink)), checkpoint)


# Windowed totals ---------------------------------------------------------------------------

def _deduped_sales(spark, source_dir, bucket_col: F.Column, bucket_days: int, max_files: int) -> DataFrame:
    delay = f"{LATENESS_DAYS + bucket_days + 1} days"
    return (file_stream(spark, source_dir, "sale_events", max_files)
            .filter(F.col("sold_at").isNotNull())
            .withColumn("_bucket", bucket_col)
            .withColumn("_wm", F.col("_bucket").cast("timestamp"))
            .withWatermark("_wm", delay)
            .dropDuplicatesWithinWatermark(["sale_id"]))


def weekly_sales_stream(spark: SparkSession, source_dir: str, sink: str, checkpoint: str, max_files: int = 1):
    """Monday weeks by event time; sales up to 45 days late still count and
    re-emit their week's corrected total."""
    sales = _deduped_sales(spark, source_dir, week_start("sold_at"), 7, max_files)
    weekly = sales.groupBy("_wm", F.col("_bucket").alias("week_start")).agg(
        F.sum("total").cast("decimal(20,2)").alias("revenue"), F.sum("quantity").cast("long").alias("units_sold"),
        F.count(F.lit(1)).alias("sale_count")).drop("_wm")
    return _run(weekly.writeStream.outputMode("update").foreachBatch(_sink(sink)), checkpoint)


def daily_revenue_by_method_stream(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                                   max_files: int = 1):
    sales = _deduped_sales(spark, source_dir, F.to_date("sold_at"), 1, max_files)
    daily = sales.groupBy("_wm", F.col("_bucket").alias("day"), payment_group().alias("payment_method")).agg(
        F.sum("total").cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("sale_count")).drop("_wm")
    return _run(daily.writeStream.outputMode("update").foreachBatch(_sink(sink)), checkpoint)


def daily_product_units_stream(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                               max_files: int = 1):
    sales = _deduped_sales(spark, source_dir, F.to_date("sold_at"), 1, max_files).filter(
        F.col("product_id").isNotNull())
    daily = sales.groupBy("_wm", F.col("_bucket").alias("day"), "product_id").agg(
        F.sum("quantity").cast("long").alias("units")).drop("_wm")
    return _run(daily.writeStream.outputMode("update").foreachBatch(_sink(sink)), checkpoint)


def _best_in_windows(parts: Iterator[pd.DataFrame], last: int, top: int, days: int) -> Iterator[pd.DataFrame]:
    """The ``top`` products of each window among those of one partition, whose rows come
    product by product. Only these and the rows of one product are kept at a time."""
    best = pd.DataFrame({c: np.zeros(0, "int64") for c in ("end", "product_id", "units")})
    rest = pd.DataFrame({c: np.zeros(0, "int64") for c in ("day", "product_id", "units")})

    def with_totals(rows: pd.DataFrame) -> pd.DataFrame:
        spread = pd.DataFrame({"end": (rows["day"].to_numpy()[:, None] + np.arange(days)).ravel(),
                               "product_id": np.repeat(rows["product_id"].to_numpy(), days),
                               "units": np.repeat(rows["units"].to_numpy(), days)})
        totals = spread[spread["end"] <= last].groupby(["end", "product_id"], as_index=False)["units"].sum()
        ranked = pd.concat([best, totals]).sort_values(["end", "units", "product_id"], ascending=[True, False, True])
        return ranked.groupby("end").head(top)

    for part in parts:
        if len(part):
            rows = pd.concat([rest, part])
            whole = rows["product_id"] != rows["product_id"].iloc[-1]
            rest = rows[~whole]
            best = with_totals(rows[whole])
    yield with_totals(rest)


def hot_products(daily_units: DataFrame, top: int = 10, days: int = 7) -> DataFrame:
    """Top products by units in each trailing ``days``-day window, one window per
    day from the first to the last sale day. Each partition of products adds up its own
    windows and hands on its best ones, so the totals of all products and windows are
    never held or sorted."""
    last_day = daily_units.agg(F.max(F.unix_date("day"))).first()[0]
    last_day = -1 if last_day is None else last_day
    best = (daily_units.select(F.unix_date("day").alias("day"), "product_id", "units").repartition("product_id")
            .sortWithinPartitions("product_id")
            .mapInPandas(lambda parts: _best_in_windows(parts, last_day, top, days), "end int, product_id long, units long"))
    w = Window.partitionBy("end").orderBy(F.col("units").desc(), "product_id")
    return (best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select(F.date_from_unix_date("end").alias("window_end_day"), F.col("rank").cast("int"), "product_id",
                    F.col("units").alias("units_sold")))
