"""Reports and lookups over the catalog, lots, sales and movements.

Aggregations over the sales feed de-duplicate on ``sale_id`` first (a uniform
shuffle, copies dropped map-side), then aggregate with partial aggregation, so a
hot product is combined before any shuffle on ``product_id``. Time filters are
written on the raw timestamp columns so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import (
    LOW_STOCK_TEMPLATE, LOW_STOCK_THRESHOLD, as_date, canon, canonical_or_kept, date_lit, in_domain, is_active,
    low_stock_message, reasons, sunday_week_start, ts_lit, week_start,
)
from stockflow.functions.text import sort_name
from stockflow.operators.ids import assign_ids
from stockflow.operators.sales import dedupe_sales
from stockflow.operators.sequence import epoch_seconds
from stockflow.schemas import MAX_TEXT, PAYMENT_METHODS


def _week_totals(sales: DataFrame, *keys) -> DataFrame:
    return sales.groupBy(*keys).agg(
        F.sum("total").cast("decimal(20,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.count(F.lit(1)).alias("sale_count"),
    )


def stock_report(products: DataFrame, lots: DataFrame) -> DataFrame:
    """Every active lot of every active product, numbered by folded name, then
    product and lot id. Lots are not summed."""
    rows = (
        lots.filter(is_active("status")).select("product_id", "stock_id", F.col("quantity").alias("current_stock"))
        .join(products.filter(is_active("status")).select("product_id", "name"), "product_id", "inner")
        .withColumn("_key", sort_name("name"))
    )
    ranked = assign_ids(rows, "position", [F.col("_key").asc_nulls_first(), "product_id", "stock_id"])
    return ranked.select(F.col("position").cast("int"), "product_id", "stock_id", "name", "current_stock")


def sales_report(products: DataFrame, sale_events: DataFrame) -> DataFrame:
    """All-time units and revenue per catalog product with positive units,
    numbered by folded name then product id. Status and fulfilment do not matter."""
    totals = dedupe_sales(sale_events).groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        F.sum("total").cast("decimal(20,2)").alias("revenue"))
    rows = (
        totals.filter(F.col("units_sold") > 0)
        .join(products.select("product_id", "name"), "product_id", "inner")
        .withColumn("_key", sort_name("name"))
    )
    ranked = assign_ids(rows, "position", [F.col("_key").asc_nulls_first(), "product_id"])
    return ranked.select(F.col("position").cast("int"), "product_id", "name", "units_sold", "revenue")


def low_stock_scan(products: DataFrame, lots: DataFrame, threshold: int = LOW_STOCK_THRESHOLD,
                   template: str = LOW_STOCK_TEMPLATE) -> DataFrame:
    """Active lots below ``threshold`` of active products, with the alert text."""
    return (
        lots.filter(is_active("status") & (F.col("quantity") < threshold))
        .select("product_id", "stock_id", "quantity")
        .join(products.filter(is_active("status")).select("product_id", "name"), "product_id", "inner")
        .select("product_id", "stock_id", "name", "quantity",
                low_stock_message("name", "quantity", template).alias("message"))
    )


def week_bounds(as_of, literal: bool = False) -> tuple[dt.date, dt.date]:
    """The report week holding ``as_of``. Default: Monday to Sunday. Literal:
    the Sunday on or before it to the Saturday on or after it."""
    day = as_date(as_of)
    if literal:
        start = day - dt.timedelta(days=(day.isoweekday() % 7))
    else:
        start = day - dt.timedelta(days=day.weekday())
    return start, start + dt.timedelta(days=6)


def weekly_sales_report(sale_events: DataFrame, as_of, literal: bool = False) -> DataFrame:
    """Revenue, units and sale count of the week holding ``as_of``; no row for an
    empty week. Literal: counted from Sunday 00:00 up to Saturday 00:00 inclusive,
    losing the rest of the Saturday, as the scheduled job's arithmetic does."""
    start, end = week_bounds(as_of, literal)
    lo = ts_lit(start)
    if literal:
        in_week = (F.col("sold_at") >= lo) & (F.col("sold_at") <= ts_lit(end))
    else:
        in_week = (F.col("sold_at") >= lo) & (F.col("sold_at") < ts_lit(end + dt.timedelta(days=1)))
    week = dedupe_sales(sale_events.filter(in_week))
    return _week_totals(week, date_lit(start).alias("week_start"), date_lit(end).alias("week_end"))


def weekly_sales_history(sale_events: DataFrame, literal: bool = False) -> DataFrame:
    """The weekly report for every week with a sale, in one pass."""
    sales = dedupe_sales(sale_events.filter(F.col("sold_at").isNotNull()))
    if literal:
        ws = sunday_week_start("sold_at")
        saturday_after_midnight = (F.dayofweek("sold_at") == 7) & (
            F.col("sold_at") > F.to_date("sold_at").cast("timestamp_ntz"))
        sales = sales.filter(~saturday_after_midnight)
    else:
        ws = week_start("sold_at")
    out = _week_totals(sales.withColumn("week_start", ws), "week_start")
    return out.select("week_start", F.date_add("week_start", 6).alias("week_end"),
                      "revenue", "units_sold", "sale_count")


def sales_detail(sale_events: DataFrame, products: DataFrame) -> DataFrame:
    """One detail row per complete sale of a named catalog product."""
    sales = dedupe_sales(sale_events).filter(
        F.col("total").isNotNull() & F.col("sold_at").isNotNull()
        & in_domain("payment_method", PAYMENT_METHODS))
    names = products.filter(F.col("name").isNotNull()).select("product_id", F.col("name").alias("product_name"))
    return sales.join(names, "product_id", "inner").select(
        "sale_id", "product_name", F.col("quantity").alias("units_sold"), F.col("total").alias("revenue"),
        F.to_date("sold_at").alias("sale_date"), canon("payment_method").alias("payment_method"),
        F.lit(1).alias("sale_count"))


def sales_detail_checked(sale_events: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale once as a detail row, with the reasons why the detail table, which
    requires every column, cannot hold it."""
    names = products.select("product_id", F.col("name").alias("product_name"))
    method = F.col("payment_method")
    return dedupe_sales(sale_events).join(names, "product_id", "left").withColumn("reasons", reasons(
        (F.col("product_name").isNull(), "product:null"), (F.char_length("product_name") > MAX_TEXT, "product:length"),
        (F.col("total").isNull(), "total:null"), (F.col("sold_at").isNull(), "sold_at:null"),
        (method.isNull(), "payment_method:null"),
        (method.isNotNull() & ~in_domain(method, PAYMENT_METHODS), "payment_method:domain"),
    )).select("sale_id", "product_name", F.col("quantity").alias("units_sold"), F.col("total").alias("revenue"),
              F.to_date("sold_at").alias("sale_date"), canonical_or_kept("payment_method", PAYMENT_METHODS).alias("payment_method"),
              F.lit(1).alias("sale_count"), "reasons")


def product_lookup(df: DataFrame, ids: list[int] | None = None, columns: list[str] | None = None,
                   key: str = "product_id") -> DataFrame:
    """Rows of any table for the given products, as stored; all rows when no ids
    are given. A NULL key never matches."""
    out = df if ids is None else df.filter(F.col(key).isin(list(ids)))
    return out.select(*columns) if columns else out


def movement_history(movements: DataFrame, product_id: int) -> DataFrame:
    """One product's movements, newest first, numbered from 1."""
    rows = movements.filter(F.col("product_id") == product_id)
    ranked = assign_ids(rows, "position", [F.col("moved_at").desc_nulls_last(), F.col("movement_id").desc()])
    return ranked.select(F.col("position").cast("int"), "movement_id", "product_id", "quantity_change",
                         "movement_type", "moved_at")


def daily_product_sales(sale_events: DataFrame) -> DataFrame:
    """Daily units, revenue and sale count per product."""
    sales = dedupe_sales(sale_events.filter(F.col("sold_at").isNotNull() & F.col("product_id").isNotNull()))
    return sales.groupBy("product_id", F.to_date("sold_at").alias("day")).agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum("total").cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("sales"))


def payment_group(c: str = "payment_method"):
    """Canonical payment method, or ``other`` for NULL and stray values."""
    return F.when(in_domain(c, PAYMENT_METHODS), canon(c)).otherwise(F.lit("other"))


def revenue_by_week_and_method(sale_events: DataFrame) -> DataFrame:
    """Weekly revenue and sale count per method, weekly subtotals (method NULL)
    and a grand total (both NULL), by ``rollup``."""
    sales = dedupe_sales(sale_events.filter(F.col("sold_at").isNotNull())).select(
        week_start("sold_at").alias("week_start"), payment_group().alias("method"), "total")
    return sales.rollup("week_start", "method").agg(
        F.sum("total").cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("sale_count"))


def product_weekly_rank(sale_events: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products by revenue in each week, ties by lower product id."""
    sales = dedupe_sales(sale_events.filter(
        F.col("sold_at").isNotNull() & F.col("product_id").isNotNull() & F.col("total").isNotNull()))
    weekly = sales.groupBy(week_start("sold_at").alias("week_start"), "product_id").agg(
        F.sum("total").cast("decimal(20,2)").alias("revenue"), F.sum("quantity").cast("long").alias("units"))
    w = Window.partitionBy("week_start").orderBy(F.col("revenue").desc(), "product_id")
    return (weekly.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("week_start", "rank", "product_id", "revenue", "units"))


def movement_summary_by_month(movements: DataFrame) -> DataFrame:
    """Monthly count and net change of movements per product and stored type."""
    return (
        movements.filter(F.col("moved_at").isNotNull())
        .groupBy("product_id", F.trunc(F.to_date("moved_at"), "month").alias("month"), "movement_type")
        .agg(F.count(F.lit(1)).alias("movements"), F.sum("quantity_change").cast("long").alias("net_change"))
    )


def late_sale_events(sale_events: DataFrame, max_delay_seconds: int = 86400) -> DataFrame:
    """Sales received more than ``max_delay_seconds`` after they happened, and
    whether they arrived after their week had closed."""
    delay = epoch_seconds("received_at") - epoch_seconds("sold_at")
    late = dedupe_sales(sale_events.filter(delay > max_delay_seconds))
    ws = week_start("sold_at")
    return (
        late.withColumn("delay_seconds", delay)
        .withColumn("week_start", ws)
        .select("sale_id", "sold_at", "received_at", "delay_seconds", "week_start",
                (F.col("received_at") >= F.date_add("week_start", 7).cast("timestamp_ntz")).alias("after_week"))
    )


def weekly_sales_restatement(sale_events: DataFrame) -> DataFrame:
    """Weeks whose figures changed after their report ran, because sales arrived
    after the week closed: figures as reported and final."""
    sales = dedupe_sales(sale_events.filter(F.col("sold_at").isNotNull())).withColumn(
        "week_start", week_start("sold_at"))
    on_time = F.col("received_at") < F.date_add("week_start", 7).cast("timestamp_ntz")
    zero = F.lit(0).cast("decimal(20,2)")
    out = sales.groupBy("week_start").agg(
        F.coalesce(F.sum(F.when(on_time, F.col("total"))).cast("decimal(20,2)"), zero).alias("reported_revenue"),
        F.count(F.when(on_time, F.lit(1))).alias("reported_sales"),
        F.coalesce(F.sum("total").cast("decimal(20,2)"), zero).alias("final_revenue"),
        F.count(F.lit(1)).alias("final_sales"))
    return out.filter(F.col("final_sales") > F.col("reported_sales"))
