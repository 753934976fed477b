"""Stock planning: revenue classes, days of cover, reorder candidates and a
weekly demand forecast. All are aggregates keyed by product after the sales
feed is de-duplicated and partially aggregated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import as_date, is_active, ts_lit, week_start
from stockflow.operators.ids import rank_with_running_sum
from stockflow.operators.lots import latest_active_lot
from stockflow.operators.sales import dedupe_sales


def _window_units(sale_events: DataFrame, as_of, days: int) -> DataFrame:
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    recent = sale_events.filter((F.col("sold_at") >= ts_lit(start)) & (F.col("sold_at") < ts_lit(end)))
    return dedupe_sales(recent).groupBy("product_id").agg(F.sum("quantity").cast("long").alias(f"units_{days}d"))


def abc_classification(products: DataFrame, sale_events: DataFrame, a_share: float = 0.80,
                       b_share: float = 0.95) -> DataFrame:
    """Class A, B or C by the share of all revenue ranked before each product."""
    revenue = dedupe_sales(sale_events).groupBy("product_id").agg(
        F.sum("total").cast("decimal(20,2)").alias("revenue"))
    ranked_in = revenue.join(products.select("product_id").distinct(), "product_id", "left_semi") \
        .filter(F.col("revenue") > 0)
    total = ranked_in.agg(F.sum("revenue")).first()[0]
    ranked = rank_with_running_sum(ranked_in, "rank", "_before", "revenue",
                                   [F.col("revenue").desc(), "product_id"])
    share = (F.col("_before").cast("double") / F.lit(float(total) if total else 1.0))
    return ranked.select(
        "product_id", "revenue", "rank", share.alias("prior_share"),
        F.when(share < a_share, "A").when(share < b_share, "B").otherwise("C").alias("class"))


def days_of_cover(lots: DataFrame, sale_events: DataFrame, as_of, days: int = 28) -> DataFrame:
    """Days the active stock lasts at the average daily sales of the last ``days``."""
    units = lots.filter(is_active("status")).groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("active_units"))
    recent = _window_units(sale_events, as_of, days)
    col_units = f"units_{days}d"
    return (units.join(recent, "product_id", "left")
            .withColumn(col_units, F.coalesce(col_units, F.lit(0)).cast("long"))
            .withColumn("days_of_cover",
                        F.when(F.col(col_units) > 0,
                               F.col("active_units").cast("double") / (F.col(col_units).cast("double") / days)))
            .select("product_id", "active_units", col_units, "days_of_cover"))


def reorder_candidates(products: DataFrame, lots: DataFrame, sale_events: DataFrame, as_of,
                       days: int = 28, threshold: int = 10) -> DataFrame:
    """Active products selling in the last ``days`` with fewer than ``threshold``
    units in active lots."""
    units = lots.filter(is_active("status")).groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("active_units"))
    recent = _window_units(sale_events, as_of, days)
    col_units = f"units_{days}d"
    return (products.filter(is_active("status")).select("product_id")
            .join(units, "product_id", "left").join(recent, "product_id", "inner")
            .withColumn("active_units", F.coalesce("active_units", F.lit(0)).cast("long"))
            .filter((F.col("active_units") < threshold) & (F.col(col_units) > 0))
            .select("product_id", "active_units", col_units))


def weekly_demand_forecast(sale_events: DataFrame, products: DataFrame, as_of, alpha: float = 0.3) -> DataFrame:
    """Next week's units per catalog product by simple exponential smoothing of its
    weekly units over all complete weeks from its first sale up to ``as_of``.

    Weeks without sales count as zero. Smoothing with weight ``alpha`` is a
    weighted sum, ``alpha * (1 - alpha) ** age * units``, so only weeks with sales
    contribute and no dense product-by-week grid is built; the weight left over
    for the time before the first sale goes to the mean of all these weeks. Also
    returns the last four weeks' mean as a baseline.
    """
    this_week = as_date(as_of) - dt.timedelta(days=as_date(as_of).weekday())
    sales = dedupe_sales(sale_events.filter((F.col("sold_at") < ts_lit(this_week)) & F.col("product_id").isNotNull()))
    weekly = sales.groupBy("product_id", week_start("sold_at").alias("week")).agg(
        F.sum("quantity").cast("long").alias("units"))
    age = (F.datediff(F.lit(this_week.isoformat()).cast("date"), F.col("week")) / 7 - 1).cast("int")
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), age)
    out = weekly.groupBy("product_id").agg(
        F.sum(weight * F.col("units")).alias("_smooth"),
        F.sum("units").alias("_total"),
        (F.max(age) + 1).alias("_weeks"),
        F.sum(F.when(age < 4, F.col("units")).otherwise(0)).alias("_recent"),
        F.count(F.lit(1)).alias("weeks_with_sales"))
    before = F.pow(F.lit(1 - alpha), F.col("_weeks")) * F.col("_total") / F.col("_weeks")
    return (out.join(products.select("product_id").distinct(), "product_id", "left_semi")
            .select("product_id", F.lit(this_week.isoformat()).cast("date").alias("forecast_week"),
                    (F.col("_smooth") + before).alias("forecast_units"),
                    (F.col("_recent") / 4.0).alias("mean_last_4_weeks"),
                    F.col("weeks_with_sales").cast("long")))


def stockout_days(applied: DataFrame) -> DataFrame:
    """Per product with a refused sale: the first refused sale's time, the number
    of calendar days with a refused sale, and the units refused, undated sales
    included. ``applied`` is the fold's per-sale output with ``sold_at`` kept."""
    refused = applied.filter(~F.col("fulfilled"))
    return refused.groupBy("product_id").agg(
        F.min("sold_at").alias("first_refused_at"),
        F.count_distinct(F.to_date("sold_at")).alias("refused_days"),
        F.sum("quantity").cast("long").alias("refused_units"))


def demand_trend(sale_events: DataFrame, as_of, days: int = 28) -> DataFrame:
    """Units sold per product in the last ``days`` before ``as_of`` against the
    ``days`` before those; ``trend`` is their ratio, NULL without prior sales."""
    end = as_date(as_of)
    mid = end - dt.timedelta(days=days)
    start = mid - dt.timedelta(days=days)
    window = sale_events.filter((F.col("sold_at") >= ts_lit(start)) & (F.col("sold_at") < ts_lit(end))
                                & F.col("product_id").isNotNull())
    recent = F.col("sold_at") >= ts_lit(mid)
    out = dedupe_sales(window).groupBy("product_id").agg(
        F.sum(F.when(recent, F.col("quantity")).otherwise(0)).cast("long").alias("recent_units"),
        F.sum(F.when(~recent, F.col("quantity")).otherwise(0)).cast("long").alias("prior_units"))
    return out.withColumn("trend", F.when(F.col("prior_units") > 0,
                                          F.col("recent_units").cast("double") / F.col("prior_units")))


def restock(products: DataFrame, lots: DataFrame, sale_events: DataFrame, as_of, threshold: int = 10) -> DataFrame:
    """Active products whose latest active lot holds fewer than ``threshold`` units and
    fewer than were sold in the last 28 days, with the units to buy."""
    active = products.filter(is_active("status")).select("product_id").distinct()
    held = latest_active_lot(lots).join(active, "product_id", "left_semi").filter(F.col("quantity") < threshold)
    return held.join(_window_units(sale_events, as_of, 28), "product_id").filter(
        (F.col("units_28d") > 0) & (F.col("quantity") < F.col("units_28d"))).select(
        "product_id", "stock_id", "quantity", "units_28d", (F.col("units_28d") - F.col("quantity")).alias("purchased"))
