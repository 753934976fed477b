"""Approximate aggregates: distinct products per week, sale quantity quantiles
and heavy-hitter products. Each is a mergeable aggregate, so Spark combines the
partial sketches map-side and a hot product never lands whole in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import week_start
from stockflow.operators.sales import dedupe_sales


def approx_weekly_distinct_products(sale_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per Monday week; the sale
    count is exact."""
    sales = dedupe_sales(sale_events.filter(F.col("sold_at").isNotNull() & F.col("product_id").isNotNull()))
    return sales.groupBy(week_start("sold_at").alias("week_start")).agg(
        F.approx_count_distinct("product_id", rsd).alias("distinct_products"),
        F.count(F.lit(1)).alias("sale_count"))


def approx_sale_quantity_quantiles(sale_events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of quantity per product; the rank error is
    at most ``n / accuracy``."""
    sales = dedupe_sales(sale_events.filter(F.col("product_id").isNotNull()))
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "product_id", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"))


def approx_top_products(sale_events: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all positive units sold.

    Per-product unit sums are partially aggregated before the shuffle, which makes
    them exact at the cost of one row per product and task; the report keeps the
    products at or above the share of the grand total.
    """
    sales = dedupe_sales(sale_events.filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0)))
    per_product = sales.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("estimated_units"))
    total = per_product.agg(F.sum("estimated_units")).first()[0] or 0
    return per_product.filter(F.col("estimated_units") >= F.lit(share * total))
