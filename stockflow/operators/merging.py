"""Merging catalog products that were entered more than once under the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import normal_name
from stockflow.operators.sales import dedupe_sales


def merged_products(products: DataFrame) -> DataFrame:
    """Each product that is merged into another: ``product_id`` and ``kept_id``, the
    smallest id whose name has the same normal form. NULL names match nothing."""
    named = products.filter(F.col("name").isNotNull()).select("product_id", normal_name("name").alias("form"))
    groups = named.groupBy("form").agg(F.min("product_id").alias("kept_id"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return named.join(groups, "form").filter(F.col("product_id") != F.col("kept_id")).select("product_id", "kept_id")


def renamed(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` of any table naming the kept product wherever they named a merged one."""
    found = rows.join(merged, "product_id", "left").withColumn("product_id", F.coalesce("kept_id", "product_id"))
    return found.select(rows.columns)


def merge_summary(products: DataFrame, merged: DataFrame, lots: DataFrame, sale_events: DataFrame,
                  movements: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per kept product, what was merged into it and what names it now. All tables
    are those after the merge."""
    def count(df: DataFrame, name: str, *more) -> DataFrame:
        return df.groupBy("product_id").agg(F.count(F.lit(1)).alias(name), *more)

    sold = dedupe_sales(sale_events.select("sale_id", "product_id", "quantity"))
    counts = [count(merged.select(F.col("kept_id").alias("product_id")), "merged"),
              count(lots, "lots", F.sum("quantity").alias("stock_units")),
              sold.groupBy("product_id").agg(F.sum("quantity").alias("units_sold")),
              count(movements, "movements"), count(alerts, "alerts")]
    out = products.select("product_id", "name")
    for c in counts:
        out = out.join(c, "product_id", "left")
    return out.na.fill(0, ["merged", "lots", "stock_units", "units_sold", "movements", "alerts"])
