"""Price periods of products, and the sales made in each.

A product keeps a price until a valid catalog edit sets a different one. Sales find
the price of their time in one sorted pass over price changes and sales together,
so no sale is compared with a range of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.catalog import edit_reasons
from stockflow.operators.sequence import in_key_order, last_known


def price_periods(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Per catalog product its periods, numbered from 1, with the price and the time
    each began and ended; NULL for the start of the first and the end of the last.
    Of edits at the same time the one with the highest id counts."""
    valid = edit_reasons(edits, products).filter(F.size("reasons") == 0)
    priced = valid.groupBy("product_id", "edited_at").agg(F.max_by("price", "edit_id").alias("price"))
    first = products.select("product_id", F.col("price").alias("_first"))
    priced = in_key_order(priced, "product_id", ["edited_at"], "edited_at", previous={"_old_price": "price"})
    changed = priced.join(first, "product_id").filter(F.col("price") != F.coalesce("_old_price", "_first"))
    later = in_key_order(changed.select("product_id", "price", F.col("edited_at").alias("valid_from")), "product_id",
                         ["valid_from"], "valid_from", position="_place", following={"valid_to": "valid_from"})
    ends = changed.groupBy("product_id").agg(F.min("edited_at").alias("valid_to"))
    opening = products.select("product_id", "price").join(ends, "product_id", "left").select(
        "product_id", F.lit(1).alias("period"), "price", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to")
    return opening.unionByName(later.select(
        "product_id", (F.col("_place") + 1).cast("int").alias("period"), "price", "valid_from", "valid_to"))


def sales_per_period(sale_events: DataFrame, periods: DataFrame) -> DataFrame:
    """Per product and period with sales, their number, units and revenue. Each
    ``sale_id`` counts once; sales without a time or product are left out."""
    starts = periods.filter("valid_from IS NOT NULL").select(
        "product_id", F.col("valid_from").alias("_at"), F.lit(0).alias("_kind"), F.col("period").cast("long").alias("_id"), "period")
    sold = sale_events.filter(F.col("sold_at").isNotNull() & F.col("product_id").isNotNull()).select(
        "product_id", F.col("sold_at").alias("_at"), F.lit(1).alias("_kind"), F.col("sale_id").alias("_id"), "quantity", "total")
    found = last_known(starts.unionByName(sold, allowMissingColumns=True), "product_id", ["_at", "_kind", "_id"], "_at",
                       "period", "_period", copies=["_kind", "_id"])
    return found.filter(F.col("_kind") == 1).groupBy("product_id", F.coalesce("_period", F.lit(1)).alias("period")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum(F.col("total").cast("decimal(20,2)")).alias("revenue"))


def sales_by_price_period(products: DataFrame, edits: DataFrame, sale_events: DataFrame) -> DataFrame:
    """Every price period of every catalog product with the sales made in it."""
    periods = price_periods(products, edits)
    return periods.join(sales_per_period(sale_events, periods), ["product_id", "period"], "left").select(
        "product_id", "period", "price", "valid_from", "valid_to", F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("units", F.lit(0)).alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def discount_report(products: DataFrame, edits: DataFrame, sale_events: DataFrame) -> DataFrame:
    """Per catalog product, what its sales brought in against their value at the
    price of their time. Sales without a total or time are left out."""
    periods = price_periods(products, edits)
    sold = sales_per_period(sale_events.filter(F.col("total").isNotNull()), periods)
    money = "decimal(30,2)"
    totals = sold.join(periods.select("product_id", "period", "price"), ["product_id", "period"]).groupBy("product_id").agg(
        F.sum("sales").alias("sales"),
        F.sum((F.col("price") * F.col("units").cast("decimal(20,0)")).cast(money)).cast(money).alias("list_revenue"),
        F.sum("revenue").cast(money).alias("revenue"))
    return totals.withColumn("discount", (F.col("list_revenue") - F.col("revenue")).cast("decimal(31,2)"))
