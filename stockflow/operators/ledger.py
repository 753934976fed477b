"""The movement log as a ledger: balances, gaps against the stored stock, and the age
of what is on hand. Movements name a product, not a lot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import is_active, is_value
from stockflow.operators.lots import latest_active_lot
from stockflow.operators.sequence import running_total


def stock_ledger_gaps(lots: DataFrame, opening: DataFrame, movements: DataFrame) -> DataFrame:
    """Per lot, its stored quantity against the opening count plus logged movements.
    A product's movements count for its latest active lot."""
    logged = movements.groupBy("product_id").agg(F.sum("quantity_change").alias("_logged"))
    drawn = latest_active_lot(lots).select("product_id", "stock_id").join(logged, "product_id").select("stock_id", "_logged")
    counted = opening.select("stock_id", F.col("quantity").alias("opening_quantity"))
    change = F.coalesce("_logged", F.lit(0)).cast("long")
    return lots.join(counted, "stock_id", "left").join(drawn, "stock_id", "left").select(
        "stock_id", "product_id", "quantity", "opening_quantity", change.alias("logged_change"),
        (F.col("quantity") - (F.col("opening_quantity") + change)).alias("gap"))


def stock_card(movements: DataFrame, opening: DataFrame, lots: DataFrame) -> DataFrame:
    """Every movement with the product's balance after it, from the opening count on.
    Movements without a time come first."""
    counted = lots.select("stock_id", "product_id").join(opening.select("stock_id", "quantity"), "stock_id").groupBy(
        "product_id").agg(F.sum("quantity").alias("_opening"))
    moved = running_total(movements, "product_id", ["moved_at", "movement_id"], "moved_at",
                          {"_moved": F.col("quantity_change").cast("long")})
    return moved.join(counted, "product_id", "left").select(
        "movement_id", "product_id", "moved_at", "movement_type", "quantity_change",
        (F.coalesce("_opening", F.lit(0)) + F.col("_moved")).alias("balance_after"))


def stock_aging(lots: DataFrame, movements: DataFrame) -> DataFrame:
    """The purchases that each product's active stock comes from, newest first, if the
    oldest units are sold first. Units beyond all purchases form a last layer."""
    stock = lots.filter(is_active("status")).groupBy("product_id").agg(F.sum("quantity").alias("_stock")).filter("_stock > 0")
    bought = movements.filter(is_value("movement_type", "purchase") & (F.col("quantity_change") > 0)).select(
        "product_id", "movement_id", "moved_at", F.col("quantity_change").cast("long").alias("_units"))
    sums = bought.groupBy("product_id").agg(F.sum("_units").alias("_bought"), F.count(F.lit(1)).alias("_n"))
    stock = stock.join(sums, "product_id", "left").na.fill(0, ["_bought", "_n"])
    ranked = running_total(bought, "product_id", ["moved_at", "movement_id"], "moved_at",
                           {"_upto": F.col("_units"), "_place": F.lit(1).cast("long")}).join(stock, "product_id")
    left = F.least("_units", F.col("_stock") - (F.col("_bought") - F.col("_upto")))
    layers = ranked.select("product_id", (F.col("_n") - F.col("_place") + 1).alias("layer"), "movement_id", "moved_at",
                           left.alias("units")).filter("units > 0")
    rest = stock.filter(F.col("_stock") > F.col("_bought")).select(
        "product_id", (F.col("_n") + 1).alias("layer"), F.lit(None).cast("long").alias("movement_id"),
        F.lit(None).cast("timestamp_ntz").alias("moved_at"), (F.col("_stock") - F.col("_bought")).alias("units"))
    return layers.unionByName(rest)
