"""Sales feed: de-duplication, conforming, the fold's per-sale results and the
effects of a batch of sales on lots, movements, alerts and product status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import (
    LOW_STOCK_TEMPLATE, LOW_STOCK_THRESHOLD, canonical_or_kept, in_domain, canon,
    low_stock_message, reasons,
)
from stockflow.operators.fold import fold_sales
from stockflow.operators.lots import product_status
from stockflow.schemas import PAYMENT_METHODS, SALES
from stockflow.sources.tables import conform_table

SALE_COLUMNS = [f.name for f in SALES.fields]


def dedupe_sales(sale_events: DataFrame) -> DataFrame:
    """One row per ``sale_id``. Redelivered copies are equal in every column, so
    keeping any one is exact; the partial aggregate drops most copies map-side."""
    return sale_events.dropDuplicates(["sale_id"])


def conform_sales(sale_events: DataFrame) -> DataFrame:
    """Cast the feed to the sales table's columns, every row kept: the payment
    method gets its canonical spelling when it has one, else it stays as stored."""
    spelled = sale_events.withColumn("payment_method", canonical_or_kept("payment_method", PAYMENT_METHODS))
    return conform_table(spelled, "sales")


def sale_rejections(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per sale, the reasons it cannot enter the sales table (empty when none):
    missing or unknown product, missing total, bad payment method."""
    known = products.select(F.col("product_id").alias("_known")).distinct()
    joined = sales.join(known, F.col("product_id") == F.col("_known"), "left")
    return joined.withColumn("reasons", reasons(
        (F.col("product_id").isNull(), "product_id:null"),
        (F.col("product_id").isNotNull() & F.col("_known").isNull(), "product_id:unknown"),
        (F.col("total").isNull(), "total:null"),
        (~in_domain("payment_method", PAYMENT_METHODS), "payment_method:domain"),
    )).drop("_known")


def accepted_sales(rejections: DataFrame) -> DataFrame:
    return rejections.filter(F.size("reasons") == 0).select(
        "sale_id", "product_id", "quantity", "total", "sold_at",
        canon("payment_method").alias("payment_method"))


def apply_sales(sale_events: DataFrame, lots: DataFrame) -> DataFrame:
    """Per sale: the lot it drew from, whether it fitted and the balance after."""
    return fold_sales(sale_events.select("sale_id", "product_id", "quantity", "received_at"), lots) \
        .select("sale_id", "product_id", "stock_id", "quantity", "fulfilled", "balance_after")


def movements_of(applied: DataFrame, *keep: str) -> DataFrame:
    """The movement each sale writes: ``(-q, sale)`` when it fitted, else
    ``(0, adjustment)``; ``keep`` names further columns to carry."""
    return applied.select(
        "sale_id", "product_id", *keep,
        F.when(F.col("fulfilled"), -F.col("quantity")).otherwise(F.lit(0)).cast("int")
        .alias("quantity_change"),
        F.when(F.col("fulfilled"), F.lit("sale")).otherwise(F.lit("adjustment")).alias("movement_type"),
    )


def unfulfilled_demand(applied: DataFrame) -> DataFrame:
    """Per product, the sales that found too little stock: count, units, revenue.
    ``applied`` is the fold output with ``total`` kept."""
    return (
        applied.filter(~F.col("fulfilled"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("unfulfilled_sales"),
             F.sum("quantity").cast("long").alias("unfulfilled_units"),
             F.sum("total").cast("decimal(20,2)").alias("unfulfilled_revenue"))
    )


def closing_balances(applied: DataFrame) -> DataFrame:
    """Per lot that drew at least one fulfilled sale: the balance after its last
    fulfilled sale and that sale's time."""
    order = F.struct("received_at", "sale_id")
    return (
        applied.filter(F.col("fulfilled") & F.col("stock_id").isNotNull())
        .groupBy("stock_id")
        .agg(F.max_by("balance_after", order).alias("_closing"),
             F.max_by(F.coalesce("sold_at", "received_at"), order).alias("_stamp"))
    )


def lots_after_sales(lots: DataFrame, closing: DataFrame) -> DataFrame:
    """The lot snapshot after the sales: touched lots take their closing balance
    and are stamped with the last sale time; others pass through."""
    return (
        lots.join(closing, "stock_id", "left")
        .select(
            "stock_id", "product_id",
            F.coalesce("_closing", "quantity").cast("int").alias("quantity"),
            F.when(F.col("_stamp").isNotNull(), F.greatest("updated_at", "_stamp"))
            .otherwise(F.col("updated_at")).alias("updated_at"),
            "status",
            F.col("_closing").isNotNull().alias("touched"),
        )
    )


def sale_change_alerts(applied: DataFrame, products: DataFrame,
                       threshold: int = LOW_STOCK_THRESHOLD,
                       template: str = LOW_STOCK_TEMPLATE) -> DataFrame:
    """A change alert per fulfilled sale that leaves its lot below ``threshold``."""
    return (
        applied.filter(F.col("fulfilled") & F.col("stock_id").isNotNull()
                       & (F.col("balance_after") < threshold))
        .join(products.select("product_id", "name"), "product_id", "left")
        .select("sale_id", "product_id", "stock_id",
                low_stock_message("name", "balance_after", template).alias("message"),
                F.coalesce("sold_at", "received_at").alias("alerted_at"), "received_at")
    )


def status_after_sales(products: DataFrame, lots_after: DataFrame,
                       literal: bool = False) -> DataFrame:
    """Status of every product with a touched lot, from its closing active total."""
    touched = lots_after.filter("touched").select("product_id")
    return product_status(products, lots_after, touched, literal)


__all__ = [
    "SALE_COLUMNS", "dedupe_sales", "conform_sales", "sale_rejections", "accepted_sales",
    "apply_sales", "movements_of", "unfulfilled_demand", "closing_balances",
    "lots_after_sales", "sale_change_alerts", "status_after_sales", "fold_sales",
]
