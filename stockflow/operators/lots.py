"""Stock lots: which lot sales draw from, active totals, absolute settings,
change alerts and the product status that follows the stock.

Every operator is keyed by ``product_id`` or ``stock_id``. Lot tables are
catalog-sized (a few lots per product), so their shuffles are small next to the
sales feed; nothing here is broadcast, because the catalog itself can be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.sequence import in_key_order
from stockflow.functions.columns import (
    LOW_STOCK_TEMPLATE, LOW_STOCK_THRESHOLD, is_active, is_inactive, low_stock_message,
)


def latest_active_lot(lots: DataFrame) -> DataFrame:
    """Each product's most recently updated active lot: greatest ``updated_at``
    (NULL oldest), ties to the highest ``stock_id``. Products without an active
    lot give no row."""
    w = Window.partitionBy("product_id").orderBy(F.col("updated_at").desc_nulls_last(),
                                                 F.col("stock_id").desc())
    return (
        lots.filter(is_active("status") & F.col("product_id").isNotNull())
        .select("product_id", "stock_id", "quantity", "updated_at")
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def active_stock_total(lots: DataFrame) -> DataFrame:
    """Per product of ``lots``: the sum over active lots (NULL when none) and the
    number of lots of any status."""
    return lots.groupBy("product_id").agg(
        F.sum(F.when(is_active("status"), F.col("quantity"))).alias("active_total"),
        F.count(F.lit(1)).alias("lots"),
    )


def set_stock(updates: DataFrame, lots: DataFrame) -> DataFrame:
    """Absolute settings as lot changes: one row per update and lot it names.

    An update with a ``stock_id`` names that lot; one with NULL ``stock_id``
    names every lot of its ``product_id``. Updates naming no lot give no row.
    """
    lot_cols = lots.select(F.col("stock_id").alias("_sid"), F.col("product_id").alias("_pid"),
                           F.col("status").alias("_status"))
    upd = updates.select("update_id", "stock_id", "product_id", "quantity", "changed_at")
    by_lot = upd.filter(F.col("stock_id").isNotNull()).join(
        lot_cols, F.col("stock_id") == F.col("_sid"), "inner")
    by_product = upd.filter(F.col("stock_id").isNull()).join(
        lot_cols, F.col("product_id") == F.col("_pid"), "inner")
    out = [F.col("update_id"), F.col("_sid").alias("stock_id"), F.col("_pid").alias("product_id"),
           F.col("quantity"), F.col("_status").alias("status"), F.col("changed_at")]
    return by_lot.select(*out).unionByName(by_product.select(*out))


def closing_lots(lots: DataFrame, changes: DataFrame) -> DataFrame:
    """Lots after the changes: per lot the last change by ``(changed_at,
    update_id)`` wins; ``updates`` counts the changes that set it."""
    last = changes.groupBy("stock_id").agg(
        F.max_by("quantity", F.struct("changed_at", "update_id")).alias("_new"),
        F.count(F.lit(1)).alias("updates"),
    )
    return (
        lots.join(last, "stock_id", "left")
        .withColumn("quantity", F.coalesce(F.col("_new"), F.col("quantity")))
        .withColumn("updates", F.coalesce(F.col("updates"), F.lit(0)).cast("long"))
        .drop("_new")
    )


def product_status(products: DataFrame, lots: DataFrame, changed: DataFrame,
                   literal: bool = False) -> DataFrame:
    """Status of the products in ``changed`` (a frame with ``product_id``) from
    their lots' active total.

    Default: inactive when the total is zero or less, or there is no active lot.
    ``literal``: a product with no active lot becomes active, because a missing
    total does not compare as zero or less.
    """
    keys = changed.select("product_id").distinct().join(
        products.select("product_id"), "product_id", "left_semi")
    totals = lots.filter(is_active("status")).groupBy("product_id").agg(
        F.sum("quantity").alias("active_total"))
    joined = keys.join(totals, "product_id", "left")
    if literal:
        inactive = F.col("active_total").isNotNull() & (F.col("active_total") <= 0)
    else:
        inactive = F.col("active_total").isNull() | (F.col("active_total") <= 0)
    return joined.select(
        "product_id", F.col("active_total").cast("long").alias("active_total"),
        F.when(inactive, F.lit("inactive")).otherwise(F.lit("active")).alias("status"),
    )


def refresh_product_status(products: DataFrame, lots: DataFrame, updates: DataFrame,
                           literal: bool = False) -> DataFrame:
    """Apply settings to lots, then recompute the status of every product of the
    catalog owning a lot that was set."""
    changes = set_stock(updates, lots)
    closing = closing_lots(lots, changes)
    return product_status(products, closing, changes, literal)


def low_stock_change_alerts(changes: DataFrame, products: DataFrame,
                            threshold: int = LOW_STOCK_THRESHOLD,
                            template: str = LOW_STOCK_TEMPLATE) -> DataFrame:
    """One alert per change that sets a quantity below ``threshold``. Statuses are
    ignored and nothing is de-duplicated; the message is NULL for an unknown
    product or a NULL name."""
    names = products.select("product_id", "name")
    return (
        changes.filter(F.col("quantity") < threshold)
        .join(names, "product_id", "left")
        .select("update_id", "stock_id", "product_id", "quantity",
                low_stock_message("name", "quantity", template).alias("message"),
                F.col("changed_at").alias("alerted_at"))
    )


def low_stock_crossings(updates: DataFrame, lots: DataFrame,
                        threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Changes that take a lot from ``threshold`` or more to below it."""
    changes = set_stock(updates, lots).join(
        lots.select("stock_id", F.col("quantity").alias("_stored")), "stock_id")
    ordered = in_key_order(changes, "stock_id", ["changed_at", "update_id"], "changed_at",
                           previous={"_prev": "quantity"})
    return (
        ordered.withColumn("previous_quantity", F.coalesce(F.col("_prev"), F.col("_stored")))
        .filter((F.col("previous_quantity") >= threshold) & (F.col("quantity") < threshold))
        .select("update_id", "stock_id", "product_id", "previous_quantity", "quantity")
    )


def status_inconsistencies(products: DataFrame, lots: DataFrame) -> DataFrame:
    """Active products without active stock, and inactive ones holding some."""
    totals = lots.filter(is_active("status")).groupBy("product_id").agg(
        F.sum("quantity").alias("active_total"))
    issue = (
        F.when(is_active("status") & (F.col("active_total").isNull() | (F.col("active_total") <= 0)),
               F.lit("active_without_stock"))
        .when(is_inactive("status") & (F.col("active_total") > 0), F.lit("inactive_with_stock"))
    )
    return (
        products.select("product_id", "status").join(totals, "product_id", "left")
        .select("product_id", "status", F.col("active_total").cast("long").alias("active_total"),
                issue.alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


def stock_valuation(products: DataFrame, lots: DataFrame) -> DataFrame:
    """Active units of each catalog product with an active lot, valued at price."""
    units = lots.filter(is_active("status")).groupBy("product_id").agg(
        F.sum("quantity").alias("active_units"))
    return (
        products.select("product_id", "price").join(units, "product_id", "inner")
        .select("product_id", F.col("active_units").cast("long").alias("active_units"), "price",
                (F.col("active_units").cast("decimal(20,0)") * F.col("price"))
                .cast("decimal(20,2)").alias("stock_value"))
    )
