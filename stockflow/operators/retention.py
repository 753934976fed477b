"""Retention: obsolete products, deletes blocked by references, cascades to lots,
and the purge of lots whose product is not active.

Deletes are expressed as anti and semi joins that produce the next snapshot;
references are reduced to distinct product ids (partially aggregated) before
they meet the catalog, so a hot product costs one row per task, not one per sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import as_date, is_active, is_inactive, months_before, ts_lit

REFERENCING_TABLES = ("sale_events", "stock_movements", "scan_alert_log")


def cutoff_of(as_of, months: int = 6):
    return ts_lit(months_before(as_date(as_of), months))


def obsolete_products(products: DataFrame, sale_events: DataFrame, as_of, months: int = 6,
                      literal: bool = False) -> DataFrame:
    """Inactive products without a sale since ``as_of`` minus ``months``.

    Default: the latest sale is missing or older than the cutoff; adds
    ``last_sale_at``. Literal, as the purge's join matches: no sale at all, or
    any one sale with a missing or older time; adds ``first_sale_at``.
    """
    cutoff = cutoff_of(as_of, months)
    inactive = products.filter(is_inactive("status")).select("product_id")
    if not literal:
        last = sale_events.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
            F.max("sold_at").alias("last_sale_at"))
        return (inactive.join(last, "product_id", "left")
                .filter(F.col("last_sale_at").isNull() | (F.col("last_sale_at") < cutoff)))
    stats = sale_events.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("sold_at").alias("first_sale_at"),
        F.max(F.when(F.col("sold_at").isNull() | (F.col("sold_at") < cutoff), 1).otherwise(0)).alias("_old"))
    return (inactive.join(stats, "product_id", "left")
            .filter(F.col("_old").isNull() | (F.col("_old") == 1))
            .select("product_id", "first_sale_at"))


def referenced_products(**children: DataFrame) -> DataFrame:
    """Distinct ``(product_id, table)`` pairs over the referencing tables."""
    frames = [df.filter(F.col("product_id").isNotNull()).select("product_id", F.lit(name).alias("table"))
              .distinct() for name, df in children.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def restricted_deletes(candidates: DataFrame, **children: DataFrame) -> DataFrame:
    """Candidates that a referencing table blocks, with the blocking tables in
    alphabetical order. Lots never block: they cascade."""
    refs = referenced_products(**children).join(candidates.select("product_id"), "product_id", "left_semi")
    return refs.groupBy("product_id").agg(F.array_sort(F.collect_set("table")).alias("blocked_by"))


def cascade_delete(products: DataFrame, lots: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the products in ``ids`` and all their lots. Returns the products
    and lots left, and the removed rows as ``(kind, row_id, product_id)``."""
    keys = ids.select("product_id").distinct()
    gone_products = products.join(keys, "product_id", "left_semi")
    gone_lots = lots.join(keys, "product_id", "left_semi")
    removed = gone_products.select(F.lit("product").alias("kind"), F.col("product_id").alias("row_id"),
                                   "product_id").unionByName(
        gone_lots.select(F.lit("lot").alias("kind"), F.col("stock_id").alias("row_id"), "product_id"))
    return (products.join(keys, "product_id", "left_anti"), lots.join(keys, "product_id", "left_anti"), removed)


def purge_inactive_stock(lots: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lots into kept (product is an active catalog product) and removed,
    whatever the lot's own status, quantity or sales."""
    active = products.filter(is_active("status")).select("product_id")
    return lots.join(active, "product_id", "left_semi"), lots.join(active, "product_id", "left_anti")


def purge_obsolete_products(products: DataFrame, lots: DataFrame, sale_events: DataFrame,
                            movements: DataFrame, scan_alerts: DataFrame, as_of, months: int = 6,
                            literal: bool = False):
    """Delete obsolete products that nothing references, with their lots; a
    blocked candidate does not stop the others. Returns the products and lots
    left and one outcome row per candidate with the lots removed with it."""
    candidates = obsolete_products(products, sale_events, as_of, months, literal).select("product_id")
    blocked = restricted_deletes(candidates, sale_events=sale_events, stock_movements=movements,
                                 scan_alert_log=scan_alerts)
    deletable = candidates.join(blocked, "product_id", "left_anti")
    kept_products, kept_lots, _ = cascade_delete(products, lots, deletable)
    lot_counts = lots.join(deletable, "product_id", "left_semi").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"))
    outcome = (
        candidates.join(blocked, "product_id", "left")
        .join(lot_counts, "product_id", "left")
        .select("product_id",
                F.when(F.col("blocked_by").isNotNull(), F.lit("blocked")).otherwise(F.lit("deleted")).alias("outcome"),
                F.when(F.col("blocked_by").isNotNull(), F.lit(0)).otherwise(F.coalesce("_n", F.lit(0)))
                .cast("long").alias("lots_deleted"),
                "blocked_by")
    )
    return kept_products, kept_lots, outcome


def dead_stock(lots: DataFrame, sale_events: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Active lots holding stock whose product sold nothing in the ``days`` before
    ``as_of``, with the product's last sale ever."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    sold = sale_events.filter((F.col("sold_at") >= ts_lit(start)) & (F.col("sold_at") < ts_lit(end))) \
        .select("product_id").distinct()
    last = sale_events.groupBy("product_id").agg(F.max("sold_at").alias("last_sale_at"))
    return (
        lots.filter(is_active("status") & (F.col("quantity") > 0))
        .select("stock_id", "product_id", "quantity")
        .join(sold, "product_id", "left_anti")
        .join(last, "product_id", "left")
        .select("stock_id", "product_id", "quantity", "last_sale_at")
    )
