"""Data-quality checks: column constraints, keys and references, returned as
data (the failing rows with every reason) rather than as failed statements."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import fits_money, in_domain, reasons, week_start
from stockflow.schemas import MAX_TEXT, MOVEMENT_TYPES, PAYMENT_METHODS, STATUSES


def _bad_domain(c: str, values) -> F.Column:
    return F.col(c).isNotNull() & ~in_domain(c, values)


def product_rules():
    return [
        (F.col("name").isNull(), "name:null"),
        (F.char_length("name") > MAX_TEXT, "name:length"),
        (F.col("price").isNull(), "price:null"),
        (F.col("price").isNotNull() & ~fits_money("price"), "price:range"),
        (_bad_domain("status", STATUSES), "status:domain"),
    ]


def lot_rules():
    return [
        (F.col("product_id").isNull(), "product_id:null"),
        (F.col("quantity").isNull(), "quantity:null"),
        (_bad_domain("status", STATUSES), "status:domain"),
    ]


def sale_rules():
    return [
        (F.col("product_id").isNull(), "product_id:null"),
        (F.col("quantity").isNull(), "quantity:null"),
        (F.col("total").isNull(), "total:null"),
        (F.col("payment_method").isNull(), "payment_method:null"),
        (_bad_domain("payment_method", PAYMENT_METHODS), "payment_method:domain"),
    ]


def movement_rules():
    return [
        (F.col("product_id").isNull(), "product_id:null"),
        (F.col("quantity_change").isNull(), "quantity_change:null"),
        (F.col("movement_type").isNull(), "movement_type:null"),
        (_bad_domain("movement_type", MOVEMENT_TYPES), "movement_type:domain"),
    ]


def scan_alert_rules():
    return [(F.col("message").isNotNull() & (F.char_length("message") > MAX_TEXT), "message:length")]


def weekly_rules():
    whole = [(~F.col(c).between(-(1 << 31), (1 << 31) - 1), f"{c}:range") for c in ("units_sold", "sale_count")]
    return [(F.col("revenue").isNull(), "revenue:null"), (F.col("revenue").isNotNull() & ~fits_money("revenue"), "revenue:range"), *whole]


RULES = {"products": product_rules, "stock_lots": lot_rules, "sale_events": sale_rules,
         "stock_movements": movement_rules, "scan_alert_log": scan_alert_rules, "weekly_sales": weekly_rules}
KEYS = {"products": "product_id", "stock_lots": "stock_id", "sale_events": "sale_id",
        "stock_movements": "movement_id", "scan_alert_log": "alert_id"}


def with_reasons(df: DataFrame, table: str) -> DataFrame:
    """``df`` with a ``reasons`` array of every broken column rule, in rule order."""
    return df.withColumn("reasons", reasons(*RULES[table]()))


def check_columns(df: DataFrame, table: str) -> DataFrame:
    """Rows breaking at least one column rule of ``table``, key and reasons."""
    if table == "sale_events":
        df = df.dropDuplicates(["sale_id"])
    return with_reasons(df, table).filter(F.size("reasons") > 0).select(KEYS[table], "reasons")


def check_logs(**logs: DataFrame) -> DataFrame:
    """Rows of several logs, given by table name, that break a column rule."""
    found = [check_columns(df, name).select(F.lit(name).alias("log"), F.col(KEYS[name]).alias("row_id"), "reasons")
             for name, df in logs.items()]
    return reduce(DataFrame.unionByName, found)


def check_weekly_totals(sale_events: DataFrame) -> DataFrame:
    """Weeks whose totals the weekly report table cannot hold, with every reason."""
    sales = sale_events.filter(F.col("sold_at").isNotNull()).dropDuplicates(["sale_id"])
    weeks = sales.groupBy(week_start("sold_at").alias("week_start")).agg(
        F.sum("total").cast("decimal(30,2)").alias("revenue"), F.sum("quantity").alias("units_sold"),
        F.count(F.lit(1)).alias("sale_count"))
    return with_reasons(weeks, "weekly_sales").filter(F.size("reasons") > 0)


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values occurring in more than one row, with the number of rows.
    NULL keys are reported as one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).filter(
        (F.col("copies") > 1) | F.col(key).isNull())


def check_foreign_keys(products: DataFrame, **children: DataFrame) -> DataFrame:
    """Child rows naming a product that is not in the catalog; NULL passes.
    Children are given by table name; copies of a row id are reported once."""
    known = products.select("product_id").distinct()
    out = None
    for name, df in children.items():
        key = KEYS[name]
        orphans = (df.filter(F.col("product_id").isNotNull()).select(F.col(key).alias("row_id"), "product_id")
                   .distinct().join(known, "product_id", "left_anti")
                   .select(F.lit(name).alias("child_table"), "row_id", "product_id"))
        out = orphans if out is None else out.unionByName(orphans)
    return out


def duplicated_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct key values that occur more than once."""
    return df.groupBy(key).count().filter(F.col("count") > 1).select(key)
