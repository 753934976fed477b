"""Declared schemas of the raw feeds and of the clean tables the jobs write.

Raw feeds arrive as exported: enum columns are free strings and may carry stray
spellings. Clean tables hold canonical lower-case enum values. Keys are 64-bit,
quantities 32-bit signed, money ``decimal(10,2)`` and timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
MONEY = T.DecimalType(10, 2)
SUM_MONEY = T.DecimalType(20, 2)
TS = T.TimestampNTZType()
DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw inputs, one per feed or export.
RAW = {
    "products": _schema(
        ("product_id", LONG), ("name", STR), ("description", STR), ("price", MONEY),
        ("status", STR), ("registered_at", TS),
    ),
    "stock_lots": _schema(
        ("stock_id", LONG), ("product_id", LONG), ("quantity", INT), ("updated_at", TS),
        ("status", STR),
    ),
    "sale_events": _schema(
        ("sale_id", LONG), ("product_id", LONG), ("quantity", INT), ("total", MONEY),
        ("sold_at", TS), ("payment_method", STR), ("received_at", TS),
    ),
    "stock_movements": _schema(
        ("movement_id", LONG), ("product_id", LONG), ("quantity_change", INT),
        ("movement_type", STR), ("moved_at", TS),
    ),
    "order_requests": _schema(
        ("order_id", LONG), ("product_id", LONG), ("quantity", INT), ("payment_method", STR),
        ("ordered_at", TS),
    ),
    "stock_updates": _schema(
        ("update_id", LONG), ("stock_id", LONG), ("product_id", LONG), ("quantity", INT),
        ("changed_at", TS),
    ),
    "product_edits": _schema(
        ("edit_id", LONG), ("product_id", LONG), ("name", STR), ("description", STR),
        ("price", MONEY), ("status", STR), ("edited_at", TS),
    ),
    "new_products": _schema(
        ("request_id", LONG), ("name", STR), ("description", STR), ("price", MONEY),
        ("quantity", INT), ("status", STR), ("requested_at", TS),
    ),
    "scan_alert_log": _schema(
        ("alert_id", LONG), ("product_id", LONG), ("message", STR), ("alerted_at", TS),
    ),
}

RAW["opening_stock"] = _schema(("stock_id", LONG), ("quantity", INT))

# Clean tables written by the jobs.
PRODUCTS = RAW["products"]
LOTS = RAW["stock_lots"]
SALES = _schema(
    ("sale_id", LONG), ("product_id", LONG), ("quantity", INT), ("total", MONEY),
    ("sold_at", TS), ("payment_method", STR),
)
MOVEMENTS = RAW["stock_movements"]
CHANGE_ALERTS = _schema(
    ("alert_id", LONG), ("product_id", LONG), ("stock_id", LONG), ("message", STR),
    ("alerted_at", TS),
)
SCAN_ALERTS = CHANGE_ALERTS
WEEKLY_SALES = _schema(
    ("report_id", LONG), ("week_start", DATE), ("week_end", DATE), ("revenue", SUM_MONEY),
    ("units_sold", LONG), ("sale_count", LONG),
)

SALES_DETAIL = _schema(
    ("sale_id", LONG), ("product_name", STR), ("units_sold", INT), ("revenue", MONEY), ("sale_date", DATE),
    ("payment_method", STR), ("sale_count", INT),
)
PRODUCT_VERSIONS = _schema(
    ("product_id", LONG), ("version", INT), ("name", STR), ("description", STR), ("price", MONEY),
    ("status", STR), ("valid_from", TS), ("valid_to", TS), ("edit_id", LONG), ("part", INT),
)

# Clean tables by name, and the defaults that fill a column a writer omits.
TABLES = {
    "products": PRODUCTS, "stock_lots": LOTS, "sales": SALES, "stock_movements": MOVEMENTS,
    "change_alerts": CHANGE_ALERTS, "scan_alerts": SCAN_ALERTS, "weekly_sales": WEEKLY_SALES,
}
STATUS_DEFAULT = "active"
TIMESTAMP_DEFAULTS = {
    "products": ("registered_at",), "stock_lots": ("updated_at",), "sales": ("sold_at",),
    "stock_movements": ("moved_at",), "change_alerts": ("alerted_at",), "scan_alerts": ("alerted_at",),
}

# Enum domains of the clean tables.
STATUSES = ("active", "inactive")
PAYMENT_METHODS = ("cash", "card", "transfer")
MOVEMENT_TYPES = ("sale", "purchase", "adjustment")

# Longest name or message a clean table holds, in characters.
MAX_TEXT = 255
