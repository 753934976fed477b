"""Column expressions shared by the operators. All are Spark built-ins, so they
stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.schemas import MONEY

# Default text of low-stock alerts; ``{name}`` and ``{quantity}`` are filled per row.
LOW_STOCK_TEMPLATE = 'Low stock for "{name}": {quantity} left'
LOW_STOCK_THRESHOLD = 10


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canon(c: str | Column) -> Column:
    """Lower-case a string and strip surrounding white space; NULL stays NULL."""
    return F.lower(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def is_value(c: str | Column, value: str) -> Column:
    """True when ``c`` equals ``value`` ignoring case and surrounding white space;
    false for NULL, so the result can be used as a plain boolean."""
    return F.coalesce(canon(c) == F.lit(value), F.lit(False))


def is_active(c: str | Column = "status") -> Column:
    return is_value(c, "active")


def is_inactive(c: str | Column = "status") -> Column:
    return is_value(c, "inactive")


def in_domain(c: str | Column, values: tuple[str, ...]) -> Column:
    """True when the canonical form of ``c`` is one of ``values``; false for NULL."""
    return F.coalesce(canon(c).isin(*values), F.lit(False))


def canonical_or_kept(c: str | Column, values: tuple[str, ...]) -> Column:
    """The canonical spelling when it is in ``values``, else the value unchanged."""
    return F.when(in_domain(c, values), canon(c)).otherwise(col(c))


def fits_money(c: str | Column) -> Column:
    """True when a decimal value fits ``decimal(10,2)`` without loss."""
    return col(c).try_cast(MONEY).isNotNull() & (col(c).try_cast(MONEY) == col(c))


def week_start(ts: str | Column) -> Column:
    """Monday on or before the date of ``ts``."""
    return F.trunc(F.to_date(col(ts)), "week")


def sunday_week_start(ts: str | Column) -> Column:
    """Sunday on or before the date of ``ts``."""
    d = F.to_date(col(ts))
    return F.date_sub(d, F.dayofweek(d) - 1)


def low_stock_message(name: str | Column, quantity: str | Column,
                      template: str = LOW_STOCK_TEMPLATE) -> Column:
    """Fill the alert template; NULL when the name or the quantity is NULL."""
    head, rest = template.split("{name}", 1)
    mid, tail = rest.split("{quantity}", 1)
    return F.concat(F.lit(head), col(name), F.lit(mid), col(quantity).cast("string"), F.lit(tail))


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp-without-zone literal."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = f"{value.isoformat()} 00:00:00"
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    return F.lit(str(value)[:10]).cast("date")


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def months_before(day: dt.date, months: int) -> dt.date:
    """``day`` minus whole months, clamping to the end of a shorter month."""
    y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
    m += 1
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(y, m, min(day.day, last))


def reasons(*rules: tuple[Column, str]) -> Column:
    """Array of the labels whose condition holds, in rule order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in rules]))
