"""Name folding for sorting and duplicate detection.

Spark has no Unicode canonical decomposition built in, so removing accents is
one Arrow-batched pandas UDF; everything else (case, spacing) is built-in.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.columns import col


def _strip_marks(s: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def strip_accents(names: pd.Series) -> pd.Series:
    """Remove the combining marks of each value's canonical decomposition."""
    return names.map(_strip_marks, na_action="ignore")


def sort_name(name: str | Column) -> Column:
    """Key for ordering names: lower-cased, accents removed; compared by code point."""
    return F.lower(strip_accents(col(name)))


def normal_name(name: str | Column) -> Column:
    """Normal form for matching names: accents removed, lower case, trimmed,
    inner white space runs collapsed to one space."""
    folded = F.lower(strip_accents(col(name)))
    return F.regexp_replace(F.regexp_replace(folded, r"^\s+|\s+$", ""), r"\s+", " ")
