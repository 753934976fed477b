"""Reference SQL for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file computes that query's result in plain SQL over the
raw tables registered as views under their own names (DuckDB dialect). The tests
compare each Spark query with its file.
"""

from __future__ import annotations

from importlib.resources import files

#: A package resource, because the package may be imported from a zip file.
SQL_DIR = files("stockflow.plans") / "sql"


def names() -> list[str]:
    return sorted(p.name.removesuffix(".sql") for p in SQL_DIR.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}
