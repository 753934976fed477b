"""Every query with reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from stockflow.plans import queries as batch_queries
from stockflow.plans.reference_sql import names, reference_sql
from stockflow.streaming import queries as stream_queries

BATCH = [n for n in names() if hasattr(batch_queries, n)]
STREAM = [n for n in names() if hasattr(stream_queries, n)]


def _check(spark, tables_dir, module, name):
    df = getattr(module, name)(spark, tables_dir)
    got = rows_of_spark(df, df.columns)
    want = rows_of_duck(duck(tables_dir), reference_sql(name), df.columns)
    extra, missing = diff(got, want)
    assert not extra and not missing, f"{name}: extra {extra} missing {missing}"


def test_every_reference_has_a_query():
    assert set(BATCH) | set(STREAM) == set(names())


@pytest.mark.parametrize("name", BATCH)
def test_batch_small(spark, sf001, name):
    _check(spark, sf001, batch_queries, name)


@pytest.mark.parametrize("name", BATCH)
def test_batch_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, batch_queries, name)


@pytest.mark.parametrize("name", STREAM)
def test_stream_small(spark, sf001, name):
    _check(spark, sf001, stream_queries, name)


FOLDED = ["apply_sales", "sale_movements", "unfulfilled_demand", "record_sales", "decide_orders",
          "decide_orders_literal", "process_orders"]


@pytest.mark.parametrize("name", ["low_stock_crossings", "product_versions", "price_changes", "discount_report",
                                  "sales_by_price_period", "stock_card", "stock_aging"])
def test_sequences_split_into_small_chunks(spark, odd_dir, name):
    from stockflow.operators.sequence import CHUNK_ROWS_CONF
    spark.conf.set(CHUNK_ROWS_CONF, "3")
    try:
        _check(spark, odd_dir, batch_queries, name)
    finally:
        spark.conf.unset(CHUNK_ROWS_CONF)
