"""Report order by folded names, and consecutive ids independent of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import frame, lots, money, at, products
from stockflow.operators import reports
from stockflow.operators.ids import assign_ids, rank_with_running_sum


def test_stock_report_orders_by_name_without_case_or_accents(spark):
    # Names made up for the test: accented, upper-case and NULL forms.
    catalog = frame(spark, "products", [
        (1, "banana", None, money(1), "active", at()), (2, "Ábaco", None, money(1), "active", at()),
        (3, "ZEBRA", None, money(1), "active", at()), (4, None, None, money(1), "active", at()),
        (5, "abaco", None, money(1), "active", at())])
    stock = lots(spark, [(10, 1, 1, "active"), (11, 2, 1, "active"), (12, 3, 1, "active"),
                         (13, 4, 1, "active"), (14, 5, 1, "active"), (15, 5, 2, "active")])
    out = [(r["position"], r["product_id"], r["stock_id"]) for r in reports.stock_report(catalog, stock)
           .orderBy("position").collect()]
    assert out == [(1, 4, 13), (2, 2, 11), (3, 5, 14), (4, 5, 15), (5, 1, 10), (6, 3, 12)]


def test_assign_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    a = {r["k"]: r["n"] for r in assign_ids(df.repartition(13), "n", ["k"], 100, partitions=7).collect()}
    b = {r["k"]: r["n"] for r in assign_ids(df.coalesce(1), "n", ["k"], 100, partitions=3).collect()}
    assert a == b and sorted(a.values()) == list(range(101, 5101)) and a[0] == 101


def test_running_sum_before_each_rank(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 101)], "k long, v double")
    out = {r["k"]: (r["rank"], r["before"]) for r in
           rank_with_running_sum(df, "rank", "before", "v", [F.col("v").desc()], partitions=6).collect()}
    assert out[100] == (1, 0.0) and out[99] == (2, 100.0) and out[1] == (100, sum(range(2, 101)))


def test_movement_history_is_newest_first(spark):
    moves = frame(spark, "stock_movements", [(1, 7, -1, "sale", at(1)), (2, 7, -1, "sale", at(3)),
                                             (3, 7, 0, "adjustment", None), (4, 7, 5, "purchase", at(3)),
                                             (5, 8, 1, "sale", at(9))])
    out = [r["movement_id"] for r in reports.movement_history(moves, 7).orderBy("position").collect()]
    assert out == [4, 2, 1, 3]


def test_products_helper_builds_rows(spark):
    assert products(spark, [(1, "x", 1, "active")]).count() == 1


def test_sequence_split_into_chunks_matches_one_window(spark):
    from pyspark.sql import Window
    from stockflow.operators.sequence import in_key_order
    rows = [(k, i, (i * 37) % 101) for k in (1, 2) for i in range(1, (400 if k == 1 else 30))]
    df = spark.createDataFrame(rows, "k long, i long, v long").withColumn(
        "ts", (F.lit(1_700_000_000) + F.col("i") * 60).cast("timestamp").cast("timestamp_ntz"))
    got = in_key_order(df, "k", ["ts", "i"], "ts", position="pos", previous={"pv": "v"}, following={"nx": "v"},
                       chunk_rows=7)
    w = Window.partitionBy("k").orderBy("ts", "i")
    want = df.select("k", "i", F.row_number().over(w).alias("pos"), F.lag("v").over(w).alias("pv"),
                     F.lead("v").over(w).alias("nx"))
    cols = ["k", "i", "pos", "pv", "nx"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.collect())
