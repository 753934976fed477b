"""The ordered stock fold for sales and orders: edge cases and properties."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from frames import at, lots, orders, products, sales
from stockflow.operators import fold
from stockflow.operators.fold import CHUNK_ROWS_CONF, SET_EVENT, fold_orders, fold_sales, fold_stock_events
from stockflow.operators.sales import apply_sales


def _by_id(df, key="sale_id"):
    return {r[key]: r for r in df.collect()}


def test_a_refused_sale_lets_a_smaller_one_fit(spark):
    out = _by_id(apply_sales(sales(spark, [(1, 1, 6, 60, 1), (2, 1, 7, 70, 2), (3, 1, 3, 30, 3)]),
                             lots(spark, [(10, 1, 10, "active")])))
    assert [out[i]["fulfilled"] for i in (1, 2, 3)] == [True, False, True]
    assert out[3]["balance_after"] == 1


def test_only_the_latest_active_lot_is_drawn(spark):
    lot_rows = [(1, 1, 100, "active", 0), (2, 1, 2, "active", 5), (3, 1, 500, "inactive", 9)]
    out = _by_id(apply_sales(sales(spark, [(1, 1, 5, 5, 10)]), lots(spark, lot_rows)))
    assert out[1]["stock_id"] == 2 and not out[1]["fulfilled"] and out[1]["balance_after"] == 2


def test_tied_lots_go_to_the_highest_stock_id(spark):
    out = _by_id(apply_sales(sales(spark, [(1, 1, 1, 1, 1)]),
                             lots(spark, [(1, 1, 50, "active"), (5, 1, 5, " Active ")])))
    assert out[1]["stock_id"] == 5 and out[1]["balance_after"] == 4


def test_negative_sale_restocks(spark):
    out = _by_id(apply_sales(sales(spark, [(1, 1, -2, 0, 1)]), lots(spark, [(1, 1, 10, "active")])))
    assert out[1]["fulfilled"] and out[1]["balance_after"] == 12


def test_without_a_lot_nothing_is_carried(spark):
    out = _by_id(apply_sales(sales(spark, [(1, 7, 3, 3, 1), (2, 7, 0, 0, 2), (3, 7, -1, 0, 3)]),
                             lots(spark, [(1, 1, 10, "active")])))
    assert [out[i]["fulfilled"] for i in (1, 2, 3)] == [False, True, True]
    assert out[1]["stock_id"] is None and [out[i]["balance_after"] for i in (1, 2, 3)] == [0, 0, 0]


def test_copies_count_once(spark):
    rows = [(1, 1, 4, 4, 1), (1, 1, 4, 4, 1), (2, 1, 4, 4, 2)]
    out = apply_sales(sales(spark, rows), lots(spark, [(1, 1, 8, "active")])).collect()
    assert sorted((r["sale_id"], r["balance_after"]) for r in out) == [(1, 4), (2, 0)]


def _decide(spark, order_rows, lot_rows, literal, catalog=((1, "A", 1, "active"),)):
    return _by_id(fold_orders(orders(spark, order_rows), products(spark, list(catalog)), lots(spark, lot_rows),
                              literal), "order_id")


def test_order_deducted_twice_when_written_literally(spark):
    default = _decide(spark, [(1, 1, 5, 1)], [(1, 1, 50, "active")], False)
    literal = _decide(spark, [(1, 1, 5, 1)], [(1, 1, 50, "active")], True)
    assert default[1]["balance_after"] == 45 and not default[1]["second_deduction"]
    assert literal[1]["balance_after"] == 40 and literal[1]["second_deduction"]


def test_literal_second_deduction_needs_enough_left(spark):
    literal = _decide(spark, [(1, 1, 6, 1)], [(1, 1, 10, "active")], True)
    assert literal[1]["outcome"] == "accepted" and literal[1]["balance_after"] == 4
    assert not literal[1]["second_deduction"]


def test_order_without_a_lot(spark):
    assert _decide(spark, [(1, 1, 1, 1)], [(9, 2, 5, "active")], False)[1]["outcome"] == "insufficient_stock"
    assert _decide(spark, [(1, 1, 1, 1)], [(9, 2, 5, "active")], True)[1]["outcome"] == "accepted"


def test_order_with_two_lots_is_ambiguous_as_written(spark):
    lot_rows = [(1, 1, 4, "active"), (5, 1, 4, "active", 1)]
    assert _decide(spark, [(1, 1, 5, 1)], lot_rows, True)[1]["outcome"] == "ambiguous_stock"
    assert _decide(spark, [(1, 1, 5, 1)], lot_rows, False)[1]["outcome"] == "insufficient_stock"


def test_unknown_product_order(spark):
    assert _decide(spark, [(1, 99, 1, 1)], [(1, 1, 5, "active")], False)[1]["outcome"] == "product_not_found"


def _reference_fold(opening, quantities):
    b, out = opening, []
    for q in quantities:
        if b is None:
            out.append((0 >= q, 0))
        elif b >= q:
            b -= q
            out.append((True, b))
        else:
            out.append((False, b))
    return out


case = st.tuples(
    st.one_of(st.none(), st.integers(-5, 60)),
    st.lists(st.integers(-3, 15), min_size=1, max_size=25),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture],
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(cases=st.lists(case, min_size=10, max_size=30), partitions=st.sampled_from(["1", "3", "8"]),
       batch=st.sampled_from(["2", "10000"]), chunk_rows=st.sampled_from(["2", "5", "2000000"]))
def test_fold_matches_a_sequential_loop(spark, cases, partitions, batch, chunk_rows):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    spark.conf.set(CHUNK_ROWS_CONF, chunk_rows)
    try:
        sale_rows, lot_rows, want, sid = [], [], {}, 0
        for p, (opening, qs) in enumerate(cases, start=1):
            if opening is not None:
                lot_rows.append((p, p, opening, "active"))
            ids = []
            for m, q in enumerate(qs):
                sid += 1
                ids.append(sid)
                sale_rows.append((sid, p, q, q, m * 7))
            for i, res in zip(ids, _reference_fold(opening, qs)):
                want[i] = res
        lot_df = lots(spark, lot_rows or [(999, 999, 0, "active")])
        got = {r["sale_id"]: (r["fulfilled"], r["balance_after"])
               for r in fold_sales(sales(spark, sale_rows), lot_df).collect()}
        assert got == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset(CHUNK_ROWS_CONF)


def test_balance_never_goes_negative_from_non_negative(spark):
    rows = [(i, 1, (i * 7) % 11, 1, i) for i in range(1, 200)]
    out = apply_sales(sales(spark, rows), lots(spark, [(1, 1, 300, "active")])).collect()
    assert min(r["balance_after"] for r in out) >= 0


def _orders_literal_loop(opening, active, quantities):
    b, out = opening, []
    for q in quantities:
        if b < q:
            out.append(("insufficient_stock", b))
            continue
        b -= q
        if active and b >= q:
            b -= q
        out.append(("accepted", b))
    return out


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture],
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(cases=st.lists(st.tuples(st.integers(-3, 40), st.booleans(), st.lists(st.integers(-3, 9), min_size=1, max_size=30)),
                      min_size=8, max_size=20), chunk_rows=st.sampled_from(["3", "2000000"]))
def test_split_literal_orders_match_a_loop(spark, cases, chunk_rows):
    spark.conf.set(CHUNK_ROWS_CONF, chunk_rows)
    try:
        order_rows = [(p * 100 + i, p, q, i * 11) for p, (_, _, qs) in enumerate(cases) for i, q in enumerate(qs)]
        lot_rows = [(p, p, opening, "active" if active else "inactive") for p, (opening, active, _) in enumerate(cases)]
        got = _decide(spark, order_rows, lot_rows, True, [(p, "A", 1, "active") for p in range(len(cases))])
        for p, (opening, active, qs) in enumerate(cases):
            want = _orders_literal_loop(opening, active, qs)
            assert [(got[p * 100 + i]["outcome"], got[p * 100 + i]["balance_after"]) for i in range(len(qs))] == want
    finally:
        spark.conf.unset(CHUNK_ROWS_CONF)


def _mixed_loop(opening, found, events):
    b, out = opening, []
    for event, q in events:
        fits = event == SET_EVENT or (found and b >= q)
        b = q if event == SET_EVENT else b - q if fits else b
        out.append((fits, b))
    return out


@pytest.mark.parametrize("chunk_rows", ["7", "2000000"])
def test_settings_and_draws_match_a_loop(spark, chunk_rows):
    rng = random.Random(8)
    cases = [(rng.randint(-5, 80), p % 9 != 0, [(rng.choices([0, 1, 2], [1, 12, 6])[0], rng.randint(-2, 14)) for _ in range(60)])
             for p in range(1, 25)]
    # Products that never run out, and one whose first event alone is refused.
    cases += [(10_000, True, [(1, 3)] * 60), (100, True, [(1, 5000)] + [(2, 1)] * 59)]
    rows = [(e, i, p, q, at(i // 2 * 2)) for p, (_, _, events) in enumerate(cases) for i, (e, q) in enumerate(events)]
    order = {(p, i): n for p, (_, _, events) in enumerate(cases)
             for n, i in enumerate(sorted(range(len(events)), key=lambda i: (i // 2, events[i][0], i)))}
    frame = spark.createDataFrame(rows, "event int, event_id long, product_id long, quantity int, happened_at timestamp_ntz")
    catalog = products(spark, [(p, "A", 1, "active") for p, (_, found, _) in enumerate(cases) if found])
    spark.conf.set(CHUNK_ROWS_CONF, chunk_rows)
    try:
        got = {(r["product_id"], r["event_id"]): (r["fulfilled"], r["balance_after"]) for r in fold_stock_events(
            frame.union(frame.limit(40)), catalog, lots(spark, [(p, p, b, "active") for p, (b, _, _) in enumerate(cases)])).collect()}
    finally:
        spark.conf.unset(CHUNK_ROWS_CONF)
    for p, (opening, found, events) in enumerate(cases):
        ids = sorted(range(len(events)), key=lambda i: order[p, i])
        assert [got[p, i] for i in ids] == _mixed_loop(opening, found, [events[i] for i in ids])


def test_openings_are_settled_without_folding_all_chunks_again():
    """Chunks that refused nothing, or hold a setting, pass on a corrected balance at once."""
    def chunk(n, opened, from_open, closing, refused=0, settings=0):
        return {"product_id": 1, "_chunk": n, "_open": opened, "units": 10, "from_open": from_open, "closing": closing,
                "refused": refused, "settings": settings, "settled": False}

    schema = pa.schema([(c, pa.bool_() if c == "settled" else pa.int64()) for c in chunk(0, 0, 0, 0)])
    rows = [chunk(0, 100, 100, 95, refused=1), chunk(1, 90, 90, 80), chunk(2, 80, 80, 70), chunk(3, 70, 70, 33, 1, 1), chunk(4, 60, 60, 55, 1)]
    out = fold._follow(pa.Table.from_pylist(rows, schema=schema)).to_pylist()
    assert [r["_open"] for r in out] == [100, 95, 85, 75, 33]
    assert [r["settled"] for r in out] == [True, True, True, True, False]


def test_long_product_in_small_chunks(spark):
    spark.conf.set(CHUNK_ROWS_CONF, "4")
    try:
        qs = [((i * 5) % 9) - 1 for i in range(120)]
        rows = [(i + 1, 1, q, q, i * 3) for i, q in enumerate(qs)]
        got = _by_id(fold_sales(sales(spark, rows), lots(spark, [(1, 1, 25, "active")])))
        want = _reference_fold(25, qs)
        assert [(got[i + 1]["fulfilled"], got[i + 1]["balance_after"]) for i in range(len(qs))] == want
    finally:
        spark.conf.unset(CHUNK_ROWS_CONF)
