"""The draw of the source mix against a plain loop."""

from __future__ import annotations

import random

from stockflow.llm import mixing


def _taken(rows, rest):
    """Ids that a draw takes from rows in key order: up to the budget, then what fits the gap."""
    taken, before = set(), 0
    for doc_id, size in rows:
        if before + size / 2 <= rest:
            taken.add(doc_id)
        before += size
    left = rest - sum(size for doc_id, size in rows if doc_id in taken)
    filled = 0
    for doc_id, size in rows:
        if doc_id not in taken and 0 < size <= left:
            if filled + size / 2 <= left:
                taken.add(doc_id)
            filled += size
    return taken


def test_draw_fills_the_gap_a_long_document_leaves(spark):
    rng = random.Random(5)
    # Made up for the test: a source with one very long document, one with low weights, one without a name.
    docs = [(n, "a" if n < 300 else "b" if n < 500 else None, rng.randint(0, 40)) for n in range(560)] + [(999, "a", 2500)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, size long")
    weights = spark.createDataFrame([(n, 0.25) for n in range(350, 480)], "doc_id long, weight double")
    for seed in range(3):
        found = mixing.mix(frame, weights, [1, 2, 1], share=0.6, seed=seed)
        rows = found.collect()
        assert len(rows) == len(docs)
        for source in ("a", "b", None):
            own = [r for r in rows if r["source"] == source]
            target, size = own[0]["target"], own[0]["source_size"]
            assert size == sum(s for _, src, s in docs if src == source)
            if target < size:
                assert abs(sum(r["taken"] for r in own) - target) <= 20
        again = mixing.mix(frame.repartition(7), weights, [1, 2, 1], share=0.6, seed=seed).collect()
        assert sorted((r["doc_id"], r["copies"]) for r in rows) == sorted((r["doc_id"], r["copies"]) for r in again)


def test_draw_equals_a_plain_loop(spark):
    rng = random.Random(8)
    docs = [(n, "a", rng.choice([0, 3, 9, 400])) for n in range(120)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, size long")
    none = spark.createDataFrame([], "doc_id long, weight double")
    rows = mixing.mix(frame, none, [1], share=0.4).collect()
    keys = frame.selectExpr("doc_id", "size", f"-ln((pmod(xxhash64(17, doc_id, size), {1 << 52}) + 0.5) / {float(1 << 52)}D) AS key")
    order = [(r["doc_id"], r["size"]) for r in keys.orderBy("key", "doc_id").collect()]
    assert {r["doc_id"] for r in rows if r["copies"]} == _taken(order, 0.4 * sum(s for _, s in order))
