"""Similar sets are found, and few others, when few different elements make up all sets."""

from __future__ import annotations

import random
from itertools import combinations

from stockflow.operators.near_sets import near_pairs


def _sets(spark, sets):
    return spark.createDataFrame([(n, sorted(s)) for n, s in enumerate(sets)], "id long, elements array<long>")


def _similar(sets, t):
    return {(a, b) for (a, x), (b, y) in combinations(enumerate(sets), 2) if len(x & y) >= t * len(x | y)}


def test_no_similar_pair_is_missing(spark):
    rng, sets = random.Random(4), []
    for size in [1, 2, 3, 5, 9, 22, 26, 60, 300] * 8:  # made up for the test: sets and copies with some elements changed
        first = set(rng.sample(range(1000), size))
        sets += [first, *[(first - set(rng.sample(sorted(first), k))) | set(rng.sample(range(1000), k)) for k in (0, size // 20, size // 10)]]
    for t in (0.6, 0.8, 1.0):
        found = {(r["id_a"], r["id_b"]) for r in near_pairs(_sets(spark, sets), t).collect()}
        assert _similar(sets, t) <= found


def test_common_elements_make_few_pairs(spark):
    rng = random.Random(5)
    sets = [set(rng.sample(range(60), 22)) for _ in range(3000)]  # made up: every element is in a third of the sets
    assert near_pairs(_sets(spark, sets), 0.8).count() < 3000
