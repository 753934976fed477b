"""Clusters equal a plain computation with whole numbers."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from stockflow.llm import centroid_clusters as cc


def plain_clusters(rows, clusters, rounds, size, scale, salt="2:"):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]

    def name(i):
        return hashlib.sha256((salt + ("" if i is None else str(i))).encode()).hexdigest()

    centroids = [v for _, v in sorted(kept, key=lambda r: (name(r[0]), r[1]))[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        members = defaultdict(list)
        for (_, v), (_, k) in zip(kept, assign()):
            members[k].append(v)
        for k, found in members.items():
            centroids[k] = [sum(x) // len(found) for x in zip(*found)]
    found = assign()
    inertia = Counter()
    for far, k in found:
        inertia[k] += far
    return Counter((i, k, far, inertia[k], sum(inertia.values()), tuple(centroids[k])) for (i, _), (far, k) in zip(kept, found))


def cluster(spark, rows, clusters, rounds, size, scale):
    table = spark.createDataFrame([(i, v, "x", 7) for i, v in rows], "vec_id long, vector array<double>, cluster string, n int")
    return Counter((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid))
                   for r in cc.cluster(table.repartition(3), clusters, rounds, size, scale).collect())


@pytest.mark.parametrize(("size", "large"), [(8, 1.0), (6, 1.0), (8, 1e5)])
def test_equals_plain_clusters(spark, size, large):
    rng = np.random.default_rng(size)
    points = (rng.integers(-4, 5, (150, size)) / 4 * large).tolist()
    rows = list(enumerate(points)) + [(3, points[3]), (500, points[4]), (None, points[5])]
    rows += [(600, None), (601, []), (602, points[0] + [1.0]), (603, [None] * size), (604, [float("nan")] * size),
             (605, [float("inf")] + points[0][1:])]
    assert cluster(spark, rows, 12, 3, size, 4) == plain_clusters(rows, 12, 3, size, 4)


def test_few_or_no_vectors(spark):
    rows = [(1, [0.5, 1.0]), (2, [0.5, 1.0])]
    assert cluster(spark, rows, 40, 2, 2, 256) == plain_clusters(rows, 40, 2, 2, 256)
    assert not cluster(spark, [], 40, 2, 2, 256)


def test_nearest_has_no_wrong_elimination():
    rng = np.random.default_rng(1)
    values, centroids = rng.integers(-300, 300, (2000, 64)), rng.integers(-300, 300, (40, 64))
    centroids[7] = centroids[3]
    values[:40] = centroids
    far = ((values[:, None] - centroids[None]) ** 2).sum(axis=2)
    found, distance = cc.nearest(values, centroids)
    assert (found == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()
