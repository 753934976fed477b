"""Keys that bring sets together that differ in few elements.

Two sets of sizes ``n`` and ``m`` with a Jaccard index of at least ``t`` differ in at most
``d = (1 - t) / (1 + t) * (n + m)`` elements. All elements are dealt to ``d + 2`` parts by
their hash; at least two parts are then the same in both sets. So each set gets one key for
every two parts, and the two sets share one of them. Two parts hold a good share of a set, so
the keys stay selective when few different elements make up all sets, where even the rarest
elements are common. If ``d`` is large, the elements are first dealt to groups; in one of them
the sets differ in few elements.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most differences in a group. More would need more keys, fewer would make them common.
MOST = 5


def _mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    x = x + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _differences(n: np.ndarray, m: np.ndarray, t: float) -> np.ndarray:
    """The most differences of similar sets of these sizes, rounded up to one of the
    numbers for which there are keys: 0 to 3, then steps of a third."""
    most, steps = np.floor((1 - t) / (1 + t) * (n + m) + 1e-6).astype(np.int64), [0, 1, 2, 3]
    while steps[-1] < most.max(initial=0):
        steps.append(steps[-1] * 4 // 3 + 1)
    return np.array(steps)[np.searchsorted(steps, most)]


def _set_keys(sets: pa.ListArray, t: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of sets, each with its keys as a row."""
    sizes, elements = np.diff(sets.offsets.to_numpy()), sets.flatten().to_numpy().view(np.uint64)
    low, high = _differences(sizes, np.ceil(sizes * t - 1e-6), t), _differences(sizes, np.floor(sizes / t + 1e-6), t)
    for d in np.unique(np.concatenate([low, high, _differences(sizes, sizes, t)])).tolist():
        rows = np.flatnonzero((low <= d) & (d <= high))
        groups = d // (MOST + 1) + 1
        parts = d // groups + 2
        place = np.full(len(sizes), -1)
        place[rows] = np.arange(len(rows))
        of = np.repeat(place, sizes)
        chosen, of = elements[of >= 0], of[of >= 0]
        part = (_mixed(chosen, d + 1) % np.uint64(groups * parts)).astype(np.int64)
        sums = np.zeros(len(rows) * groups * parts, np.uint64)
        np.add.at(sums, of * (groups * parts) + part, _mixed(chosen))
        sums = sums.reshape(len(rows), groups, parts)
        yield rows, np.stack([_mixed(_mixed(sums[:, g, i], (d * 1009 + g) * 1009 + n) + sums[:, g, j])
                              for g in range(groups) for n, (i, j) in enumerate(combinations(range(parts), 2))], axis=1)


def _sketches(sets: pa.ListArray) -> np.ndarray:
    """64 bits for each set, of which an element turns one over: they differ in no more bits than the sets in elements."""
    sizes = np.diff(sets.offsets.to_numpy())
    bits = np.uint64(1) << (_mixed(sets.flatten().to_numpy().view(np.uint64)) >> np.uint64(58))
    sketches = np.zeros(len(sizes), np.uint64)
    np.bitwise_xor.at(sketches, np.repeat(np.arange(len(sizes)), sizes), bits)
    return sketches.view(np.int64)


def near_pairs(sets: DataFrame, t: float) -> DataFrame:
    """Pairs ``id_a < id_b`` of ``sets`` (``id``, ``elements``: distinct longs) that may have a
    Jaccard index of at least ``t``; none that has is missing. Only the keys are
    shuffled, and most other pairs end in the join, by the sets' sketches."""
    def keys(batches):
        for batch in batches:
            ids, elements = batch.column("id"), batch.column("elements")
            sizes, sketches = pa.array(np.diff(elements.offsets.to_numpy()), pa.int32()), pa.array(_sketches(elements))
            for rows, found in _set_keys(elements, t):
                at = pa.array(np.repeat(rows, found.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.ravel().view(np.int64)), ids.take(at), sizes.take(at), sketches.take(at)], ["key", "id", "n", "sketch"])

    # There are many more keys than the size of the sets lets Spark expect, too many to broadcast.
    keyed = sets.select("id", "elements").mapInArrow(keys, "key long, id long, n int, sketch long").hint("merge")
    a, b = keyed.alias("a"), keyed.alias("b")
    differ = F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch")))
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id"))
                   & (differ <= (F.col("a.n") + F.col("b.n")) * F.lit((1 - t) / (1 + t)) + F.lit(1e-6)))
            .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).distinct())
