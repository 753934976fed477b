"""k-means over whole-number vectors, with exact distances and centroids.

Vectors and centroids go through the Walsh-Hadamard transform, which keeps squared
distances up to a constant factor and gathers the slow changes of a vector in its first
coefficients. Differences are added up from those coarse coefficients to the fine ones.
After each step, every centroid whose partial sum is already above the full distance of
the current leader is dropped; ties stay, so the nearest centroid with the smallest
number always wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.runs import written

#: Coefficients added up before each elimination; the last step takes the rest.
STEPS = (2, 8, 24)


def walsh_hadamard(values: np.ndarray) -> np.ndarray:
    """Transform of each row, coarse coefficients first; rows are padded to a power of two."""
    size = 1 << max(0, values.shape[1] - 1).bit_length()
    out = np.concatenate([values, np.zeros((len(values), size - values.shape[1]), values.dtype)], axis=1)
    changes = np.zeros(size, np.int64)
    step = 1
    while step < size:
        halves = out.reshape(len(out), -1, 2, step)
        out = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(len(out), size)
        step *= 2
    for k in range(size):
        signs = [bin(k & i).count("1") % 2 for i in range(size)]
        changes[k] = np.count_nonzero(np.diff(signs))
    return out[:, np.argsort(changes)]


def scaled(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """floor(scale * component) of lists of ``size`` numbers, as exact whole numbers."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(-1, size)
    if values.size and np.abs(values).max() >= 1 << 20:
        return np.array([int(x) for x in values.ravel()], object).reshape(-1, size)
    return values.astype(np.int64)


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row, and the squared distance to it."""
    rows_of, cents_of = walsh_hadamard(values), walsh_hadamard(centroids)
    n, k, size = len(values), len(centroids), rows_of.shape[1]
    row, cent = np.repeat(np.arange(n), k), np.tile(np.arange(k), n)
    far, bound, lo = np.zeros(n * k, rows_of.dtype), None, 0
    for hi in (*(s for s in STEPS if s < size), size):
        far = far + ((rows_of[row, lo:hi] - cents_of[cent, lo:hi]) ** 2).sum(axis=1)
        starts = np.searchsorted(row, np.arange(n))
        least = np.minimum.reduceat(far, starts)
        first = np.flatnonzero(far == least[row])
        first = first[np.unique(row[first], return_index=True)[1]]
        if hi < size:
            full = ((rows_of - cents_of[cent[first]]) ** 2).sum(axis=1)
            bound = full if bound is None else np.minimum(bound, full)
            stays = (far <= bound[row]).astype(bool)
            row, cent, far, lo = row[stays], cent[stays], far[stays], hi
    return cent[first], far[first] // size


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int):
    """Each batch with its scaled vectors, centroid numbers and distances."""
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            values = scaled(part["vector"], centroids.shape[1], scale)
            exact = centroids if values.dtype == np.int64 and np.abs(centroids).max() < 1 << 20 else centroids.astype(object)
            yield part, values, *nearest(values.astype(exact.dtype), exact)


def cluster(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
            salt: str = "2:") -> DataFrame:
    """Cluster of each of ``vectors`` (vec_id, vector), whose components count as floor(scale * x).

    The first centroids are the vectors with the smallest SHA-256 of ``salt`` and vec_id.
    Each round moves every non-empty centroid to the floor of its vectors' exact mean.

    Returns vec_id, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia``
    and ``centroid``. Vectors that are null, of another length, or hold null or non-finite
    components are left out. Repeated rows count as often as they occur; a null vec_id
    hashes like an empty one. With fewer vectors than clusters each vector starts one; an
    empty table gives no rows. Squared distances have to fit 64 bits.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = written(vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
                   .where((F.size("vector") == size) & finite), "kept_vectors")
    digest = F.sha2(F.concat(F.lit(salt), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(digest, "vec_id", "vector").limit(clusters).toArrow()
    fields = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not first.num_rows:
        return spark.createDataFrame([], fields)
    centroids = scaled(first["vector"].combine_chunks(), size, scale)

    for _ in range(rounds):
        def totals(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            count, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for _, values, found, _ in _assigned(batches, centroids, scale):
                count += np.bincount(found, minlength=len(centroids))
                np.add.at(sums, found, values.astype(np.int64))
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(count[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

        parts = kept.mapInArrow(totals, "cluster long, n long, sums array<long>")
        moved = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(size))).alias("sums"))
        centroids = centroids.copy()
        for r in moved.collect():
            centroids[r["cluster"]] = [total // r["n"] for total in r["sums"]]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, found, far in _assigned(batches, centroids, scale):
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(found, pa.int32()), pa.array(far.tolist(), pa.int64())],
                                             ["vec_id", "cluster", "distance"])

    found = written(kept.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clustered_vectors")
    inertia = {r["cluster"]: r["s"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    summary = spark.createDataFrame([(c, s, sum(inertia.values()), [int(x) for x in centroids[c]]) for c, s in inertia.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(summary, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
