"""Nearest vectors by cosine through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed in one of its
leaves. A query visits leaves best bin first: a priority queue holds the branches not
yet taken, nearest centre first. How many leaves to visit is calibrated: for some
queries the true neighbours are found by comparing all vectors, and visits widen until
the wanted share of them would be found. A query goes on past that number until its
leaves hold enough vectors to fill its result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.runs import written

SAMPLE_ROWS = 20_000
BRANCHES, LEAF_SAMPLE = 8, 40
CALIBRATION_QUERIES = 200
#: Neighbouring leaves share a bin, so a query is sent to so many places at most, however many leaves it visits.
BINS = 64
#: Most vectors and most queries that one task compares at once; larger bins are dealt over several.
BLOCK_ROWS, BLOCK_QUERIES = 65_536, 32_768
_HITS = "query_id long, vec_id long, score double, copies array<long>"


@dataclass
class Tree:
    """Centres of all nodes; ``children`` has each node's, none for a leaf."""

    centres: np.ndarray
    children: list[list[int]]

    def file(self, units: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre at every level."""
        at = np.zeros(len(units), np.int64)
        waiting = [(0, np.arange(len(units)))]
        while waiting:
            node, rows = waiting.pop()
            below = self.children[node]
            if below and len(rows):
                nearest = (units[rows] @ self.centres[below].T).argmax(1)
                waiting += [(child, rows[nearest == k]) for k, child in enumerate(below)]
            else:
                at[rows] = node
        return at

    def bins(self, rows: dict[int, int]) -> np.ndarray:
        """The bin of each leaf: ``BINS`` runs of neighbouring leaves with about as many ``rows`` each."""
        order, waiting = [], [0]
        while waiting:
            node = waiting.pop()
            waiting += self.children[node]
            if not self.children[node]:
                order.append(node)
        sizes = np.array([rows.get(leaf, 0) for leaf in order], np.int64)
        out = np.zeros(len(self.centres), np.int64)
        out[order] = (sizes.cumsum() - sizes) * BINS // max(1, sizes.sum())
        return np.minimum(out, BINS - 1)

    def visits(self, unit: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which the query visits them."""
        near, queue = (self.centres @ unit).tolist(), [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while below := self.children[node]:
                best = max(below, key=near.__getitem__)
                for child in below:
                    if child != best:
                        heapq.heappush(queue, (-near[child], child))
                node = best
            yield node


def grow_tree(sample: np.ndarray, leaf_rows: int = LEAF_SAMPLE, rounds: int = 8, seed: int = 7) -> Tree:
    """Split the sample by spherical k-means until a node has at most ``leaf_rows`` rows."""
    rng = np.random.default_rng(seed)
    centres, children = [np.zeros(sample.shape[1])], [[]]
    waiting = [(0, np.arange(len(sample)))]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) <= leaf_rows:
            continue
        points = sample[rows]
        means = points[rng.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(rounds):
            nearest = (points @ means.T).argmax(1)
            sums = np.stack([points[nearest == k].sum(0) for k in range(len(means))])
            lengths = np.linalg.norm(sums, axis=1)
            means = sums[lengths > 0] / lengths[lengths > 0, None]
        nearest = (points @ means.T).argmax(1)
        if len(np.unique(nearest)) < 2:
            continue
        for k, mean in enumerate(means):
            children[node].append(len(centres))
            waiting.append((len(centres), rows[nearest == k]))
            centres.append(mean)
            children.append([])
    return Tree(np.array(centres), children)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _best(wanted: np.ndarray, near: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` + 1 nearest ``vectors`` of each query: numbers of query and vector, and the cosine.

    ``near`` has the cosines in single precision, -2 for vectors that a query does not
    visit. All that could be among the nearest are compared again in double precision.
    """
    count, width = near.shape
    tops = near
    if width >= 64 * (k + 1):
        # Each of these maxima is another vector, so the last place is at least as near as the same place among them.
        tops = near[:, :width // 32 * 32].reshape(count, 32, -1).max(1)
    most = min(k + 1, tops.shape[1])
    slack = (vectors.shape[1] + 8) * 2.4e-7
    bound = np.maximum(np.partition(tops, -most, axis=1)[:, -most] - slack, -1.5).astype(np.float32)
    query, vector = np.divmod(np.flatnonzero(near >= bound[:, None]), width)
    lengths, sizes = np.sqrt((wanted * wanted).sum(1)), np.sqrt((vectors * vectors).sum(1))
    exact = np.zeros(len(query))
    for at in range(0, len(query), BLOCK_ROWS):
        q, v = query[at:at + BLOCK_ROWS], vector[at:at + BLOCK_ROWS]
        exact[at:at + BLOCK_ROWS] = (vectors[v] * wanted[q]).sum(1) / (sizes[v] * lengths[q])
    order = np.lexsort((ids[vector], -exact, query))
    order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) <= k]
    return query[order], vector[order], exact[order]


def _hits(query_ids: pa.Array, stored: pa.Table | pa.RecordBatch, found: tuple[np.ndarray, ...]) -> pa.Table:
    query, vector, score = found
    return pa.table({"query_id": query_ids.take(pa.array(query)), "vec_id": stored["vec_id"].take(pa.array(vector)),
                     "score": pa.array(score, pa.float64()), "copies": stored["copies"].take(pa.array(vector))})


def _compare(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """Nearest vectors of a bin for its queries, each among the vectors of the ``leaves`` it visits."""
    stored = right.sort_by("leaf")
    vectors, ids, leaf = _matrix(stored["vector"]), stored["vec_id"].to_numpy(), stored["leaf"].to_numpy()
    units = _units(vectors).astype(np.float32)
    out = []
    for start in range(0, left.num_rows, 128):
        some = left.slice(start, 128).combine_chunks()
        wanted = _matrix(some["vector"])
        asked, near = _units(wanted).astype(np.float32), np.full((len(wanted), len(vectors)), -2, np.float32)
        visited = some["leaves"].combine_chunks()
        rows, leaves = np.repeat(np.arange(len(wanted)), visited.value_lengths().to_numpy()), visited.flatten().to_numpy()
        for one in np.unique(leaves):
            low, high = np.searchsorted(leaf, [one, one + 1])
            here = rows[leaves == one]
            near[here, low:high] = asked[here] @ units[low:high].T
        out.append(_hits(some["query_id"].combine_chunks(), stored, _best(wanted, near, vectors, ids, k)))
    return pa.concat_tables(out)


def _top(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows of each query: copies are told apart, the query's own row goes."""
    each = hits.select("query_id", F.explode("copies").alias("vec_id"), "score").where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _distinct(vectors: DataFrame, k: int) -> DataFrame:
    """One row for each distinct vector with its smallest ids.

    No more than ``k`` + 1 of equal vectors can be among a query's nearest, because ties
    go to smaller ids; the ids are thinned in parts first, so a common vector is no load.
    """
    key = vectors.withColumn("hash", F.xxhash64("vector")).withColumn("part", F.pmod("vec_id", F.lit(64)))
    for part in (["hash", "part"], ["hash"]):
        order = Window.partitionBy(*part, "vector").orderBy("vec_id")
        key = key.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    return key.groupBy("hash", "vector").agg(F.array_sort(F.collect_list("vec_id")).alias("copies")).select(
        F.col("copies")[0].alias("vec_id"), "vector", "copies")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, both (vec_id, vector).

    Returns query_id, rank, vec_id and the cosine as ``score``, ties to smaller ids; a
    query is not its own neighbour. Left out are vectors that are null, have a null or
    non-finite component, no direction, or another length than most, and null ids.
    Rows that repeat an id with the same vector count once.
    """
    spark = vectors.sparkSession

    def valid(rows: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where(
            F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()

    rows = written(valid(vectors), "vectors")
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = written(_distinct(rows.where(F.size("vector") == widths["width"]), k), "distinct_vectors")
    asked = written(valid(queries).where(F.size("vector") == widths["width"]).withColumnRenamed("vec_id", "query_id"), "asked")
    total, asked_rows = rows.count(), asked.count()

    def some(of: DataFrame, key: str, count: int, size: int) -> pd.DataFrame:
        drawn = F.pmod(F.xxhash64(key, F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
        return of.where(drawn < size / max(1, count)).select(key, "vector").toPandas().sort_values(key)

    sample = some(rows, "vec_id", total, SAMPLE_ROWS)
    tree = grow_tree(_units(np.stack(sample["vector"]))) if len(sample) else Tree(np.zeros((1, widths["width"])), [[]])
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = shared.value.file(_units(_matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], ["vec_id", "vector", "copies", "leaf"])

    filed = written(rows.mapInArrow(file, "vec_id long, vector array<double>, copies array<long>, leaf long"), "filed_vectors")
    visits = _calibrated(filed, some(asked, "query_id", asked_rows, CALIBRATION_QUERIES), tree, k, recall)

    sizes = {r["leaf"]: r for r in filed.groupBy("leaf").agg(F.sum(F.size("copies")).alias("ids"), F.count("leaf").alias("rows")).collect()}
    held = {leaf: r["ids"] for leaf, r in sizes.items()}
    bins = tree.bins({leaf: r["rows"] for leaf, r in sizes.items()})
    blocks = np.ones(BINS, np.int64)
    for leaf, r in sizes.items():
        blocks[bins[leaf]] += r["rows"]
    blocks = -(-blocks // BLOCK_ROWS)

    def visited(unit: np.ndarray) -> list[int]:
        """The query's leaves; one of the ids they hold may be its own, so ``k`` + 1 are needed."""
        leaves, ids = [], 0
        for leaf in shared.value.visits(unit):
            if len(leaves) >= visits and ids > k:
                break
            leaves.append(leaf)
            ids += held.get(leaf, 0)
        return leaves

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each query and bin, with the leaves that the query visits there."""
        for batch in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            again, places, leaves = [], [], []
            for row, unit in enumerate(_units(_matrix(batch.column(1)))):
                found = np.array(visited(unit))
                for place in np.unique(bins[found]):
                    again.append(row)
                    places.append(place)
                    leaves.append(found[bins[found] == place])
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(again)) for c in batch.columns), pa.array(places, pa.int64()), pa.array(blocks[places]),
                 pa.array(leaves, pa.list_(pa.int64()))], ["query_id", "vector", "bin", "blocks", "leaves"])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            return _compare(left, right, k)
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                         "score": pa.array([], pa.float64()), "copies": pa.array([], pa.list_(pa.int64()))})

    def numbers(count: F.Column) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    in_bins = spark.createDataFrame([(leaf, int(bins[leaf]), int(blocks[bins[leaf]])) for leaf in sizes], "leaf long, bin long, blocks long")
    parts = F.lit(max(1, -(-asked_rows // BLOCK_QUERIES))).cast("long")
    members = (filed.join(F.broadcast(in_bins), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
               .withColumn("part", numbers(parts)))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    routed = (asked.repartition(tasks, "query_id")
              .mapInArrow(route, "query_id long, vector array<double>, bin long, blocks long, leaves array<long>")
              .withColumn("block", numbers(F.col("blocks"))).withColumn("part", F.pmod(F.xxhash64("query_id"), parts)))
    place = ["bin", "block", "part"]
    hits = (routed.select("query_id", "vector", "leaves", *place).groupBy(*place)
            .cogroup(members.select("vec_id", "vector", "copies", "leaf", *place).groupBy(*place))
            .applyInArrow(compare, _HITS))
    return _top(hits, k)


def _calibrated(filed: DataFrame, queries: pd.DataFrame, tree: Tree, k: int, recall: float) -> int:
    """Leaves to visit so that the share ``recall`` of the sampled queries' true neighbours is met."""
    leaves = sum(not below for below in tree.children)
    if not len(queries) or leaves == 1:
        return leaves

    query_ids, wanted = pa.array(queries["query_id"], pa.int64()), np.stack(queries["vector"]).astype(np.float64)

    def all_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(1))
                near = _units(wanted).astype(np.float32) @ _units(vectors).astype(np.float32).T
                yield from _hits(query_ids, batch, _best(wanted, near, vectors, batch.column(0).to_numpy(), k)).to_batches()

    hits = written(filed.select("vec_id", "vector", "copies").mapInArrow(all_pairs, _HITS), "true_neighbours")
    owner = hits.select("query_id", F.explode("copies").alias("vec_id"), F.col("vec_id").alias("stored")).distinct()
    true = (_top(hits, k).join(owner, ["query_id", "vec_id"]).select("query_id", "stored")
            .join(filed.select(F.col("vec_id").alias("stored"), "leaf"), "stored").collect())
    order = {q: {leaf: at for at, leaf in enumerate(tree.visits(u))}
             for q, u in zip(queries["query_id"], _units(np.stack(queries["vector"])), strict=True)}
    needed = sorted(order[r["query_id"]][r["leaf"]] + 1 for r in true)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else leaves
