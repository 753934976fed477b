"""Groups of near-duplicate documents: MinHash bands, Bayesian pruning, exact links.

1. Each text becomes its set of word shingles and a MinHash signature. Texts with
   equal sets form a class, and only one document of a class goes on.
2. Bands of the signature deal classes into buckets. Two sets of the least similarity
   that counts share a bucket with a probability above 0.9999.
3. Every member of a bucket is compared with the bucket's pivot, first the member that
   meets most others, then a random one. Members already linked, through whatever path,
   need no comparison, so a group of any size takes a few comparisons a member. Where a
   bucket still holds several groups, its members are then told apart by how they differ
   from the pivot: a linked pair has enough of these differences in common to share one
   of the first few (see ``_prefixes``), and only such pairs are compared.
4. A comparison reads the signatures batch by batch and stops once the posterior
   probability of a link falls below the miss probability. Survivors are decided on
   the full sets.
5. Links merge groups by passing on the smallest member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm import text as tx
from stockflow.llm.runs import written

BANDS, ROWS = 25, 5
BATCH = 25
PIVOT_ROUNDS = 2
#: Rows by which it is judged how frequent a difference from a pivot is.
SAMPLED = 64
#: Classes of sets by their number of differences from a pivot: where each starts.
CLASSES = np.unique(np.floor(1.2 ** np.arange(160)).astype(np.int64))
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(texts: tx.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document in ascending order, and where each document starts.

    A text with fewer than ``size`` words has its whole word sequence as one shingle.
    """
    lowered = tx.Texts(texts.first, tx.LOWER[texts.data], texts.offsets)
    found = tx.words(lowered)
    hashes = tx.span_hashes(tx.prefix_hashes(lowered.data), found.starts, found.ends)
    counts = np.diff(found.offsets)
    at = np.flatnonzero(tx.window_starts(found.offsets, size, len(hashes)))
    keys, docs = tx.window_hashes(hashes, size)[at], np.searchsorted(found.offsets, at, "right") - 1
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [tx.window_hashes(hashes[found.offsets[d]:found.offsets[d + 1]], int(counts[d]))[0] for d in short]
    keys = np.concatenate([keys, np.array(whole, np.uint64)])
    docs = np.concatenate([docs, short])
    order = np.lexsort((keys, docs))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
    return keys[new], np.searchsorted(docs[new], np.arange(texts.count + 1))


def signatures(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values of each non-empty set, one row a document; empty sets have zeros."""
    out = np.zeros((len(offsets) - 1, BANDS * ROWS), np.uint32)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        low = tx.mix(keys).astype(np.uint32)
        for k in range(BANDS * ROWS):
            out[full, k] = np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], offsets[full])
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A hash for each band of each signature; equal bands of two documents have equal hashes."""
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), BANDS)).copy()
    for k in range(ROWS):
        out = tx.mix(out * np.uint64(31) + signature.reshape(-1, BANDS, ROWS)[:, :, k].astype(np.uint64))
    return out.view(np.int64)


def least_matches(similarity: float, miss: float) -> list[int]:
    """Matches needed after each batch for a link to stay likelier than ``miss``.

    With a uniform prior the posterior after m of n matches is Beta(m + 1, n - m + 1),
    whose mass above the similarity is a binomial tail.
    """
    def above(m: int, n: int) -> float:
        return sum(math.comb(n + 1, k) * similarity ** k * (1 - similarity) ** (n + 1 - k) for k in range(m + 1))

    return [next(m for m in range(n + 1) if above(m, n) >= miss) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]


def _rows(column: pa.Array, dtype: np.dtype, width: int) -> np.ndarray:
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, dtype).reshape(-1, width)


def _sets(rows: DataFrame, size: int) -> DataFrame:
    """Size, identity and signature of each row's shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tx.slices(batch.column(2)):
                keys, offsets = shingle_sets(texts, size)
                sign = signatures(keys, offsets)
                sums = tx.per_position_totals(np.cumsum(tx.mix(keys)), offsets).astype(np.uint64)
                other = tx.per_position_totals(np.cumsum(tx.mix(keys ^ np.uint64(0x5555))), offsets).astype(np.uint64)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(k).slice(texts.first, texts.count) for k in (0, 1)), pa.array(np.diff(offsets)),
                    pa.array(sums.view(np.int64)), pa.array(other.view(np.int64)),
                    pa.array([s.tobytes() for s in sign], pa.binary())],
                    ["row", "doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return written(rows.select("row", "doc_id", "text").mapInArrow(
        run, "row long, doc_id long, n_shingles long, set_a long, set_b long, signature binary"), "shingle_sets")


def _with_shingles(rows: DataFrame, size: int) -> DataFrame:
    """Rows (row, signature, text) with the text replaced by its shingle hashes.

    The hashes take more space than the text, so only rows that are compared get them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tx.slices(batch.column(2)):
                keys, offsets = shingle_sets(texts, size)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(k).slice(texts.first, texts.count) for k in (0, 1)),
                    pa.array([keys[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())],
                    ["row", "signature", "shingles"])

    return written(rows.select("row", "signature", "text").mapInArrow(
        run, "row long, signature binary, shingles binary"), "compared_sets")


def _buckets(classes: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one; ``met`` counts a member's bucket mates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = band_keys(_rows(batch.column(2), np.uint32, BANDS * ROWS))
                again = pa.array(np.repeat(np.arange(batch.num_rows), BANDS))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel()), *(batch.column(k).take(again) for k in (0, 1))], ["bucket", "row", "n_shingles"])

    rows = classes.select("row", "n_shingles", "signature").mapInArrow(run, "bucket long, row long, n_shingles long")
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = F.sum("size").over(Window.partitionBy("row"))
    return written(rows.join(shared, "bucket").withColumn("met", met).drop("size"), "buckets")


def _frequent(near: DataFrame, sets: DataFrame) -> DataFrame:
    """For each pivot, differences from it that several of SAMPLED rows have, with their number.

    They only decide which differences are looked at first, so a sample is enough.
    """
    def count(table: pa.Table) -> pa.Table:
        pivot = np.frombuffer(table["pivot_shingles"][0].as_buffer(), np.uint64)
        each = [np.setxor1d(np.frombuffer(s.as_buffer(), np.uint64), pivot, assume_unique=True) for s in table["shingles"]]
        found, number = np.unique(np.concatenate(each), return_counts=True)
        often = number > 1
        return pa.table({"pivot": table["pivot"][:1], "often": pa.array([found[often].tobytes()], pa.binary()),
                         "number": pa.array([number[often].tobytes()], pa.binary())})

    place = F.row_number().over(Window.partitionBy("pivot").orderBy(F.xxhash64("row"), "row"))
    sample = near.select("pivot", "row").withColumn("place", place).where(F.col("place") <= SAMPLED)
    sample = sample.join(sets.select(F.col("row").alias("pivot"), F.col("shingles").alias("pivot_shingles")), "pivot")
    return sample.join(sets.select("row", "shingles"), "row").groupBy("pivot").applyInArrow(
        count, "pivot long, often binary, number binary")


def _prefixes(near: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The first differences of each row's set from its pivot's, one a row, for each class of partners.

    With d differences from the pivot and n shingles each, two sets x and y are linked if
    d(x) + d(y) - 2 * common <= t * (n(x) + n(y)), where t = (1 - similarity) / (1 + similarity).
    If both are linked to the pivot they are in one group already. Otherwise this gives
    a least number ``c`` of common differences, above 0, for either side alone. Partners
    are dealt into classes by their own number of differences; its least value in a class,
    and n(y) <= n(x) / similarity, raise ``c`` further. In one order for all, a pair with
    ``c`` in common then shares one of the first d - c + 1.
    Differences that are rare come first, as fewer sets share them. ``left`` counts the
    differences from this one on, which bounds what a pair can still have in common.
    """
    t = (1 - similarity) / (1 + similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, left = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            rows, sizes, differences, classes = [], [], [], []
            for row, buffers in enumerate(zip(*(batch[c] for c in ("shingles", "pivot_shingles", "often", "number")), strict=True)):
                own, pivot, often = (np.frombuffer(s.as_buffer(), np.uint64) for s in buffers[:3])
                ordered = np.setxor1d(own, pivot, assume_unique=True)
                d, n, m = len(ordered), len(own), len(pivot)
                if len(often):
                    at = np.minimum(np.searchsorted(often, ordered), len(often) - 1)
                    number = np.frombuffer(buffers[3].as_buffer(), np.int64)[at]
                    ordered = ordered[np.argsort(np.where(often[at] == ordered, number, 0), kind="stable")]
                if d > t * (n + m):
                    common = math.ceil((d - t * (n + m) + 1 - t) / 2 - 1e-9)
                else:
                    common = math.floor((d - t * (n - m)) / 2 - 1e-9) + 1
                reach = t * (n + n / similarity)
                own_class = int(np.searchsorted(CLASSES, d, "right")) - 1
                for k in range(int(np.searchsorted(CLASSES, max(1, d - reach - 1), "right")) - 1, len(CLASSES) - 1):
                    if CLASSES[k] > d + reach + 1:
                        break
                    least = max(1, common, math.ceil((d + int(CLASSES[k]) - reach) / 2 - 1e-9))
                    first = d - least + 1
                    if first > 0 and least < CLASSES[k + 1]:
                        found.append(ordered[:first])
                        left.append(d - np.arange(first))
                        rows.append(row)
                        sizes.append(first)
                        differences.append(d)
                        classes.append((own_class, k))
            sizes = np.array(sizes, np.int64)
            again = np.repeat(np.array(rows, np.int64), sizes)
            own_class, partner = np.repeat(np.array(classes, np.int64).reshape(-1, 2), sizes, axis=0).T
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(again)) for c in ("pivot", "pivot_group", "row", "group", "n_shingles")),
                 pa.array(np.repeat(np.array(differences, np.int64), sizes)), pa.array(np.concatenate(left)),
                 pa.array(np.concatenate(found).view(np.int64)), pa.array(own_class), pa.array(partner)],
                ["pivot", "pivot_group", "row", "group", "n_shingles", "differences", "left", "shingle", "class", "partner"])

    near = near.join(written(_frequent(near, sets), "frequent_differences"), "pivot")
    near = near.join(sets.select(F.col("row").alias("pivot"), F.col("shingles").alias("pivot_shingles")), "pivot")
    fields = "pivot long, pivot_group long, row long, group long, n_shingles long"
    return written(near.join(sets.select("row", "shingles"), "row").mapInArrow(
        run, f"{fields}, differences long, left long, shingle long, class long, partner long"), "differences")


def _apart(members: DataFrame, mixed: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of bucket mates in different groups that may be linked, though not through the pivot."""
    near = members.join(mixed.select("bucket", F.col("pivot.row").alias("pivot"), F.col("pivot.group").alias("pivot_group")),
                        "bucket").where("row <> pivot")
    firsts = _prefixes(near.select("pivot", "pivot_group", "row", "group", "n_shingles").distinct(), sets, similarity)
    others = firsts.select("pivot", "shingle", F.col("class").alias("partner"), F.col("partner").alias("class"), *(F.col(c).alias(f"other_{c}") for c in (
        "row", "group", "n_shingles", "differences", "left")))
    t = (1 - similarity) / (1 + similarity)
    needed = (F.col("differences") + F.col("other_differences") - t * (F.col("n_shingles") + F.col("other_n_shingles"))) / 2
    return firsts.where("group <> pivot_group").join(others, ["pivot", "shingle", "class", "partner"]).where(
        (F.col("group") != F.col("other_group")) & (F.least("left", "other_left") >= needed - 1e-9))


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float, miss: float) -> DataFrame:
    """The pairs (a, b) whose sets are at least as similar as ``similarity``."""
    needed, percent = least_matches(similarity, miss), round(similarity * 100)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (_rows(batch.column(k), np.uint32, BANDS * ROWS) for k in (2, 3))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for k, least in enumerate(needed):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches = matches + (left[alive, part] == right[alive, part]).sum(1)
                alive, matches = alive[matches >= least], matches[matches >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                both = np.concatenate([np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y)])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                same.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    def attach(rows: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(sets.select(F.col("row").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return rows.select("a", "b", f"{column}_a", f"{column}_b")

    likely = written(attach(pairs, "signature").mapInArrow(prune, "a long, b long"), "likely_pairs")
    return written(attach(likely, "shingles").mapInArrow(confirm, "a long, b long"), "links")


def components(links: DataFrame) -> DataFrame:
    """Rows (row, group) for every end of ``links`` (a, b); the group is its smallest member.

    Each pass takes the smallest group among neighbours, then the group of that
    group, so chains shrink by more than half.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    groups = written(edges.groupBy(F.col("a").alias("row")).agg(F.least(F.min("b"), F.first("a")).alias("group")), "groups")
    while True:
        near = edges.join(groups, F.col("b") == F.col("row")).groupBy("a").agg(F.min("group").alias("near"))
        lower = (groups.join(near, F.col("row") == F.col("a"))
                 .select("row", F.col("group").alias("old"), F.least("group", "near").alias("group")))
        of_group = groups.select(F.col("row").alias("group"), F.col("group").alias("above"))
        after = written(lower.join(of_group, "group", "left")
                        .select("row", "old", F.least("group", F.coalesce("above", "group")).alias("group")), "groups")
        groups = after.select("row", "group")
        if after.where("old <> group").isEmpty():
            return groups


def _merge(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """Groups after further links: links between rows become links between their groups."""
    if groups is None:
        return components(links)
    known = groups.select("row", "group")
    return components(links.select("a", "b").union(known.where("row <> group").select("row", "group")))


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                          miss: float = 1e-4) -> DataFrame:
    """The group of each of ``docs`` (doc_id, text).

    Documents are linked if the Jaccard similarity of their sets of lower-cased
    ``shingle_words``-word shingles is ``similarity`` or more. Returns doc_id,
    ``n_shingles`` and ``component_id``, the smallest doc_id that links reach. Texts
    without words stand alone. Repeated rows are copies of each other; a null doc_id
    counts only where a group has no other.
    """
    rows = written(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text"), "numbered_texts")
    sets = _sets(rows, shingle_words)
    key = ["n_shingles", "set_a", "set_b"]
    classes = written(sets.where("n_shingles > 0").groupBy(*key).agg(
        F.min("row").alias("row"), F.min("doc_id").alias("first_id")), "set_classes")
    chosen = sets.select("row", "signature").join(classes.select("row", "n_shingles"), "row")
    buckets, groups = _buckets(chosen), None
    compared = sets.select("row", "signature").join(buckets.select("row").distinct(), "row", "left_semi")
    compared = _with_shingles(compared.join(rows.select("row", "text"), "row"), shingle_words)
    for turn in range(PIVOT_ROUNDS + 1):
        members = buckets.withColumn("group", F.col("row")) if groups is None else (
            buckets.join(groups, "row", "left").withColumn("group", F.coalesce("group", "row")))
        rank = F.xxhash64("row") if 0 < turn < PIVOT_ROUNDS else F.col("met")
        mixed = members.groupBy("bucket").agg(
            F.max(F.struct(rank.alias("rank"), "row", "group", "n_shingles")).alias("pivot"), F.count(F.lit(1)).alias("size"),
            F.min("group").alias("low"), F.max("group").alias("high")).where(F.col("low") != F.col("high"))
        if turn:
            mixed = mixed.where("size > 2")
        if turn < PIVOT_ROUNDS:
            other = mixed.select("bucket", *(F.col(f"pivot.{c}").alias(f"other_{c}") for c in ("row", "group", "n_shingles")))
            sized = (F.least("n_shingles", "other_n_shingles") * 100
                     >= F.greatest("n_shingles", "other_n_shingles") * round(100 * similarity))
            met = members.join(other, "bucket").where((F.col("group") != F.col("other_group")) & sized)
        else:
            met = _apart(members, mixed, compared, similarity)
        pairs = written(met.select(F.least("row", "other_row").alias("a"), F.greatest("row", "other_row").alias("b")).distinct(), "pairs")
        if pairs.isEmpty():
            continue
        groups = _merge(groups, _linked(pairs, compared, similarity, miss))
    grouped = classes.withColumn("group", F.col("row")) if groups is None else (
        classes.join(groups, "row", "left").withColumn("group", F.coalesce("group", "row")))
    least = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(least, "group").select(*key, "component_id")
    return (sets.select("doc_id", *key).join(found, key, "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
