"""Near-duplicate documents by 64-bit SimHash fingerprints.

Every document's word shingles vote on the bits of its fingerprint. Documents are linked
if their fingerprints differ in few bits. The search has two parts:

1. With at most d differing bits, one of d + 1 blocks of bits is equal. So each distinct
   fingerprint goes into d + 1 buckets, one a block. Buckets too large for one task are
   dealt again on the bits not used yet, until all fit.
2. A bucket's fingerprints are sorted by their rank in the Gray code, where neighbours
   share most bits. Groups of neighbours become the nodes of a tree; a node holds the bits
   that all its members share, and its children only what they add. A search adds up the
   differences on the way down and drops a whole group once there are too many. Groups
   that are already linked to the searched fingerprint are skipped too, so a large group
   of near copies costs little more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm import text as tx
from stockflow.llm.near_duplicates import components
from stockflow.llm.runs import written
from stockflow.llm.tokens import gather

#: Most fingerprints of a bucket that one task searches together.
BUCKET = 4096
CHILDREN = 8
#: Fingerprints indexed, and comparisons started, at a time.
INDEXED, COMPARED = 50_000, 2_000_000
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(texts: tx.Texts, size: int, seed: int) -> np.ndarray:
    """Fingerprint of each document: bits set in over half the hashes of its shingles."""
    lowered = tx.LOWER[texts.data]
    found = tx.words(texts)
    lengths = found.ends - found.starts
    ends = np.cumsum(lengths + 1) - 1
    joined, letters = np.full(int(lengths.sum()) + len(lengths), 0x20, np.uint8), np.ones(int(lengths.sum()) + len(lengths), bool)
    letters[ends] = False
    joined[letters] = gather(lowered, found.starts, lengths)
    counts = np.diff(found.offsets)
    first = np.flatnonzero(tx.window_starts(found.offsets, size, len(lengths)))
    last = first + size - 1
    short = np.flatnonzero((counts > 0) & (counts < size))
    order = np.argsort(np.concatenate([first, found.offsets[short]]), kind="stable")
    first = np.concatenate([first, found.offsets[short]])[order]
    last = np.concatenate([last, found.offsets[short + 1] - 1])[order]
    raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], seed) for a, b in zip((ends - lengths)[first].tolist(), ends[last].tolist(), strict=True)),
                         np.uint64, len(first))
    out = np.zeros(texts.count, np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.searchsorted(first, found.offsets[full])
        votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        number = np.diff(np.append(starts, len(first)))
        out[full] = np.packbits(2 * votes > number[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking ``a`` with ``b``; a label is the smallest position of its group."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while not np.array_equal(above := label[label], label):
            label = above
    return label


class GrayTree:
    """Fingerprints in Gray order under a root for each bucket; ``values`` are sorted by both."""

    def __init__(self, values: np.ndarray, buckets: np.ndarray):
        self.values, self.levels = values, []
        starts = np.flatnonzero(np.diff(buckets, prepend=buckets[0] - 1))
        self.sizes = np.diff(np.append(starts, len(values)))
        self.bucket = np.repeat(np.arange(len(starts)), self.sizes)
        self.place = np.arange(len(values)) - starts[self.bucket]
        ones, zeros, bucket, place = values, ~values, self.bucket, self.place
        while True:
            self.levels.append((ones, ones | zeros))
            if len(ones) == len(starts):
                break
            place = place // CHILDREN
            first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(bucket, prepend=-1) != 0))
            self.levels[-1] += (first,)
            ones, zeros = np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first)
            bucket, place = bucket[first], place[first]

    def groups(self, differing: int) -> np.ndarray:
        """Position of the first member of each fingerprint's group, within buckets."""
        label = np.arange(len(self.values))
        order = np.argsort(np.frexp(self.place + 1.0)[1], kind="stable")
        work = np.cumsum(self.sizes[self.bucket[order]])
        turn = np.frexp(self.place[order] + 1.0)[1].astype(np.int64) * (work[-1] + 1) + work // COMPARED
        for queries in np.split(order, np.flatnonzero(np.diff(turn)) + 1):
            label = _joined(label, *self._links(queries, label, differing))
        return label

    def _links(self, queries: np.ndarray, label: np.ndarray, differing: int) -> tuple[np.ndarray, np.ndarray]:
        low, high = [label], [label]
        for *_, first in self.levels[:-1]:
            low.append(np.minimum.reduceat(low[-1], first))
            high.append(np.maximum.reduceat(high[-1], first))
        node, known = self.bucket[queries], np.zeros(len(queries), np.uint64)
        apart = np.zeros(len(queries), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            ones, shared = self.levels[k][:2]
            apart = apart + np.bitwise_count((self.values[queries] ^ ones[node]) & shared[node] & ~known)
            goes_on = (apart <= differing) & ((low[k][node] != label[queries]) | (high[k][node] != label[queries]))
            queries, node, apart = queries[goes_on], node[goes_on], apart[goes_on]
            if k:
                first = self.levels[k - 1][2]
                count = np.diff(np.append(first, len(self.levels[k - 1][0])))[node]
                known = np.repeat(shared[node], count)
                queries, apart = np.repeat(queries, count), np.repeat(apart, count)
                node = gather(np.arange(len(self.levels[k - 1][0])), first[node], count)
        return queries, node


def _dealt(rows: DataFrame, differing: int) -> DataFrame:
    """Each row (fingerprint, bucket, free) once for each of ``differing`` + 1 blocks of its free bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, bucket, free = (batch.column(k).to_numpy().view(np.uint64) for k in range(3))
            for mask in np.unique(free):
                at = np.flatnonzero(free == mask)
                bits = [1 << k for k in range(64) if int(mask) >> k & 1]
                for k, block in enumerate(np.array_split(np.array(bits, np.uint64), differing + 1)):
                    used = np.bitwise_or.reduce(block) if len(block) else np.uint64(0)
                    key = tx.mix(tx.mix(bucket[at] + np.uint64(k + 1)) ^ (value[at] & used))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x.view(np.int64)) for x in (value[at], key, np.full(len(at), mask & ~used))],
                        ["fingerprint", "bucket", "free"])

    return written(rows.mapInArrow(run, "fingerprint long, bucket long, free long"), "fingerprint_buckets")


def _searched(rows: DataFrame, differing: int) -> DataFrame:
    """Links (a, b) that join what is linked within each bucket."""
    def search(value: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
        value = value.view(np.uint64)
        order = np.lexsort((gray_rank(value), bucket))
        value = value[order]
        group = GrayTree(value, bucket[order]).groups(differing) if len(value) else np.zeros(0, np.int64)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.RecordBatch.from_arrays([pa.array(value[at].view(np.int64)) for at in (linked, group[linked])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, bucket = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            value = np.concatenate([value, batch.column(0).to_numpy()])
            bucket = np.concatenate([bucket, batch.column(1).to_numpy()])
            if len(value) >= INDEXED:
                whole = np.searchsorted(bucket, bucket[-1])
                yield search(value[:whole], bucket[:whole])
                value, bucket = value[whole:], bucket[whole:]
        yield search(value, bucket)

    together = rows.select("fingerprint", "bucket").repartition("bucket").sortWithinPartitions("bucket")
    return written(together.mapInArrow(run, "a long, b long"), "fingerprint_links")


def linked(rows: DataFrame, differing: int) -> DataFrame:
    """Links (a, b) that join all fingerprints with at most ``differing`` differing bits.

    ``rows`` (fingerprint, bucket, free) hold distinct fingerprints in one bucket, all bits free.
    """
    links = None
    while True:
        rows = _dealt(rows, differing)
        large = written(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUCKET).select("bucket"), "large_buckets")
        found = _searched(rows.join(large, "bucket", "left_anti"), differing)
        links = found if links is None else links.union(found)
        if large.isEmpty():
            return links
        rows = rows.join(large, "bucket", "left_semi").select("fingerprint", "bucket", "free")


def group_by_fingerprint(docs: DataFrame, shingle_words: int = 4, differing: int = 4, seed: int = 42) -> DataFrame:
    """Fingerprint and group of each of ``docs`` (doc_id, text).

    Shingles are runs of ``shingle_words`` lower-cased words, repeats included, hashed with
    XXH64; a shorter text is one shingle. Fingerprints with at most ``differing`` differing
    bits are linked. Returns doc_id, ``fingerprint`` (long) and ``component_id``, the
    smallest doc_id that links reach. Texts without words, null ones too, have fingerprint
    zero and are linked like any other. Repeated rows are copies of each other; a null
    doc_id counts only where a group has no other. An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tx.slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.count), pa.array(simhash(texts, shingle_words, seed).view(np.int64))],
                    ["doc_id", "fingerprint"])

    marked = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long"), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    rows = distinct.select("fingerprint", F.lit(0).cast("long").alias("bucket"), F.lit(-1).cast("long").alias("free"))
    groups = components(linked(rows, differing)).withColumnRenamed("row", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    least = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(least, "group").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
