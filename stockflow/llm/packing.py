"""Pack documents' token ids into fixed-length training sequences.

Whole windows of a long document become sequences of their own. What is left of
each document is shorter than a window. Its lengths form a histogram with fewer
entries than a window has tokens, whatever the corpus. Combinations of two or three
lengths that fill a window exactly are enumerated, non-negative least squares finds
how often to use each, and the rounded counts assign pieces to sequences without a
cut. The pieces left over are laid end to end and cut at window boundaries.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.runs import running_sum, written
from stockflow.llm.tokens import encoder

#: Buckets over which rows of one length are numbered.
BUCKETS = 64
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def combinations(window: int) -> np.ndarray:
    """Two or three lengths that add up to ``window``, shortest first; 0 fills the place of a third.

    The shortest of three is a multiple of ``window`` / 512, which keeps their number
    near 175,000 for long windows.
    """
    step = max(1, window // 512)
    first = np.arange(1, window // 2 + 1)
    found = [np.stack([np.zeros_like(first), first, window - first], 1)]
    for a in range(step, window // 3 + 1, step):
        b = np.arange(a, (window - a) // 2 + 1)
        found.append(np.stack([np.full_like(b, a), b, window - a - b], 1))
    return np.concatenate(found)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, steps: int = 150) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the histogram.

    Multiplicative updates keep the counts non-negative and lower the squared error
    in each step.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    target = wanted[combos].sum(1)
    x = target / max(1, len(combos))
    for _ in range(steps):
        used = np.bincount(combos.ravel(), np.repeat(x, 3), len(histogram))
        used[0] = 0
        x *= target / np.maximum(used[combos].sum(1), 1e-12)
    return x


def plan(histogram: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Combinations to build and how often, within what the histogram holds.

    Solved counts are rounded in descending order; a second pass gives pieces that
    are still free to the same combinations.
    """
    combos = combinations(window)
    combos = combos[((histogram[combos] > 0) | (combos == 0)).all(1)]
    if not len(combos):
        return combos, np.zeros(0, np.int64)
    solved = repeat_counts(combos, histogram)
    order = np.argsort(-solved, kind="stable")
    left, counts = histogram.tolist(), [0] * len(combos)
    rows, rounded = combos.tolist(), np.maximum(1, np.rint(solved)).astype(np.int64).tolist()
    for limit in (rounded, None):
        for k in order.tolist():
            lengths = [n for n in rows[k] if n]
            most = min(left[n] // lengths.count(n) for n in lengths)
            if most and (take := most if limit is None else min(most, limit[k])):
                counts[k] += take
                for n in lengths:
                    left[n] -= take
    used = np.flatnonzero(counts)
    return combos[used], np.array(counts, np.int64)[used]


def slots(combos: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places for pieces by length: the length, number of places, first sequence and offset of each run."""
    first = np.cumsum(counts) - counts
    offset = np.cumsum(combos, 1) - combos
    length = combos.ravel()
    order = np.argsort(length, kind="stable")
    order = order[length[order] > 0]
    return length[order], np.repeat(counts, 3)[order], np.repeat(first, 3)[order], offset.ravel()[order]


def token_table(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's compressed ids with a row number, written for reuse.

    Columns: row, doc_id, n_tokens and packed (zstandard, little-endian unsigned 32-bit).
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for first, ids, offsets in encoder(tokenizer, end_id).encode(batch.column(2)):
                n, ids = len(offsets) - 1, ids.astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(first, n) for k in (0, 1)), pa.array(np.diff(offsets)),
                     pa.array([packer.compress(ids[a:b].tobytes()) for a, b in zip(offsets, offsets[1:], strict=False)],
                              pa.binary())], ["row", "doc_id", "n_tokens", "packed"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return written(rows.mapInArrow(encode, "row long, doc_id long, n_tokens long, packed binary"), "packing_tokens",
                   compression="uncompressed")


def assign(lengths: DataFrame, window: int) -> DataFrame:
    """Places for documents of (row, n_tokens).

    Returns row, ``first_sequence`` of the document's whole windows, and ``parts``:
    what is left of it, as (start, length, sequence_id, offset).
    """
    rest = F.col("n_tokens") % window
    sized = lengths.select("row", rest.alias("rest"), (F.col("n_tokens") - rest).alias("start"),
                           F.expr(f"n_tokens div {window}").alias("windows"),
                           F.pmod(F.xxhash64("row"), F.lit(BUCKETS)).alias("bucket"), F.lit(1).alias("one"))
    sized = written(running_sum(running_sum(sized, [], "bucket", ["row"], "windows", "first_sequence"),
                                ["rest"], "bucket", ["row"], "one", "rank"), "packing_lengths")
    histogram = np.zeros(window, np.int64)
    for r in sized.groupBy("rest").count().collect():
        histogram[r["rest"]] = r["count"]
    whole = sized.agg(F.sum("windows")).first()[0] or 0
    combos, counts = plan(histogram, window)
    length, places, first, offset = slots(combos, counts)
    ends = np.cumsum(places)
    of_length = np.searchsorted(length, np.arange(window + 1))
    used = np.concatenate([[0], ends])[of_length]
    free = np.diff(used)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, rank = (batch.column(k).to_numpy() for k in (1, 2))
            fits = (rank < free[n]) & (n > 0)
            at = (used[n] + rank)[fits]
            run = np.searchsorted(ends, at, "right")
            sequence, begin = np.full(len(n), -1), np.zeros(len(n), np.int64)
            sequence[fits] = whole + first[run] + at - (ends[run] - places[run])
            begin[fits] = offset[run]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence), pa.array(begin)],
                                             ["row", "rest", "rank", "start", "first_sequence", "bucket",
                                              "sequence_id", "offset"])

    schema = ("row long, rest long, rank long, start long, first_sequence long, bucket long, sequence_id long, "
              "offset long")
    placed = sized.select("row", "rest", "rank", "start", "first_sequence", "bucket").mapInArrow(place, schema)
    part = F.struct("start", F.col("rest").alias("length"), "sequence_id", "offset")
    fitted = placed.where("sequence_id >= 0").select("row", "first_sequence", F.array(part).alias("parts"))
    loose = placed.where("sequence_id < 0")
    return fitted.unionByName(_stream(loose, window, int(whole + counts.sum()),
                                      int((histogram - free) @ np.arange(window))))


def _stream(loose: DataFrame, window: int, first_sequence: int, total: int) -> DataFrame:
    """Lay pieces of ``total`` tokens end to end and cut them at sequence boundaries.

    Sequences are ``window`` long. The remainder at the very end is split into
    powers of two, which need no padding.
    """
    tail, cuts = total - total % window, []
    while (left := total - tail - sum(cuts)) > 0:
        cuts.append(1 << (left.bit_length() - 1))
    bounds = [tail + sum(cuts[:k]) for k in range(len(cuts))]
    begins = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<long>")
    end = F.col("at") + F.col("rest")
    inner = F.when(F.expr(f"(at div {window} + 1) * {window}") < end,
                   F.array(F.expr(f"(at div {window} + 1) * {window}"))).otherwise(F.array().cast("array<long>"))
    edges = F.array_sort(F.array_distinct(F.concat(
        F.array("at"), inner, F.filter(begins.cast("array<long>"), lambda b: (b > F.col("at")) & (b < end)))))
    in_tail = F.size(F.filter(begins.cast("array<long>"), lambda b: b <= F.col("edge")))
    placed = (
        running_sum(loose.select("row", "rest", "start", "first_sequence", "bucket"), [], "bucket", ["row"], "rest", "at")
        .withColumn("edges", edges)
        .withColumn("next", F.concat(F.slice("edges", 2, 20), F.array(end)))
        .select("row", "first_sequence", "start", "at", "rest",
                F.explode_outer(F.arrays_zip("edges", "next")).alias("e"))
        .select("row", "first_sequence", "start", "at", "rest", F.col("e.edges").alias("edge"), F.col("e.next").alias("to"))
    )
    last = F.element_at(F.array(*map(F.lit, [0, *bounds])).cast("array<long>"), in_tail + 1)
    sequence = F.lit(first_sequence) + F.when(in_tail > 0, F.lit(tail // window) + in_tail - 1).otherwise(
        F.expr(f"edge div {window}"))
    offset = F.when(in_tail > 0, F.col("edge") - last).otherwise(F.col("edge") % window)
    part = F.struct((F.col("start") + F.col("edge") - F.col("at")).alias("start"),
                    (F.col("to") - F.col("edge")).alias("length"), sequence.cast("long").alias("sequence_id"),
                    offset.cast("long").alias("offset"))
    return placed.groupBy("row", "first_sequence").agg(
        F.collect_list(F.when(F.col("rest") > 0, part)).alias("parts"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    Each document's ids end with ``end_id``; a null text is empty, repeated ids are
    documents of their own, other columns are ignored. Returns a row for each piece:
    its place in the document and in its sequence, and a checksum of its ids as
    little-endian unsigned 32-bit integers. Every sequence is full or has a power of
    two as its length, so none needs padding.
    """
    tokens = token_table(docs, tokenizer, end_id)
    places = assign(tokens.select("row", "n_tokens"), window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for doc_id, n, packed, first, parts in zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True):
                ids = unpack(packed)
                whole = [(k * window, window, first + k, 0) for k in range(n // window)]
                for start, length, sequence, offset in whole + [tuple(p.values()) for p in parts]:
                    out.append((doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), n, sequence,
                                offset))
            if out:
                yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"}),
                                                 preserve_index=False)

    names = [f.split()[0] for f in PIECES.split(", ")]
    return (tokens.join(places.hint("shuffle_hash"), "row")
            .select("doc_id", "n_tokens", "packed", "first_sequence", "parts").mapInArrow(cut, PIECES))
