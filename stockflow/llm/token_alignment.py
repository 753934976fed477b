"""How the tokens of two tokenizers correspond over a corpus.

A text is encoded twice. Where tokens of both vocabularies end at the same byte, the text
is cut; the tokens between two cuts form a group, and every first token of a group is
linked with every second one. The count of a pair of ids is the number of documents that
link it. Counting works on sorted runs, as an external sort does:

1. Each task collects (pair, document) records, deals them into parts by the first id and
   writes each part as a sorted, compressed run.
2. A heap merges some runs of a part into one with each pair once, level by level, until
   one is left. Pairs are ordered by first id, so its highest count is found in one pass.
3. The counts go back down the same levels to the first runs, whose records add up what
   each document gains.

Frequent ids need no care: a merge holds each pair once a run, however many documents have it.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm import text as tx
from stockflow.llm.runs import written
from stockflow.llm.tokens import gather

#: Parts by the low bits of the first id, so that frequent ids are spread.
PART_BITS = 6
#: Runs merged at once, links collected for one run, and pairs a merge reads of a run at a time.
FAN_IN, RUN_LINKS, BLOCK = 32, 1_500_000, 1 << 16
#: Larger groups are counted by distinct ids before their links are listed.
PLAIN_LINKS = 1024
#: Bits of an id and of a text's place in its run; two ids and a place fit 63 bits.
ID_BITS, PLACE_BITS = 20, 23
SLICE_BYTES = 4 << 20
#: Texts that a tokenizer encodes at a time, whose intermediate results take much memory.
ENCODED = 5000
#: ASCII characters that are not white space or control characters, and all bytes beyond ASCII.
WORD_END = np.zeros(256, bool)
WORD_END[0x21:] = True
WORD_END[0x7F] = False
#: Last bytes but one of the white space characters beyond ASCII, from U+0085 to U+3000.
UNCLEAR = np.zeros(256, bool)
UNCLEAR[[0xC2, 0x9A, 0x80, 0x81]] = True
_LOADED: dict[tuple[str, str], tuple[Vocabulary, Vocabulary]] = {}


def packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers as one compressed value."""
    return zstandard.compress(b"".join(np.ascontiguousarray(c, np.int64).tobytes() for c in columns), 1)


def unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64).reshape(columns, -1)


class Table:
    """Byte strings by number."""

    def __init__(self, values: list[bytes]):
        self.lengths = np.array([len(v) for v in values], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(values), np.uint8)

    def join(self, numbers: np.ndarray) -> np.ndarray:
        return gather(self.data, self.starts[numbers], self.lengths[numbers])


class Vocabulary:
    """A tokenizer file: the ids of texts, and the bytes each id stands for.

    ``.json`` files hold byte-level vocabularies, ``.model`` files pieces with U+2581 for a
    space, of which the library puts one before each text. Special strings are plain text.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
            self.bytes = Table([bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                                else model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(model))])
            return
        model = Tokenizer.from_file(path)
        model.encode_special_tokens = True
        self.encode = lambda texts: [e.ids for e in model.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        # Printable bytes stand for themselves, the others for the characters from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        meant = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(shown)))}
        self.bytes = Table([bytes(meant.get(c, 0) for c in model.id_to_token(i) or "") for i in range(model.get_vocab_size())])


def _vocabularies(first: str, second: str) -> tuple[Vocabulary, Vocabulary]:
    if (first, second) not in _LOADED:
        _LOADED[first, second] = Vocabulary(first), Vocabulary(second)
    return _LOADED[first, second]


class Side:
    """Ids of one vocabulary over consecutive texts, and where each text and token ends."""

    def __init__(self, texts: list[str], vocabulary: Vocabulary):
        ids, counts = [np.zeros(0, np.int64)], []
        for k in range(0, len(texts), ENCODED):
            found = vocabulary.encode(texts[k:k + ENCODED])
            counts += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.int64))
        self.ids, self.counts, self.table = np.concatenate(ids), np.array(counts, np.int64), vocabulary.bytes

    def keep(self, texts: np.ndarray) -> None:
        self.ids, self.counts = self.ids[np.repeat(texts, self.counts)], self.counts[texts]

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.table.lengths[self.ids])

    def same(self, want: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        """Whether each text's tokens join to its bytes in ``want``."""
        lengths = np.diff(np.append(0, self.ends)[np.append(0, np.cumsum(self.counts))])
        fits = lengths == np.diff(text_ends, prepend=0)
        inside = np.repeat(fits, np.diff(text_ends, prepend=0))
        wrong = self.table.join(self.ids[np.repeat(fits, self.counts)]) != want[inside]
        bad = np.zeros(len(want), np.int64)
        bad[inside] = wrong
        return fits & (tx.per_position_totals(np.cumsum(bad), np.append(0, text_ends)) == 0)


class Groups:
    """Tokens of both sides between common ends."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a.ids, b.ids
        self.cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        self.of_a, self.of_b = np.searchsorted(self.cuts, a.ends), np.searchsorted(self.cuts, b.ends)
        self.n_a, self.n_b = (np.bincount(g, minlength=len(self.cuts)) for g in (self.of_a, self.of_b))

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Group, first id, second id and number of links; a pair may come several times."""
        plain = self.n_a * self.n_b <= PLAIN_LINKS
        take = plain[self.of_a]
        group, width = self.of_a[take], self.n_b[self.of_a[take]]
        found = [(np.repeat(group, width), np.repeat(self.a[take], width),
                  gather(self.b, (np.cumsum(self.n_b) - self.n_b)[group], width), np.ones(int(width.sum()), np.int64))]
        for g in np.flatnonzero(~plain):
            x, times_x = np.unique(self.a[self.of_a == g], return_counts=True)
            y, times_y = np.unique(self.b[self.of_b == g], return_counts=True)
            found.append((np.full(len(x) * len(y), g), np.repeat(x, len(y)), np.tile(y, len(x)), np.outer(times_x, times_y).ravel()))
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))

    def written_out(self, digits: Table) -> tuple[np.ndarray, np.ndarray]:
        """All groups as ``a1,a2|b1;a3|b2;``, and where each group ends."""
        at_a = np.arange(len(self.a)) + (np.cumsum(self.n_b) - self.n_b)[self.of_a]
        at_b = np.arange(len(self.b)) + np.cumsum(self.n_a)[self.of_b]
        ids, mark = np.zeros(len(self.a) + len(self.b), np.int64), np.full(len(self.a) + len(self.b), ord(","), np.uint8)
        ids[at_a], ids[at_b] = self.a, self.b
        mark[at_a[np.cumsum(self.n_a) - 1]], mark[at_b[np.cumsum(self.n_b) - 1]] = ord("|"), ord(";")
        ends = np.cumsum(digits.lengths[ids] + 1)
        out, letters = np.zeros(int(ends[-1]), np.uint8), np.ones(int(ends[-1]), bool)
        letters[ends - 1] = False
        out[ends - 1] = mark
        out[letters] = digits.join(ids)
        return out, ends[at_b[np.cumsum(self.n_b) - 1]]


def units(texts: tx.Texts) -> tuple[tx.Texts, np.ndarray, np.ndarray]:
    """The distinct pieces of all texts, each text's pieces in order, and where each text starts.

    A space goes before each text. It is then cut before every space that follows a word,
    as no token of either kind of vocabulary reaches over that place. Where the character
    before may be white space beyond ASCII, and before a last space, it stays whole.
    """
    data, offsets = np.insert(texts.data, texts.offsets[:-1], 0x20), texts.offsets + np.arange(texts.count + 1)
    last, before = np.append(np.uint8(0), data[:-1]), np.append(np.zeros(2, np.uint8), data[:-2])[:len(data)]
    cut = (data == 0x20) & WORD_END[last] & ~((last >= 0x80) & UNCLEAR[before])
    cut[offsets[1:] - 1] = False
    cut[offsets[:-1]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    codes, distinct = pd.factorize(tx.span_hashes(tx.prefix_hashes(data), starts, ends))
    first = np.zeros(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    lengths = (ends - starts)[first]
    return (tx.Texts(0, gather(data, starts[first], lengths), np.append(0, np.cumsum(lengths))), codes,
            np.searchsorted(starts, offsets))


def _aligned_units(pieces: tx.Texts, vocabularies: tuple[Vocabulary, Vocabulary], digits: Table):
    """Per piece n_a, n_b, n_groups and n_links, all zero if it is not restored; its groups in
    writing, and its links (first id, second id, times), with where each piece's start and end."""
    raw = pieces.data.tobytes()
    strings = [raw[a + 1:b].decode() for a, b in zip(pieces.offsets[:-1].tolist(), pieces.offsets[1:].tolist(), strict=True)]
    a, b = (Side(strings, v) for v in vocabularies)
    kept = a.same(pieces.data, pieces.offsets[1:]) & b.same(pieces.data, pieces.offsets[1:])
    at = np.flatnonzero(kept)
    facts, shown, edges = np.zeros((4, pieces.count), np.int64), Table([b""]), np.zeros(pieces.count + 1, np.int64)
    shown.starts = shown.lengths = np.zeros(pieces.count, np.int64)
    if not len(at):
        return facts, shown, (np.zeros(0, np.int64),) * 3, edges
    a.keep(kept)
    b.keep(kept)
    groups = Groups(a, b)
    last = np.searchsorted(groups.cuts, np.cumsum(np.diff(pieces.offsets)[at]))
    facts[0, at], facts[1, at], facts[2, at] = a.counts, b.counts, np.diff(last, prepend=-1)
    facts[3, at] = np.diff(np.cumsum(groups.n_a * groups.n_b)[last], prepend=0)
    text, ends = groups.written_out(digits)
    lengths = np.zeros(pieces.count, np.int64)
    lengths[at] = np.diff(ends[last], prepend=0)
    shown.data, shown.lengths, shown.starts = text, lengths, np.cumsum(lengths) - lengths
    group, first, second, times = groups.links()
    of_piece = at[np.searchsorted(last, group)]
    order = np.argsort(of_piece, kind="stable")
    return facts, shown, (first[order], second[order], times[order]), np.searchsorted(of_piece[order], np.arange(pieces.count + 1))


def _aligned(texts: tx.Texts, vocabularies: tuple[Vocabulary, Vocabulary], digits: Table):
    """Per text n_a, n_b, n_groups, n_links and the digest of its groups; and the links
    (text, first id, second id, times) of all texts."""
    pieces, codes, offsets = units(texts)
    facts, shown, links, edges = _aligned_units(pieces, vocabularies, digits)
    found = np.stack([tx.per_position_totals(np.cumsum(f[codes]), offsets) for f in facts])
    kept = (tx.per_position_totals(np.cumsum(facts[0][codes] == 0), offsets) == 0) & (np.diff(texts.offsets) > 0)
    found[:, ~kept] = 0
    text = np.repeat(np.arange(texts.count), np.diff(offsets))
    codes, text = codes[kept[text]], text[kept[text]]
    ends = np.cumsum(np.bincount(text, shown.lengths[codes], texts.count).astype(np.int64)).tolist()
    whole = memoryview(shown.join(codes))
    digests = [hashlib.sha256(whole[start:end - 1]).hexdigest() if end > start else ""
               for start, end in zip([0, *ends], ends, strict=False)]
    each, times = np.unique(text * pieces.count + codes, return_counts=True)
    text, code = each // pieces.count, each % pieces.count
    width = np.diff(edges)[code]
    first, second, linked = (gather(c, edges[code], width) for c in links)
    return found, digests, (np.repeat(text, width), first, second, linked * np.repeat(times, width))


_FACTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_LEAF = f"run long, part int, pairs binary, records binary, place long, {_FACTS}"


def _batch(fields: str, **columns) -> pa.RecordBatch:
    """A batch with ``fields``; columns that are not given are null."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    n = len(next(iter(columns.values())))
    named = [f.split() for f in fields.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[c], kinds[k]) if c in columns else pa.nulls(n, kinds[k]) for c, k in named],
                                      [c for c, _ in named])


def _run_parts(run: int, links: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """The links (place, first id, second id, times) as sorted runs, one a part.

    In a pair, the bits that name the part stand first, so that one sort does it all.
    """
    place, first, second, times = (np.concatenate(c) for c in zip(*links, strict=True))
    radix = (first & ((1 << PART_BITS) - 1)) << (ID_BITS - PART_BITS) | first >> PART_BITS
    records = (radix << ID_BITS | second) << PLACE_BITS | place
    order = np.argsort(records)
    records, times = records[order], times[order]
    new = np.flatnonzero(np.diff(records, prepend=-1))
    times, records = np.add.reduceat(times, new), records[new]
    pair, place = records >> PLACE_BITS, records & ((1 << PLACE_BITS) - 1)
    starts = np.flatnonzero(np.diff(pair, prepend=-1))
    ends = np.append(starts, len(pair))
    edges = np.searchsorted(pair[starts] >> (2 * ID_BITS - PART_BITS), np.arange((1 << PART_BITS) + 1))
    used = np.flatnonzero(np.diff(edges))
    return _batch(_LEAF, run=np.full(len(used), run), part=used,
                  pairs=[packed(pair[starts[edges[p]:edges[p + 1]]], np.diff(ends[edges[p]:edges[p + 1] + 1])) for p in used],
                  records=[packed(place[ends[edges[p]]:ends[edges[p + 1]]], times[ends[edges[p]]:ends[edges[p + 1]]]) for p in used])


def merged(runs: list[bytes], block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of the sorted runs once, in order, with the sum of its counts.

    The heap knows where the block of each run ends; up to the nearest end, no run can
    bring anything new, so all pairs up to there are final.
    """
    whole = [unpacked(r, 2) for r in runs]
    at, heap, found = [0] * len(runs), [], []

    def load(k: int) -> None:
        if at[k] < whole[k].shape[1]:
            heapq.heappush(heap, (int(whole[k][0, min(at[k] + block, whole[k].shape[1]) - 1]), k))

    for k in range(len(runs)):
        load(k)
    while heap:
        end, taken = heap[0][0], []
        for k, run in enumerate(whole):
            stop = at[k] + int(np.searchsorted(run[0, at[k]:at[k] + block], end, "right"))
            taken.append(run[:, at[k]:stop])
            at[k] = stop
        while heap and heap[0][0] == end:
            load(heapq.heappop(heap)[1])
        pairs, counts = np.concatenate(taken, axis=1)
        order = np.argsort(pairs, kind="stable")
        pairs, counts = pairs[order], counts[order]
        new = np.flatnonzero(np.diff(pairs, prepend=-1))
        found.append((pairs[new], np.add.reduceat(counts, new)))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _merge(table: pa.Table) -> pa.Table:
    pairs, counts = merged(table["pairs"].to_pylist())
    return pa.table({"part": table["part"][:1], "run": table["above"][:1], "pairs": pa.array([packed(pairs, counts)], pa.binary())})


def _with_highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each pair of a part's last run whether its count is the highest of its first id."""
    for batch in batches:
        out = []
        for data in batch["pairs"].to_pylist():
            pairs, counts = unpacked(data, 2)
            first = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1))
            highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(pairs))))
            out.append(packed(pairs, counts, counts == highest))
        yield pa.RecordBatch.from_arrays([batch["part"], batch["run"], pa.array(out, pa.binary())], ["part", "run", "pairs"])


def _looked_up(runs: pa.Table, above: pa.Table) -> Iterator[tuple[int, dict, np.ndarray, np.ndarray]]:
    """Each run with its pairs and their final counts and marks."""
    known = unpacked(above["pairs"][0].as_py(), 3)
    for row in range(runs.num_rows):
        pairs = unpacked(runs["pairs"][row].as_py(), 2)
        yield row, pairs, known[1:, np.searchsorted(known[0], pairs[0])]


def _down(runs: pa.Table, above: pa.Table) -> pa.Table:
    out = [packed(pairs[0], *final) for _, pairs, final in _looked_up(runs, above)]
    return pa.table({"part": runs["part"], "run": runs["run"], "pairs": pa.array(out, pa.binary())})


def _gains(runs: pa.Table, above: pa.Table) -> pa.Table:
    """For each run, what its documents gain from the pairs of this part."""
    out = []
    for row, pairs, (count, best) in _looked_up(runs, above):
        place, times = unpacked(runs["records"][row].as_py(), 2)
        docs, where = np.unique(place, return_inverse=True)
        sums = np.zeros((2, len(docs)), np.int64)
        np.add.at(sums[0], where, times * np.repeat(best, pairs[1]))
        np.add.at(sums[1], where, times * np.repeat(count, pairs[1]))
        out.append(packed(docs, *sums))
    return pa.table({"run": runs["run"], "gains": pa.array(out, pa.binary())})


def _per_document(table: pa.Table) -> pa.Table:
    place, best, total = np.concatenate([unpacked(g, 3) for g in table["gains"].to_pylist()], axis=1)
    docs, where = np.unique(place, return_inverse=True)
    sums = np.zeros((2, len(docs)), np.int64)
    np.add.at(sums[0], where, best)
    np.add.at(sums[1], where, total)
    return pa.table({"run": pa.repeat(table["run"][0], len(docs)), "place": docs, "n_best": sums[0], "count_sum": sums[1]})


def align(docs: DataFrame, first: str, second: str, run_links: int = RUN_LINKS) -> DataFrame:
    """Alignment of each of ``docs`` (doc_id, text) between the tokenizer files ``first`` and ``second``.

    Returns doc_id, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups`` and ``n_links``,
    ``n_best`` (links whose pair has the highest count of its first id, ties included),
    ``count_sum`` (counts added over all links) and ``groups_sha256``, the digest of the
    groups written as ``a1,a2|b1;a3|b2``. A document counts once for a pair. Texts that are
    null, empty or not restored by both vocabularies have zeros and an empty digest.
    Repeated rows are documents of their own; an empty table gives no rows. A task writes a
    run once it has ``run_links`` links.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(first, second)
        digits = Table([str(i).encode() for i in range(max(len(v.bytes.lengths) for v in vocabularies))])
        task = TaskContext.get().partitionId() << 24
        links, size, run, place = [], 0, 0, 0
        for batch in batches:
            for texts in tx.slices(batch.column(1), SLICE_BYTES):
                facts, digests, found = _aligned(texts, vocabularies, digits)
                places = place + np.arange(texts.count)
                yield _batch(_LEAF, run=np.full(texts.count, task + run), place=places, groups_sha256=digests,
                             doc_id=batch.column(0).slice(texts.first, texts.count),
                             **dict(zip(("n_a", "n_b", "n_groups", "n_links"), facts, strict=True)))
                links.append((places[found[0]], *found[1:]))
                size, place = size + len(found[0]), place + texts.count
                if size >= run_links or place >> (PLACE_BITS - 1):
                    yield _run_parts(task + run, links)
                    links, size, run, place = [], 0, run + 1, 0
        if size:
            yield _run_parts(task + run, links)

    leaves = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _LEAF), "aligned_texts")
    kind = "part int, run long, pairs binary"
    levels = [leaves.where("part IS NOT NULL").select("part", "run", "pairs")]
    groups = []
    while True:
        number = levels[-1].agg(F.count_distinct("run")).first()[0]
        groups.append(F.pmod(F.xxhash64("run"), F.lit(max(1, math.ceil(number / FAN_IN)))))
        levels.append(written(levels[-1].withColumn("above", groups[-1]).groupBy("part", "above").applyInArrow(_merge, kind), "merged_pairs"))
        if number <= FAN_IN:
            break
    known = written(levels.pop().mapInArrow(_with_highest, kind), "pair_counts")
    while len(levels) > 1:
        below = levels.pop().withColumn("above", groups.pop())
        known = written(below.groupBy("part", "above").cogroup(known.groupBy("part", "run")).applyInArrow(_down, kind), "pair_counts")
    runs = leaves.where("part IS NOT NULL").select("part", "run", "pairs", "records").withColumn("above", groups.pop())
    gains = runs.groupBy("part", "above").cogroup(known.groupBy("part", "run")).applyInArrow(_gains, "run long, gains binary")
    gained = gains.groupBy("run").applyInArrow(_per_document, "run long, place long, n_best long, count_sum long")
    return leaves.where("part IS NULL").join(gained, ["run", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
