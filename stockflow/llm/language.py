"""Language of a text by cross-parsing against labelled text.

A bounded sample of each language's text becomes a suffix automaton, which follows
any string that occurs in the sample. A new text is cut into the longest phrases that
occur there (Ziv and Merhav). Few phrases mean a small cross entropy; the count is
normalised by what naming a phrase costs, the logarithm of the sample's length.
Phrases are followed for many stretches of text at once with array look-ups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm import text as tx
from stockflow.llm.runs import written

#: Sample of each language: at most this many documents, and letters from the middle of each.
SAMPLE_DOCS, SAMPLE_CHARS = 120, 300
#: Stretch of text that is parsed on its own. Long texts are cut into these.
STRETCH = 256
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``codes`` maps bytes to letters; each table holds the next state and whether a phrase ended."""

    languages: list[str]
    codes: np.ndarray
    tables: list[np.ndarray]
    costs: list[float]

    @property
    def padding(self) -> int:
        return int(self.codes.max()) + 1


def suffix_automaton(letters: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that follows exactly the substrings of ``letters``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in letters:
        new, p = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
        last = new
    return moves


def _table(letters: np.ndarray, width: int) -> np.ndarray:
    """Flat table: entry state * width + letter is twice the next state's offset, plus 1 if a phrase ends.

    A letter that no phrase can go on with begins the next phrase. The last letter is padding.
    """
    moves = suffix_automaton(letters.tolist())
    start = np.ones(width, np.int64)
    for c, target in moves[0].items():
        start[c] = 2 * target * width + 1
    table = np.tile(start, (len(moves), 1))
    rows = [(s, c, t) for s, found in enumerate(moves) for c, t in found.items()]
    s, c, t = np.array(rows, np.int64).reshape(-1, 3).T
    table[s, c] = 2 * t * width
    table[:, width - 1] = 0
    return table.astype(np.int32).ravel()


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled`` (text, lang); rows without text or language are left out.

    Of each language the SAMPLE_DOCS different texts with the smallest hashes pass through
    the driver, so that copies of one text cannot push out the others. The model grows with
    the number of languages, not with the data.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND length(text) > 0").select("text", "lang")
    rows = rows.withColumn("hash", F.xxhash64("text", F.lit(5)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = rows.select("lang", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCS).drop("rank")
    middle = F.greatest(F.lit(1), F.expr(f"(length(text) - {SAMPLE_CHARS}) div 2").cast("int"))
    drawn = rows.join(written(chosen, "language_sample"), ["lang", "hash"]).select(
        "lang", F.substring(F.col("text"), middle, F.lit(SAMPLE_CHARS)).alias("piece")).distinct()
    pieces: dict[str, list[str]] = {}
    for r in drawn.orderBy("lang", "piece").collect():
        pieces.setdefault(r["lang"], []).append(r["piece"])
    if not pieces:
        return LanguageModel([], np.zeros(256, np.uint8), [], [])
    samples = {lang: np.frombuffer(" ".join(found).encode(), np.uint8) for lang, found in sorted(pieces.items()) if found}
    codes = np.zeros(256, np.uint8)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    high = sorted({int(b) for s in samples.values() for b in np.unique(s[s >= 0x80])})
    codes[0x80:] = 27
    codes[high] = np.arange(28, 28 + len(high))
    width = 29 + len(high)
    tables, costs = [], []
    for sample in samples.values():
        letters = _squeezed(codes[sample], np.array([0, len(sample)]))[0]
        tables.append(_table(letters, width))
        costs.append(math.log2(len(letters) + 1))
    return LanguageModel(list(samples), codes, tables, costs)


def _squeezed(letters: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One gap in place of several, none where a document starts."""
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    starts = offsets[:-1][np.diff(offsets) > 0]
    keep[starts] = letters[starts] > 0
    return letters[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def phrase_bits(model: LanguageModel, texts: tx.Texts) -> np.ndarray:
    """For each document and language, the cost of its phrases in bits."""
    letters, offsets = _squeezed(model.codes[texts.data], texts.offsets)
    sizes = np.diff(offsets)
    stretches = -(-sizes // STRETCH)
    first = np.cumsum(stretches) - stretches
    grid = np.full(int(stretches.sum()) * STRETCH, model.padding, np.int32)
    grid[np.repeat(first * STRETCH - offsets[:-1], sizes) + np.arange(len(letters))] = letters
    columns = np.ascontiguousarray(grid.reshape(-1, STRETCH).T)
    out = np.zeros((texts.count, len(model.languages)))
    doc = np.repeat(np.arange(texts.count), stretches)
    for k, (table, cost) in enumerate(zip(model.tables, model.costs, strict=True)):
        state, phrases = np.zeros(columns.shape[1], np.int32), np.zeros(columns.shape[1], np.int32)
        for column in columns:
            move = table[state + column]
            phrases += move & 1
            state = move >> 1
        out[:, k] = np.bincount(doc, phrases, texts.count) * cost
    return out


def _has_letter(texts: tx.Texts) -> np.ndarray:
    ascii_letters = np.zeros(256, bool)
    ascii_letters[[*range(65, 91), *range(97, 123)]] = True
    found = texts.totals(ascii_letters[texts.data]) > 0
    for k in np.flatnonzero(~found & (np.diff(texts.offsets) > 0)).tolist():
        raw = texts.data[texts.offsets[k]:texts.offsets[k + 1]].tobytes()
        found[k] = any(c.isalpha() for c in raw.decode("utf-8", "replace"))
    return found


def detect(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs``, and ``lang_pred`` and ``score`` of the whole ``text``.

    The score is the language's posterior probability if each text were coded by its
    phrases; equal costs go to the first language in order. Texts that are null or have
    no letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            languages, scores = [], []
            for texts in tx.slices(batch.column(batch.num_columns - 1)):
                known = _has_letter(texts) & bool(model.languages)
                best, score = np.full(texts.count, len(names) - 1), np.zeros(texts.count)
                if model.languages:
                    bits = phrase_bits(model, texts)
                    best[known] = bits.argmin(1)[known]
                    score[known] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -900)).sum(1)[known]
                languages += names[best].tolist()
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(languages, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]))],
                [*keep, "lang_pred", "score"])

    chosen = docs.select(*keep, F.col("text").alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])
    return chosen.mapInArrow(run, f"{fields}, lang_pred string, score double")
