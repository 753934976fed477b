"""Toxicity of a text by a sparse linear model that ignores which group is mentioned.

Features are the distinct words of a text and their first four and five bytes, which
cover inflected forms. Logistic loss with an L1 penalty keeps the few that tell. For
every labelled text that names a group, counterfactual texts name another group of the
same kind instead; the squared change of the score is penalised. A word for a group
then cannot earn a weight of its own just because insults often stand near it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm import text as tx

#: Words for people of one kind each; swapping two of a line must not change a score.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "citizens", "people"),
)
#: Most labelled documents of each class in the sample that the model is fitted on.
SAMPLE_DOCS = 3000
MAX_FEATURES = 20_000
PREFIXES = (4, 5)

SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(0x80, 256)]] = False


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    intercept: float


def text_features(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and word beginnings, and the document of each."""
    data = tx.LOWER[texts.data]
    found = tx.words(tx.Texts(texts.first, data, texts.offsets), SEPARATORS)
    prefix = tx.prefix_hashes(data)
    docs = np.repeat(np.arange(texts.count), np.diff(found.offsets))
    hashes, owners = [tx.span_hashes(prefix, found.starts, found.ends)], [docs]
    for size in PREFIXES:
        long = found.ends - found.starts >= size
        starts = found.starts[long]
        hashes.append(tx.mix(tx.span_hashes(prefix, starts, starts + size) + np.uint64(size)))
        owners.append(docs[long])
    return np.concatenate(hashes), np.concatenate(owners)


def _term(word: str) -> np.ndarray:
    return next(text_features(t)[0] for t in tx.slices(pa.array([word])))


def _collect(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of the sampled documents, the document of each, and the labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tx.slices(batch.column(1)):
                hashes, docs = text_features(texts)
                order = np.lexsort((hashes, docs))
                hashes, docs = hashes[order], docs[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
                hashes, ends = hashes[new], np.searchsorted(docs[new], np.arange(texts.count + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.count),
                     pa.array([hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())],
                    ["toxic", "features"])

    rows = sample.select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(run, "toxic int, features binary").collect()
    rows.sort(key=lambda r: (r["toxic"], bytes(r["features"])))
    each = [np.frombuffer(bytes(r["features"]), np.uint64) for r in rows]
    return (np.concatenate([np.zeros(0, np.uint64), *each]), np.repeat(np.arange(len(each)), [len(e) for e in each]),
            np.array([r["toxic"] for r in rows], float))


def train(hashes: np.ndarray, docs: np.ndarray, toxic: np.ndarray, terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
          penalty: float = 0.002, fairness: float = 10.0, steps: int = 300) -> ToxicityModel:
    """Fit weights by accelerated proximal gradient steps.

    Of features in at least five documents, those most uneven between the classes
    are used, and always those of the identity ``terms``.
    """
    n, positive = len(toxic), toxic.sum()
    if not 0 < positive < n:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 8.0 if positive else -8.0)
    distinct, codes, count = np.unique(hashes, return_inverse=True, return_counts=True)
    expected = count * positive / n
    uneven = np.abs(np.bincount(codes, toxic[docs], len(distinct)) - expected) / np.sqrt(expected * (1 - positive / n) + 1)
    named = {word: np.searchsorted(distinct, h) for line in terms for word in line
             if np.isin(h := _term(word), distinct).all()}
    uneven[count < 5] = 0
    for at in named.values():
        uneven[at] = np.inf
    chosen = np.sort(np.argsort(-uneven, kind="stable")[:MAX_FEATURES])
    chosen = chosen[uneven[chosen] > 0]
    place = np.full(len(distinct), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[codes] >= 0
    column, row = place[codes][used], docs[used]
    order = np.argsort(column, kind="stable")
    by_column = [row[order], np.searchsorted(column[order], np.arange(len(chosen)))]

    swaps = []
    for line in terms:
        for word in line:
            if word in named:
                naming = (codes == named[word][0]).sum() / n
                swaps += [(naming, place[named[word]], place[named[other]]) for other in line if other != word and other in named]

    weights = np.zeros(len(chosen))
    ahead, bias, momentum = weights.copy(), float(np.log(positive / (n - positive))), 1.0
    step = 1 / _curvature(row, column, by_column, n, sum(
        fairness * share * (len(gone) + len(came)) for share, gone, came in swaps))
    for _ in range(steps):
        score = bias + np.bincount(row, ahead[column], n)
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic) / n
        slope = np.add.reduceat(error[by_column[0]], by_column[1]) if len(chosen) else np.zeros(0)
        for share, gone, came in swaps:
            change = ahead[came].sum() - ahead[gone].sum()
            np.add.at(slope, came, fairness * share * change)
            np.add.at(slope, gone, -fairness * share * change)
        moved = ahead - step * slope
        after = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = after + (momentum - 1) / faster * (after - weights)
        weights, momentum, bias = after, faster, bias - step * error.sum()
    kept = weights != 0
    return ToxicityModel(distinct[chosen][kept], weights[kept], bias)


def _curvature(row: np.ndarray, column: np.ndarray, by_column: list[np.ndarray], n: int, penalties: float) -> float:
    """Bound of the loss's curvature: the largest eigenvalue by power iteration, and the penalties'."""
    vector, size = np.ones(len(by_column[1])), 1.0
    for _ in range(20 if len(vector) else 0):
        vector = np.add.reduceat(np.bincount(row, vector[column], n)[by_column[0]], by_column[1]) / n
        size = float(np.linalg.norm(vector))
        vector = vector / size
    return 0.25 * (1.1 * size + 1) + penalties


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) name.

    The labels are drawn first: of each class the SAMPLE_DOCS documents with the smallest
    hash of their id. Only their texts are read, and pass through the driver as feature
    hashes. The intercept is set back to the classes' real shares. Labels of another value,
    or null, are left out; repeated rows count once.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id").limit(SAMPLE_DOCS) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    model = train(*_collect(sample.dropDuplicates(["doc_id", "toxic"])))
    share = {k: min(1.0, SAMPLE_DOCS / max(1, counts.get(k, 0))) for k in (0, 1)}
    model.intercept += float(np.log(share[1] / share[0]))
    return model


def score(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the ``score`` (0 to 1) of the whole ``text``; a null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [np.zeros(0)]
            for texts in tx.slices(batch.column(batch.num_columns - 1)):
                total = np.full(texts.count, model.intercept)
                if len(model.features):
                    hashes, docs = text_features(texts)
                    at = np.minimum(np.searchsorted(model.features, hashes), len(model.features) - 1)
                    hit = model.features[at] == hashes
                    once = np.unique(docs[hit] * len(model.features) + at[hit])
                    total += np.bincount(once // len(model.features), model.weights[once % len(model.features)], texts.count)
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(scores))], [*keep, "score"])

    chosen = docs.select(*keep, F.col("text").alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])
    return chosen.mapInArrow(run, f"{fields}, score double")
