"""Quality rules whose cutoffs keep the false rejection of good documents in bounds.

Text measures come from array operations. A fixed base rule rejects very short and
very repetitive texts. Further cutoffs are learned from labelled documents in two
halves: one gives, for each stratum, candidate cutoffs at extreme quantiles of the
good documents; on the other an exact binomial bound limits the share of good
documents that a candidate rejects. Candidates are tested in a fixed sequence, each
rejecting a little more than the one before, up to the first that fails, so only the
number of strata needs a correction (Bonferroni).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm import text as tx
from stockflow.llm.runs import written

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEWLINE = np.arange(256) == 10
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_distinct_words"]
#: Shares of good documents beyond a candidate cutoff, mildest first. At 0 it is their maximum.
TAILS = [0.0, 0.0005, 0.001, 0.002, 0.004, 0.008]
WINDOW = 5


def measure_texts(texts: tx.Texts) -> dict[str, np.ndarray]:
    """The measures of each document."""
    found, n = tx.words(texts), texts.count
    prefix = tx.prefix_hashes(texts.data)
    inside = ~tx.SPACE[texts.data]
    hashes = tx.span_hashes(prefix, found.starts, found.ends)
    counts = np.diff(found.offsets)
    doc_of = np.repeat(np.arange(n, dtype=np.uint64), counts)
    own = tx.mix(doc_of + np.uint64(1))

    lines = tx.words(texts, NEWLINE)
    in_word = np.concatenate([[0], np.cumsum(inside)])
    full = in_word[lines.ends] > in_word[lines.starts]
    line_doc = np.repeat(np.arange(n), np.diff(lines.offsets))[full]
    line_keys = tx.span_hashes(prefix, lines.starts[full], lines.ends[full]) ^ tx.mix(line_doc.astype(np.uint64) + np.uint64(1))

    fits = np.flatnonzero(tx.window_starts(found.offsets, WINDOW, len(hashes)))
    windows = tx.window_hashes(hashes, WINDOW)[fits] ^ own[fits]
    repeated = fits[pd.Series(windows).duplicated(keep=False).to_numpy()]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, np.minimum(repeated + WINDOW, len(hashes)), -1)

    def per_word(flags: np.ndarray) -> np.ndarray:
        return tx.per_position_totals(np.cumsum(flags, dtype=np.int64), found.offsets)

    return {
        "n_words": counts,
        "word_chars": texts.totals(inside & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.totals(SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(line_doc[pd.Series(line_keys).duplicated().to_numpy()], minlength=n),
        "n_repeat_words": per_word(np.cumsum(cover)[:-1] > 0),
        "n_upper": texts.totals(UPPER[texts.data]),
        "n_distinct_words": per_word(~pd.Series(hashes ^ own).duplicated().to_numpy()),
    }


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the measures of its ``text``; a null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [measure_texts(t) for t in tx.slices(batch.column(batch.num_columns - 1))]
            if each:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], *(pa.array(np.concatenate([m[k] for m in each]).astype(np.int64)) for k in MEASURES)],
                    [*keep, *MEASURES])

    chosen = docs.select(*keep, F.col("text").alias("_text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1]] + [f"{m} long" for m in MEASURES])
    return chosen.mapInArrow(run, schema)


def signals() -> dict[str, Column]:
    """Ratios of which higher values are worse."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    mean = F.col("word_chars") / words
    return {
        "symbols": F.col("n_symbols") / words,
        "short_words": -mean,
        "long_words": mean,
        "repeats": F.col("n_repeat_words") / words,
        "dup_lines": F.col("n_dup_lines") / words,
        "capitals": F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1)),
        "few_words": F.log(words.cast("double")) * 0.6 - F.log(F.greatest(F.col("n_distinct_words"), F.lit(1)).cast("double")),
    }


def upper_bound(rejected: int, n: int, risk: float) -> float:
    """Exact (Clopper-Pearson) upper bound of a rejection rate, wrong with probability ``risk``."""
    if rejected >= n:
        return 1.0
    choose = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) for k in range(rejected + 1)]
    low, high = rejected / n, 1.0
    for _ in range(50):
        p = (low + high) / 2
        tail = sum(math.exp(c + k * math.log(p) + (n - k) * math.log1p(-p)) for k, c in enumerate(choose)) if p < 1 else 0
        low, high = (p, high) if tail > risk else (low, p)
    return high


def _first_step() -> Column:
    """The first step of the stratum's test sequence that rejects a document, null if none does.

    Step ``tail * signals + place`` moves the signal at ``place`` to that tail's cutoff.
    """
    steps = []
    for name in signals():
        tail = F.lit(None)
        for t in reversed(range(len(TAILS))):
            tail = F.when(F.col(name) > F.col(f"c_{name}")[t], t).otherwise(tail)
        steps.append(tail * len(signals()) + F.col(f"p_{name}"))
    return F.least(*steps)


def fit_cutoffs(labelled: DataFrame, limit: float = 0.02, risk: float = 0.05) -> dict[str | None, dict[str, float]]:
    """Cutoffs for each stratum of ``labelled`` (stratum, half, good, and the measures).

    With probability 1 - ``risk`` no stratum loses more than ``limit`` of its good
    documents. The signals join one after another, those first that catch most bad
    documents of the first half; then their cutoffs tighten in the same order. Of the steps
    proven on the second half, the one with the fewest errors there is used. A stratum
    with too few labels to prove the first step has no cutoffs.
    """
    names = list(signals())
    rows = labelled.select("stratum", "half", "good", *(c.cast("double").alias(k) for k, c in signals().items()))
    tails = [1 - t for t in TAILS[1:]]
    cutoffs = rows.where("half = 0 AND good").groupBy("stratum").agg(*(
        F.concat(F.array(F.max(k)), F.percentile_approx(k, tails, 10000)).alias(f"c_{k}") for k in names))
    cutoffs = cutoffs.withColumnRenamed("stratum", "s")
    same = F.col("s").eqNullSafe(F.col("stratum"))
    caught = rows.where("half = 0").join(cutoffs, same).groupBy("stratum").agg(
        *(F.sum((~F.col("good") & (F.col(k) > F.col(f"c_{k}")[0])).cast("int")).alias(k) for k in names),
        *(F.first(f"c_{k}").alias(f"c_{k}") for k in names)).collect()
    if not caught:
        return {}
    order = {r["stratum"]: sorted(names, key=lambda k: -r[k]) for r in caught}
    plan = labelled.sparkSession.createDataFrame(
        [(r["stratum"], *(r[f"c_{k}"] for k in names), *(order[r["stratum"]].index(k) for k in names)) for r in caught],
        ", ".join(["s string", *(f"c_{k} array<double>" for k in names), *(f"p_{k} int" for k in names)]))
    counts: dict[str | None, dict[tuple, int]] = {r["stratum"]: {} for r in caught}
    for r in (rows.where("half = 1").join(plan, same).withColumn("step", _first_step())
              .groupBy("stratum", "good", "step").count().collect()):
        counts[r["stratum"]][r["good"], r["step"]] = r["count"]
    out = {}
    for r in caught:
        found = counts[r["stratum"]]
        good = sum(n for (is_good, _), n in found.items() if is_good)
        lost = hit = 0
        best, gain = None, 0
        for step in range(len(TAILS) * len(names)):
            lost, hit = lost + found.get((True, step), 0), hit + found.get((False, step), 0)
            if upper_bound(lost, good, risk / len(caught)) > limit:
                break
            if best is None or hit - lost >= gain + (step >= len(names)):
                best, gain = step, hit - lost
        if best is not None:
            tail, place = divmod(best, len(names))
            at = {k: tail if p <= place else tail - 1 for p, k in enumerate(order[r["stratum"]])}
            out[r["stratum"]] = {k: r[f"c_{k}"][t] for k, t in at.items() if t >= 0}
    return out


def base_failed() -> Column:
    """Fewer than 10 words, or over a fifth of the words in repeated five-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def learn(measured: DataFrame, labels: DataFrame) -> Column:
    """The learned verdict on documents with measures: true for those to keep.

    ``measured`` has doc_id, lang (the stratum) and the measures; ``labels`` (doc_id,
    quality) says which documents are good (1) or not (0). Null and conflicting labels
    are left out, and documents that the base rule rejects anyway.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high")
    labelled = measured.where(~base_failed()).join(known, "doc_id").select(
        "*", F.col("lang").alias("stratum"), (F.col("low") == 1).alias("good"),
        F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"))
    kept = ~base_failed()
    for stratum, cutoffs in fit_cutoffs(labelled).items():
        beyond = F.lit(False)
        for name, cutoff in cutoffs.items():
            beyond = beyond | (signals()[name] > cutoff)
        kept = kept & ~(F.col("lang").eqNullSafe(F.lit(stratum)) & beyond)
    return kept


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures of each of ``docs`` (doc_id, text, lang), whether the base rule fails it, and whether it is ``kept``."""
    measured = written(measure(docs, ["doc_id", "lang"]), "quality")
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", learn(measured, labels))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged.

    Texts are measured a second time as they pass, which spares a shuffle of all texts.
    """
    kept = learn(written(measure(docs, ["doc_id", "lang"]), "quality"), labels)
    whole = docs.select("doc_id", "lang", "text", F.struct("*").alias("_doc"))
    return measure(whole, ["doc_id", "lang", "_doc"]).where(kept).select("_doc.*")
