"""Operators on rows of which a large part is alike."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stockflow.llm import language, near_duplicates


def _loose_group(count: int, rng: random.Random) -> list[str]:
    """Texts that share about three quarters of their words with one text; some pairs are near copies."""
    base = [f"w{k}" for k in range(160)]
    texts = []
    for k in range(count):
        if k % 10 == 9:
            words = texts[-1].split()
            words[rng.randrange(160)] = f"y{k}"
        else:
            words = [w if rng.random() < 0.87 else f"x{k}_{i}" for i, w in enumerate(base)]
        texts.append(" ".join(words))
    return texts


def _plain_groups(texts: list[str]) -> list[int]:
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    column = {s: k for k, s in enumerate(set().union(*sets))}
    flags = np.zeros((len(sets), len(column)), np.float32)
    for k, found in enumerate(sets):
        flags[k, [column[s] for s in found]] = 1
    both, sizes = flags @ flags.T, flags.sum(1)
    near = 100 * both >= 80 * (sizes[:, None] + sizes[None] - both)
    label = np.arange(len(sets))
    while not np.array_equal(after := np.where(near, label[None], len(sets)).min(1), label):
        label = after
    return label.tolist()


def test_loosely_similar_texts_are_compared_in_proportion(spark, monkeypatch):
    sizes, real = [], near_duplicates.written

    def watched(df, job, **options):
        out = real(df, job, **options)
        if job == "pairs":
            sizes.append(out.count())
        return out

    monkeypatch.setattr(near_duplicates, "written", watched)
    last = []
    for count in (300, 600):
        texts = _loose_group(count, random.Random(1))
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r["doc_id"]: r["component_id"] for r in near_duplicates.group_near_duplicates(table, 2).collect()}
        assert [got[k] for k in range(count)] == _plain_groups(texts)
        last.append(sizes[-1])
    assert last[1] < 3 * max(last[0], 300)


def test_copies_of_one_text_do_not_hide_a_language(spark):
    """Invented words: most rows of language ``b`` are one text."""
    rng = random.Random(6)
    rows = [(" ".join("".join(rng.choices(letters, k=6)) for _ in range(20)), lang)
            for lang, letters in (("a", "abcde"), ("b", "vwxyz")) for _ in range(200)]
    rows += [rows[-1]] * 20_000
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["a", "b"] and model.costs[0] == pytest.approx(model.costs[1], abs=0.1)
