"""Token alignment equals a plain computation that walks over every text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from stockflow.llm import token_alignment as ta


@pytest.fixture(scope="module")
def files():
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_alignment(texts, files):
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    per_doc = []
    for text in texts:
        groups = []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False)
            assert decoders.ByteLevel().decode(["".join(ids.tokens)]) == " " + text
            ends_a = np.cumsum([len(t) for t in ids.tokens]).tolist()
            parts = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                     for i in b.encode(text) for p in [b.id_to_piece(i)]]
            if b"".join(parts) == (" " + text).encode():
                ends_b = np.cumsum([len(p) for p in parts]).tolist()
                start_a = start_b = 0
                for end in sorted(set(ends_a) & set(ends_b)):
                    stop_a, stop_b = ends_a.index(end) + 1, ends_b.index(end) + 1
                    groups.append((ids.ids[start_a:stop_a], b.encode(text)[start_b:stop_b]))
                    start_a, start_b = stop_a, stop_b
        per_doc.append(groups)
    count = Counter(p for groups in per_doc for p in {(x, y) for g in groups for x in g[0] for y in g[1]})
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    for groups in per_doc:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        shown = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        yield (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
               sum(count[p] == highest[p[0]] for p in links), sum(count[p] for p in links),
               hashlib.sha256(shown.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize(("fan_in", "run_links"), [(32, 2_000_000), (2, 50)])
def test_equals_plain_alignment(spark, files, monkeypatch, fan_in, run_links):
    monkeypatch.setattr(ta, "FAN_IN", fan_in)
    rng = random.Random(3)
    vocabulary = ["stock", "Bestände", "l'été", "日本語", "🎉", "  ", "\n", "1234567", "<|endoftext|>", "<s>", "zzzzzz", "café's", "́"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 25))) for _ in range(60)]
    texts += [None, "", " ", "a▁b", " x", "=" * 300, "🎉" * 70, texts[0], texts[0]]
    rows = [(k, t, 1, "x") for k, t in enumerate(texts)] + [(None, texts[1], 1, "x"), (2, texts[2], 1, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_a int, part string").repartition(5)
    got = ta.align(table, *files, run_links).collect()
    want = zip((r[0] for r in rows), plain_alignment([r[1] for r in rows], files))
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(str((i, *facts)) for i, facts in want)


def test_merge_in_blocks():
    rng = np.random.default_rng(2)
    runs = [np.unique(rng.integers(0, 500, n)) for n in (1, 40, 300, 300)]
    pairs, counts = ta.merged([ta.packed(r, np.arange(len(r)) + 1) for r in runs], block=7)
    want = Counter()
    for r in runs:
        want.update(dict(zip(r.tolist(), range(1, len(r) + 1))))
    assert dict(zip(pairs.tolist(), counts.tolist())) == want and (np.diff(pairs) > 0).all()


def test_group_without_common_ends_inside():
    def side(ids):
        return ta.Side([""], SimpleNamespace(bytes=ta.Table([b"a" * n for n in range(9)]), encode=lambda texts: [ids]))

    a, b = side([1] + [2] * 40), side([2] * 40 + [1])
    groups = ta.Groups(a, b)
    group, first, second, times = groups.links()
    assert len(groups.cuts) == 1 and times.sum() == 41 * 41 and set(zip(first.tolist(), second.tolist())) == {(1, 1), (1, 2), (2, 1), (2, 2)}


def test_empty_table(spark, files):
    assert not ta.align(spark.createDataFrame([], "doc_id long, text string"), *files).collect()
