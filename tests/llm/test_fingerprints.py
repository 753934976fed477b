"""Fingerprints and their groups equal a plain computation over all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from stockflow.llm import fingerprints as fp


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(values, differing=4):
    """Smallest position that links reach, by spreading over all pairs."""
    values = np.array(values, np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None]) <= differing
    label = np.arange(len(values))
    while True:
        after = np.where(near, label[None], len(values)).min(axis=1)
        if (after == label).all():
            return label
        label = after


def test_texts_equal_plain_groups(spark):
    rng = np.random.default_rng(5)
    vocabulary = ["Wort", "stock", "Élan", "x", "sold", "a b", "日本"]
    texts = [" ".join(rng.choice(vocabulary, int(n))) for n in rng.integers(0, 60, 120)]
    long = " \n".join(rng.choice(vocabulary, 30_000))
    texts += [None, "", " \t\r\n", "one", "one two three", "One  two\tTHREE", long, long + " x", *texts[:5]]
    ids = [*range(len(texts) - 2), 4, None]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in zip(ids, texts)], "doc_id long, text string, fingerprint int, bucket int")
    values = [plain_fingerprint(t) for t in texts]
    reach = plain_groups(values)
    least = {g: min((i for i, h in zip(ids, reach) if h == g and i is not None), default=None) for g in set(reach.tolist())}
    want = sorted((str(i), v, least[g]) for i, v, g in zip(ids, values, reach.tolist()))
    got = fp.group_by_fingerprint(table.repartition(4)).collect()
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), r.component_id) for r in got) == want


@pytest.mark.parametrize("bucket", [4096, 16])
def test_links_of_near_and_chained_fingerprints(spark, monkeypatch, bucket):
    monkeypatch.setattr(fp, "BUCKET", bucket)
    monkeypatch.setattr(fp, "COMPARED", 500)
    rng = np.random.default_rng(bucket)
    centers = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    values = list(centers)
    for _ in range(600):
        at = values[rng.integers(0, len(values))]
        for k in rng.integers(0, 64, rng.integers(1, 12)):
            at = at ^ (np.uint64(1) << np.uint64(k))
        values.append(at)
    values = np.unique(np.array(values, np.uint64))
    rows = spark.createDataFrame([(int(v), 0, -1) for v in values.view(np.int64)], "fingerprint long, bucket long, free long")
    links = fp.linked(rows, 4).collect()
    at = {int(v): i for i, v in enumerate(values.view(np.int64))}
    label = fp._joined(np.arange(len(values)), np.array([at[r.a] for r in links]), np.array([at[r.b] for r in links]))
    assert (label == plain_groups(values)).all()


def test_empty_table(spark):
    assert not fp.group_by_fingerprint(spark.createDataFrame([], "doc_id long, text string")).collect()
