"""Corpus operators against plain versions of the same rules, on small rows made up here.

The rows hold nulls, empty and long texts, repeated rows and columns whose names clash.
"""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockflow.llm import (
    language,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    token_counts,
    token_files,
    toxicity,
    web_archive,
)

SCHEMA = "doc_id long, text string, lang string, source string, row long, score double, n_words long"


@pytest.fixture(scope="module")
def tokenizer_dir():
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def _texts() -> list[str | None]:
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 40, 300, 2500]))) for _ in range(40)]
    near = texts[2].split()
    near[len(near) // 2] = "changed"
    return [*texts, " ".join(near), texts[2].upper(), texts[2], None, "", " \n\t", "One", "<|endoftext|> É é İ, a.b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", f"s{k % 3}" if k % 7 else None, 1, 0.5, 9) for k, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "a b c", None, None, 1, 0.5, 9)], SCHEMA)


def _ids(tokenizer_dir: str, text: str | None) -> np.ndarray:
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_token_files_round_trip_and_selective_read(spark, docs, scratch, tokenizer_dir):
    path = f"{scratch}/token_files"
    token_files.write_token_files(docs, path, f"{tokenizer_dir}/word_bpe_49k.json", 2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    wanted = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    for row, (doc_id, text) in zip(rows, wanted, strict=True):
        ids = _ids(tokenizer_dir, text)
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert bytes(row["ids"]) == ids.tobytes()
        start += len(ids)
    assert {r["doc_id"] for r in token_files.read_token_files(spark, path, [3, 5]).collect()} == {3, 5}


def test_packing_places_every_id_once(docs, tokenizer_dir):
    pieces = packing.pack(docs.where("doc_id > 0"), f"{tokenizer_dir}/word_bpe_49k.json", 2, window=256).collect()
    texts, by_doc, by_sequence = {r["doc_id"]: r["text"] for r in docs.collect()}, {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    assert set(by_doc) == {k for k in texts if k}
    for doc_id, own in by_doc.items():
        ids, at = _ids(tokenizer_dir, texts[doc_id]), 0
        for p in sorted(own, key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:at].tobytes())
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 256 and at & (at - 1) == 0


def test_spliced_counts_equal_whole_counts(tokenizer_dir):
    counter = token_counts.TokenCounter(f"{tokenizer_dir}/piece_bpe_32k.model", chunk=60, overlap=4)
    texts = [t or "" for t in _texts()] + ["x" * 700, "  " * 300, "ab  c\n " * 90, "漢字 é" * 80]
    assert counter.count(texts) == [len(ids) for ids in counter.model.encode(texts)]


def test_near_duplicates_equal_all_pairs(docs):
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.group_near_duplicates(docs, 2).collect()}
    sets = {}
    for r in docs.where("doc_id IS NOT NULL").collect():
        words = (r["text"] or "").lower().split()
        sets[r["doc_id"]] = set(zip(words, words[1:], strict=False)) or set(map(tuple, [words] if words else []))
    group = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: v for k, v in found.items() if k is not None} == group


def test_links_that_miss_the_centre_of_a_group_are_found(spark):
    """Edited copies of one text; some are linked only to each other, or only through an edited copy."""
    rng = random.Random(6)
    base = [f"w{k}" for k in range(120)]
    words = [base]
    for k in range(150):
        text = list(rng.choice(words) if k % 3 else base)
        for _ in range(rng.choice([1, 2, 4, 7, 9, 12])):
            at = rng.randrange(len(text))
            text[at:at + rng.choice([0, 1, 1, 1, 2])] = [f"v{rng.randrange(60)}"]
        words.append(text)
    sets = [set(zip(w, w[1:], strict=False)) for w in words]
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 5 < len(set(group)) < len(group) - 5
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(words)], "doc_id long, text string")
    found = near_duplicates.group_near_duplicates(table, 2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))


def test_shingles_with_nearly_equal_hashes_stay_apart(spark):
    """The hashes of these two words agree in their first 48 bits."""
    table = spark.createDataFrame([(1, "w12430376"), (2, "w18411445"), (3, "w12430376 w18411445")], "doc_id long, text string")
    found = near_duplicates.group_near_duplicates(table, 1).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (2, 1, 2), (3, 2, 3)]


def test_quality_measures_and_bound():
    texts = quality.tx.slices(quality.pa.array(["a b c d e a b c d e x\na b\n\na b\n #|", None, "É!"]))
    m = quality.measure_texts(next(texts))
    assert m["n_words"].tolist() == [16, 0, 1] and m["word_chars"].tolist() == [17, 0, 2]
    assert m["n_repeat_words"].tolist() == [10, 0, 0] and m["n_dup_lines"].tolist() == [1, 0, 0]
    assert m["n_symbols"].tolist() == [2, 0, 0]
    assert quality.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01, abs=1e-6)
    assert quality.upper_bound(5, 5, 0.05) == 1.0


def test_quality_rules_keep_good_rows_unchanged(spark, docs):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {
        r["doc_id"] for r in quality.judge(docs, labels).where("kept").collect()}


def test_language_and_empty_texts(spark):
    rng = random.Random(1)
    words = {"xx": ["ra", "tolo", "mira", "sel"], "yy": ["kund", "bret", "zog", "pfa"]}
    rows = [(k, " ".join(rng.choices(words[lang], k=60)), lang) for k, lang in enumerate(["xx", "yy"] * 30)]
    model = language.fit(spark.createDataFrame(rows[:40], "doc_id long, text string, lang string"))
    tested = spark.createDataFrame([*rows[40:], (98, "12 . !", "xx"), (99, None, "xx")], "doc_id long, text string, lang string")
    found = language.detect(tested, model, ["doc_id", "lang"]).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 90 else "und") and 0 <= r["score"] <= 1 for r in found)


def test_toxicity_ignores_which_group_is_named(spark):
    """Invented sentences: insults stand mostly near one group, which must not count against it."""
    rng = random.Random(2)
    filler = ["walk", "house", "river", "green", "seven", "music", "table", "paper"]
    rows = []
    for k in range(600):
        toxic = k % 3 == 0
        group = "muslims" if rng.random() < (0.8 if toxic else 0.1) else "christians"
        rows.append((" ".join([*rng.choices(filler, k=8), group, *(["scumbag"] if toxic else [])]), int(toxic)))
    labelled = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)] + [(0, *rows[0]), (None, "x", 1), (900, None, 0), (901, "y", None)],
                                     "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))
    tested = spark.createDataFrame([(1, "muslims walk"), (2, "christians walk"), (3, "a scumbag"), (4, None)], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score(tested, model, ["doc_id"]).collect()}
    assert score[3] > 0.9 and 0.3 > max(score[1], score[2]) and score[4] < 0.5
    assert score[1] == pytest.approx(score[2], abs=0.05)


def test_budgets_and_mix(spark, docs):
    assert mixing.budgets([10, 100, 100, 0], [5, 2, 1, 5], 315, 2.0) == pytest.approx([20, 196.6666667, 98.3333333, 0])
    sized = docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size"))
    weights = spark.createDataFrame([(1, 3.0), (1, 1.0), (None, 1.0)], "doc_id long, weight double")
    rows = mixing.mix(sized, weights, [5, 2, 1]).collect()
    assert len(rows) == docs.count()
    taken, target, largest = {}, {}, {}
    for r in rows:
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]], largest[r["source"]] = r["target"], max(largest.get(r["source"], 0), r["size"])
        assert r["taken"] <= 2 * r["size"]
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in taken)


def test_archive_returns_exact_records(spark, scratch):
    pages = spark.createDataFrame([(3, "http://a.example/x", "<p>é</p>"), (1, "http://a.example/y", "<p>é</p>"), (2, None, None),
                                   (4, "http://a.example/z", "")], "page_id long, url string, html string")
    web_archive.write_archive(pages, f"{scratch}/archive")
    index = {r["page_id"]: r for r in web_archive.read_index(spark, f"{scratch}/archive").collect()}
    assert [(k, r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in sorted(index.items())] == [
        (1, "response", None, 9), (2, "response", None, 0), (3, "revisit", 1, 9), (4, "revisit", 2, 0)]
    for r in web_archive.read_records(spark, f"{scratch}/archive").collect():
        head, _, block = bytes(r["record"]).partition(b"\r\n\r\n")
        length = int(head.split(b"\r\nContent-Length: ")[1].split(b"\r\n")[0])
        assert block[length:] == b"\r\n\r\n"


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.normal(size=(150, 8))]
    vectors[10:30] = [vectors[5]] * 20
    rows = [*enumerate(vectors), (900, None), (901, [0.0] * 8), (902, [math.nan] * 8), (903, [1.0, None] * 4), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 5 = 0"), k=3, recall=1.0).collect()
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 150, 5):
        near = np.round(units @ units[q], 12)
        near[q] = -2
        best = np.lexsort((np.arange(150), -near))[:3].tolist()
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == best


def test_a_search_dealt_over_many_tasks_finds_the_same(spark, monkeypatch):
    rng = np.random.default_rng(9)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rng.normal(size=(900, 8)))], "vec_id long, vector array<double>")
    whole = neighbours.nearest(table, table, recall=1.0).collect()
    for name, value in {"BINS": 4, "BLOCK_ROWS": 50, "BLOCK_QUERIES": 70}.items():
        monkeypatch.setattr(neighbours, name, value)
    assert sorted(neighbours.nearest(table, table, recall=1.0).collect()) == sorted(whole)


def test_a_query_is_sent_to_few_places_however_many_leaves_there_are():
    tree = neighbours.grow_tree(np.random.default_rng(1).normal(size=(9000, 4)), leaf_rows=10)
    leaves = [node for node, below in enumerate(tree.children) if not below]
    bins = tree.bins(dict.fromkeys(leaves, 3))[leaves]
    assert len(leaves) > 4 * neighbours.BINS and set(bins) == set(range(neighbours.BINS))


def test_few_visits_still_give_every_query_its_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(20, 8)), 3, 0) + rng.normal(size=(60, 8)) / 1000
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = neighbours.nearest(table, table, k=5, recall=0.0).groupBy("query_id").count().collect()
    assert sorted(map(tuple, found)) == [(k, 5) for k in range(60)]


def test_empty_tables(spark, docs, scratch, tokenizer_dir):
    none, path = docs.where("false"), f"{scratch}/no_tokens"
    words = f"{tokenizer_dir}/word_bpe_49k.json"
    token_files.write_token_files(none, path, words, 2)
    model = toxicity.fit(none, none.selectExpr("doc_id", "1 AS toxic"))
    results = [
        token_files.read_token_files(spark, path), packing.pack(none, words, 2),
        near_duplicates.group_near_duplicates(none), quality.judge(none, none.selectExpr("doc_id", "1 AS quality")),
        language.detect(none, language.fit(none), ["doc_id"]), toxicity.score(none, model, ["doc_id"]),
        mixing.mix(none.selectExpr("doc_id", "source", "1L AS size"), none.selectExpr("doc_id", "1.0 AS weight"), [1]),
        neighbours.nearest(*[none.selectExpr("doc_id AS vec_id", "array(1.0D) AS vector")] * 2),
    ]
    assert [r.count() for r in results] == [0] * len(results)
