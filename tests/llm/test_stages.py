"""Pipeline stages keep the documents' columns, whatever their names."""

from __future__ import annotations

from collections import Counter

from stockflow.llm import stages

CLASHING = ["rows", "_id", "copies", "copy", "doc", "size"]


def test_stages_carry_columns_with_clashing_names(spark, scratch):
    text = " ".join(f"word{k}" for k in range(40))
    # Made up for the test: a copy, a repeated row, a row without an id and one without a text.
    rows = [(1, text, "a"), (2, text, "a"), (3, "some other words " * 9, "a"), (3, "some other words " * 9, "a"), (None, "x y z", None),
            (5, None, "b")]
    docs = spark.createDataFrame([(*r, *(f"{name}{r[0]}" for name in CLASHING)) for r in rows],
                                 "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/stages/labels.parquet")

    single = stages.one_of_each_group(spark, docs, f"{scratch}/stages")
    assert single.columns == docs.columns
    assert Counter(r["doc_id"] for r in single.collect()) == Counter([1, 3, None, 5])

    mixed = stages.mixed(spark, single, f"{scratch}/stages")
    assert mixed.columns == docs.columns
    for r in [*single.collect(), *mixed.collect()]:
        assert [r[c] for c in CLASHING] == [f"{c}{r['doc_id']}" for c in CLASHING]
