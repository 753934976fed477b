"""Quality cutoffs are proven signal by signal in every stratum."""

from __future__ import annotations

import random

import pytest

from stockflow.llm import quality


def _labelled(spark, strata):
    """Made-up measures: good texts are alike, bad ones are full of symbols; ``noisy`` good ones have odd word lengths."""
    rng, rows = random.Random(2), []
    for stratum, count, noisy in strata:
        for n in range(count):
            good = n % 5 > 0
            words = rng.randint(80, 120)
            odd = good and n % 2 == 1 and n < noisy
            rows.append((stratum, n % 2, good, words, words * (9 if odd else 5), 0 if good else rng.randint(20, 60), 0, 0,
                         words // 10, words * 7 // 10))
    return spark.createDataFrame(rows, "stratum string, half int, good boolean, " + ", ".join(f"{m} long" for m in quality.MEASURES))


def test_one_bad_signal_does_not_cost_a_stratum_its_others(spark):
    found = quality.fit_cutoffs(_labelled(spark, [("en", 2000, 0), ("de", 1200, 60), (None, 1200, 0), ("xx", 40, 0)]))
    assert set(found) == {"en", "de", None}
    assert all("symbols" in cutoffs and cutoffs["symbols"] < 0.15 for cutoffs in found.values())
    assert "long_words" in found["en"] and "long_words" not in found["de"]


@pytest.mark.parametrize("seed", range(2))
def test_steps_equal_the_rejections_of_their_cutoffs(spark, seed):
    rows = _labelled(spark, [("en", 1500 + seed, 0)])
    cutoffs = quality.fit_cutoffs(rows)["en"]
    measured = rows.where("half = 1").select("good", *(c.alias(k) for k, c in quality.signals().items())).collect()
    lost = [any(r[k] > c for k, c in cutoffs.items()) for r in measured if r["good"]]
    assert quality.upper_bound(sum(lost), len(lost), 0.05) <= 0.02


def test_no_labels(spark):
    assert quality.fit_cutoffs(_labelled(spark, [("en", 5, 0)]).limit(0)) == {}
