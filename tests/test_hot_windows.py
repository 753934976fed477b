"""The best products of trailing windows are found without a row for every product and window."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pandas as pd

from stockflow.streaming.jobs import _best_in_windows, hot_products


def test_a_partition_hands_on_only_its_best():
    # Made up for the test: 5,000 products that all sell every third day, cut into parts anywhere.
    rows = pd.DataFrame([(day, n, n % 97 + day) for n in range(5000) for day in range(0, 30, 3)], columns=["day", "product_id", "units"])
    parts = [rows[k:k + 7001] for k in range(0, len(rows), 7001)]
    best = pd.concat(_best_in_windows(iter(parts), 27, 10, 7))
    assert len(best) == 28 * 10
    totals = Counter()
    for day, n, units in rows.itertuples(index=False):
        totals.update({(end, n): units for end in range(day, min(day + 7, 28))})
    for end in range(28):
        want = sorted(((-u, n) for (e, n), u in totals.items() if e == end))[:10]
        assert [(-u, n) for u, n in best[best["end"] == end][["units", "product_id"]].itertuples(index=False)] == want


def test_windows_rank_products_of_all_partitions(spark):
    rng, first = random.Random(2), dt.date(2024, 2, 25)
    daily = [(first + dt.timedelta(days=d), n, rng.randint(-3, 5)) for n in range(40) for d in range(12) if rng.random() < 0.4 or n == d == 0]
    got = {(r["window_end_day"], r["rank"]): (r["product_id"], r["units_sold"])
           for r in hot_products(spark.createDataFrame(daily, "day date, product_id long, units long"), top=3).collect()}
    want, last = {}, max(d for d, _, _ in daily)
    for k in range((last - first).days + 1):
        end, sums = first + dt.timedelta(days=k), Counter()
        for d, n, units in daily:
            if 0 <= (end - d).days < 7:
                sums[n] += units
        want |= {(end, rank): found for rank, found in enumerate(sorted(sums.items(), key=lambda x: (-x[1], x[0]))[:3], 1)}
    assert got == want
