"""Changes of level: the search against trying every split, and a planted change."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import combinations
from statistics import median

from tablesentry.operators.levels import level_starts, volume_change_points


def _cheapest(counts, shortest):
    def distance(part):
        middle = median(part)
        return sum(abs(c - middle) for c in part)

    options = []
    for changes in range(len(counts) // shortest):
        for starts in combinations(range(shortest, len(counts)), changes):
            bounds = [0, *starts, len(counts)]
            parts = [counts[a:b] for a, b in zip(bounds, bounds[1:])]
            if all(len(p) >= shortest for p in parts):
                # Five times the cost, so that all numbers are exact.
                cost = 5 * sum(map(distance, parts)) + changes * distance(counts)
                options.append((cost, changes, list(starts)))
    return min(options)[2]


def test_search_finds_the_cheapest_of_all_splits():
    rng = random.Random(3)
    for _ in range(150):
        steps = [rng.choice([0, 2, 9]) for _ in range(4)]
        counts = [steps[i // 4] + rng.randint(0, 2) for i in range(rng.randint(6, 16))]
        assert level_starts(counts, 3) == _cheapest(counts, 3)


def test_short_or_constant_series_have_one_level():
    assert level_starts([1] * 6 + [9] * 7) == []
    assert level_starts([4] * 40) == []


def test_lasting_change_is_dated_and_spike_ignored(spark):
    start = date(2026, 1, 1)
    counts = {i: 100 if i < 20 else 200 for i in range(40)} | {5: 900, 30: 0}
    rows = [("shop", "sales", start + timedelta(i), n) for i, n in counts.items() if n]
    rows += [("shop", "sales", date(2026, 3, 1), 7), ("shop", "quiet", start, 3)]
    daily = spark.createDataFrame(rows, "dataset string, table_name string, dt date, day_rows bigint")
    found = volume_change_points(daily, start + timedelta(39)).collect()
    changes = [tuple(r) for r in found if r.table_name == "sales"]
    assert changes == [("shop", "sales", start + timedelta(20), 100.0, 200.0)]
