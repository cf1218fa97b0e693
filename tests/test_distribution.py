"""Distances between the distributions of consecutive weeks, against plain sums over all values."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from tablesentry.operators.distribution import distribution_drift, weekly_values


def _distances(now, before):
    points = sorted({*now, *before})
    gaps = [abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in before) / len(before)) for x in points]
    return max(gaps), sum(g * (b - a) for g, a, b in zip(gaps, points, points[1:]))


def test_matches_plain_sums(spark):
    rng, monday = random.Random(4), date(2026, 9, 28)
    weeks = {0: [rng.gauss(0, 1) for _ in range(150)], 1: [rng.choice([-1.0, 1.0]) for _ in range(90)], 3: [5.0] * 3 + [7.5], 4: [7.5, 5.0] + [5.0] * 2}
    odd = [None, float("nan"), float("inf")]
    rows = [(v, "x", datetime(2026, 9, 28, 23, 30) + timedelta(days=7 * w + i % 7)) for w, vs in weeks.items() for i, v in enumerate([*vs, *odd])]
    rows += [(None, "x", datetime(2026, 10, 12)), (9.0, "x", None)]
    table = spark.createDataFrame(rows, "price double, kind string, made timestamp")
    got = {(r.week - monday).days // 7: r for r in distribution_drift([weekly_values(table, "shop", "t", "made")]).collect()}
    assert sorted(got) == [1, 3, 4]
    for week, before in ((1, 0), (3, 1), (4, 3)):
        r, now, then = got[week], weeks[week], weeks[before]
        assert (r.prev_week - monday).days == 7 * before
        assert (r.value_count, r.prev_count) == (len(now), len(then))
        assert (r.ks_distance, r.wasserstein) == pytest.approx(_distances(now, then))
        assert r.mean_change == pytest.approx(sum(now) / len(now) - sum(then) / len(then))
    assert (got[4].ks_distance, got[4].wasserstein) == (0.0, 0.0)
