"""Days on which a table's daily volume moves to a lasting new level.

The series of daily counts is cut into levels so that the counts lie close to their level's median, while every further
level has its price. A single spike or outage costs less than a level of its own.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date, timedelta
from fractions import Fraction
from statistics import median

import pandas as pd
from pyspark.sql import DataFrame

#: Fewest days of a level, and the price of a change as a share of the whole series' distance from its median.
SHORTEST, CHANGE_PRICE = 7, Fraction(1, 5)


def _costs(counts: Sequence[int]):
    """For each beginning of ``counts``, the sum of its distances from its median."""
    ordered: list[int] = []
    total = low = 0  # low: sum of the smaller half, without the middle one
    for size, count in enumerate(counts):
        half, at = size // 2, bisect_right(ordered, count)
        ordered.insert(at, count)
        total += count
        if at < half:
            low += count - ordered[half]
        if size % 2:
            low += ordered[half]
            yield total - 2 * low
        else:
            yield total - 2 * low - ordered[half]


def level_starts(counts: Sequence[int], shortest: int = SHORTEST, price: Fraction = CHANGE_PRICE) -> list[int]:
    """Positions at which the cheapest split starts a new level; of equal ones, that with fewer and earlier changes.

    The best split of the days from each position on is found from the last one back. Costs are whole numbers, so
    ties are exact.
    """
    n = len(counts)
    if n < 2 * shortest:
        return []
    *_, whole = _costs(counts)
    change = price.numerator * whole
    best: dict[int, tuple[int, int, int]] = {n: (-change, -1, n)}  # cost, changes, start of the next level
    for start in range(n - shortest, -1, -1):
        found = None
        for end, cost in enumerate(_costs(counts[start:]), start + 1):
            if end - start >= shortest and end in best:
                rest, changes, _ = best[end]
                option = (price.denominator * cost + change + rest, changes + 1, end)
                found = option if found is None else min(found, option)
        if found:
            best[start] = found
    starts, at = [], best[0][2]
    while at < n:
        starts.append(at)
        at = best[at][2]
    return starts


def volume_change_points(daily: DataFrame, until: date, shortest: int = SHORTEST, price: Fraction = CHANGE_PRICE) -> DataFrame:
    """Changes of level per table: the new level's first day and both levels' medians.

    ``daily`` has ``(dataset, table_name, dt, day_rows)``; days without a row count as empty, up to ``until``. One task
    takes one table's series, which has a row per calendar day whatever the table's size.
    """

    def changes(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        by_day = dict(zip(days["dt"], days["day_rows"].tolist()))
        first = min(by_day)
        counts = [by_day.get(first + timedelta(i), 0) for i in range((until - first).days + 1)]
        bounds = [0, *level_starts(counts, shortest, price), len(counts)]
        levels = [float(median(counts[a:b])) for a, b in zip(bounds, bounds[1:])]
        rows = [(*key, first + timedelta(at), *pair) for at, pair in zip(bounds[1:-1], zip(levels, levels[1:]))]
        return pd.DataFrame(rows, columns=["dataset", "table_name", "changed_on", "level_before", "level_after"])

    schema = "dataset string, table_name string, changed_on date, level_before double, level_after double"
    return daily.where(daily["dt"] <= until).groupBy("dataset", "table_name").applyInPandas(changes, schema)
