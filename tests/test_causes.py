"""Segments that explain missing values, against trying every segment."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tablesentry.operators.causes import missing_value_causes

COLUMNS = ["channel", "status", "test", "note", "spend"]


def _best(rows, column, attributes):
    at = {c: i for i, c in enumerate(COLUMNS)}
    lost = [r for r in rows if r[at[column]] is None or r[at[column]] != r[at[column]]]
    found = []
    for size in (1, 2, 3):
        for fixed in combinations([a for a in attributes if a != column], size):
            for values in {tuple(r[at[a]] for a in fixed) for r in rows}:
                inside = lambda r: tuple(r[at[a]] for a in fixed) == values
                n, m = sum(map(inside, rows)), sum(map(inside, lost))
                share = Fraction(len(lost), len(rows))
                explained = (m - n * share) / (len(lost) * (1 - share))
                text = lambda v: str(v).lower() if isinstance(v, bool) else v
                segment = [a if v is None else f"{a}={text(v)}" for a, v in zip(fixed, values)]
                found.append((-explained, size, -n, segment, m))
    explained, _, n, segment, m = min(found)
    return (column, segment, -n, m, pytest.approx(float(-explained))) if explained < 0 else None


def test_matches_trying_every_segment(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        channel, status, test = rng.choice(["mail", "Mail", "web", None]), rng.choice(["draft", "on", ""]), rng.choice([True, False, None])
        gone = (channel == "mail" and status == "draft") or rng.random() < 0.04
        rows.append((channel, status, test, f"note {i}", None if gone else float("nan") if rng.random() < 0.02 else 1.5))
    df = spark.createDataFrame(rows, "channel string, status string, test boolean, note string, spend double")
    got = {r.column_name: tuple(r) for r in missing_value_causes(df).collect()}
    want = [_best(rows, c, ["channel", "status", "test"]) for c in ("channel", "test", "spend")]
    assert got == {w[0]: w for w in want if w}
    assert got["spend"][1] == ["channel=mail", "status=draft"]


def test_no_rows_for_full_or_empty_columns(spark):
    rows = [("a", None, 1), ("b", None, 2)]
    df = spark.createDataFrame(rows, "kind string, gone string, n int")
    assert missing_value_causes(df).isEmpty()
    assert missing_value_causes(df.limit(0)).isEmpty()
