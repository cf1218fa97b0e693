"""Loads are published or held back as a whole, each once."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablesentry.plans.publish import LoadGate

FIRST = date(2026, 10, 1)


def _loads(spark, sizes, no_mail=()):
    rows = [
        (i, None if day in no_mail and i % 4 == 0 else "a@example.org", float("nan"), datetime(2026, 10, 1, 23, 59) + timedelta(days=day))
        for day, size in enumerate(sizes)
        for i in range(size)
    ]
    return spark.createDataFrame(rows, "id int, email string, amount double, loaded timestamp")


def _verdicts(rows):
    return {(r.load_date - FIRST).days: (r.load_rows, r.distinct_rows, r.baseline_mean, r.verdict) for r in rows.collect()}


def test_bad_loads_are_held_and_leave_the_baseline(spark, tmp_path):
    gate = LoadGate(str(tmp_path / "gate"), "loaded", ["email"])
    table = _loads(spark, [20, 20, 20, 13, 60, 20, 20], no_mail=[5])
    early = table.where("loaded < '2026-10-04'")
    assert _verdicts(gate.run(early.union(early))) == {d: (40, 20, None, "published") for d in range(3)}
    expected = {
        **{d: (40, 20, None, "published") for d in range(3)},
        3: (13, 13, 20.0, "held"),
        4: (60, 60, 20.0, "published"),
        5: (20, 20, 30.0, "held"),
        6: (20, 20, 30.0, "held"),
    }
    assert _verdicts(gate.run(table)) == expected
    # Delivered again: nothing is judged or published twice.
    assert _verdicts(gate.run(table.union(table))) == expected
    assert gate.published(spark).count() == 120
    held = gate.quarantined(spark).groupBy("load_date").agg(F.count("*"), F.first("reason")).sort("load_date").collect()
    assert [tuple(r)[1:] for r in held] == [
        (13, "only 0.65 of the usual rows"),
        (20, "only 0.67 of the usual rows; email is missing too often"),
        (20, "only 0.67 of the usual rows"),
    ]


def test_stop_before_the_verdict_is_made_good(spark, tmp_path, monkeypatch):
    gate = LoadGate(str(tmp_path / "gate"), "loaded", ["email"])
    table = _loads(spark, [5, 6])
    with monkeypatch.context() as broken:
        broken.setattr(LoadGate, "_judge", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            gate.run(table)
    assert gate.verdicts(spark).isEmpty()
    gate.run(table)
    assert gate.published(spark).count() == 11


def test_empty_table_has_no_loads(spark, tmp_path):
    assert LoadGate(str(tmp_path / "gate"), "loaded", ["email"]).run(_loads(spark, [])).isEmpty()
