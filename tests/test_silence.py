"""Alarms for groups whose rows stop arriving, batch by batch."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tablesentry.streaming.silence import SilenceAlarms

START = datetime(2026, 10, 1)


def _rows(spark, rows):
    """Rows of ``(group, arrival hour, hours since the event)``; no event time for None."""
    at = lambda hour: START + timedelta(hours=hour)
    data = [(g, None if age is None else at(hour - age), at(hour)) for g, hour, age in rows]
    return spark.createDataFrame(data, "place string, created_at timestamp, ingested_at timestamp")


def _alarms(job, spark):
    hours = lambda t: (t - START) / timedelta(hours=1)
    return sorted((r.place or "", hours(r.silent_since), hours(r.alarm_at)) for r in job.alarms(spark).collect())


def test_silence_is_reported_once_and_while_it_lasts(spark, tmp_path):
    job = SilenceAlarms(str(tmp_path / "a"), F.col("place"), "place")
    first = _rows(spark, [("x", 0, 1), ("y", 0, 1), (None, 1, 1), ("x", 12, 1), ("late", 3, 30)])
    second = _rows(spark, [("x", 13, 1), ("y", 13, 30), ("y", 13, -2), ("y", 13, None), ("x", 13, 1)])
    third = _rows(spark, [("x", 25, 1), ("y", 26, 0), ("y", 40, 0)])
    job.handle_batch(first, 0)
    assert _alarms(job, spark) == []
    job.handle_batch(second, 1)
    assert _alarms(job, spark) == [("y", 0, 12)]
    job.handle_batch(second, 1)
    job.handle_batch(third, 2)
    expected = [("", 1, 13), ("x", 25, 37), ("y", 0, 12), ("y", 26, 38)]
    assert _alarms(job, spark) == expected
    job.handle_batch(third, 2)
    assert _alarms(job, spark) == expected


def test_empty_batches_raise_nothing(spark, tmp_path):
    job = SilenceAlarms(str(tmp_path / "b"), F.col("place"), "place")
    job.handle_batch(_rows(spark, []), 0)
    job.handle_batch(_rows(spark, [("x", 0, None)]), 1)
    assert job.alarms(spark).isEmpty()
