from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tablesentry.operators.checks import (
    iqr_anomalies,
    low_cardinality_flags,
    null_flags,
    null_rate_anomalies,
    zscore_anomalies,
)
from tablesentry.operators.schema_diff import (
    baseline_schema_latest,
    schema_added,
    schema_changes,
    schema_history_changes,
    schema_removed,
    schema_type_changes,
)
from tablesentry.operators.volume import daily_row_counts, volume_drift, volume_drift_daily, volume_ratio

PROFILE = (
    "ordinal int, column_name string, null_rate double, cardinality long, mean double, std double, "
    "min_val double, max_val double, p25 double, p75 double"
)


def test_missing_shares_are_graded_per_column(spark):
    shares = {"sku": 0.0, "weight_kg": 0.0712, "category": 0.6, "stock": 0.011}
    rows = [(i, name, share, 7, *[None] * 6) for i, (name, share) in enumerate(shares.items(), 1)]
    found = null_rate_anomalies(spark.createDataFrame(rows, PROFILE)).collect()
    assert [(r.column_name, r.severity, r.threshold) for r in found] == [("weight_kg", "medium", 0.05), ("category", "critical", 0.2)]


def test_null_bounds_are_inclusive_and_flags_strict(spark):
    rates = [0.0499, 0.05, 0.0501, 0.1999, 0.2]
    rows = [(i + 1, f"c{i}", r, 1, None, None, None, None, None, None) for i, r in enumerate(rates)]
    prof = spark.createDataFrame(rows, PROFILE)
    graded = {r.column_name: r.severity for r in null_rate_anomalies(prof).collect()}
    assert graded == {"c1": "medium", "c2": "medium", "c3": "medium", "c4": "critical"}
    flagged = {r.column_name for r in null_flags(prof).collect()}
    assert flagged == {"c2", "c3", "c4"}
    message = {r.column_name: r.message for r in null_flags(prof).collect()}["c2"]
    assert "5.0%" in message


def _weights():
    """Profile row of a made-up column with quartiles 12 and 20, so fences at 0 and 32."""
    return (4, "weight_kg", 0.1, 60, 15.0, 4.0, 9.0, 37.0, 12.0, 20.0)


def test_value_above_the_upper_fence(spark):
    rows = iqr_anomalies(spark.createDataFrame([_weights()], PROFILE)).collect()
    assert [(r.column_name, r.severity, r.metric_value, r.threshold) for r in rows] == [("weight_kg", "low", 37.0, 32.0)]
    assert "0.00" in rows[0].description and "32.00" in rows[0].description


def test_iqr_edges(spark):
    rows = [
        (1, "on_fence", 0.0, 9, 50.0, 10.0, 10.0, 90.0, 40.0, 60.0),
        (2, "low_only", 0.0, 9, 50.0, 10.0, 0.0, 80.0, 40.0, 60.0),
        (3, "flag01", 0.0, 2, 0.1, 0.3, 0.0, 1.0, 0.0, 0.0),
        (4, "flat", 0.0, 1, 5.0, 0.0, 5.0, 5.0, 5.0, 5.0),
        (5, "no_std", 0.0, 1, 5.0, None, 5.0, 5.0, 5.0, 5.0),
    ]
    found = {r.column_name: r for r in iqr_anomalies(spark.createDataFrame(rows, PROFILE)).collect()}
    assert set(found) == {"low_only", "flag01"}
    assert (found["low_only"].metric_value, found["low_only"].threshold) == (80.0, 90.0)


def test_zscore_and_low_cardinality(spark):
    prof = spark.createDataFrame([_weights()], PROFILE)
    z = {r.column_name: r for r in zscore_anomalies(prof).collect()}
    assert set(z) == {"weight_kg"} and z["weight_kg"].z_high == 5.5
    rows = [(1, "a", 0.0, 0, None, None, None, None, None, None), (2, "b", 0.0, 4, None, None, None, None, None, None)]
    rows.append((3, "c", 0.0, 6, None, None, None, None, None, None))
    low = {r.column_name for r in low_cardinality_flags(spark.createDataFrame(rows, PROFILE)).collect()}
    assert low == {"a", "b"}


def _events(spark, per_day: dict[date, int]):
    rows = []
    for day, n in per_day.items():
        for i in range(n):
            rows.append((datetime(day.year, day.month, day.day, 12, i % 60, tzinfo=timezone.utc),))
    rows.append((None,))
    return spark.createDataFrame(rows, "created_at timestamp")


def test_daily_counts_and_whole_table_ratio(spark):
    per_day = {date(2026, 12, d): 10 for d in range(20, 32)}
    per_day[date(2027, 1, 5)] = 4
    df = _events(spark, per_day)
    daily = daily_row_counts(df, "created_at", date(2027, 1, 1), 7)
    got = {r.dt: r.row_count for r in daily.collect()}
    assert min(got) == date(2026, 12, 25) and got[date(2027, 1, 5)] == 4 and len(got) == 8
    keyed = daily.select(F.lit("t").alias("table_name"), "*")
    current = spark.createDataFrame([("t", 125)], "table_name string, current_rows long")
    ratio = volume_ratio(keyed, current, ["table_name"]).first()
    assert ratio.days == 8 and ratio.mean_daily == 74 / 8
    drift = volume_drift(volume_ratio(keyed, current, ["table_name"]), 7).collect()
    assert [r.severity for r in drift] == ["high"]


def test_ratio_bounds_are_strict(spark):
    daily = spark.createDataFrame([("t", date(2027, 1, d), 10) for d in (1, 2, 3)], "table_name string, dt date, row_count long")
    for rows, expected in ((7, []), (20, []), (6, ["critical"]), (21, ["high"])):
        current = spark.createDataFrame([("t", rows)], "table_name string, current_rows long")
        got = [r.severity for r in volume_drift(volume_ratio(daily, current, ["table_name"]), 7).collect()]
        assert got == expected, rows
    short = spark.createDataFrame([("t", date(2027, 1, d), 10) for d in (1, 2)], "table_name string, dt date, row_count long")
    current = spark.createDataFrame([("t", 1)], "table_name string, current_rows long")
    assert volume_ratio(short, current, ["table_name"]).first().ratio is None


def test_day_by_day_drift_finds_drop_spike_and_outage(spark):
    counts = {date(2026, 12, d): 100 for d in range(1, 29)}
    counts[date(2026, 12, 10)] = 40
    counts[date(2026, 12, 15)] = 300
    del counts[date(2026, 12, 20)]
    counts[date(2026, 12, 25)] = 70
    df = spark.createDataFrame(list(counts.items()), "dt date, day_rows long")
    found = {r.dt: r for r in volume_drift_daily(df, date(2026, 12, 28), 7).collect()}
    assert found[date(2026, 12, 10)].severity == "critical"
    assert found[date(2026, 12, 15)].severity == "high"
    assert found[date(2026, 12, 20)].day_rows == 0 and found[date(2026, 12, 20)].ratio == 0
    assert date(2026, 12, 25) not in found
    assert min(found) >= date(2026, 12, 4)


SNAP = "dataset string, table_name string, captured_at timestamp, ordinal int, column_name string, data_type string, mode string"


def _snap(spark, rows):
    return spark.createDataFrame(rows, SNAP)


def test_schema_added_removed_and_same(spark):
    t0 = datetime(2026, 1, 1, tzinfo=timezone.utc)

    def schema(names, ts=t0):
        return [("ds", "t", ts, i + 1, n, "string", "NULLABLE") for i, n in enumerate(names)]

    cur = _snap(spark, schema(["a", "b", "c"])).drop("captured_at")
    base = _snap(spark, schema(["a", "b"])).drop("captured_at")
    assert [r.column_name for r in schema_added(cur, base).collect()] == ["c"]
    removed = schema_removed(base, cur).collect()
    assert [(r.column_name, r.severity) for r in removed] == [("c", "critical")]
    assert schema_changes(base, base).count() == 0


def test_schema_names_compare_exactly_and_types(spark):
    t0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    base = _snap(spark, [("ds", "t", t0, 1, "email", "string", "NULLABLE"), ("ds", "t", t0, 2, "n", "int", "NULLABLE")])
    cur = _snap(spark, [("ds", "t", t0, 1, "Email", "string", "NULLABLE"), ("ds", "t", t0, 2, "n", "bigint", "NULLABLE")])
    changes = {(r.column_name, r.change) for r in schema_changes(cur, base).collect()}
    assert changes == {("Email", "added"), ("email", "removed")}
    types = [(r.column_name, r.old_type, r.new_type) for r in schema_type_changes(cur, base).collect()]
    assert types == [("n", "int", "bigint")]


def test_baseline_and_history(spark):
    t1 = datetime(2026, 9, 1, tzinfo=timezone.utc)
    t2 = datetime(2026, 12, 1, tzinfo=timezone.utc)
    t3 = datetime(2027, 2, 1, tzinfo=timezone.utc)
    rows = [
        ("ds", "t", t1, 1, "a", "string", "NULLABLE"),
        ("ds", "t", t1, 2, "b", "string", "NULLABLE"),
        ("ds", "t", t2, 1, "a", "string", "NULLABLE"),
        ("ds", "t", t2, 2, "c", "string", "NULLABLE"),
        ("ds", "t", t2, 2, "c", "string", "NULLABLE"),
        ("ds", "t", t3, 1, "z", "string", "NULLABLE"),
    ]
    snaps = _snap(spark, rows)
    base = baseline_schema_latest(snaps, datetime(2027, 1, 1, 6, 30, tzinfo=timezone.utc)).collect()
    assert sorted(r.column_name for r in base) == ["a", "c"]
    hist = {(r.captured_at.month, r.column_name, r.change) for r in schema_history_changes(snaps).collect()}
    assert hist == {(12, "c", "added"), (12, "b", "removed"), (2, "z", "added"), (2, "a", "removed"), (2, "c", "removed")}
