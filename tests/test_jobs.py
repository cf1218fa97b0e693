from __future__ import annotations

import math

from pyspark.sql import functions as F

from tablesentry import jobs


def test_sample_is_repeatable_and_within_bounds(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    n = orders.count()
    first = jobs.sample_table(spark, sf0001)
    rows = first.count()
    assert abs(rows - 0.1 * n) <= max(10, 1.5 * math.sqrt(n))
    again = jobs.sample_table(spark, sf0001)
    key = ["order_id", "ingested_at"]
    assert sorted(tuple(r) for r in first.select(*key).collect()) == sorted(tuple(r) for r in again.select(*key).collect())
    assert first.exceptAll(orders).count() == 0


def test_sampled_profile_counts_whole_table(spark, sf0001):
    rows = jobs.profile_table_sampled(spark, sf0001).collect()
    total = spark.read.parquet(f"{sf0001}/shop_orders.parquet").count()
    assert {r.row_count for r in rows} == {total}
    assert len({r.sample_rows for r in rows}) == 1 and rows[0].sample_rows < total


def test_profile_by_day_keeps_missing_day_group(spark, sf0001):
    rows = jobs.profile_by_day(spark, sf0001).where(F.col("dt").isNull()).collect()
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    missing_days = orders.where("created_at IS NULL").count()
    if missing_days:
        assert {r.row_count for r in rows} == {missing_days}
        assert {r.null_rate for r in rows if r.column_name == "created_at"} == {1.0}


def test_writing_jobs_are_idempotent(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/schema_snapshots.parquet").count()
    snaps = jobs.schema_snapshot_append(spark, sf0001)
    added = snaps.count() - stored
    assert added == jobs.schema_snapshot(spark, sf0001).count()
    assert jobs.schema_snapshot_append(spark, sf0001).count() == stored + added
    history = jobs.profile_append(spark, sf0001).count()
    assert jobs.profile_append(spark, sf0001).count() == history
    log = spark.read.parquet(f"{sf0001}/dq_audit_log.parquet")
    appended = jobs.audit_append(spark, sf0001)
    new_rows = appended.count() - log.count()
    assert new_rows == jobs.audit_record(spark, sf0001).count()
    assert jobs.audit_append(spark, sf0001).count() == log.count() + new_rows
    assert log.exceptAll(appended).count() == 0


def test_audit_dedup_and_quarantine(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/dq_audit_log.parquet")
    deduped = jobs.audit_dedup(spark, sf0001)
    assert deduped.count() == log.distinct().count()
    checked = jobs.validate_requests(spark, sf0001)
    assert checked.count() == spark.read.parquet(f"{sf0001}/monitor_requests.parquet").count()
    assert checked.where("valid AND reason IS NOT NULL").count() == 0
    assert checked.where("NOT valid AND reason IS NULL").count() == 0


def test_outbox_rows_per_run_and_channel(spark, sf0001):
    outbox = jobs.alert_outbox(spark, sf0001)
    runs = jobs.report_summary(spark, sf0001).where("has_anomalies").count()
    assert outbox.count() == 2 * runs
    assert outbox.where("channel = 'slack' AND subject IS NOT NULL").count() == 0
    assert outbox.where("delivered IS NOT NULL").count() == 0
