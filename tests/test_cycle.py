from __future__ import annotations

import json
import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tablesentry import jobs
from tablesentry.operators.schema_diff import SNAPSHOT_COLUMNS
from tablesentry.plans import cycle
from tablesentry.plans.backfill import backfill_audit
from tablesentry.plans.monitor import CheckedTable, MonitorState
from tablesentry.sources.audit_log import AUDIT_SCHEMA

FIRST = jobs.SWEEP.with_(run_time=datetime(2027, 1, 1, 6, 30, tzinfo=timezone.utc), as_of=date(2027, 1, 1))
SECOND = jobs.SWEEP.with_(run_time=datetime(2027, 1, 2, 6, 30, tzinfo=timezone.utc), as_of=date(2027, 1, 2))


def _start(spark):
    """A new state with made-up history: one capture of a table that has since gained a column."""
    state = MonitorState(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state")
    captured = datetime(2026, 12, 1, tzinfo=timezone.utc)
    snapshots = spark.createDataFrame(
        [("shop", "parcels", captured, 1, "weight", "double", "NULLABLE")],
        "dataset string, table_name string, captured_at timestamp, ordinal int, column_name string, data_type string, mode string",
    ).select(*SNAPSHOT_COLUMNS)
    cycle.start_state(spark, state, spark.createDataFrame([], AUDIT_SCHEMA), snapshots)
    parcels = spark.createDataFrame([(1.0, "x"), (None, "y"), (2.0, "z")], "weight double, label string")
    clean = spark.createDataFrame([(1,), (2,)], "id int")
    return state, [CheckedTable("shop", "parcels", parcels), CheckedTable("shop", "clean", clean)]


def _stored(spark, state):
    tables = (state.audit, state.outbox, state.snapshots, state.night_reports)
    return [sorted(map(str, t.read(spark).collect())) for t in tables]


def test_each_night_reads_what_earlier_nights_wrote(spark):
    state, tables = _start(spark)
    first = {r.table_name: r for r in cycle.run_night(spark, tables, FIRST, state).collect()}
    second = {r.table_name: r for r in cycle.run_night(spark, tables, SECOND, state).collect()}
    # The missing weight and the new column; the second night finds the new column in its baseline.
    assert (first["parcels"].anomaly_count, second["parcels"].anomaly_count) == (2, 1)
    assert first["parcels"].previous_run_id is None and first["clean"].baseline_at is None
    assert (second["parcels"].previous_run_id, second["parcels"].previous_count) == ("qc_20270101_063000", 2)
    assert second["clean"].baseline_at is not None and second["clean"].previous_run_id is None


@pytest.mark.parametrize("stopped_at", ["write_side_effects", "store_captures"])
def test_a_rerun_after_a_stop_completes_the_night_once(spark, monkeypatch, stopped_at):
    undisturbed, tables = _start(spark)
    cycle.run_night(spark, tables, FIRST, undisturbed)
    state, tables = _start(spark)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(cycle, stopped_at, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            cycle.run_night(spark, tables, FIRST, state)
    cycle.run_night(spark, tables, FIRST, state)
    cycle.run_night(spark, tables, FIRST, state)
    assert _stored(spark, state) == _stored(spark, undisturbed)


def test_catalog_check_covers_unregistered_and_session_tables(spark, sf0001):
    found = {r.table_name: r for r in jobs.monitor_catalog(spark, sf0001, ("shop_products", "nation")).collect()}
    assert found["shop_products"].registered and not found["nation"].registered
    assert (found["nation"].row_count, found["nation"].column_count, found["nation"].anomaly_count) == (25, 3, 0)
    alone = jobs.monitor_catalog(spark, sf0001, ("shop_products",)).first()
    assert alone == found["shop_products"]


def test_any_table_can_be_profiled_and_monitored(spark, sf0001):
    table = ("ecommerce", "shop_products")
    profiled = jobs.profile_table(spark, sf0001, table=table)
    assert {r.table_name for r in profiled.collect()} == {"shop_products"}
    result = jobs.monitor_table(spark, sf0001, table=table).first()
    assert result.table == "ecommerce.shop_products"
    log = jobs.recent_reports(spark, sf0001, *table, written_by="monitor_table").first()
    assert (log.run_id, log.anomaly_count) == (result.run_id, result.anomalies_found)


def test_backfill_applies_every_rule_to_each_day(spark):
    # Made-up parcels: ten a day, one absurd weight on 3 March, no rows on 5 March.
    rows = [
        (datetime(2026, 3, day, 12, tzinfo=timezone.utc), 9000.0 if (day, i) == (3, 0) else 1.0 + i)
        for day in (1, 2, 3, 4, 6)
        for i in range(10)
    ]
    parcels = spark.createDataFrame(rows, "created_at timestamp, weight double")
    captures = [
        ("shop", "parcels", datetime(2026, 3, day, 6, tzinfo=timezone.utc), i + 1, name, "double", "NULLABLE")
        for day, names in ((1, ["weight"]), (4, ["weight", "height"]))
        for i, name in enumerate(names)
    ]
    snapshots = spark.createDataFrame(
        captures,
        "dataset string, table_name string, captured_at timestamp, ordinal int, column_name string, data_type string, mode string",
    )
    table = CheckedTable("shop", "parcels", parcels, "created_at")
    audit = backfill_audit(spark, [table], snapshots, date(2026, 3, 1), date(2026, 3, 6), jobs.SWEEP)
    found = {r.created_at[:10]: [f["type"] for f in json.loads(r.anomaly_details)] for r in audit.collect()}
    # Each day is checked on the next morning.
    assert found == {"2026-03-04": ["iqr_outlier"], "2026-03-05": ["schema_change"], "2026-03-06": ["volume_drift"]}


def test_backfill_checks_schemas_of_tables_without_dates(spark):
    # Made-up captures: a column appears on the second day.
    capture = lambda day, names: [("d", "t", f"2026-03-0{day} 01:00:00", i + 1, n, "bigint", "NULLABLE") for i, n in enumerate(names)]
    rows = capture(1, ["a"]) + capture(2, ["a", "b"])
    snapshots = spark.createDataFrame(rows, "dataset string, table_name string, at string, ordinal int, column_name string, data_type string, mode string")
    snapshots = snapshots.withColumn("captured_at", F.to_timestamp("at")).drop("at")
    table = CheckedTable("d", "t", spark.range(3), None)
    audit = backfill_audit(spark, [table], snapshots, date(2026, 3, 1), date(2026, 3, 4), jobs.SWEEP).collect()
    assert [(r.created_at[:10], r.anomaly_count) for r in audit] == [("2026-03-03", 1)]


def test_nights_over_the_history_of_many_tables_keep_it_in_few_files(spark):
    state = MonitorState(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state")
    # Made-up history: one clean run of each of 200 tables, and one capture of each.
    names = spark.range(0, 200, 1, 4).selectExpr("'shop' dataset", "concat('t', id) table_name")
    audit = names.selectExpr(
        "'qc_1' run_id", "*", "0L anomaly_count", "0L critical_count", "'[]' anomaly_details", "'' llm_explanation",
        "'2026-12-01T06:30:00+00:00' created_at",
    )
    captures = names.selectExpr("*", "timestamp'2026-12-01' captured_at", "1 ordinal", "'id' column_name", "'int' data_type", "'NULLABLE' mode")
    cycle.start_state(spark, state, audit, captures)
    report = cycle.run_night(spark, [CheckedTable("shop", "t7", spark.createDataFrame([(1,)], "id int"))], FIRST, state).first()
    assert report.previous_run_id == "qc_1" and report.baseline_at is not None
    assert len(state.audit.read(spark).inputFiles()) < 20 and len(state.snapshots.read(spark).inputFiles()) < 20
