from __future__ import annotations

import tempfile

from tablesentry.plans.monitor import MonitorState
from tablesentry.sources.audit_log import ensure_audit_table
from tablesentry.sources.storage import VersionedTable


def test_append_new_is_idempotent_and_replace_switches_version(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    table = VersionedTable(root, partition_by=("ds",))
    first = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "ds string, k int")
    table.append_new(first, ["ds", "k"])
    table.append_new(first, ["ds", "k"])
    assert table.read(spark).count() == 3
    more = spark.createDataFrame([("b", 3), ("b", 4)], "ds string, k int")
    written = table.append_new(more, ["ds", "k"])
    assert written.count() == 1
    assert sorted(r.k for r in table.read(spark).collect()) == [1, 2, 3, 4]
    table.replace(table.read(spark).where("k > 2"))
    assert sorted(r.k for r in table.read(spark).collect()) == [3, 4]
    assert table.current_path(spark).endswith("v000002")


def test_a_partitioned_table_without_rows_can_be_read(spark):
    table = VersionedTable(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table", partition_by=("ds",))
    none = spark.createDataFrame([], "ds string, k int")
    table.append_new(none, ["ds", "k"])
    table.append_new(none, ["ds", "k"])
    assert table.read(spark).count() == 0
    table.append_new(spark.createDataFrame([("007", 1)], "ds string, k int"), ["ds", "k"])
    assert [(r.ds, r.k) for r in table.read(spark).collect()] == [("007", 1)]


def test_the_audit_log_of_many_tables_is_stored_in_few_files(spark):
    state = MonitorState(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state")
    log = spark.range(0, 300, 1, 4).selectExpr(
        "'run' run_id", "'shop' dataset", "concat('t', id) table_name", "0L anomaly_count", "0L critical_count",
        "'[]' anomaly_details", "'' llm_explanation", "'2027-01-01T06:30:00+00:00' created_at",
    )
    ensure_audit_table(state.audit, log)
    assert len(state.audit.read(spark).inputFiles()) <= 4
    assert state.audit.read(spark).select("table_name").distinct().count() == 300


def test_appends_keep_the_layout_of_the_stored_version(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    by_table = VersionedTable(root, partition_by=("ds", "t"))
    by_table.replace(spark.createDataFrame([("a", "x", 1)], "ds string, t string, k int"))
    plain = VersionedTable(root)
    plain.append_new(spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "ds string, t string, k int"), ["ds", "t"])
    assert sorted(r.k for r in plain.read(spark).collect()) == [1, 2]
    plain.replace(plain.read(spark))
    plain.append(spark.createDataFrame([("c", "z", 3)], "ds string, t string, k int"))
    assert sorted((r.ds, r.k) for r in plain.read(spark).collect()) == [("a", 1), ("b", 2), ("c", 3)]
