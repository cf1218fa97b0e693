from __future__ import annotations

import json

from pyspark.sql import functions as F

from tablesentry import jobs
from tablesentry.config import CheckConfig
from tablesentry.plans.monitor import MonitorState


def test_sweep_audits_once_and_gate_summarises(spark, sf0001):
    first = {(r.dataset, r.table_name): r for r in jobs.monitor_tables(spark, sf0001).collect()}
    assert first[("marketing", "email_sends")].status == "failed"
    assert first[("marketing", "email_sends")].anomaly_count is None
    checked = [r for r in first.values() if r.status == "checked"]
    assert len(checked) == 4 and {r.run_id for r in first.values()} == {"qc_20270101_063000"}
    state = MonitorState.for_warehouse(spark, sf0001, "monitor_tables")
    audit = state.audit.read(spark).where(F.col("run_id") == "qc_20270101_063000")
    with_findings = [r for r in checked if r.anomaly_count > 0]
    assert audit.count() == len(with_findings)
    again = {(r.dataset, r.table_name): r for r in jobs.monitor_tables(spark, sf0001).collect()}
    assert state.audit.read(spark).where(F.col("run_id") == "qc_20270101_063000").count() == len(with_findings)
    assert {k: (r.anomaly_count, r.critical_count) for k, r in again.items()} == {
        k: (r.anomaly_count, r.critical_count) for k, r in first.items()
    }
    outbox = state.outbox.read(spark).where(F.col("run_id") == "qc_20270101_063000")
    assert outbox.count() == 2 * len(with_findings)
    gate = jobs.quality_gate(spark, sf0001).first()
    assert gate.tables_checked == 4 and gate.tables_failed == 1 and gate.verdict == "failed"
    assert gate.total_critical == sum(r.critical_count for r in checked)
    by_ds = {r.dataset: r for r in jobs.quality_gate_by_dataset(spark, sf0001).collect()}
    assert by_ds["marketing"].tables_failed == 1


def test_monitor_table_record(spark, sf0001):
    row = jobs.monitor_table(spark, sf0001).first()
    assert row.table == "ecommerce.shop_orders" and row.run_id == "qc_20270101_063000"
    assert row.anomalies_found == len(row.anomalies)
    assert row.critical_count == sum(1 for a in row.anomalies if a.severity == "critical")
    if row.anomalies_found:
        assert set(row.alert_channels) == {"slack", "email"}
        assert "ecommerce.shop_orders" in row.llm_explanation.split("\n")[0]
    volume = [a for a in row.anomalies if a.anomaly_type == "volume_drift"]
    assert all(a.column_name is None for a in volume)


def test_audit_records_keep_null_columns(spark, sf0001):
    records = jobs.audit_record(spark, sf0001).collect()
    assert records and all(r.created_at == "2027-01-01T06:30:00+00:00" for r in records)
    for r in records:
        details = json.loads(r.anomaly_details)
        assert len(details) == r.anomaly_count
        assert all(set(d) == {"type", "col", "desc", "severity"} for d in details)


def test_detection_order_and_positions(spark, sf0001):
    cfg = CheckConfig(run_time="2027-01-01T06:30:00+00:00", as_of="2027-01-01")
    rows = jobs.detect_anomalies(spark, sf0001, cfg).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    orders = [r.check_order for r in rows]
    assert orders == sorted(orders)
    schema_rows = [r for r in rows if r.anomaly_type == "schema_change"]
    assert all(r.metric_value is None and r.threshold is None for r in schema_rows)


def test_senders_record_outcomes_per_channel(spark, sf0001):
    cfg = CheckConfig(run_time="2027-01-02T06:30:00+00:00", as_of="2027-01-02")
    calls = spark.sparkContext.accumulator(0)

    def chat(subject, payload):
        calls.add(1)
        return json.loads(payload)["text"].startswith("[")

    def mail(subject, payload):
        # Made-up sender stub: the mail relay is down.
        calls.add(1)
        raise ConnectionError("relay unavailable")

    row = jobs.monitor_table(spark, sf0001, cfg, senders={"slack": chat, "email": mail}).first()
    if row.anomalies_found:
        assert row.alert_channels == {"slack": True, "email": False}
        sent = calls.value
        again = jobs.monitor_table(spark, sf0001, cfg, senders={"slack": chat, "email": mail}).first()
        assert again.alert_channels == {"slack": True, "email": False}
        assert calls.value == sent
