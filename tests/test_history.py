from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from tablesentry.operators import alerts, explain, history
from tablesentry.plans.monitor import explain_runs
from tablesentry.sources.audit_log import AUDIT_SCHEMA, audit_runs, dedup_audit
from tablesentry.sources.storage import VersionedTable

KEYS = ["dataset", "table_name", "run_id", "created_at"]


def _details(*findings):
    return json.dumps([{"type": t, "col": c, "desc": d, "severity": s} for t, c, d, s in findings])


# Made-up audit rows: a repeated insert, a clean run, a run with a null column,
# created_at text whose order differs from time order, a long explanation.
AUDIT = [
    ("qc_20261201_063000", "ds", "t1", 2, 1,
     _details(("null_rate", "a", "a is 30% missing", "critical"), ("iqr_outlier", "b", "b outliers", "low")),
     "text one", "2026-12-01T06:30:00+00:00"),
    ("qc_20261201_063000", "ds", "t1", 2, 1,
     _details(("null_rate", "a", "a is 30% missing", "critical"), ("iqr_outlier", "b", "b outliers", "low")),
     "text one", "2026-12-01T06:30:00+00:00"),
    ("qc_20261202_063000", "ds", "t1", 0, 0, "[]", "all clear", "2026-12-02T06:30:00.5+00:00"),
    ("qc_20261202_063000", "ds", "t1", 1, 0,
     _details(("volume_drift", None, "Row count spike", "high")), "x" * 3000, "2026-12-02T06:30:00+00:00"),
    ("qc_20261203_063000", "ds", "t2", 1, 1,
     _details(("schema_change", "c", "column c removed", "critical")), " padded\n", "2026-12-03T06:30:00+00:00"),
]


def _audit(spark):
    return spark.createDataFrame(AUDIT, AUDIT_SCHEMA)


def test_dedup_and_summary(spark):
    audit = _audit(spark)
    assert dedup_audit(audit).count() == 4
    summary = {(r.table_name, r.created_at.day, r.anomaly_count): r for r in history.report_summary(audit_runs(audit)).collect()}
    assert len(summary) == 4
    clean = summary[("t1", 2, 0)]
    assert clean.has_anomalies is False and clean.critical_count == 0
    assert summary[("t1", 1, 2)].critical_count == 1


def test_details_latest_and_recent(spark):
    audit = _audit(spark)
    runs = audit_runs(audit)
    details = history.anomaly_details(runs).collect()
    assert len(details) == 4
    vol = [r for r in details if r.anomaly_type == "volume_drift"][0]
    assert vol.column_name is None and vol.position == 1
    latest = {r.table_name: r for r in history.latest_reports(runs).collect()}
    assert latest["t1"].anomaly_count == 0 and latest["t1"].runs == 3
    recent = history.recent_reports(audit, "ds", "t1", limit=3).collect()
    assert [r.rank for r in recent] == [1, 2, 3]
    assert recent[0].anomaly_count == 0
    assert recent[1].run_id == "qc_20261202_063000" and recent[2].run_id == "qc_20261201_063000"
    assert history.recent_reports(audit, "ds", "T1").count() == 0


def test_finding_counts(spark):
    counts = {(r.table_name, r.anomaly_type): (r.findings, r.runs) for r in history.finding_counts_daily(audit_runs(_audit(spark))).collect()}
    assert counts[("t1", "null_rate")] == (1, 1)
    assert len(counts) == 4


def test_rules_text_prompt_and_alerts(spark):
    runs = audit_runs(_audit(spark)).withColumn("created_at", F.col("created_ts"))
    texts = {(r.table_name, r.run_id, r.created_at.microsecond): r for r in explain.explain_rules(runs, KEYS).collect()}
    first = texts[("t1", "qc_20261201_063000", 0)]
    lines = first.explanation.split("\n")
    assert "ds.t1" in lines[0] and lines[1] == ""
    assert "  - a is 30% missing" in lines and "  - b outliers" in lines
    assert (first.critical_lines, first.other_lines) == (1, 1)
    assert lines[-3].startswith("1.") and lines[-1].startswith("3.")
    clean = texts[("t1", "qc_20261202_063000", 500000)]
    assert "\n" not in clean.explanation and "ds.t1" in clean.explanation
    prompts = {r.table_name + r.run_id: r for r in explain.explain_prompt(runs, KEYS).collect()}
    assert len(prompts) == 3
    first_prompt = prompts["t1qc_20261201_063000"].prompt
    assert "  1. [CRITICAL] a is 30% missing" in first_prompt and "  2. [LOW] b outliers" in first_prompt
    chat = {r.table_name + r.run_id: r for r in alerts.alert_chat_payload(runs, KEYS).collect()}
    long_run = chat["t1qc_20261202_063000"]
    assert long_run.explanation_chars == 2900 and long_run.marker == "yellow"
    payload = json.loads(long_run.payload)
    assert "x" * 2900 in json.dumps(payload) and "x" * 2901 not in json.dumps(payload)
    assert chat["t2qc_20261203_063000"].marker == "red" and chat["t2qc_20261203_063000"].explanation_chars == 8
    mail = {r.table_name: r for r in alerts.alert_email_message(runs, KEYS).collect()}
    assert mail["t2"].body == "Run ID: qc_20261203_063000\n\n padded\n"
    outbox = alerts.outbox_rows(runs, KEYS, ["slack", "email"]).collect()
    assert len(outbox) == 6 and all(r.delivered is None for r in outbox)
    assert alerts.outbox_rows(runs, KEYS, []).count() == 0


def test_model_explanations_are_called_once_and_fall_back(spark):
    runs = audit_runs(_audit(spark)).withColumn("created_at", F.col("created_ts")).drop("llm_explanation")
    calls = spark.sparkContext.accumulator(0)

    def model(prompt: str) -> str:
        # Made-up model stub: fails for prompts about table t2.
        calls.add(1)
        if "ds.t2" in prompt:
            raise RuntimeError("model unavailable")
        return "  summary from the model \n"

    store = VersionedTable(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/replies")
    out = explain_runs(runs, KEYS, model, store)
    got = {(r.table_name, r.source) for r in out.collect()}
    assert got == {("t1", "model"), ("t1", "clean"), ("t2", "rules")}
    out.collect()
    first_calls = calls.value
    assert first_calls == 3
    again = explain_runs(runs, KEYS, model, store)
    assert {r.explanation for r in again.collect() if r.source == "model"} == {"summary from the model"}
    assert calls.value == first_calls
