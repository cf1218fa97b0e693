"""The nightly sweep over state that it keeps: each night reads what earlier nights wrote.

A night first stores what it starts from (``night_starts``), then alerts, audit rows,
schema captures and last its report (``night_reports``), the mark that it is complete.
Every write skips rows that are stored already, so a rerun after a stop completes the night
without duplicates, and a rerun of a complete night only reads its report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CheckConfig
from ..functions.joins import bounded_broadcast
from ..functions.times import instant_literal, parse_instant
from ..operators.schema_diff import SNAPSHOT_COLUMNS, baseline_schema_latest
from ..sources.audit_log import ensure_audit_table
from .monitor import (
    KEYS,
    CheckedTable,
    ModelFn,
    MonitorState,
    checked_runs,
    current_schemas,
    deliver_alerts,
    run_checks,
    write_side_effects,
)

REPORT_COLUMNS = [
    "run_id",
    *KEYS,
    "baseline_at",
    "anomaly_count",
    "critical_count",
    "previous_run_id",
    "previous_count",
]


def start_state(spark: SparkSession, state: MonitorState, audit: DataFrame, snapshots: DataFrame) -> None:
    """Take over an existing audit log and schema history, once."""
    ensure_audit_table(state.audit, audit)
    if not state.snapshots.exists(spark):
        state.snapshots.replace(snapshots.select(*SNAPSHOT_COLUMNS))


def store_captures(spark: SparkSession, tables: Sequence[CheckedTable], cfg: CheckConfig, state: MonitorState) -> None:
    """Store each table's current schema as a capture dated at the run time."""
    current = current_schemas(spark, tables).withColumn("captured_at", instant_literal(cfg.run_time))
    state.snapshots.append_new(current.select(*SNAPSHOT_COLUMNS), [*KEYS, "captured_at", "ordinal"])


def run_night(
    spark: SparkSession,
    tables: Sequence[CheckedTable],
    cfg: CheckConfig,
    state: MonitorState,
    model: ModelFn | None = None,
    senders: dict | None = None,
) -> DataFrame:
    """One night's sweep: a report row per table with its baseline, findings and newest earlier audit row."""
    this_run = F.col("run_id") == F.lit(cfg.run_id)
    if state.night_reports.exists(spark):
        done = state.night_reports.read(spark).where(this_run)
        if done.count() == len(tables):
            return done.select(*REPORT_COLUMNS)
    baseline = baseline_schema_latest(state.snapshots.read(spark), cfg.run_time)
    newest = F.max(F.struct(parse_instant("created_at").alias("at"), "run_id", "anomaly_count"))
    previous = state.audit.read(spark).groupBy(*KEYS).agg(newest.alias("newest"))
    starts = (
        checked_runs(spark, tables, cfg.run_id)
        .join(baseline.groupBy(*KEYS).agg(F.max("captured_at").alias("baseline_at")), KEYS, "left")
        .join(previous, KEYS, "left")
        .select(
            *KEYS,
            "run_id",
            "baseline_at",
            F.col("newest.run_id").alias("previous_run_id"),
            F.col("newest.anomaly_count").alias("previous_count"),
        )
    )
    state.night_starts.append_new(starts, [*KEYS, "run_id"])
    runs = run_checks(spark, tables, cfg, baseline, model, state)
    write_side_effects(runs, cfg, state, None)
    deliver_alerts(spark, state, senders or {}, cfg.run_id)
    store_captures(spark, tables, cfg, state)
    started = state.night_starts.read(spark).where(this_run)
    counts = runs.select(*KEYS, "run_id", "anomaly_count", "critical_count")
    report = counts.join(bounded_broadcast(started, len(tables)), [*KEYS, "run_id"]).select(*REPORT_COLUMNS)
    state.night_reports.append_new(report, [*KEYS, "run_id"])
    return state.night_reports.read(spark).where(this_run).select(*REPORT_COLUMNS)
