"""End-to-end checks: profile, detect, explain, alert and audit, for one table or a sweep.

A sweep builds one plan for all tables: the per-table profiles are unioned,
the rules run once over the union, volume counts are one grouped count per
table, and findings are numbered per table. The per-run result is small (one
row per table) and is checkpointed once, so the audit write, the outbox write
and the returned result all see the same run, and a lost executor never makes
a run compute twice with different content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CheckConfig
from ..functions.joins import bounded_broadcast
from ..functions.times import iso_text, instant_literal
from ..operators import alerts, explain
from ..operators.checks import iqr_anomalies, null_rate_anomalies
from ..operators.findings import (
    anomaly_structs,
    critical_count,
    details_json,
    number_findings,
    run_rows,
)
from ..operators.profile import profile_many
from ..operators.profile import profile_tables as profile_tables_together
from ..operators.schema_diff import schema_added, schema_removed
from ..operators.volume import daily_row_counts, volume_drift, volume_ratio
from ..session import shared_dir
from ..sources.audit_log import AUDIT_COLUMNS, append_audit_records, audit_table, ensure_audit_table
from ..sources.storage import VersionedTable
from ..sources.warehouse import schema_snapshot, union_all

KEYS = ["dataset", "table_name"]
ModelFn = Callable[[str], str]


@dataclass(frozen=True)
class CheckedTable:
    """One table to check: its stored rows and the usable date column (None skips volume)."""

    dataset: str
    table_name: str
    df: DataFrame
    date_col: str | None = None


@dataclass(frozen=True)
class MonitorState:
    """Where a monitoring deployment keeps its tables in the shared folder."""

    root: str

    @property
    def audit(self) -> VersionedTable:
        return audit_table(f"{self.root}/dq_audit_log")

    @property
    def outbox(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/alert_outbox", partition_by=("channel",))

    @property
    def deliveries(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/alert_deliveries")

    @property
    def replies(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/model_replies")

    @property
    def snapshots(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/schema_snapshots")

    @property
    def profiles(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/profile_history")

    @property
    def load_summaries(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/load_summaries")

    @property
    def night_starts(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/night_starts")

    @property
    def night_reports(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/night_reports")

    @property
    def quarantine(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/rejected_requests")

    @staticmethod
    def for_warehouse(spark: SparkSession, warehouse_root: str, scope: str = "default") -> MonitorState:
        """State folder of one warehouse (and deployment scope) under the session's shared folder."""
        tag = hashlib.sha1(warehouse_root.rstrip("/").encode()).hexdigest()[:12]
        return MonitorState(f"{shared_dir(spark)}/tablesentry/{tag}/{scope}")


def profile_tables(tables: Sequence[CheckedTable], cfg: CheckConfig) -> DataFrame:
    """Whole-table profiles of every table, side by side in one relation, from one job."""
    return profile_tables_together([(t.dataset, t.table_name, t.df) for t in tables], cfg.run_time)


def stored_profiles(
    spark: SparkSession, tables: Sequence[CheckedTable], cfg: CheckConfig, state: MonitorState
) -> DataFrame:
    """Profile the tables, add the result to the profile history and return this run's profiles from there."""
    rows = profile_tables(tables, cfg).withColumn("run_id", F.lit(cfg.run_id))
    state.profiles.append_new(rows, [*KEYS, "run_id", "ordinal"])
    return state.profiles.read(spark).where(F.col("run_id") == F.lit(cfg.run_id))


def current_schemas(spark: SparkSession, tables: Sequence[CheckedTable]) -> DataFrame:
    return schema_snapshot(spark, {(t.dataset, t.table_name): t.df for t in tables})


def volume_findings(
    spark: SparkSession, tables: Sequence[CheckedTable], cfg: CheckConfig, profiles: DataFrame
) -> DataFrame | None:
    """Whole-table volume drift of each table with a usable date column."""
    dated = [t for t in tables if t.date_col]
    if not dated:
        return None
    daily = union_all(
        daily_row_counts(t.df, t.date_col, cfg.as_of, cfg.lookback_days).select(
            F.lit(t.dataset).alias("dataset"), F.lit(t.table_name).alias("table_name"), "dt", "row_count"
        )
        for t in dated
    )
    dated_keys = spark.createDataFrame([(t.dataset, t.table_name) for t in dated], "dataset string, table_name string")
    current = (
        profiles.groupBy(*KEYS)
        .agg(F.max("row_count").alias("current_rows"))
        .join(bounded_broadcast(dated_keys, len(dated)), KEYS, "left_semi")
    )
    ratio = volume_ratio(daily, current, KEYS, cfg.min_volume_days)
    return volume_drift(ratio, cfg.lookback_days, cfg.volume_drop, cfg.volume_spike)


def detect_findings(
    spark: SparkSession,
    tables: Sequence[CheckedTable],
    cfg: CheckConfig,
    baseline: DataFrame | None = None,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """All findings of the tables in detection order, numbered per table, under one run id.

    Schema checks run only for tables that have a baseline capture.
    """
    profiles = (
        profiles
        if profiles is not None
        else profile_many([(t.dataset, t.table_name, t.df) for t in tables], with_values=False)
    )
    nulls = null_rate_anomalies(profiles, cfg.null_warning, cfg.null_critical, keys=KEYS)
    iqr = iqr_anomalies(profiles, cfg.iqr_fence, keys=KEYS)
    volume = volume_findings(spark, tables, cfg, profiles)
    added = removed = None
    if baseline is not None:
        current = current_schemas(spark, tables)
        added = schema_added(current, baseline)
        removed = schema_removed(current, baseline)
    return number_findings(KEYS, F.lit(cfg.run_id), nulls, iqr, volume, added, removed)


def checked_runs(spark: SparkSession, tables: Sequence[CheckedTable], run_id: str) -> DataFrame:
    rows = [(t.dataset, t.table_name, run_id) for t in tables]
    return spark.createDataFrame(rows, "dataset string, table_name string, run_id string")


def explain_runs(
    runs: DataFrame, keys: Sequence[str], model: ModelFn | None = None, store: VersionedTable | None = None
) -> DataFrame:
    """Attach ``explanation`` and ``source`` to each run.

    With a model, prompts of runs without a stored reply are sent once, inside
    the executors, and the replies are stored before use; a rerun reads them
    back instead of calling the model again.
    """
    if model is None:
        replies = None
    else:
        prompts = explain.explain_prompt(runs, keys)
        if store is not None and store.exists(runs.sparkSession):
            prompts = prompts.join(store.read(runs.sparkSession).select(*keys), list(keys), "left_anti")
        fresh = explain.model_replies(prompts, model, keys)
        if store is not None:
            store.append_new(fresh, keys)
            replies = store.read(runs.sparkSession)
        else:
            shared_dir(runs.sparkSession)
            replies = fresh.checkpoint(eager=True)
    return explain.with_explanation(runs, keys, replies)


def audit_records(runs: DataFrame, cfg: CheckConfig) -> DataFrame:
    """One audit row per run with findings: counts, JSON details, explanation, write time."""
    return runs.where(F.size("findings") > 0).select(
        "run_id",
        "dataset",
        "table_name",
        F.size("findings").cast("long").alias("anomaly_count"),
        critical_count().alias("critical_count"),
        details_json().alias("anomaly_details"),
        F.col("explanation").alias("llm_explanation"),
        iso_text(instant_literal(cfg.run_time)).alias("created_at"),
    )


def run_checks(
    spark: SparkSession,
    tables: Sequence[CheckedTable],
    cfg: CheckConfig,
    baseline: DataFrame | None = None,
    model: ModelFn | None = None,
    state: MonitorState | None = None,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Per checked table: run id, ordered findings, counts and explanation, materialised once."""
    findings = detect_findings(spark, tables, cfg, baseline, profiles)
    runs = run_rows(findings, checked_runs(spark, tables, cfg.run_id), KEYS)
    runs = explain_runs(runs, [*KEYS, "run_id"], model, state.replies if state else None)
    shared_dir(spark)
    return runs.select(
        *KEYS,
        "run_id",
        "findings",
        F.size("findings").cast("long").alias("anomaly_count"),
        critical_count().alias("critical_count"),
        "explanation",
        "source",
    ).checkpoint(eager=True)


def write_side_effects(runs: DataFrame, cfg: CheckConfig, state: MonitorState, seed_audit: DataFrame | None) -> None:
    """Append outbox rows, then audit rows, for the runs with findings (idempotent on rerun).

    The audit row comes last, as the mark that a table is done: a rerun after a stop
    between the two still writes the alerts that are missing.
    """
    outbox = alerts.outbox_rows(
        runs.withColumn("llm_explanation", F.col("explanation")).withColumn("created_at", instant_literal(cfg.run_time)),
        [*KEYS, "run_id", "created_at"],
        list(cfg.channels),
    )
    state.outbox.append_new(outbox, [*KEYS, "run_id", "channel"])
    if seed_audit is not None:
        ensure_audit_table(state.audit, seed_audit)
    append_audit_records(state.audit, audit_records(runs, cfg))


def deliver_alerts(
    spark: SparkSession,
    state: MonitorState,
    senders: dict,
    run_id: str | None = None,
    key: Sequence[str] = (*KEYS, "run_id", "created_at"),
) -> None:
    """Send the outbox rows that have no recorded outcome yet and record each outcome under ``key`` and channel.

    Outcomes are appended with the time they were recorded; the outbox view
    takes the latest outcome per row. A rerun sends only rows still pending.
    """
    if not senders or not state.outbox.exists(spark):
        return
    key = list(key)
    outbox = state.outbox.read(spark)
    if run_id is not None:
        outbox = outbox.where(F.col("run_id") == F.lit(run_id))
    if state.deliveries.exists(spark):
        outbox = outbox.join(state.deliveries.read(spark).select(*key, "channel"), [*key, "channel"], "left_anti")
    outcomes = alerts.send_outbox(outbox, key, senders)
    state.deliveries.append(outcomes.withColumn("recorded_at", F.current_timestamp()))


def channel_outcomes(spark: SparkSession, state: MonitorState, run_id: str) -> DataFrame:
    """Per run: channel-to-delivery map from the outbox and recorded outcomes."""
    key = [*KEYS, "run_id"]
    if not state.outbox.exists(spark):
        return spark.createDataFrame([], "dataset string, table_name string, run_id string, alert_channels map<string,boolean>")
    outbox = state.outbox.read(spark).where(F.col("run_id") == F.lit(run_id))
    if state.deliveries.exists(spark):
        outbox = alerts.apply_deliveries(outbox, state.deliveries.read(spark), key)
    return alerts.channel_map(outbox, key)


def monitor_result(
    spark: SparkSession, runs: DataFrame, cfg: CheckConfig, state: MonitorState | None, table_count: int = 1
) -> DataFrame:
    """The per-table result record: counts, findings, explanation, channel outcomes, profile time."""
    empty_map = F.create_map().cast("map<string,boolean>")
    if state is not None:
        outcomes = channel_outcomes(spark, state, cfg.run_id)
        runs = runs.join(bounded_broadcast(outcomes, table_count), [*KEYS, "run_id"], "left")
    else:
        runs = runs.withColumn("alert_channels", F.lit(None).cast("map<string,boolean>"))
    return runs.select(
        F.concat_ws(".", "dataset", "table_name").alias("table"),
        "run_id",
        F.col("anomaly_count").alias("anomalies_found"),
        "critical_count",
        anomaly_structs().alias("anomalies"),
        F.col("explanation").alias("llm_explanation"),
        F.when(F.col("anomaly_count") > 0, F.coalesce("alert_channels", empty_map))
        .otherwise(empty_map)
        .alias("alert_channels"),
        instant_literal(cfg.run_time).alias("profiled_at"),
    )


def sweep_status(
    spark: SparkSession,
    registry_rows: Sequence[tuple[str, str, bool]],
    runs: DataFrame | None,
    audited: DataFrame | None,
    run_id: str,
) -> DataFrame:
    """One row per registry entry: checked (with counts) or failed (table missing).

    ``audited`` holds counts of tables already audited for this run, which a
    rerun does not check again.
    """
    entries = spark.createDataFrame(
        [(ds, t, bool(ok)) for ds, t, ok in registry_rows], "dataset string, table_name string, table_exists boolean"
    )
    counts = []
    if runs is not None:
        counts.append(runs.select(*KEYS, "anomaly_count", "critical_count"))
    if audited is not None:
        counts.append(audited.select(*KEYS, "anomaly_count", "critical_count"))
    joined = entries
    if counts:
        joined = entries.join(union_all(counts).dropDuplicates(KEYS), KEYS, "left")
    else:
        joined = entries.withColumn("anomaly_count", F.lit(None).cast("long")).withColumn(
            "critical_count", F.lit(None).cast("long")
        )
    ok = F.col("table_exists")
    return joined.select(
        *KEYS,
        F.when(ok, F.lit("checked")).otherwise(F.lit("failed")).alias("status"),
        F.lit(run_id).alias("run_id"),
        F.when(ok, F.coalesce("anomaly_count", F.lit(0))).cast("long").alias("anomaly_count"),
        F.when(ok, F.coalesce("critical_count", F.lit(0))).cast("long").alias("critical_count"),
    )


def quality_gate(sweep: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pass or fail: failed when criticals over checked tables exceed 0 or any check failed."""
    checked = F.col("status") == F.lit("checked")
    grouped = sweep.groupBy(*by) if by else sweep.groupBy()
    agg = grouped.agg(
        F.count_if(checked).cast("long").alias("tables_checked"),
        F.count_if(F.col("status") == F.lit("failed")).cast("long").alias("tables_failed"),
        F.coalesce(F.sum(F.when(checked, F.col("critical_count"))), F.lit(0)).cast("long").alias("total_critical"),
    )
    return agg.select(
        *by,
        "tables_checked",
        "tables_failed",
        "total_critical",
        F.when((F.col("total_critical") > 0) | (F.col("tables_failed") > 0), F.lit("failed"))
        .otherwise(F.lit("passed"))
        .alias("verdict"),
    )


def audited_for_run(spark: SparkSession, state: MonitorState, run_id: str) -> DataFrame | None:
    if not state.audit.exists(spark):
        return None
    return state.audit.read(spark).where(F.col("run_id") == F.lit(run_id)).select(*AUDIT_COLUMNS)
