"""Backfill: rebuild the audit history of past days in one job.

Re-running the daily sweep once per past day would scan each table once per
day. Instead, each table is scanned once and grouped by the UTC day of its
date column: the missing-value and outlier rules grade each day's rows, and the
day-by-day volume rule judges each day against the days before it. Schema
changes come from the stored captures, on the day of the capture that first shows them. Every
(table, day) with findings becomes one audit row, stamped with the next
morning's sweep time (06:30 UTC), when that day's load would have been
checked. Tables without a usable date column get the schema check only.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CheckConfig
from ..functions.times import MICROS_PER_DAY, iso_text, run_id_of, utc_date
from ..operators import explain
from ..operators.checks import iqr_anomalies, null_rate_anomalies
from ..operators.findings import critical_count, details_json, number_findings, run_rows
from ..operators.profile import column_null_rates_by, number_profiles_by_day
from ..operators.schema_diff import schema_findings_daily
from ..operators.volume import day_counts, volume_drift_daily
from ..sources.warehouse import union_all
from .monitor import CheckedTable

DAY_KEYS = ["dataset", "table_name", "dt"]
SWEEP_MICROS = (6 * 60 + 30) * 60 * 1_000_000


def _sweep_time(day_col: str = "dt"):
    """06:30 UTC of the day after ``day_col``: when that day's load is checked."""
    return F.timestamp_micros(
        (F.unix_date(F.col(day_col)).cast("long") + 1) * F.lit(MICROS_PER_DAY) + F.lit(SWEEP_MICROS)
    )


def _dated_findings(
    dated: Sequence[CheckedTable], start: date, end: date, cfg: CheckConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Missing-value, outlier and volume findings of every day of the tables with a date column."""
    in_span = (F.col("dt") >= F.lit(start)) & (F.col("dt") <= F.lit(end))
    rates = union_all(
        column_null_rates_by(t.df, utc_date(F.col(t.date_col)), "dt")
        .where(in_span)
        .select(F.lit(t.dataset).alias("dataset"), F.lit(t.table_name).alias("table_name"), "*")
        for t in dated
    )
    nulls = null_rate_anomalies(rates, cfg.null_warning, cfg.null_critical, keys=DAY_KEYS)
    counts = union_all(
        day_counts(t.df, t.date_col, end).select(
            F.lit(t.dataset).alias("dataset"), F.lit(t.table_name).alias("table_name"), "dt", "day_rows"
        )
        for t in dated
    )
    drift = volume_drift_daily(
        counts, end, cfg.lookback_days, keys=["dataset", "table_name"], drop=cfg.volume_drop, spike=cfg.volume_spike
    ).where(in_span)
    volume = drift.select(
        *DAY_KEYS,
        F.lit("volume_drift").alias("anomaly_type"),
        F.lit(None).cast("string").alias("column_name"),
        "severity",
        F.col("ratio").alias("metric_value"),
        "threshold",
        F.concat(
            F.lit("Day rows "),
            F.format_number("day_rows", 0),
            F.lit(" against a mean of "),
            F.format_number("baseline_mean", 0),
            F.lit(f" over the preceding {cfg.lookback_days} days (ratio "),
            F.format_number("ratio", 2),
            F.lit(")"),
        ).alias("description"),
    )
    by_day = number_profiles_by_day([(t.dataset, t.table_name, t.df, t.date_col) for t in dated], start, end)
    outliers = iqr_anomalies(by_day, cfg.iqr_fence, keys=DAY_KEYS)
    return nulls, outliers, volume


def backfill_audit(
    spark: SparkSession, tables: Sequence[CheckedTable], snapshots: DataFrame, start: date, end: date, cfg: CheckConfig
) -> DataFrame:
    """Audit rows for every (table, day) from ``start`` to ``end`` with findings."""
    in_span = (F.col("dt") >= F.lit(start)) & (F.col("dt") <= F.lit(end))
    dated = [t for t in tables if t.date_col]
    nulls, outliers, volume = _dated_findings(dated, start, end, cfg) if dated else (None, None, None)
    added, removed = (found.where(in_span) for found in schema_findings_daily(snapshots))
    findings = number_findings(DAY_KEYS, F.lit(None).cast("string"), nulls, outliers, volume, added, removed)
    # Every day of the span is checked, days without rows too.
    named = spark.createDataFrame([(t.dataset, t.table_name) for t in tables], "dataset string, table_name string")
    days = named.distinct().select("*", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("dt"))
    checked = days.select(*DAY_KEYS, run_id_of(_sweep_time()).alias("run_id"), _sweep_time().alias("run_ts"))
    runs = run_rows(findings.drop("run_id"), checked, DAY_KEYS)
    with_text = runs.where(F.size("findings") > 0).select("*", explain.rules_text().alias("explanation"))
    return with_text.select(
        "run_id",
        "dataset",
        "table_name",
        F.size("findings").cast("long").alias("anomaly_count"),
        critical_count().alias("critical_count"),
        details_json().alias("anomaly_details"),
        F.col("explanation").alias("llm_explanation"),
        iso_text("run_ts").alias("created_at"),
    )

