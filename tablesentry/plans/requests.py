"""Serving a batch of check requests, each with its own lookback, bound and run time.

Each monitored table is profiled once, however many requests name it; the
per-request rules then run as joins of the requests with the small per-table
results. The volume check uses per-table suffix sums of day counts, so a
request's whole lookback is one equi-join lookup on its start day, and a
table named by most requests still costs one row per request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import (
    DEFAULT_DATE_COLUMN,
    IQR_FENCE,
    MIN_VOLUME_DAYS,
    NULL_RATE_CRITICAL,
)
from ..functions.joins import bounded_broadcast
from ..functions.times import iso_text, run_id_of, utc_date
from ..operators.alerts import outbox_rows
from ..operators.checks import iqr_anomalies, null_rate_anomalies
from ..operators.findings import critical_count, details_json, number_findings, run_rows
from ..operators.profile import profile_many
from ..operators.volume import day_counts, volume_drift
from ..sources.warehouse import union_all
from .monitor import CheckedTable

REQ_KEYS = ["request_id", "dataset", "table_name"]
TABLE_KEYS = ["dataset", "table_name"]


def day_suffix_counts(tables: Sequence[CheckedTable]) -> DataFrame | None:
    """Per table and calendar day d: rows and non-empty days from d on (``rows_from``, ``days_from``).

    Days run from the table's first day with rows to one day after its last,
    where both sums are 0.
    """
    dated = [t for t in tables if t.date_col]
    if not dated:
        return None
    counts = union_all(
        day_counts(t.df, t.date_col).select(
            F.lit(t.dataset).alias("dataset"), F.lit(t.table_name).alias("table_name"), "dt", "day_rows"
        )
        for t in dated
    )
    bounds = counts.groupBy(*TABLE_KEYS).agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    calendar = bounds.select(
        *TABLE_KEYS, F.explode(F.sequence("first_dt", F.date_add("last_dt", 1))).alias("dt")
    )
    filled = calendar.join(counts, [*TABLE_KEYS, "dt"], "left").fillna(0, ["day_rows"])
    w = Window.partitionBy(*TABLE_KEYS).orderBy(F.desc("dt")).rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        *TABLE_KEYS,
        "dt",
        F.sum("day_rows").over(w).alias("rows_from"),
        F.count(F.when(F.col("day_rows") > 0, 1)).over(w).alias("days_from"),
    ).join(bounds, TABLE_KEYS)


def request_volume(requests: DataFrame, suffix: DataFrame, current: DataFrame, table_count: int) -> DataFrame:
    """Whole-table volume drift per request, with its own ``as_of`` and lookback."""
    start = F.date_sub(F.col("as_of"), F.col("lookback_days"))
    bounds = suffix.select(*TABLE_KEYS, "first_dt", "last_dt").distinct()
    keyed = requests.join(bounded_broadcast(bounds, table_count), TABLE_KEYS)
    keyed = keyed.select(
        *REQ_KEYS,
        "lookback_days",
        F.least(F.greatest(start, F.col("first_dt")), F.date_add("last_dt", 1)).alias("dt"),
    )
    stats = keyed.join(suffix.select(*TABLE_KEYS, "dt", "rows_from", "days_from"), [*TABLE_KEYS, "dt"]).join(
        bounded_broadcast(current, table_count), TABLE_KEYS
    )
    with_mean = stats.select(
        *REQ_KEYS, "lookback_days", "current_rows", "days_from", (F.col("rows_from") / F.col("days_from")).alias("mean_daily")
    )
    judged = with_mean.select(
        *REQ_KEYS,
        "lookback_days",
        "current_rows",
        "mean_daily",
        F.when(
            (F.col("days_from") >= MIN_VOLUME_DAYS) & (F.col("mean_daily") > 0),
            F.col("current_rows") / F.col("mean_daily"),
        ).alias("ratio"),
    )
    return volume_drift(judged, F.col("lookback_days"), keys=REQ_KEYS)


def serve_requests(
    spark: SparkSession,
    requests: DataFrame,
    tables: Sequence[CheckedTable],
) -> DataFrame:
    """Check every valid request against its table; one run row per checked request.

    ``requests`` holds validated requests with ``received_at``; ``tables``
    are the stored monitored tables (the date column of each, if present).
    Returns ``request_id, dataset, table_name, run_id, received_at, findings``
    for requests whose table exists.
    """
    existing = spark.createDataFrame([(t.dataset, t.table_name) for t in tables], "dataset string, table_name string")
    column_count = sum(len(t.df.columns) for t in tables)
    reqs = requests.join(bounded_broadcast(existing, len(tables)), TABLE_KEYS, "left_semi").select(
        *REQ_KEYS,
        "lookback_days",
        "null_rate_threshold",
        "received_at",
        utc_date("received_at").alias("as_of"),
        run_id_of("received_at").alias("run_id"),
    )
    profiles = profile_many([(t.dataset, t.table_name, t.df) for t in tables], with_values=False)
    nulls = null_rate_anomalies(
        reqs.join(bounded_broadcast(profiles, column_count), TABLE_KEYS),
        warning=F.col("null_rate_threshold"),
        critical=NULL_RATE_CRITICAL,
        keys=REQ_KEYS,
    )
    iqr_by_table = iqr_anomalies(profiles, IQR_FENCE, keys=TABLE_KEYS)
    iqr = reqs.select(*REQ_KEYS).join(bounded_broadcast(iqr_by_table, column_count), TABLE_KEYS)
    suffix = day_suffix_counts(tables)
    volume = None
    if suffix is not None:
        current = profiles.groupBy(*TABLE_KEYS).agg(F.max("row_count").alias("current_rows"))
        volume = request_volume(reqs, suffix, current, len(tables))
    findings = number_findings(REQ_KEYS, F.lit(None).cast("string"), nulls, iqr, volume)
    runs = run_rows(findings.drop("run_id"), reqs.select(*REQ_KEYS, "run_id", "received_at"), REQ_KEYS)
    return runs


def request_results(validated: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per valid request: checked with counts, or failed when its table does not exist."""
    valid = validated.where("valid").select(*REQ_KEYS)
    joined = valid.join(runs.select("request_id", "run_id", "findings"), "request_id", "left")
    checked = F.col("run_id").isNotNull()
    return joined.select(
        "request_id",
        F.concat_ws(".", "dataset", "table_name").alias("table"),
        F.when(checked, F.lit("checked")).otherwise(F.lit("failed")).alias("status"),
        "run_id",
        F.when(checked, F.size("findings")).cast("long").alias("anomalies_found"),
        F.when(checked, critical_count()).cast("long").alias("critical_count"),
    )


def request_alerts(explained: DataFrame, channels: Sequence[str]) -> DataFrame:
    """One alert per request with findings and channel; requests that share a run id keep alerts of their own."""
    counts = {"anomaly_count": F.size("findings").cast("long"), "critical_count": critical_count().cast("long")}
    rows = explained.withColumns({**counts, "llm_explanation": F.col("explanation")})
    return outbox_rows(rows, [*REQ_KEYS, "run_id", *counts], channels)


def request_audit_records(explained: DataFrame) -> DataFrame:
    """Audit rows of explained requests with findings, stamped with each request's time."""
    return explained.where(F.size("findings") > 0).select(
        "run_id",
        "dataset",
        "table_name",
        F.size("findings").cast("long").alias("anomaly_count"),
        critical_count().alias("critical_count"),
        details_json().alias("anomaly_details"),
        F.col("explanation").alias("llm_explanation"),
        iso_text("received_at").alias("created_at"),
    )


def request_tables(warehouse_tables: dict, date_col: str = DEFAULT_DATE_COLUMN) -> list[CheckedTable]:
    """Stored monitored tables as check inputs; volume uses ``date_col`` where the table has it."""
    return [
        CheckedTable(ds, t, df, date_col if date_col in df.columns else None)
        for (ds, t), df in warehouse_tables.items()
    ]
