"""Reports over the audit history: per-run summaries, flat findings, newest runs, trends.

All of these take ``audit_runs`` output (distinct rows with parsed findings),
so they work over any number of tables and runs. Per-run work uses array
functions on the parsed findings; per-table work is a partial/final
aggregation, so a table with a third of all runs is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import parse_instant, utc_date
from ..sources.audit_log import AUDIT_COLUMNS, FINDING_JSON_SCHEMA, audit_findings

def _run_out() -> list:
    return ["dataset", "table_name", "run_id", F.col("created_ts").alias("created_at")]


def _critical(findings: str = "findings"):
    return F.filter(findings, lambda f: f["severity"] == F.lit("critical"))


def report_summary(runs: DataFrame) -> DataFrame:
    """Per run: findings counted from the details, criticals, and whether any were found."""
    n = F.size("findings").cast("long")
    return runs.select(
        *_run_out(),
        n.alias("anomaly_count"),
        F.size(_critical()).cast("long").alias("critical_count"),
        (n > 0).alias("has_anomalies"),
    )


def anomaly_details(runs: DataFrame) -> DataFrame:
    """One row per finding, in detection order within each run."""
    return audit_findings(runs).select(
        "dataset",
        "table_name",
        "run_id",
        F.col("created_ts").alias("created_at"),
        "position",
        "anomaly_type",
        "column_name",
        "description",
        "severity",
    )


def latest_reports(runs: DataFrame) -> DataFrame:
    """Newest run of every audited table (latest instant, then greatest run id) and its run count."""
    order = F.struct("created_ts", "run_id", "anomaly_count", "critical_count")
    newest = F.max_by(F.struct("run_id", "anomaly_count", "critical_count", "created_ts"), order)
    return (
        runs.groupBy("dataset", "table_name")
        .agg(newest.alias("n"), F.count(F.lit(1)).alias("runs"))
        .select(
            "dataset",
            "table_name",
            F.col("n.run_id").alias("run_id"),
            F.col("n.anomaly_count").alias("anomaly_count"),
            F.col("n.critical_count").alias("critical_count"),
            F.col("n.created_ts").alias("created_at"),
            "runs",
        )
    )


def recent_reports(audit: DataFrame, dataset: str, table_name: str, limit: int = 10) -> DataFrame:
    """The newest ``limit`` stored audit rows of one table, ranked from 1.

    Repeated rows stay separate. The filter reaches the scan (and prunes
    partitions of a partitioned log); the top-``limit`` cut keeps at most
    ``limit`` rows per task before the final ordering.
    """
    keyed = audit.where((F.col("dataset") == F.lit(dataset)) & (F.col("table_name") == F.lit(table_name))).select(
        "run_id",
        "anomaly_count",
        "critical_count",
        "llm_explanation",
        parse_instant(F.col("created_at")).alias("created_ts"),
    )
    order = [
        F.desc("created_ts"),
        F.desc("run_id"),
        F.desc("anomaly_count"),
        F.desc("critical_count"),
        F.asc("llm_explanation"),
    ]
    top = keyed.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "run_id",
        "anomaly_count",
        "critical_count",
        "llm_explanation",
        F.col("created_ts").alias("created_at"),
    )


def finding_counts_daily(runs: DataFrame) -> DataFrame:
    """Findings and runs per table, UTC day, finding type and severity.

    A run is a distinct audit row; it is identified in the shuffle by a
    SHA-256 digest of the whole row rather than the row itself, whose
    explanation text can run to thousands of characters.
    """
    digest = F.sha2(F.to_json(F.struct(*AUDIT_COLUMNS), {"ignoreNullFields": "false"}), 256)
    flat = audit_findings(runs.withColumn("run_digest", digest)).withColumn("dt", utc_date("created_ts"))
    keys = ["dataset", "table_name", "dt", "anomaly_type", "severity"]
    per_run = flat.groupBy(*keys, "run_digest").agg(F.count(F.lit(1)).alias("n"))
    return per_run.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("findings"), F.count(F.lit(1)).cast("long").alias("runs")
    )


def finding_incidents(audit: DataFrame) -> DataFrame:
    """Problems joined over consecutive runs of a table: one row per unbroken series.

    A problem is a finding's type and column. An incident ends with the table's first run
    without it (``resolved_at``). The windows hold a few short fields per run and
    problem, never explanations or finding texts.
    """
    table, run = ["dataset", "table_name"], ["dataset", "table_name", "run_id", "created_at"]
    rows = audit.select(
        *table,
        "run_id",
        parse_instant("created_at").alias("created_at"),
        F.from_json("anomaly_details", FINDING_JSON_SCHEMA).alias("findings"),
    )
    in_order = Window.partitionBy(*table).orderBy("created_at", "run_id")
    runs = rows.select(*run).distinct().select(
        *run, F.row_number().over(in_order).alias("nth"), F.lead("created_at").over(in_order).alias("next_at")
    )
    problem = ["anomaly_type", "column_name"]
    found = (
        rows.select(*run, F.explode("findings").alias("f"))
        .groupBy(*run, F.col("f.type").alias("anomaly_type"), F.col("f.col").alias("column_name"))
        .agg(F.coalesce(F.max(F.col("f.severity") == "critical"), F.lit(False)).alias("critical"))
    )
    # Consecutive runs keep the same distance between their number and the problem's own count.
    own = F.row_number().over(Window.partitionBy(*table, *problem).orderBy("nth"))
    return (
        found.join(runs, run)
        .withColumn("series", F.col("nth") - own)
        .groupBy(*table, *problem, "series")
        .agg(
            F.min_by("run_id", "nth").alias("first_run_id"),
            F.min("created_at").alias("opened_at"),
            F.max("created_at").alias("last_seen_at"),
            F.count("*").alias("runs"),
            F.max("critical").alias("critical"),
            F.max_by("next_at", "nth").alias("resolved_at"),
        )
        .drop("series")
    )


def profile_drift(profiles: DataFrame) -> DataFrame:
    """How each column's statistics moved since the table's previous profiled run.

    A run's time is its latest ``profiled_at``. Columns missing from either run give no row.
    """
    table = ["dataset", "table_name"]

    def number(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name)).alias(name)

    stats = profiles.select(
        *table, "run_id", "profiled_at", "column_name", number("mean"), number("std"), "cardinality", number("null_rate")
    ).distinct()
    runs = stats.groupBy(*table, "run_id").agg(F.max("profiled_at").alias("at"))
    before = F.lag("run_id").over(Window.partitionBy(*table).orderBy("at", "run_id"))
    pairs = runs.select(*table, "run_id", before.alias("prev_run_id")).where("prev_run_id is not null")
    previous = stats.select(
        *table,
        F.col("run_id").alias("prev_run_id"),
        "column_name",
        *[F.col(c).alias(f"prev_{c}") for c in ("mean", "std", "cardinality", "null_rate")],
    )
    moved = F.col("mean") - F.col("prev_mean")
    return (
        stats.join(pairs, [*table, "run_id"])
        .join(previous, [*table, "prev_run_id", "column_name"])
        .select(
            *table,
            "run_id",
            "column_name",
            "prev_run_id",
            moved.alias("mean_change"),
            F.try_divide(moved, "prev_std").alias("mean_shift"),
            (F.col("cardinality") - F.col("prev_cardinality")).alias("cardinality_change"),
            (F.col("null_rate") - F.col("prev_null_rate")).alias("null_rate_change"),
        )
    )


def _median(ordered: Column) -> Column:
    """Median of a sorted array; the mean of the middle two when their number is even."""
    size = F.size(ordered)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def history_anomalies(profiles: DataFrame, lookback_runs: int = 10, min_values: int = 5, spreads: float = 6.0) -> DataFrame:
    """Missing shares and means that break with the column's own recent runs, one row per value.

    A value is compared with the median of the same statistic in the table's ``lookback_runs`` runs before, in units of
    the median distance from it. So one odd run neither hides the next one nor makes it look odd. Changes below 0.05 of the missing share
    or 5% of the mean are never reported. Later runs don't change a verdict.
    """
    table = ["dataset", "table_name"]
    stats = profiles.select(*table, "run_id", "profiled_at", "column_name", "null_rate", "mean").distinct()
    runs = stats.groupBy(*table, "run_id").agg(F.max("profiled_at").alias("at"))
    runs = runs.select(*table, "run_id", F.row_number().over(Window.partitionBy(*table).orderBy("at", "run_id")).alias("nth"))
    judged = F.inline(F.array(*(F.struct(F.lit(c).alias("statistic"), F.col(c).alias("value")) for c in ("null_rate", "mean"))))
    values = stats.join(runs, [*table, "run_id"]).select(*table, "run_id", "nth", "column_name", judged).where("value is not null and not isnan(value)")
    earlier = Window.partitionBy(*table, "column_name", "statistic").orderBy("nth").rangeBetween(-lookback_runs, -1)
    known = values.withColumn("history", F.array_sort(F.collect_list("value").over(earlier))).where(F.size("history") >= min_values)
    centred = known.withColumn("centre", _median(F.col("history")))
    distances = F.array_sort(F.transform("history", lambda v: F.abs(v - F.col("centre"))))
    distance = F.abs(F.col("value") - F.col("centre"))
    least = F.when(F.col("statistic") == "null_rate", 0.05).otherwise(0.05 * F.abs("centre"))
    return (
        centred.withColumn("spread", _median(distances))
        .where((distance > spreads * F.col("spread")) & (distance > least))
        .select(*table, "run_id", "column_name", "statistic", "value", "centre", "spread")
    )
