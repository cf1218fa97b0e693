"""Schema-change checks: added, removed and retyped columns, and change history.

Schemas are relations ``(dataset, table_name, ordinal, column_name,
data_type, mode)``. Names compare exactly (case and spaces matter), so a
rename shows as one added and one removed column. Differences are anti-joins
and joins on the table key and column name.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import instant_literal, utc_date

TABLE_KEY = ["dataset", "table_name"]
SNAPSHOT_COLUMNS = ["dataset", "table_name", "captured_at", "ordinal", "column_name", "data_type", "mode"]


def baseline_schema_latest(snapshots: DataFrame, run_time: datetime) -> DataFrame:
    """Each table's latest capture strictly before ``run_time``; exact repeats count once."""
    before = snapshots.select(*SNAPSHOT_COLUMNS).distinct().where(F.col("captured_at") < instant_literal(run_time))
    latest = before.groupBy(*TABLE_KEY).agg(F.max("captured_at").alias("captured_at"))
    return before.join(latest, [*TABLE_KEY, "captured_at"], "left_semi")


def _finding(df: DataFrame, severity: str, text_start: str, text_end: str, keys: Sequence[str] = TABLE_KEY) -> DataFrame:
    return df.select(
        *keys,
        "column_name",
        F.lit("schema_change").alias("anomaly_type"),
        F.lit(severity).alias("severity"),
        F.lit(None).cast("double").alias("metric_value"),
        F.lit(None).cast("double").alias("threshold"),
        F.concat(F.lit(text_start), F.col("column_name"), F.lit(text_end)).alias("description"),
    )


def _added(columns: DataFrame, keys: Sequence[str] = TABLE_KEY) -> DataFrame:
    return _finding(columns, "medium", "Column '", "' was added after the stored capture", keys)


def _removed(columns: DataFrame, keys: Sequence[str] = TABLE_KEY) -> DataFrame:
    return _finding(columns, "critical", "Column '", "' of the stored capture no longer exists", keys)


def schema_findings_daily(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Findings for columns added and removed between stored captures, on the UTC day of the later capture."""
    changes = schema_history_changes(snapshots).withColumn("dt", utc_date("captured_at"))
    keys = [*TABLE_KEY, "dt"]
    named = changes.select(*keys, "column_name", "change").distinct()
    return _added(named.where("change = 'added'"), keys), _removed(named.where("change = 'removed'"), keys)


def schema_added(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Columns present now and absent from the baseline: medium findings.

    Tables without a baseline give nothing.
    """
    has_base = baseline.select(*TABLE_KEY).distinct()
    added = (
        current.select(*TABLE_KEY, "column_name")
        .join(has_base, TABLE_KEY, "left_semi")
        .join(baseline.select(*TABLE_KEY, "column_name"), [*TABLE_KEY, "column_name"], "left_anti")
    )
    return _added(added)


def schema_removed(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Columns in the baseline and absent now: critical findings.

    Only tables whose current schema is known are compared.
    """
    has_current = current.select(*TABLE_KEY).distinct()
    removed = (
        baseline.select(*TABLE_KEY, "column_name")
        .join(has_current, TABLE_KEY, "left_semi")
        .join(current.select(*TABLE_KEY, "column_name"), [*TABLE_KEY, "column_name"], "left_anti")
    )
    return _removed(removed)


def schema_changes(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Added (medium) and removed (critical) column names per table."""
    added = schema_added(current, baseline).select(*TABLE_KEY, "column_name", F.lit("added").alias("change"), "severity")
    removed = schema_removed(current, baseline).select(
        *TABLE_KEY, "column_name", F.lit("removed").alias("change"), "severity"
    )
    return added.unionByName(removed)


def schema_type_changes(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Columns kept under the same name whose type text changed."""
    base = baseline.select(*TABLE_KEY, "column_name", F.col("data_type").alias("old_type"))
    cur = current.select(*TABLE_KEY, "column_name", F.col("data_type").alias("new_type"))
    return base.join(cur, [*TABLE_KEY, "column_name"]).where(F.col("old_type") != F.col("new_type")).select(
        *TABLE_KEY, "column_name", "old_type", "new_type"
    )


def schema_history_changes(snapshots: DataFrame) -> DataFrame:
    """Names added or removed between each pair of consecutive captures of a table."""
    snaps = snapshots.select(*SNAPSHOT_COLUMNS).distinct()
    captures = snaps.select(*TABLE_KEY, "captured_at").distinct()
    w = Window.partitionBy(*TABLE_KEY).orderBy("captured_at")
    pairs = captures.select(*TABLE_KEY, "captured_at", F.lag("captured_at").over(w).alias("prev_captured_at")).where(
        F.col("prev_captured_at").isNotNull()
    )
    names = snaps.select(*TABLE_KEY, "captured_at", "column_name").distinct()
    now = pairs.join(names, [*TABLE_KEY, "captured_at"])
    prev = pairs.join(
        names.withColumnRenamed("captured_at", "prev_captured_at"), [*TABLE_KEY, "prev_captured_at"]
    )
    key = [*TABLE_KEY, "captured_at", "prev_captured_at", "column_name"]
    added = now.select(*key).join(prev.select(*key), key, "left_anti").withColumn("change", F.lit("added"))
    removed = prev.select(*key).join(now.select(*key), key, "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select(*TABLE_KEY, "captured_at", "prev_captured_at", "column_name", "change")
