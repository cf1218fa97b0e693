"""Putting findings together: detection order, positions, runs and audit records.

A *check key* names one checked table within a run: ``(dataset, table_name)``
in a sweep, ``(request_id, dataset, table_name)`` when serving requests.
Findings of all checks are unioned with a ``check_order`` and numbered per
check key; per-key groups hold a handful of rows (one per column and check),
so the numbering window never sees a large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.audit_log import FINDING_JSON_SCHEMA

CHECK_NULL_RATE, CHECK_IQR, CHECK_VOLUME, CHECK_SCHEMA_ADDED, CHECK_SCHEMA_REMOVED = 1, 2, 3, 4, 5


def _part(df: DataFrame | None, keys: Sequence[str], order: int) -> DataFrame | None:
    if df is None:
        return None
    ordinal = F.col("ordinal") if "ordinal" in df.columns else F.lit(None).cast("int")
    return df.select(
        *keys,
        F.lit(order).alias("check_order"),
        ordinal.cast("int").alias("sort_ordinal"),
        "anomaly_type",
        "column_name",
        "severity",
        F.col("metric_value").cast("double").alias("metric_value"),
        F.col("threshold").cast("double").alias("threshold"),
        "description",
    )


def number_findings(
    keys: Sequence[str],
    run_id: Column,
    null_rate: DataFrame | None = None,
    iqr: DataFrame | None = None,
    volume: DataFrame | None = None,
    added: DataFrame | None = None,
    removed: DataFrame | None = None,
) -> DataFrame:
    """Union the checks in detection order and number findings from 1 per check key.

    Order: null rates and outliers by column position, then volume, then
    added and removed columns by name (code-point order).
    """
    parts = [
        p
        for p in (
            _part(null_rate, keys, CHECK_NULL_RATE),
            _part(iqr, keys, CHECK_IQR),
            _part(volume, keys, CHECK_VOLUME),
            _part(added, keys, CHECK_SCHEMA_ADDED),
            _part(removed, keys, CHECK_SCHEMA_REMOVED),
        )
        if p is not None
    ]
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    w = Window.partitionBy(*keys).orderBy(
        "check_order", F.col("sort_ordinal").asc_nulls_last(), F.col("column_name").asc_nulls_first()
    )
    return allf.select(
        *keys,
        run_id.alias("run_id"),
        F.row_number().over(w).cast("int").alias("position"),
        "check_order",
        "anomaly_type",
        "column_name",
        "severity",
        "metric_value",
        "threshold",
        "description",
    )


def run_rows(findings: DataFrame, checked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per checked key with its ordered ``findings`` array (empty for clean runs).

    ``checked`` lists every checked key with its ``run_id``; ``findings`` is
    the output of ``number_findings``.
    """
    grouped = findings.groupBy(*keys).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("position"),
                    F.struct(
                        F.col("anomaly_type").alias("type"),
                        F.col("column_name").alias("col"),
                        F.col("description").alias("desc"),
                        F.col("severity").alias("severity"),
                    ).alias("f"),
                )
            )
        ).alias("ordered")
    )
    empty = F.array().cast(FINDING_JSON_SCHEMA)
    return checked.join(grouped, list(keys), "left").select(
        *checked.columns,
        F.coalesce(F.transform("ordered", lambda e: e["f"]), empty).alias("findings"),
    )


def details_json(findings: str = "findings") -> Column:
    """Findings as a JSON array of ``{type, col, desc, severity}``; a NULL column stays a JSON null."""
    return F.to_json(F.col(findings), {"ignoreNullFields": "false"})


def anomaly_structs(findings: str = "findings") -> Column:
    """Findings as ``array<struct<anomaly_type, column_name, description, severity>>``."""
    return F.transform(
        findings,
        lambda f: F.struct(
            f["type"].alias("anomaly_type"),
            f["col"].alias("column_name"),
            f["desc"].alias("description"),
            f["severity"].alias("severity"),
        ),
    )


def critical_count(findings: str = "findings") -> Column:
    return F.size(F.filter(findings, lambda f: f["severity"] == F.lit("critical"))).cast("long")
