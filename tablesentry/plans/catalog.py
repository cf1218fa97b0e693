"""Checking any set of tables by name, to show which unregistered ones need monitoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import CheckConfig
from ..functions.joins import bounded_broadcast
from ..operators.profile import profile_many
from .monitor import CheckedTable, detect_findings


def check_catalog(spark: SparkSession, tables: Mapping[str, DataFrame], registry: DataFrame, cfg: CheckConfig) -> DataFrame:
    """One row per table: whether it is registered, its size, and its findings without schema checks.

    Volume is checked where the configured date column is a date or timestamp.
    """
    checked = []
    for name, df in tables.items():
        dated = any(
            f.name == cfg.date_col and isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))
            for f in df.schema.fields
        )
        checked.append(CheckedTable("", name, df, cfg.date_col if dated else None))
    profiles = profile_many([("", t.table_name, t.df) for t in checked], with_values=False)
    findings = detect_findings(spark, checked, cfg, profiles=profiles)
    sizes = profiles.groupBy("table_name").agg(F.max("row_count").alias("row_count"), F.count("*").cast("int").alias("column_count"))
    counts = findings.groupBy("table_name").agg(
        F.count("*").alias("anomaly_count"), F.count_if(F.col("severity") == "critical").alias("critical_count")
    )
    named = registry.select("table_name", F.lit(True).alias("registered")).distinct()
    return (
        sizes.join(bounded_broadcast(counts, len(checked)), "table_name", "left")
        .join(named, "table_name", "left")
        .select(
            "table_name",
            F.coalesce("registered", F.lit(False)).alias("registered"),
            "row_count",
            "column_count",
            F.coalesce("anomaly_count", F.lit(0)).cast("long").alias("anomaly_count"),
            F.coalesce("critical_count", F.lit(0)).cast("long").alias("critical_count"),
        )
    )
