"""The audit log of check runs: reading it as runs and findings, and writing to it.

Stored rows carry ``created_at`` as ISO-8601 text with an offset; readers
parse it into an instant, because text order is not time order when the
fraction is omitted. ``anomaly_details`` is a JSON array of
``{type, col, desc, severity}`` objects in detection order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import parse_instant
from .storage import VersionedTable

AUDIT_COLUMNS = [
    "run_id",
    "dataset",
    "table_name",
    "anomaly_count",
    "critical_count",
    "anomaly_details",
    "llm_explanation",
    "created_at",
]
AUDIT_SCHEMA = (
    "run_id string, dataset string, table_name string, anomaly_count bigint, critical_count bigint, "
    "anomaly_details string, llm_explanation string, created_at string"
)
FINDING_JSON_SCHEMA = "array<struct<type:string,col:string,desc:string,severity:string>>"


def audit_runs(audit: DataFrame) -> DataFrame:
    """Distinct audit rows with ``created_ts`` (instant) and ``findings`` (parsed array).

    Exact repeats from retried inserts count once. A run is identified by the
    whole row; ``dataset, table_name, run_id, created_ts`` is its readable key.
    """
    return audit.select(*AUDIT_COLUMNS).distinct().select(
        "*",
        parse_instant(F.col("created_at")).alias("created_ts"),
        F.coalesce(
            F.from_json("anomaly_details", FINDING_JSON_SCHEMA), F.array().cast(FINDING_JSON_SCHEMA)
        ).alias("findings"),
    )


def audit_findings(runs: DataFrame) -> DataFrame:
    """One row per finding of each run, ``position`` 1-based in detection order."""
    return runs.select(
        *[c for c in runs.columns if c != "findings"],
        F.posexplode("findings").alias("pos0", "f"),
    ).select(
        "*",
        (F.col("pos0") + 1).cast("int").alias("position"),
        F.col("f.type").alias("anomaly_type"),
        F.col("f.col").alias("column_name"),
        F.col("f.desc").alias("description"),
        F.col("f.severity").alias("severity"),
    ).drop("pos0", "f")


def dedup_audit(audit: DataFrame) -> DataFrame:
    """The audit rows without exact repeats; columns and values as stored."""
    return audit.select(*AUDIT_COLUMNS).distinct()


def audit_table(root: str) -> VersionedTable:
    """The audit log as a versioned table.

    It has no folder per monitored table: a log of thousands of tables would be as many tiny
    files from every task that writes to it.
    """
    return VersionedTable(root)


def ensure_audit_table(table: VersionedTable, seed: DataFrame) -> None:
    """Create the managed audit table from ``seed`` rows when it does not exist yet."""
    if not table.exists(seed.sparkSession):
        table.replace(seed.select(*AUDIT_COLUMNS))


def append_audit_records(table: VersionedTable, records: DataFrame) -> DataFrame:
    """Append records whose run (dataset, table, run id) is not in the log yet.

    Rerunning after a failure part way through writes only the missing runs;
    a failed write raises and fails the job.
    """
    return table.append_new(records.select(*AUDIT_COLUMNS), ["dataset", "table_name", "run_id"])


def read_audit_table(table: VersionedTable, spark) -> DataFrame:
    return table.read(spark).select(*AUDIT_COLUMNS)
