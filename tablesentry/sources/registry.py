"""The monitoring registry: which tables a sweep checks and which date column each uses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast
from .warehouse import Warehouse, catalog_table


@dataclass(frozen=True)
class RegisteredTable:
    dataset: str
    table_name: str
    date_col: str | None
    table_exists: bool
    date_col_usable: bool


def stored_columns(spark: SparkSession, warehouse: Warehouse, opened: dict | None = None) -> DataFrame:
    """``(dataset, table_name, columns)`` of every stored monitored table (schema only).

    ``opened`` may pass tables the caller already opened, so their files are
    not listed again.
    """
    tables = opened if opened is not None else warehouse.existing(spark)
    rows = [(ds, t, [f.name for f in df.schema.fields]) for (ds, t), df in tables.items()]
    return spark.createDataFrame(rows, "dataset string, table_name string, columns array<string>")


def registry_tables(registry: DataFrame, stored: DataFrame, stored_count: int) -> DataFrame:
    """Distinct registry entries with existence and date-column checks.

    Entries are deduplicated on the exact ``(dataset, table_name)``; when they
    disagree a non-NULL ``date_col`` wins (the least one, if several).
    ``stored`` is ``stored_columns``: one row per stored table, at most
    ``stored_count`` rows.
    """
    entries = registry.groupBy("dataset", "table_name").agg(F.min("date_col").alias("date_col"))
    joined = entries.join(bounded_broadcast(stored, stored_count), ["dataset", "table_name"], "left")
    exists = F.col("columns").isNotNull()
    return joined.select(
        "dataset",
        "table_name",
        "date_col",
        exists.alias("table_exists"),
        (exists & F.col("date_col").isNotNull() & F.coalesce(F.array_contains("columns", F.col("date_col")), F.lit(False))).alias(
            "date_col_usable"
        ),
    )


def open_registered(spark: SparkSession, registry: DataFrame, warehouse: Warehouse) -> dict[tuple[str, str], DataFrame]:
    """The stored monitored tables, and those that the registry names and only the session's catalog has."""
    opened = warehouse.existing(spark)
    for row in registry.select("dataset", "table_name").distinct().collect():
        key = row.dataset, row.table_name
        if key not in opened and (df := catalog_table(spark, *key)) is not None:
            opened[key] = df
    return opened


def resolve_registry(
    spark: SparkSession, registry: DataFrame, warehouse: Warehouse, opened: dict | None = None
) -> list[RegisteredTable]:
    """The resolved registry on the driver.

    The registry is configuration (one row per monitored table), so bringing
    it to the driver to build one plan per table is bounded by the number of
    monitored tables, never by data volume.
    """
    stored = stored_columns(spark, warehouse, opened)
    count = len(warehouse.qualified_names() if opened is None else opened)
    rows = registry_tables(registry, stored, count).orderBy("dataset", "table_name").collect()
    return [
        RegisteredTable(r.dataset, r.table_name, r.date_col, bool(r.table_exists), bool(r.date_col_usable)) for r in rows
    ]
