"""Monitored tables: where they are stored and how they are read.

A ``Warehouse`` maps qualified names ``dataset.table_name`` to stored
datasets. Reads keep the stored schema; nothing is trimmed, deduplicated or
retyped. Names are compared exactly, so a padded or upper-case name is a
different (usually missing) table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import mode_label, type_label


@dataclass(frozen=True)
class Warehouse:
    """Stored tables under ``root``: ``{root}/{table_name}.{fmt}``, grouped into datasets.

    ``datasets`` maps each dataset name to the tables it holds. Tables outside
    the mapping (registry, audit log, snapshots, requests) are read with
    ``read_named``.
    """

    root: str
    datasets: Mapping[str, Sequence[str]] = field(default_factory=dict)
    fmt: str = "parquet"

    def path(self, table_name: str) -> str:
        return f"{self.root.rstrip('/')}/{table_name}.{self.fmt}"

    def qualified_names(self) -> list[tuple[str, str]]:
        return [(ds, t) for ds, tables in self.datasets.items() for t in tables]

    def holds(self, dataset: str, table_name: str) -> bool:
        return table_name in self.datasets.get(dataset, ())

    def read_named(self, spark: SparkSession, table_name: str) -> DataFrame:
        return spark.read.format(self.fmt).load(self.path(table_name))

    def stored_names(self, spark: SparkSession) -> list[str]:
        """Names of all tables stored under the root, monitored or not."""
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        names = [f.getPath().getName() for f in files]
        return sorted(n.removesuffix(f".{self.fmt}") for n in names if n.endswith(f".{self.fmt}"))

    def read(self, spark: SparkSession, dataset: str, table_name: str) -> DataFrame | None:
        """The stored table, or None when no such monitored table is stored."""
        if not self.holds(dataset, table_name):
            return None
        try:
            return self.read_named(spark, table_name)
        except AnalysisException:
            return None

    def existing(self, spark: SparkSession) -> dict[tuple[str, str], DataFrame]:
        """Every monitored table that is actually stored, by qualified name."""
        found = {}
        for ds, t in self.qualified_names():
            df = self.read(spark, ds, t)
            if df is not None:
                found[(ds, t)] = df
        return found

    def register_views(self, spark: SparkSession) -> list[str]:
        """Register each stored monitored table as a temporary view named after it."""
        names = []
        for (_, t), df in self.existing(spark).items():
            df.createOrReplaceTempView(t)
            names.append(t)
        return names


def catalog_table(spark: SparkSession, dataset: str, table_name: str) -> DataFrame | None:
    """A table of the session's catalog, or None when it has no such table."""
    name = ".".join(f"`{part.replace('`', '``')}`" for part in (dataset, table_name))
    return spark.table(name) if spark.catalog.tableExists(name) else None


def scan_table(warehouse: Warehouse, spark: SparkSession, dataset: str, table_name: str) -> DataFrame:
    """Every stored row and column of a table, exactly as stored.

    Tables that the warehouse doesn't hold are looked up in the session's catalog, where
    ``dataset`` is the database.
    """
    df = warehouse.read(spark, dataset, table_name)
    if df is None:
        df = catalog_table(spark, dataset, table_name)
    if df is None:
        raise LookupError(f"no stored table {dataset}.{table_name}")
    return df


def row_counts(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Exact row count of each table: one global count per table, unioned.

    A count reads no columns, so each branch is a metadata-light scan with a
    partial count per file.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(ds).alias("dataset"), F.lit(t).alias("table_name"), "row_count"
        )
        for (ds, t), df in tables.items()
    ]
    return _union_all(parts)


SCHEMA_SNAPSHOT_COLUMNS = "dataset string, table_name string, ordinal int, column_name string, data_type string, mode string"


def schema_rows(dataset: str, table_name: str, df: DataFrame) -> list[tuple]:
    return [
        (dataset, table_name, i + 1, f.name, type_label(f.dataType), _stored_mode(f))
        for i, f in enumerate(df.schema.fields)
    ]


def _stored_mode(field) -> str:
    # Parquet columns always read back as nullable, so only arrays stand out.
    label = mode_label(field)
    return "NULLABLE" if label == "REQUIRED" else label


def schema_snapshot(spark: SparkSession, tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Top-level columns of each table in order, with type label and mode.

    Built from each table's schema on the driver; the result has one row per
    column, so its size is bounded by the schema width, not the data.
    """
    rows = [r for (ds, t), df in tables.items() for r in schema_rows(ds, t, df)]
    return spark.createDataFrame(rows, SCHEMA_SNAPSHOT_COLUMNS)


def sql_query(spark: SparkSession, warehouse: Warehouse, sql: str, args: Mapping | None = None) -> DataFrame:
    """Run caller-written SQL over the monitored tables, registered as views by table name.

    Values belong in ``args`` (named ``:param`` markers), never spliced into
    the text.
    """
    warehouse.register_views(spark)
    return spark.sql(sql, args=dict(args) if args else None)


def sample_table(df: DataFrame, fraction: float, cap: int, seed: int) -> DataFrame:
    """A repeatable row sample of about ``fraction`` of the rows, at most ``cap`` rows.

    Each row is kept independently with probability ``fraction`` (so repeated
    stored rows are drawn independently), lowered to just above ``cap / rows`` for
    large tables; then a seeded random order cuts the drawn rows at ``cap``. So
    only about ``cap`` candidates ever reach the final ordering task.
    The same seed, input and file layout give the same rows.
    """
    rows = df.count()
    # Six standard deviations of headroom: fewer than cap candidates is practically impossible.
    keep = min(fraction, (cap + 6 * cap**0.5 + 100) / max(rows, 1))
    order_col = "__sample_order"
    return (
        df.sample(withReplacement=False, fraction=keep, seed=seed)
        .withColumn(order_col, F.rand(seed + 1))
        .orderBy(order_col)
        .limit(cap)
        .drop(order_col)
    )


def _union_all(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    if not parts:
        raise ValueError("nothing to union")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_all(parts: Iterable[DataFrame], empty: DataFrame | None = None) -> DataFrame:
    """``unionByName`` of all parts; ``empty`` when there are none."""
    parts = list(parts)
    if not parts:
        if empty is None:
            raise ValueError("nothing to union")
        return empty
    return _union_all(parts)
