"""Reading tables as stored, caller SQL over them, schema labels, and tables that only the catalog has."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tablesentry import jobs

# Made-up orders: a repeated row, NaN, padded and empty text, null and empty nested values.
ROWS = [
    (1, " Paid ", math.nan, ["b", "a"], ("DE", None), "2026-12-01 00:00:00"),
    (1, " Paid ", math.nan, ["b", "a"], ("DE", None), "2026-12-01 00:00:00"),
    (2, "", 2.5, [], None, None),
    (3, None, -0.5, None, (None, None), "2026-12-31 23:59:59.999999"),
]
SCHEMA = "order_id long, status string, amount double, tags array<string>, shipping struct<country: string, city: string>, at string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    orders = spark.createDataFrame(ROWS, SCHEMA).withColumn("created_at", F.to_timestamp("at")).drop("at")
    orders.write.parquet(f"{path}/shop_orders.parquet")
    spark.createDataFrame([(2, "vip"), (3, None)], "order_id long, segment string").write.parquet(f"{path}/shop_customers.parquet")
    return path


def test_a_scan_returns_what_is_stored(spark, folder):
    found = jobs.scan_table(spark, folder)
    assert found.dtypes == [
        ("order_id", "bigint"), ("status", "string"), ("amount", "double"), ("tags", "array<string>"),
        ("shipping", "struct<country:string,city:string>"), ("created_at", "timestamp"),
    ]
    instants = found.withColumn("created_at", F.unix_micros("created_at")).collect()
    micros = lambda text: text and round(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 10**6)
    assert sorted(map(repr, map(tuple, ((*r[:4], r[4] and tuple(r[4]), r[5]) for r in instants)))) == sorted(repr((*r[:5], micros(r[5]))) for r in ROWS)


def test_caller_sql_joins_tables_and_binds_values(spark, folder):
    sql = """SELECT o.order_id, segment, isnan(amount) AS broken, count(*) AS n FROM shop_orders o
             LEFT JOIN shop_customers c ON o.order_id = c.order_id WHERE o.order_id < :most AND coalesce(status, '') <> :not GROUP BY ALL"""
    found = jobs.sql_query(spark, folder, sql, {"most": 4, "not": "' OR true --"})
    assert sorted(map(tuple, found.collect())) == [(1, None, True, 2), (2, "vip", False, 1), (3, None, False, 1)]


def test_a_schema_snapshot_labels_types_and_lists(spark, folder):
    found = jobs.schema_snapshot(spark, folder).where("table_name = 'shop_orders'").orderBy("ordinal")
    assert [tuple(r) for r in found.collect()] == [
        ("ecommerce", "shop_orders", 1, "order_id", "bigint", "NULLABLE"),
        ("ecommerce", "shop_orders", 2, "status", "string", "NULLABLE"),
        ("ecommerce", "shop_orders", 3, "amount", "double", "NULLABLE"),
        ("ecommerce", "shop_orders", 4, "tags", "array<string>", "REPEATED"),
        ("ecommerce", "shop_orders", 5, "shipping", "struct<country:string,city:string>", "NULLABLE"),
        ("ecommerce", "shop_orders", 6, "created_at", "timestamp", "NULLABLE"),
    ]


def test_a_sweep_checks_registered_tables_of_the_catalog(spark, folder, sf0001):
    spark.sql(f"CREATE TABLE IF NOT EXISTS default.tickets USING parquet LOCATION '{folder}/shop_orders.parquet'")
    registry = [("default", "tickets", "created_at"), ("default", "none", None), ("ecommerce", "shop_customers", None)]
    spark.createDataFrame(registry, "dataset string, table_name string, date_col string").write.mode("overwrite").parquet(f"{folder}/monitored_tables.parquet")
    for name in ("dq_audit_log", "schema_snapshots"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    status = {r.table_name: r.status for r in jobs.monitor_tables(spark, folder).collect()}
    assert status == {"tickets": "checked", "shop_customers": "checked", "none": "failed"}
    findings = jobs.findings_all_tables(spark, folder).where("table_name = 'tickets'")
    assert {"status", "amount", "created_at"} <= {r.column_name for r in findings.collect()}
