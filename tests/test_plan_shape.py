from __future__ import annotations

import contextlib
import io
import re

from tablesentry import jobs
from tablesentry.operators import history
from tablesentry.operators.profile import columns_of, value_frequencies, value_keys
from tablesentry.sources.audit_log import audit_runs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_lookback_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.daily_row_counts(spark, sf001))
    assert re.search(r"PushedFilters: \[IsNotNull\(created_at\), GreaterThanOrEqual\(created_at,", plan)
    assert "ReadSchema: struct<created_at:timestamp>" in plan


def test_history_lookup_prunes_and_pushes(spark, sf001):
    plan = _plan(jobs.recent_reports(spark, sf001))
    assert "EqualTo(dataset,ecommerce)" in plan and "EqualTo(table_name,shop_orders)" in plan
    assert "TakeOrderedAndProject" in plan


def test_frequency_table_reads_each_column_once_and_shuffles_once(spark, sf001):
    df = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    cols = columns_of(df)
    plan = _plan(value_frequencies(value_keys(df, cols)))
    schemas = re.findall(r"ReadSchema: struct<([^>]*(?:<[^>]*>[^>]*)*)>", plan)
    assert len(schemas) == len(cols)
    assert all("," not in s.split(":")[0] for s in schemas)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_history_reports_stay_in_the_jvm(spark, sf001):
    runs = audit_runs(spark.read.parquet(f"{sf001}/dq_audit_log.parquet"))
    for df in (history.report_summary(runs), history.latest_reports(runs), history.finding_counts_daily(runs)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_single_statistics_need_neither_sorted_ranges_nor_python(spark, sf0001):
    for job in (jobs.profile_cardinality, jobs.profile_top_values, jobs.low_cardinality_flags):
        plan = _plan(job(spark, sf0001))
        assert "rangepartitioning" not in plan and not any(node in plan for node in PYTHON_NODES)
    for job in (jobs.profile_moments, jobs.zscore_anomalies, jobs.iqr_anomalies):
        plan = _plan(job(spark, sf0001))
        assert "FileScan" not in plan and "Exchange hashpartitioning" not in plan


def test_distinct_counts_and_top_values_share_one_shuffle_of_the_values(spark, sf0001):
    result = jobs.profile_columns(spark, sf0001)
    result.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        result.explain("formatted")
    assert "ReusedExchange" in out.getvalue()
