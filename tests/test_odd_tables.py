from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablesentry import jobs


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def test_profiles_and_findings_hold_their_invariants(spark, odd):
    prof = jobs.profile_all_tables(spark, odd).collect()
    for table in {(r.dataset, r.table_name) for r in prof}:
        rows = sorted((r for r in prof if (r.dataset, r.table_name) == table), key=lambda r: r.ordinal)
        assert [r.ordinal for r in rows] == list(range(1, len(rows) + 1))
        assert len({r.row_count for r in rows}) == 1
    for r in prof:
        assert r.null_rate is None or 0.0 <= r.null_rate <= 1.0
        assert len(r.top_values) <= 5 and len(r.top_values) <= r.cardinality
        if r.p25 is not None:
            assert r.min_val <= r.p25 <= r.p75 <= r.max_val
    findings = jobs.findings_all_tables(spark, odd)
    per_table = findings.groupBy("dataset", "table_name").agg(
        F.count(F.lit(1)).alias("n"), F.max("position").alias("last"), F.countDistinct("position").alias("distinct")
    )
    assert per_table.where("n != last OR n != distinct").count() == 0


def test_requests_and_history_on_odd_rows(spark, odd):
    checked = jobs.validate_requests(spark, odd)
    assert checked.where("valid = (reason IS NULL)").count() == checked.count()
    summary = jobs.report_summary(spark, odd)
    details = jobs.anomaly_details(spark, odd)
    assert details.count() == summary.agg(F.sum("anomaly_count")).first()[0]
    latest = jobs.latest_reports(spark, odd)
    assert latest.count() == summary.select("dataset", "table_name").distinct().count()
