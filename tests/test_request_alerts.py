"""Alerts of requested checks: one per request and channel, sent once."""

from __future__ import annotations

import os
import tempfile

import pytest

from tablesentry import jobs


@pytest.fixture(scope="module")
def folder(spark, sf0001):
    """The stored tables with a few made-up requests, two of them for one table in the same second."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(sf0001):
        if name != "monitor_requests.parquet":
            os.symlink(f"{sf0001}/{name}", f"{path}/{name}")
    body = '{"project_id":"p","dataset":"%s","table":"%s"}'
    tables = [("ecommerce", "shop_orders"), ("ecommerce", "shop_orders"), ("ecommerce", "none"), ("marketing", "ad_campaigns")]
    rows = [(i, "2026-12-30 10:00:00", body % t) for i, t in enumerate(tables)] + [(9, "2026-12-30 10:00:00", "{")]
    requests = spark.createDataFrame(rows, "request_id long, received_at string, body string")
    requests.selectExpr("request_id", "timestamp(received_at) received_at", "body").write.parquet(f"{path}/monitor_requests.parquet")
    return path


def test_each_request_with_findings_is_alerted_once(spark, folder):
    sent = f"{folder}/sent"

    def send(subject, payload):
        with open(sent, "a") as log:
            log.write("x")
        return "shop_orders" in payload or subject is not None

    def model(prompt):
        if "ad_campaigns" in prompt:
            raise RuntimeError("no answer")
        return "The model's words."

    alerts = jobs.request_alerts(spark, folder, model=model, senders={"slack": send}).collect()
    results = {r.request_id: r for r in jobs.monitor_requests(spark, folder).collect()}
    wanted = {k for k, r in results.items() if r.status == "checked" and r.anomalies_found}
    assert {0, 1} <= wanted and {2, 9}.isdisjoint(wanted)
    assert sorted((r.request_id, r.channel) for r in alerts) == sorted((k, c) for k in wanted for c in ("slack", "email"))
    assert len({r.run_id for r in alerts if r.request_id < 2}) == 1
    for r in alerts:
        found = results[r.request_id]
        assert (r.run_id, r.anomaly_count, r.critical_count) == (found.run_id, found.anomalies_found, found.critical_count)
        assert (r.delivered is None) == (r.channel == "email") == (r.subject is not None)
        assert ("The model's words." in r.payload) == (r.table_name == "shop_orders")
    assert os.path.getsize(sent) == len(wanted)
    again = jobs.request_alerts(spark, folder, model=model, senders={"slack": send}).collect()
    assert sorted(again) == sorted(alerts) and os.path.getsize(sent) == len(wanted)
