"""Writing jobs that are stopped between two writes and run again."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest

from tablesentry import jobs
from tablesentry.plans import monitor


def test_alerts_survive_a_stop_before_the_audit_row(spark, sf0001, monkeypatch):
    cfg = replace(jobs.SWEEP, run_time=jobs.SWEEP.run_time + timedelta(hours=5))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(monitor, "append_audit_records", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.monitor_tables(spark, sf0001, cfg)
    status = jobs.monitor_tables(spark, sf0001, cfg)
    found = {(r.dataset, r.table_name) for r in status.where("anomaly_count > 0").collect()}
    outbox = jobs._state(spark, sf0001, "monitor_tables").outbox.read(spark).where(f"run_id = '{cfg.run_id}'")
    assert found and {(r.dataset, r.table_name) for r in outbox.collect()} == found
    assert outbox.count() == len(found) * len(cfg.channels)
