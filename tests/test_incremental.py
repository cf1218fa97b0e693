"""Profiles merged from stored summaries against exact statistics of all rows up to each load."""

from __future__ import annotations

import math
import statistics
from collections import Counter

from pyspark.sql import functions as F

from tablesentry import jobs
from tablesentry.plans.monitor import MonitorState


def _orders(spark, days, late=0):
    """Made-up orders: growing loads around a large mean, with nulls, NaN and an always empty column."""
    rows = [(f"2026-12-{d:02} 0{i % 9}:00:00", i * d % 700, 1e9 + i % 37 if i % 11 else (None if i % 2 else math.nan), None) for d in days for i in range(200 * d)]
    rows += [("2026-12-02 23:59:59", 5000 + i, 0.5, None) for i in range(late)]
    df = spark.createDataFrame(rows, "at string, order_id long, amount double, notes string")
    return df.select(F.to_timestamp("at").alias("ingested_at"), "order_id", "amount", "notes")


def _matches(found, df, day):
    rows = [r for r in df.collect() if r.ingested_at.day <= day]
    for name in ("order_id", "amount", "notes"):
        got = found[day, name]
        known = sorted(r[name] for r in rows if r[name] is not None and not (isinstance(r[name], float) and math.isnan(r[name])))
        assert got.row_count == len(rows) and math.isclose(got.null_rate, 1 - len(known) / len(rows), abs_tol=1e-12)
        assert abs(got.cardinality_est - len(set(known))) <= 0.1 * len(set(known))
        if not known:
            assert (got.mean, got.std, got.min_val, got.p25) == (None,) * 4
            continue
        assert math.isclose(got.mean, statistics.fmean(known)) and math.isclose(got.std, statistics.stdev(known), rel_tol=1e-6)
        assert (got.min_val, got.max_val) == (known[0], known[-1])
        for share, value in ((0.25, got.p25), (0.75, got.p75)):
            place, slack = share * (len(known) - 1), max(1, 0.01 * len(known))
            assert known[max(0, math.floor(place - slack))] <= value <= known[min(len(known) - 1, math.ceil(place + slack))]


def test_only_new_and_changed_loads_are_summarised(spark, tmp_path):
    folder = str(tmp_path)

    def run(df):
        df.write.mode("overwrite").parquet(f"{folder}/shop_orders.parquet")
        rows = jobs.profile_incremental(spark, folder).collect()
        return {(r.load_date.day, r.column_name): r for r in rows}

    builds = lambda: Counter((r.load_date.day, r.built) for r in MonitorState.for_warehouse(spark, folder, "profile_incremental").load_summaries.read(spark).collect())
    first = _orders(spark, [1, 2, 4])
    found = run(first)
    assert {d for d, _ in found} == {1, 2, 4}
    for day in (1, 2, 4):
        _matches(found, first, day)
    assert run(first) == found and set(builds()) == {(1, 0), (2, 0), (4, 0)}
    grown = _orders(spark, [1, 2, 4, 5], late=40)
    found = run(grown)
    assert set(builds()) == {(1, 0), (2, 0), (4, 0), (2, 1), (5, 1)}
    for day in (1, 2, 5):
        _matches(found, grown, day)
