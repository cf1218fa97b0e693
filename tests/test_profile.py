from __future__ import annotations

import json
import math
import statistics
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesentry.functions.values import key_columns
from tablesentry.operators.approx import cardinality_approx, quartiles_approx, top_values_approx
from tablesentry.operators.checks import null_flags
from tablesentry.operators.profile import profile_columns, profile_tables, scan_statistics


def _campaigns(spark):
    """Ten made-up campaign rows with figures that can be worked out by hand."""
    spend = [4.0, None, 1.0, 3.0, 2.0, None, 5.0, None, 7.0, 6.0]
    channel = ["video", "video", "social", None, "video", "email", "social", "email", "search", "video"]
    rows = [(900 + i, s, c) for i, (s, c) in enumerate(zip(spend, channel, strict=True))]
    return spark.createDataFrame(rows, "campaign_id long, spend double, channel string")


def _by_name(df):
    return {r.column_name: r for r in df.collect()}


def test_statistics_worked_out_by_hand(spark):
    prof = _by_name(profile_columns(_campaigns(spark)))
    spend, channel = prof["spend"], prof["channel"]
    assert (spend.null_rate, spend.cardinality, spend.mean, spend.min_val, spend.max_val) == (0.3, 7, 4.0, 1.0, 7.0)
    assert (spend.p25, spend.p75, spend.std) == (2.5, 5.5, 2.1602)
    assert (channel.null_rate, channel.cardinality, channel.mean, channel.p25) == (0.1, 4, None, None)
    assert channel.top_values[0] == "video" and set(channel.top_values) == {"video", "social", "email", "search"}


def test_flags_name_each_column_with_missing_values(spark):
    flags = {r.column_name: r.message for r in null_flags(scan_statistics(_campaigns(spark))).collect()}
    assert set(flags) == {"spend", "channel"} and "30" in flags["spend"]


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    row = profile_columns(df).first()
    assert (row.p25, row.p75) == (1.75, 4.75)


def test_edge_columns(spark):
    # Made-up rows: NaN, -0.0 with 0.0, one all-missing column, a constant,
    # a single-value column, booleans, decimals, arrays, a dotted column name.
    schema = (
        "x double, y double, z string, k int, one double, b boolean, d decimal(9,2), "
        "arr array<string>, `dotted.name` string"
    )
    rows = [
        (float("nan"), -0.0, None, 7, 3.5, True, Decimal("1.50"), ["a"], "p"),
        (1.0, 0.0, None, 7, None, False, Decimal("2.25"), [], "p"),
        (2.0, 1.0, None, 7, None, True, None, None, "q"),
        (None, 1.0, None, 7, None, None, Decimal("1.50"), ["a"], None),
    ]
    prof = _by_name(profile_columns(spark.createDataFrame(rows, schema)))
    assert prof["x"].null_rate == 0.5 and prof["x"].cardinality == 2
    assert prof["y"].cardinality == 2 and prof["y"].min_val == 0
    assert prof["z"].null_rate == 1.0 and prof["z"].cardinality == 0 and prof["z"].top_values == []
    assert prof["z"].mean is None
    assert prof["k"].std == 0 and prof["k"].cardinality == 1
    assert prof["one"].std is None and prof["one"].mean == 3.5
    assert prof["b"].mean is None and sorted(prof["b"].top_values) == ["false", "true"]
    assert prof["d"].mean == round((1.5 + 2.25 + 1.5) / 3, 4) and prof["d"].top_values[0] == "1.50"
    assert prof["arr"].cardinality == 2 and prof["arr"].top_values[0] == '["a"]'
    assert prof["dotted.name"].cardinality == 2
    assert [r.ordinal for r in profile_columns(spark.createDataFrame(rows, schema)).orderBy("ordinal").collect()] == list(
        range(1, 10)
    )


def test_empty_table_keeps_every_column(spark):
    df = spark.createDataFrame([], "a double, b string")
    prof = _by_name(profile_columns(df))
    assert set(prof) == {"a", "b"}
    assert prof["a"].null_rate is None and prof["a"].cardinality == 0


def test_tied_frequencies_list_five_values_in_count_order(spark):
    values = ["a"] * 4 + ["b"] * 3 + ["c"] * 3 + ["d"] * 3 + ["e"] * 3 + ["f"] * 3 + ["g"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    top = profile_columns(df).first().top_values
    assert len(top) == 5 and top[0] == "a"
    assert set(top[1:]) <= {"b", "c", "d", "e", "f"}


def test_tables_profiled_together_match_alone(spark):
    a = _campaigns(spark)
    b = spark.createDataFrame([(1, "x"), (2, None)], "id int, label string")
    together = profile_tables([("s", "orders", a), ("s", "labels", b)], "2027-01-01T06:30:00+00:00")
    alone = profile_columns(a)
    got = {r.column_name: r for r in together.where("table_name = 'orders'").collect()}
    for r in alone.collect():
        for field in ("null_rate", "cardinality", "mean", "std", "min_val", "max_val", "p25", "p75"):
            assert getattr(got[r.column_name], field) == getattr(r, field)
    labels = together.where("table_name = 'labels'").collect()
    assert {r.row_count for r in labels} == {2}


def _plain_profile(values: list[float | None]) -> dict:
    """The statistics by their definitions, over sorted plain numbers."""
    known = sorted(v for v in values if v is not None)
    stats = {"null_rate": 1 - len(known) / len(values) if values else None, "cardinality": len(set(known))}
    if not known:
        return stats

    def quantile(share: float) -> float:
        below, part = divmod(share * (len(known) - 1), 1)
        nearest = known[int(below) : int(below) + 2]
        return nearest[0] + part * (nearest[-1] - nearest[0])

    spread = statistics.stdev(known) if len(known) > 1 else None
    return stats | {"mean": statistics.fmean(known), "std": spread, "min_val": known[0], "max_val": known[-1], "p25": quantile(0.25), "p75": quantile(0.75)}


_cell = st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-1e4, 1e4, allow_nan=False))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(_cell, _cell, _cell, _cell), min_size=1, max_size=80))
def test_profile_matches_the_definitions(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got_rows = {r.column_name: r for r in profile_columns(df).collect()}
    for i, name in enumerate("abcd"):
        expected = _plain_profile([r[i] for r in rows])
        for key, want in expected.items():
            got = getattr(got_rows[name], key)
            if want is None or (isinstance(want, float) and math.isnan(want)):
                assert got is None
            else:
                assert got == pytest.approx(want, abs=1.5e-4), (name, key)


def test_approximate_operators_stay_within_bounds(spark):
    rng = np.random.default_rng(3)
    n = 5000
    pdf = pd.DataFrame({"v": rng.integers(0, 800, n).astype("int64"), "w": rng.normal(0, 1, n)})
    pdf.loc[::7, "w"] = np.nan
    df = spark.createDataFrame(pdf, "v long, w double")
    exact = {r.column_name: r for r in profile_columns(df).collect()}
    for r in cardinality_approx(df).collect():
        assert abs(r.cardinality_est - exact[r.column_name].cardinality) <= 0.1 * exact[r.column_name].cardinality
    w = np.sort(pdf["w"].dropna().to_numpy())
    q = {r.column_name: r for r in quartiles_approx(df).collect()}["w"]
    for prob, est in ((0.25, q.p25), (0.75, q.p75)):
        pos = prob * (len(w) - 1)
        slack = max(1, 0.01 * len(w))
        lo, hi = w[max(0, int(math.floor(pos - slack)))], w[min(len(w) - 1, int(math.ceil(pos + slack)))]
        assert lo <= est <= hi
    counts = pdf["v"].value_counts()
    f5 = counts.iloc[4]
    top = {r.column_name: r for r in top_values_approx(df).collect()}["v"].top_values
    assert len(top) == 5
    for value in top:
        assert counts[int(value)] >= f5 - 0.005 * n
    assert json.dumps(top)


def test_estimated_top_values_do_not_count_missing_ones(spark):
    values = [None] * 9 + [v for v in "abcdef" for _ in range("fedcba".index(v) + 1)]
    top = top_values_approx(spark.createDataFrame([(v,) for v in values], "v string")).first().top_values
    assert top == ["a", "b", "c", "d", "e"]


def test_nested_times_differ_by_a_microsecond(spark):
    rows = spark.sql(
        "SELECT named_struct('at', timestamp_micros(1790000000000000 + id)) AS seen FROM range(3) UNION ALL SELECT NULL"
    )
    _, _, txt = key_columns(F.col("seen"), rows.schema["seen"].dataType)
    keys = rows.select(txt.alias("key"))
    assert keys.distinct().count() == 4
    assert keys.where("key IS NULL").count() == 1
    assert keys.where("key LIKE '%.000002Z%'").count() == 1
