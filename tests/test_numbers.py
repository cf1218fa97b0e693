from __future__ import annotations

import math
import random

from tablesentry.functions.numbers import percent_text, plain_fixed, plain_number, round4


def _values() -> list[float]:
    rng = random.Random(7)
    ties = [k / 20000 for k in range(-20001, 20002, 1)]
    odd = [0.00005, 0.03125, 2.67485, -0.03125, 1e7, 1e-4, 123456789.123, -0.0, 0.0, 0.5, 1.00005, 99999.99]
    randoms = [rng.uniform(-1e6, 1e6) for _ in range(2000)] + [rng.uniform(-1, 1) for _ in range(2000)]
    return ties + odd + randoms


def test_round4_matches_python_round(spark):
    values = _values()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round4("x")).collect()]
    bad = [(v, g) for v, g in zip(values, got) if g != round(v, 4)]
    assert bad == []


def test_round4_passes_special_values(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (-float("inf"),)], "x double")
    got = [r[0] for r in df.select(round4("x")).collect()]
    assert got[0] is None
    assert math.isnan(got[1])
    assert got[2] == float("inf") and got[3] == -float("inf")


def test_percent_and_fixed_text(spark):
    df = spark.createDataFrame([(0.0625, 12345.678)], "r double, x double")
    row = df.select(percent_text("r", 1), percent_text("r", 0), plain_fixed("x", 2)).first()
    assert row[0] == "6.2%"
    assert row[1] == "6%"
    assert row[2] == "12345.68"


def test_plain_number_has_no_exponent(spark):
    values = [1e7, 1.5e-4, 123.25, -2.5e12, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_number("x")).collect()]
    assert all("E" not in g for g in got)
    assert [float(g) for g in got] == values
    assert got[0] == "10000000.0"
