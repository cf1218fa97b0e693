from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesentry.operators import profile
from tablesentry.operators.profile import columns_of, number_statistics, number_values


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(1).normal(size=3000),
        np.r_[np.zeros(1500), np.arange(1200.0)],
        np.r_[np.full(700, 5.0), np.full(701, 9.0)],
        np.full(400, 0.1),
        np.array([3.0, 1.0, 2.0]),
    ],
    ids=["spread", "half tied", "two values", "constant", "few"],
)
def test_quartiles_are_exact_however_often_the_bounds_are_narrowed(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(3)
    row = number_statistics(spark, number_values(df, columns_of(df)), ranked_values=20).first()
    assert (row.p25_x, row.p75_x) == pytest.approx(tuple(np.quantile(values, [0.25, 0.75])), abs=1e-12)
    assert row.std_x == pytest.approx(np.std(values, ddof=1), abs=1e-12)


@pytest.mark.parametrize("bounds", [(-9.0, -8.0), (0.0, 1.0), (2990.0, 2995.0), (700.0, 760.0)])
def test_quartiles_are_exact_when_the_first_bounds_miss_them(spark, monkeypatch, bounds):
    monkeypatch.setattr(profile, "_bounds", lambda value, probs: F.array(*[F.lit(b) for b in bounds * len(probs)]))
    df = spark.range(3000).select(F.col("id").cast("double").alias("x"))
    row = number_statistics(spark, number_values(df, columns_of(df)), ranked_values=20).first()
    assert (row.p25_x, row.p75_x) == (749.75, 2249.25)


def test_many_values_take_one_scan_beside_the_summary(spark, monkeypatch):
    scans = []
    with_brackets = profile._with_brackets
    monkeypatch.setattr(profile, "_with_brackets", lambda *args: scans.append(1) or with_brackets(*args))
    df = spark.range(400_000).select(F.col("id").cast("double").alias("x"))
    row = number_statistics(spark, number_values(df, columns_of(df)), ranked_values=1000).first()
    assert (row.p25_x, row.p75_x) == (99_999.75, 299_999.25)
    assert len(scans) == 1
