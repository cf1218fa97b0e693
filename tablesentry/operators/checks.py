"""Column rules over a profile: missing values, outliers, z-scores, low cardinality.

Rules read the rounded profile values (a true rate of 0.04996 counts as 0.05)
and are plain filters and ``when`` chains over profile rows, so they apply to
one table or to the profiles of a whole sweep at once, with no second scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import IQR_FENCE, LOW_CARDINALITY_LIMIT, NULL_RATE_CRITICAL, NULL_RATE_WARNING, ZSCORE_THRESHOLD
from ..functions.numbers import percent_text, plain_fixed


def _pct(x: Column, decimals: int) -> Column:
    return percent_text(x, decimals)


def null_flags(profile: DataFrame, bound: float = NULL_RATE_WARNING) -> DataFrame:
    """Columns whose rounded missing share is strictly above ``bound``, with a message."""
    b = F.lit(float(bound))
    return profile.where(F.col("null_rate") > b).select(
        "column_name",
        "null_rate",
        F.concat(
            F.col("column_name"),
            F.lit(" is "),
            _pct(F.col("null_rate"), 1),
            F.lit(" missing (warning bound "),
            _pct(b, 0),
            F.lit(")"),
        ).alias("message"),
    )


def null_rate_anomalies(
    profile: DataFrame,
    warning: float | Column = NULL_RATE_WARNING,
    critical: float = NULL_RATE_CRITICAL,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Grade missing shares: ``>= critical`` is critical, else ``>= warning`` is medium."""
    rate = F.col("null_rate")
    crit = F.lit(float(critical))
    warn = warning if isinstance(warning, Column) else F.lit(float(warning))
    is_crit = rate >= crit
    bound = F.when(is_crit, crit).otherwise(warn)
    graded = profile.where(rate.isNotNull() & ((rate >= crit) | (rate >= warn)))
    return graded.select(
        *keys,
        F.lit("null_rate").alias("anomaly_type"),
        "column_name",
        F.when(is_crit, F.lit("critical")).otherwise(F.lit("medium")).alias("severity"),
        rate.alias("metric_value"),
        bound.alias("threshold"),
        F.concat(
            F.col("column_name"),
            F.lit(": "),
            _pct(rate, 1),
            F.lit(" missing, at or above the "),
            F.when(is_crit, F.lit("critical")).otherwise(F.lit("warning")),
            F.lit(" bound of "),
            _pct(bound, 0),
        ).alias("description"),
        "ordinal",
    )


def iqr_anomalies(profile: DataFrame, fence: float = IQR_FENCE, keys: Sequence[str] = ()) -> DataFrame:
    """Numeric columns whose minimum or maximum lies strictly outside the IQR fences.

    Skipped when mean, std or a quartile is missing, or std is 0. The metric is
    the maximum and the threshold the upper fence, whichever fence broke.
    """
    iqr = F.col("p75") - F.col("p25")
    lower = F.col("p25") - F.lit(float(fence)) * iqr
    upper = F.col("p75") + F.lit(float(fence)) * iqr
    usable = (
        F.col("mean").isNotNull()
        & F.col("std").isNotNull()
        & (F.col("std") != 0)
        & F.col("p25").isNotNull()
        & F.col("p75").isNotNull()
    )
    return (
        profile.select("*", lower.alias("__lower"), upper.alias("__upper"))
        .where(usable & ((F.col("max_val") > F.col("__upper")) | (F.col("min_val") < F.col("__lower"))))
        .select(
            *keys,
            F.lit("iqr_outlier").alias("anomaly_type"),
            "column_name",
            F.lit("low").alias("severity"),
            F.col("max_val").alias("metric_value"),
            F.col("__upper").alias("threshold"),
            F.concat(
                F.col("column_name"),
                F.lit(": values beyond the IQR fences ["),
                plain_fixed(F.col("__lower"), 2),
                F.lit(", "),
                plain_fixed(F.col("__upper"), 2),
                F.lit("], possible outliers"),
            ).alias("description"),
            "ordinal",
        )
    )


def zscore_anomalies(profile: DataFrame, threshold: float = ZSCORE_THRESHOLD) -> DataFrame:
    """Numeric columns whose extremes lie more than ``threshold`` standard deviations from the mean."""
    usable = (
        F.col("mean").isNotNull() & F.col("std").isNotNull() & F.col("min_val").isNotNull() & F.col("max_val").isNotNull()
    ) & (F.col("std") > 0)
    z_high = (F.col("max_val") - F.col("mean")) / F.col("std")
    z_low = (F.col("mean") - F.col("min_val")) / F.col("std")
    t = F.lit(float(threshold))
    return (
        profile.where(usable)
        .select("ordinal", "column_name", z_high.alias("z_high"), z_low.alias("z_low"))
        .where((F.col("z_high") > t) | (F.col("z_low") > t))
        .select("ordinal", "column_name", F.lit("zscore").alias("anomaly_type"), "z_high", "z_low")
    )


def low_cardinality_flags(profile: DataFrame, limit: int = LOW_CARDINALITY_LIMIT) -> DataFrame:
    """Columns with fewer than ``limit`` distinct present values (all-missing columns included)."""
    return profile.where(F.col("cardinality") < F.lit(limit)).select("ordinal", "column_name", "cardinality")
