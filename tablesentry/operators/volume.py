"""Row-volume checks: daily counts, the whole-table ratio, and day-by-day drift.

Daily counts are one grouped count per day (map-side combined, so a busy day
costs one row per input partition). The lookback filter is a comparison with
a constant instant, which reaches the Parquet scan as a pushed filter.
Day-by-day drift fills a calendar with ``sequence``/``explode`` and compares
each day with the preceding days through a range window per table; the
window holds one row per calendar day, never raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import MIN_VOLUME_DAYS, VOLUME_DROP_RATIO, VOLUME_SPIKE_RATIO
from ..functions.joins import bounded_broadcast
from ..functions.times import instant_literal, utc_date
from ..functions.values import quoted
from ..session import shared_dir


def _day_of(df: DataFrame, date_col: str) -> tuple[Column, bool]:
    dtype = df.schema[date_col].dataType
    col = quoted(date_col)
    if isinstance(dtype, T.DateType):
        return col, True
    return utc_date(col), False


def daily_row_counts(df: DataFrame, date_col: str, as_of: date, lookback_days: int) -> DataFrame:
    """Rows per UTC day of ``date_col`` from midnight of ``as_of - lookback_days`` on.

    No upper bound (future-dated rows count); NULL dates are left out; days
    without rows are absent.
    """
    start = as_of - timedelta(days=lookback_days)
    day, is_date = _day_of(df, date_col)
    col = quoted(date_col)
    keep = col >= (F.lit(start) if is_date else instant_literal(start))
    return (
        df.where(col.isNotNull() & keep)
        .groupBy(day.alias("dt"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def volume_ratio(
    daily: DataFrame, current_rows: DataFrame, keys: list[str], min_days: int = MIN_VOLUME_DAYS
) -> DataFrame:
    """Whole-table rows against the mean daily count; NULL ratio with too few days or a zero mean.

    ``current_rows`` has ``keys..., current_rows`` (one row per table);
    ``daily`` has ``keys..., dt, row_count``.
    """
    stats = daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"), F.avg("row_count").alias("mean_daily"))
    days = F.coalesce(F.col("days"), F.lit(0)).cast("long")
    ratio = F.when((days >= min_days) & (F.col("mean_daily") > 0), F.col("current_rows") / F.col("mean_daily"))
    return current_rows.join(stats, keys, "left").select(
        *keys, "current_rows", days.alias("days"), "mean_daily", ratio.alias("ratio")
    )


def volume_drift(
    ratio: DataFrame,
    lookback_days: int | Column,
    drop: float = VOLUME_DROP_RATIO,
    spike: float = VOLUME_SPIKE_RATIO,
    keys: Sequence[str] = ("dataset", "table_name"),
) -> DataFrame:
    """Grade the whole-table ratio: below ``drop`` is critical, above ``spike`` is high (both strict).

    ``lookback_days`` only names the window in the text; it may be a column of ``ratio``.
    """
    r = F.col("ratio")
    days = lookback_days if isinstance(lookback_days, Column) else F.lit(lookback_days)
    flagged = ratio.where((r < F.lit(float(drop))) | (r > F.lit(float(spike)))).select(
        "*",
        (r < F.lit(float(drop))).alias("low"),
        F.format_number("current_rows", 0).alias("rows_text"),
        F.format_number("mean_daily", 0).alias("mean_text"),
        F.format_number((1 - r) * 100, 0).alias("drop_text"),
        F.format_number(r, 1).alias("factor_text"),
        days.cast("string").alias("days_text"),
    )
    low = F.col("low")
    return flagged.select(
        *[c for c in keys if c in ratio.columns],
        F.lit("volume_drift").alias("anomaly_type"),
        F.lit(None).cast("string").alias("column_name"),
        F.when(low, F.lit("critical")).otherwise(F.lit("high")).alias("severity"),
        r.alias("metric_value"),
        F.when(low, F.lit(float(drop))).otherwise(F.lit(float(spike))).alias("threshold"),
        F.concat_ws(
            "",
            F.when(low, F.lit("Too few rows: ")).otherwise(F.lit("Too many rows: ")),
            "rows_text",
            F.lit(" stored, "),
            F.when(low, F.concat("drop_text", F.lit("% less than"))).otherwise(F.concat("factor_text", F.lit(" times"))),
            F.lit(" the mean of "),
            "mean_text",
            F.lit(" a day over "),
            "days_text",
            F.lit(" days"),
        ).alias("description"),
    )


def day_counts(df: DataFrame, date_col: str, until: date | None = None) -> DataFrame:
    """Rows per UTC day of ``date_col`` (up to and including ``until`` if given); NULL dates left out."""
    day, _ = _day_of(df, date_col)
    days = df.where(quoted(date_col).isNotNull()).select(day.alias("dt"))
    if until is not None:
        days = days.where(F.col("dt") <= F.lit(until))
    return days.groupBy("dt").agg(F.count(F.lit(1)).alias("day_rows"))


def day_ratios(
    counts: DataFrame,
    as_of: date,
    lookback_days: int,
    keys: list[str] | None = None,
    min_days: int = MIN_VOLUME_DAYS,
) -> DataFrame:
    """Each day's count against the mean of the days before it.

    ``counts`` has ``keys..., dt, day_rows`` for days with rows. Every day from
    each key's first day through ``as_of`` is judged; empty days count 0 but
    stay out of the baseline, which averages the non-empty days among the
    ``lookback_days`` before. A day needs ``min_days`` such days and a
    positive mean to be judged.
    """
    keys = list(keys or [])
    counts = counts.where(F.col("dt") <= F.lit(as_of))
    first = counts.groupBy(*keys).agg(F.min("dt").alias("first_dt"))
    calendar = first.select(*keys, F.explode(F.sequence("first_dt", F.lit(as_of))).alias("dt"))
    filled = calendar.join(counts, [*keys, "dt"], "left").select(
        *keys, "dt", F.coalesce("day_rows", F.lit(0)).cast("long").alias("day_rows")
    )
    w = Window.partitionBy(*keys).orderBy(F.unix_date("dt")).rangeBetween(-lookback_days, -1)
    present = F.when(F.col("day_rows") > 0, F.col("day_rows"))
    judged = filled.select(
        "*",
        F.count(present).over(w).cast("int").alias("baseline_days"),
        F.avg(present).over(w).alias("baseline_mean"),
    )
    ratio = F.col("day_rows") / F.col("baseline_mean")
    return judged.where((F.col("baseline_days") >= min_days) & (F.col("baseline_mean") > 0)).withColumn("ratio", ratio)


def volume_drift_daily(
    counts: DataFrame,
    as_of: date,
    lookback_days: int,
    keys: list[str] | None = None,
    drop: float = VOLUME_DROP_RATIO,
    spike: float = VOLUME_SPIKE_RATIO,
    min_days: int = MIN_VOLUME_DAYS,
) -> DataFrame:
    """Days whose count fell below ``drop`` or rose above ``spike`` times the preceding mean (``day_ratios``)."""
    keys = list(keys or [])
    judged = day_ratios(counts, as_of, lookback_days, keys, min_days)
    low, high = F.col("ratio") < F.lit(float(drop)), F.col("ratio") > F.lit(float(spike))
    return judged.where(low | high).select(
        *keys,
        "dt",
        "day_rows",
        "baseline_days",
        "baseline_mean",
        "ratio",
        F.when(low, F.lit("critical")).otherwise(F.lit("high")).alias("severity"),
        F.when(low, F.lit(float(drop))).otherwise(F.lit(float(spike))).alias("threshold"),
    )


def volume_spike_causes(
    df: DataFrame, date_col: str, as_of: date, lookback_days: int, spike: float = VOLUME_SPIKE_RATIO
) -> DataFrame:
    """Whether each day with a volume spike grew or had rows loaded repeatedly.

    A day that is still a spike when equal rows count once grew; otherwise copies caused it.
    Plain counts find the spikes; only their days and the days before that they are compared with have their rows compared.
    """
    day, _ = _day_of(df, date_col)
    ratios = day_ratios(day_counts(df, date_col, as_of), as_of, lookback_days)
    shared_dir(df.sparkSession)
    stored = ratios.where(F.col("ratio") > F.lit(float(spike))).select("dt", "day_rows", "ratio").checkpoint()
    needed = stored.select(F.explode(F.sequence(F.date_sub("dt", lookback_days), "dt")).alias("needed_day")).distinct()
    rows = df.join(bounded_broadcast(needed, needed.count()), day == F.col("needed_day"), "left_semi")
    counts = rows.distinct().groupBy(day.alias("dt")).agg(F.count("*").alias("day_rows"))
    distinct = day_ratios(counts, as_of, lookback_days)
    grew = F.col("distinct_ratio") > F.lit(float(spike))
    return (
        stored.join(distinct.select("dt", F.col("day_rows").alias("distinct_rows"), F.col("ratio").alias("distinct_ratio")), "dt")
        .withColumn("cause", F.when(grew, F.lit("growth")).otherwise(F.lit("duplication")))
    )
