"""Shifts of whole distributions from week to week, exact to the single value.

Weeks are compared by running totals over the sorted values. A column may have any number of distinct values in a week, so the
sorted values are cut into ranges: each range adds up by itself, starting from the totals of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast
from ..functions.times import utc_date
from ..functions.values import is_numeric, numeric_value, quoted

COLUMN = ["dataset", "table_name", "column_name"]


def weekly_values(df: DataFrame, dataset: str, table_name: str, date_col: str) -> DataFrame | None:
    """``(dataset, table_name, column_name, week, value)`` of every finite number; None for a table without numeric columns."""
    numbers = [f for f in df.schema if is_numeric(f.dataType)]
    if not numbers:
        return None
    kind = df.schema[date_col].dataType.typeName()
    day = quoted(date_col) if kind == "date" else utc_date(quoted(date_col))
    values = F.array(*(F.struct(F.lit(f.name).alias("column_name"), numeric_value(quoted(f.name), f.dataType).alias("value")) for f in numbers))
    rows = df.select(F.lit(dataset).alias("dataset"), F.lit(table_name).alias("table_name"), F.date_sub(day, F.weekday(day)).alias("week"), F.inline(values))
    return rows.where("week is not null and abs(value) < double('infinity')").select(*COLUMN, "week", "value")


def distribution_drift(values: Sequence[DataFrame]) -> DataFrame:
    """Each week of a column against its latest earlier week with values.

    ``ks_distance`` is the greatest difference between the shares of values up to any point, ``wasserstein`` the area between
    the two curves. Both are 0 for equal shares of every value.
    """
    counts = reduce(DataFrame.union, values).groupBy(*COLUMN, "week", "value").agg(F.count("*").alias("n")).checkpoint()
    in_order = Window.partitionBy(*COLUMN).orderBy("week")
    weeks = counts.groupBy(*COLUMN, "week").agg(F.sum("n").alias("value_count"))
    weeks = weeks.select("*", F.lag("week").over(in_order).alias("prev_week"), F.lag("value_count").over(in_order).alias("prev_count"))
    pairs = weeks.where("prev_week is not null").checkpoint()
    weeks_held = pairs.count()

    now = counts.select(*COLUMN, "week", "value", "n", F.lit(0).cast("long").alias("prev_n"))
    following = bounded_broadcast(pairs.select(*COLUMN, F.col("week").alias("later"), F.col("prev_week").alias("week")), weeks_held)
    prev = counts.join(following, [*COLUMN, "week"]).select(*COLUMN, "later", "value", F.lit(0).cast("long"), "n")
    pair = [*COLUMN, "week"]
    merged = now.union(prev).groupBy(*pair, "value").agg(F.sum("n").alias("n"), F.sum("prev_n").alias("prev_n"))
    ranges = merged.repartitionByRange(*pair, "value").withColumn("part", F.spark_partition_id()).checkpoint()

    parts = ranges.groupBy(*pair, "part").agg(F.sum("n").alias("n"), F.sum("prev_n").alias("prev_n"), F.min("value").alias("least"))
    by_part = Window.partitionBy(*pair).orderBy("part")
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        *pair,
        "part",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
        F.coalesce(F.sum("prev_n").over(earlier), F.lit(0)).alias("prev_start"),
        F.lead("least").over(by_part).alias("next_part"),
    )
    by_value = Window.partitionBy(*pair, "part").orderBy("value")
    steps = ranges.select(
        *pair,
        "part",
        "value",
        F.sum("n").over(by_value).alias("upto"),
        F.sum("prev_n").over(by_value).alias("prev_upto"),
        F.lead("value").over(by_value).alias("next_value"),
    )
    share = (F.col("start") + F.col("upto")) / F.col("value_count")
    prev_share = (F.col("prev_start") + F.col("prev_upto")) / F.col("prev_count")
    gap = prev_share - share
    width = F.coalesce("next_value", "next_part", "value") - F.col("value")
    joined = steps.join(starts, [*pair, "part"]).join(bounded_broadcast(pairs, weeks_held), pair)
    kept = ["prev_week", "value_count", "prev_count"]
    # The signed area is the change of the mean; unlike a difference of two means it stays exact for large numbers.
    return joined.groupBy(*pair, *kept).agg(
        F.max(F.abs(gap)).alias("ks_distance"), F.sum(F.abs(gap) * width).alias("wasserstein"), F.sum(gap * width).alias("mean_change")
    )
