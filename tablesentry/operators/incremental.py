"""Column profiles kept current load by load, from stored summaries that can be merged.

A summary holds counts, moments and extremes of one column in one load, with a sketch of its distinct values
and, for numbers, one of its distribution. The profile after any load is the merged summaries up to it, so earlier loads are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import numeric_value, quoted
from .approx import DISTINCT_LG_K, sketch_input
from .profile import columns_of

# Size of the quantile sketch: a rank error of about 0.3%.
QUANTILE_K = 1000


def load_summaries(df: DataFrame, load_date: Column) -> DataFrame:
    """``(load_date, ordinal, column_name, load_rows, present, distinct, numbers, low, high, mean, squares, ranks)``.

    One row per load date and column, from one pass over ``df``. ``squares`` sums the squared distances from the mean.
    """
    columns = columns_of(df)
    aggs = [F.count(F.lit(1)).alias("load_rows")]
    for c in columns:
        key, x = sketch_input(quoted(c.name), c.dtype), numeric_value(quoted(c.name), c.dtype)
        known = F.count(key)
        none = F.lit(None).cast("double")
        aggs.append(
            F.struct(
                F.lit(c.ordinal).alias("ordinal"),
                F.lit(c.name).alias("column_name"),
                known.alias("present"),
                F.hll_sketch_agg(key, DISTINCT_LG_K).alias("distinct"),
                (F.min(x) if c.numeric else none).alias("low"),
                (F.max(x) if c.numeric else none).alias("high"),
                (F.avg(x) if c.numeric else none).alias("mean"),
                (F.var_pop(x) * F.count(x) if c.numeric else none).alias("squares"),
                (F.kll_sketch_agg_double(x, F.lit(QUANTILE_K)) if c.numeric else F.lit(None).cast("binary")).alias("ranks"),
            ).alias(f"c{c.ordinal}")
        )
    one = df.groupBy(load_date.alias("load_date")).agg(*aggs)
    return one.select("load_date", "load_rows", F.inline(F.array(*(f"c{c.ordinal}" for c in columns))))


def running_profiles(summaries: DataFrame) -> DataFrame:
    """Profile of each column over all loads up to each load date, from one summary per load date and column."""
    so_far = Window.partitionBy("column_name").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    parts = F.collect_list(F.when(F.col("mean").isNotNull(), F.struct("present", "mean", "squares"))).over(so_far)
    merged = summaries.select(
        "load_date",
        "column_name",
        F.sum("load_rows").over(so_far).alias("row_count"),
        F.sum("present").over(so_far).alias("present"),
        F.hll_union_agg("distinct").over(so_far).alias("distinct"),
        F.min("low").over(so_far).alias("min_val"),
        F.max("high").over(so_far).alias("max_val"),
        F.kll_merge_agg_double("ranks").over(so_far).alias("ranks"),
        parts.alias("parts"),
    )
    total = F.aggregate("parts", F.lit(0.0), lambda s, p: s + p["present"] * p["mean"])
    merged = merged.withColumn("mean", F.when(F.size("parts") > 0, total / F.col("present")))
    # Distances from the means of the loads, moved to the common mean: no large squares cancel out.
    apart = lambda p: p["squares"] + p["present"] * (p["mean"] - F.col("mean")) * (p["mean"] - F.col("mean"))
    squares = F.aggregate("parts", F.lit(0.0), lambda s, p: s + apart(p))
    known = F.col("mean").isNotNull()
    quantile = lambda share: F.when(known, F.kll_sketch_get_quantile_double("ranks", F.lit(share)))
    return merged.select(
        "load_date",
        "column_name",
        "row_count",
        (1 - F.col("present") / F.col("row_count")).alias("null_rate"),
        F.when(F.col("present") > 0, F.hll_sketch_estimate("distinct")).otherwise(F.lit(0)).cast("long").alias("cardinality_est"),
        "mean",
        F.when(known & (F.col("present") > 1), F.sqrt(squares / (F.col("present") - 1))).alias("std"),
        "min_val",
        "max_val",
        quantile(0.25).alias("p25"),
        quantile(0.75).alias("p75"),
    )
