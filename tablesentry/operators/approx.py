"""Bounded-memory estimates for very large tables: distinct counts, quartiles, frequent values.

Each is one global aggregation over the table with a mergeable sketch per
column (an HLL sketch, a quantile summary, a frequent-items sketch). Tasks
build partial sketches and only the sketches are shuffled, so cost grows with
the number of columns, not with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import TOP_VALUES
from ..functions.values import key_columns, key_plan, numeric_value, quoted, show_value
from .profile import columns_of

# Log2 of the HLL sketch size: 4096 registers, about 1.6% relative error (well inside a 10% budget).
DISTINCT_LG_K = 12
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch; count error about n / TOP_K_TRACKED.
TOP_K_TRACKED = 10_000


def _key(col: Column, dtype) -> Column:
    num, lng, txt = key_columns(col, dtype)
    plan = key_plan(dtype)
    if plan.uses_lng:
        return lng
    if plan.kind == "wide_decimal":
        return txt
    if plan.uses_num:
        # Fold -0.0 into 0.0 so both hash alike.
        return F.when(num == 0, F.lit(0.0)).otherwise(num)
    return txt


def sketch_input(col: Column, dtype) -> Column:
    """The key as a long or a string, the input types of the HLL sketch."""
    plan = key_plan(dtype)
    key = _key(col, dtype)
    if plan.uses_num and not plan.uses_lng and plan.kind != "wide_decimal":
        return F.when(key.isNotNull(), F.xxhash64(key))
    return key


def cardinality_approx(df: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct present values per column (exactly 0 when none are present).

    One pass with a DataSketches HLL sketch per column (object buffers, so a
    row update touches one register, not the whole buffer).
    """
    columns = columns_of(df)
    one = df.agg(
        *[
            F.count(_key(quoted(c.name), c.dtype)).alias(f"__n{c.ordinal}")
            for c in columns
        ],
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(quoted(c.name), c.dtype), lg_k)).alias(
                f"__d{c.ordinal}"
            )
            for c in columns
        ],
    )
    entries = [
        F.struct(
            F.lit(c.ordinal).alias("ordinal"),
            F.lit(c.name).alias("column_name"),
            F.when(F.col(f"__n{c.ordinal}") == 0, F.lit(0))
            .otherwise(F.col(f"__d{c.ordinal}"))
            .cast("long")
            .alias("cardinality_est"),
        )
        for c in columns
    ]
    return one.select(F.inline(F.array(*entries)))


def quartiles_approx(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated lower and upper quartiles of each numeric column (NULL for the others)."""
    columns = columns_of(df)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        if c.numeric:
            x = numeric_value(quoted(c.name), c.dtype)
            aggs.append(F.percentile_approx(x, [0.25, 0.75], accuracy).alias(f"__q{c.ordinal}"))
    one = df.agg(*aggs)
    entries = []
    for c in columns:
        q = F.col(f"__q{c.ordinal}") if c.numeric else F.lit(None).cast("array<double>")
        entries.append(
            F.struct(
                F.lit(c.ordinal).alias("ordinal"),
                F.lit(c.name).alias("column_name"),
                q[0].cast("double").alias("p25"),
                q[1].cast("double").alias("p75"),
            )
        )
    return one.select(F.inline(F.array(*entries)))


def top_values_approx(df: DataFrame, k: int = TOP_VALUES, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Estimated ``k`` most frequent present values per column, most frequent first."""
    columns = columns_of(df)
    keyed = df.select(*[_key(quoted(c.name), c.dtype).alias(f"__k{c.ordinal}") for c in columns])
    # Missing values may take one place of their own, so one more than ``k`` is asked for.
    one = keyed.agg(
        *[F.expr(f"approx_top_k(__k{c.ordinal}, {int(k) + 1}, {int(tracked)})").alias(f"__t{c.ordinal}") for c in columns]
    )
    def renderer(dtype):
        plan = key_plan(dtype)
        none_num, none_lng, none_txt = F.lit(None).cast("double"), F.lit(None).cast("long"), F.lit(None).cast("string")

        def shown(e):
            item = e["item"]
            if plan.uses_lng:
                return show_value(none_num, item, none_txt, dtype)
            if plan.uses_num:
                return show_value(item, none_lng, none_txt, dtype)
            return show_value(none_num, none_lng, item, dtype)

        return shown

    entries = []
    for c in columns:
        shown = renderer(c.dtype)
        entries.append(
            F.struct(
                F.lit(c.ordinal).alias("ordinal"),
                F.lit(c.name).alias("column_name"),
                F.transform(
                    F.slice(F.filter(F.col(f"__t{c.ordinal}"), lambda e: e["item"].isNotNull()), 1, k), shown
                ).alias("top_values"),
            )
        )
    return one.select(F.inline(F.array(*entries)))
