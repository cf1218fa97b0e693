"""The segment of rows that best explains a column's missing values.

A segment fixes the values of up to three attributes, such as ``channel=email`` with ``status=draft``. Rows are first
counted per combination of all attribute values; only these counts are spread over the segments they belong to.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import NULL_RATE_WARNING
from ..functions.numbers import round4
from ..functions.values import missing, quoted

#: Distinct values that an attribute may have, and attributes that a segment may fix.
MOST_VALUES, MOST_ATTRIBUTES = 20, 3
SCHEMA = "column_name string, segment array<string>, segment_rows bigint, segment_missing bigint, explained double"


def _attributes(df: DataFrame, most_values: int) -> list[str]:
    """Text and boolean columns with few values. Estimates rule out most columns, so few are counted exactly."""
    fields = [f.name for f in df.schema if isinstance(f.dataType, (T.StringType, T.BooleanType))]
    for count in (F.approx_count_distinct, F.count_distinct):
        if fields:
            limit = 2 * most_values if count is F.approx_count_distinct else most_values
            found = df.agg(*(count(quoted(c)).alias(str(i)) for i, c in enumerate(fields))).first()
            fields = [c for c, values in zip(fields, found) if values <= limit]
    return fields


def missing_value_causes(
    df: DataFrame, warning: float = NULL_RATE_WARNING, most_values: int = MOST_VALUES, most_attributes: int = MOST_ATTRIBUTES
) -> DataFrame:
    """For each column whose missing share reaches ``warning``, the segment with the greatest ``explained``.

    That is 1 when the segment holds all missing values and nothing else, and 0 when it has as many as any rows. On a tie
    fewer attributes win, then more rows, then the first in order. Columns without a value, or without a segment above 0, give no row.
    """
    spark = df.sparkSession
    absent = {f.name: missing(quoted(f.name), f.dataType) for f in df.schema}
    totals = df.agg(F.count("*"), *(F.count_if(m).alias(str(i)) for i, m in enumerate(absent.values()))).first()
    rows = totals[0]
    counts = spark.createDataFrame([(c, n, rows) for c, n in zip(absent, totals[1:])], "name string, missing bigint, total bigint")
    due = counts.where((round4(F.try_divide(F.col("missing"), F.col("total").cast("double"))) >= warning) & (F.col("missing") < F.col("total")))
    reported = {r.name: r.missing for r in due.collect()}
    attributes = _attributes(df, most_values) if reported else []
    if not attributes:
        return spark.createDataFrame([], SCHEMA)

    labels = [
        F.when(quoted(c).isNull(), F.lit(c)).otherwise(F.concat(F.lit(f"{c}="), quoted(c).cast("string"))).alias(f"a{i}")
        for i, c in enumerate(attributes)
    ]
    cells = df.groupBy(*labels).agg(F.count("*").alias("n"), *(F.count_if(absent[c]).alias(f"m{i}") for i, c in enumerate(reported)))
    sets = [s for size in range(1, most_attributes + 1) for s in combinations(range(len(attributes)), size)]
    segments = F.array(*(F.struct(F.array(*(F.lit(i) for i in s)).alias("fixed"), F.array(*(f"a{i}" for i in s)).alias("segment")) for s in sets))
    missed = [f"m{i}" for i in range(len(reported))]
    counted = cells.select("n", *missed, F.inline(segments)).groupBy("fixed", "segment").agg(*(F.sum(c).alias(c) for c in ["n", *missed]))

    own = [attributes.index(c) if c in attributes else -1 for c in reported]
    cases = F.array(
        *(
            F.struct(F.lit(c).alias("column_name"), F.lit(total).alias("all_missing"), F.col(f"m{i}").alias("m"), F.lit(own[i]).alias("own"))
            for i, (c, total) in enumerate(reported.items())
        )
    )
    long = counted.select("fixed", "segment", "n", F.inline(cases)).where(~F.array_contains("fixed", F.col("own")))
    # Whole numbers in place of shares, so that equal segments tie exactly.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    excess = whole("m") * F.lit(rows).cast("decimal(19,0)") - whole("n") * whole("all_missing")
    order = F.struct((-excess).alias("less"), F.size("segment").alias("size"), (-F.col("n")).alias("fewer"), "segment", "n", "m", "all_missing")
    best = long.where(excess > 0).groupBy("column_name").agg(F.min(order).alias("best")).select("column_name", "best.*")
    share = F.col("all_missing") / F.lit(float(rows))
    explained = (F.col("m") - F.col("n") * share) / (F.col("all_missing") * (1 - share))
    return best.select("column_name", "segment", F.col("n").alias("segment_rows"), F.col("m").alias("segment_missing"), explained.alias("explained"))
