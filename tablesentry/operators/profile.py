"""Column profiling: missing share, distinct count, frequent values, moments, quartiles.

Three relations feed a profile, and a job reads only those that it needs:

1. *Missing shares*: one global aggregate per table.
2. *Number statistics*: the numeric columns as ``(cid, num)`` rows, where ``cid`` numbers the
   columns of all profiled tables. Count, mean, standard deviation, extrema and a
   quantile sketch are partial aggregates. Exact quartiles follow by narrowing: the
   sketch bounds each wanted rank by two values, and a second scan counts what lies below them
   and ranks what lies between. Only columns of some 200 million values need more scans, until few
   enough remain to rank. Values are never sorted or shuffled as a whole, and no task holds all values of a column.
3. *Value frequencies*: every value as a ``(cid, num, lng, txt)`` key (see
   ``functions.values``), counted with one ``groupBy``. Spark combines map-side before the
   shuffle, so a value holding a third of all rows ships as one row per input partition.
   Distinct counts and the five most frequent values both read that one shuffle;
   the ``row_number() <= 5`` filter becomes a group limit per task.

The first two end as one row per column on the driver, so a check that reads them
many times costs no further scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import TOP_VALUES
from ..functions.joins import bounded_broadcast
from ..functions.numbers import round4
from ..functions.times import instant_literal, utc_date
from ..functions.values import (
    is_numeric,
    key_columns,
    key_plan,
    missing,
    numeric_value,
    quoted,
    show_value,
    type_label,
)
from ..sources.warehouse import union_all

# Values left between two bounds before they are ranked; more are narrowed by another scan.
RANKED_VALUES = 200_000
# Size of the first scan's sketch, and how far from a wanted quantile its bounds lie, as a share of
# all values. That is seven standard deviations of the sketch's error; a miss is noticed and mended.
SKETCH_K, SKETCH_MARGIN = 16384, 0.0005
# Further scans sketch this many evenly spaced quantiles; their error is a tenth of one step.
SKETCH_STEPS = 200

PROFILE_COLUMNS = [
    "ordinal",
    "column_name",
    "data_type",
    "null_rate",
    "cardinality",
    "top_values",
    "mean",
    "std",
    "min_val",
    "max_val",
    "p25",
    "p75",
]

TABLE_PROFILE_COLUMNS = [
    "dataset",
    "table_name",
    "row_count",
    "sample_rows",
    "profiled_at",
    *PROFILE_COLUMNS,
]


@dataclass(frozen=True)
class ColumnInfo:
    """A profiled column: its position in its table and its id across the whole job."""

    ordinal: int
    name: str
    dtype: T.DataType
    cid: int = 0
    dataset: str = ""
    table_name: str = ""

    @property
    def numeric(self) -> bool:
        return is_numeric(self.dtype)

    @property
    def kind(self) -> str:
        return key_plan(self.dtype).kind


def columns_of(df: DataFrame, dataset: str = "", table_name: str = "", first_cid: int = 1) -> list[ColumnInfo]:
    """Top-level columns in schema order (1-based ordinals), numbered from ``first_cid``."""
    return [
        ColumnInfo(i + 1, f.name, f.dataType, first_cid + i, dataset, table_name)
        for i, f in enumerate(df.schema.fields)
    ]


def column_catalog(spark: SparkSession, columns: Sequence[ColumnInfo]) -> DataFrame:
    """One row per profiled column: the driver-side schemas as a small relation."""
    schema = (
        "cid int, dataset string, table_name string, ordinal int, column_name string, "
        "data_type string, is_numeric boolean, kind string"
    )
    rows = [
        (c.cid, c.dataset, c.table_name, c.ordinal, c.name, type_label(c.dtype), c.numeric, c.kind) for c in columns
    ]
    return spark.createDataFrame(rows, schema)


def value_keys(df: DataFrame, columns: Sequence[ColumnInfo]) -> DataFrame:
    """Every value of every listed column as a ``(cid, num, lng, txt)`` key row (unpivot).

    Built as a union of one-column projections: with a columnar source each
    branch reads only its own column, so the table is still read once in
    total, every branch stays inside generated code, and the work spreads over
    ``columns x splits`` tasks.
    """
    parts = []
    for c in columns:
        num, lng, txt = key_columns(quoted(c.name), c.dtype)
        parts.append(df.select(F.lit(c.cid).alias("cid"), num.alias("num"), lng.alias("lng"), txt.alias("txt")))
    return union_all(parts)


def value_frequencies(keyed: DataFrame) -> DataFrame:
    """Frequency table ``(cid, num, lng, txt, cnt)``; missing values are the NULL key."""
    return keyed.groupBy("cid", "num", "lng", "txt").agg(F.count(F.lit(1)).alias("cnt"))


def _present() -> Column:
    return F.col("num").isNotNull() | F.col("lng").isNotNull() | F.col("txt").isNotNull()


def distinct_counts(freq: DataFrame) -> DataFrame:
    """``(cid, cardinality)``: distinct present values per column.

    Reads ``cnt`` as well, though it is never 0: so the plan needs the same shuffle as the
    frequent values, and Spark runs it once for both.
    """
    return freq.groupBy("cid").agg(F.count_if(_present() & (F.col("cnt") > 0)).alias("cardinality"))


def top_value_keys(freq: DataFrame, k: int = TOP_VALUES) -> DataFrame:
    """The ``k`` most frequent present keys per column with their rank.

    Ties are broken on the key, so the result is deterministic. Missing values rank last
    and go afterwards: filtered before, they would give the count another shuffle of its own.
    """
    w = Window.partitionBy("cid").orderBy(
        F.desc("present"),
        F.desc("cnt"),
        F.col("num").asc_nulls_first(),
        F.col("lng").asc_nulls_first(),
        F.col("txt").asc_nulls_first(),
    )
    ranked = freq.withColumn("present", _present()).withColumn("rank", F.row_number().over(w))
    return ranked.where((F.col("rank") <= k) & F.col("present"))


def render_top_values(top: DataFrame, catalog: DataFrame, columns: Sequence[ColumnInfo]) -> DataFrame:
    """``(cid, top_values array<string>)`` with values shown as readable text."""
    kinds = {}
    for c in columns:
        kinds.setdefault(c.kind, c.dtype)
    shown = F.lit(None).cast("string")
    for kind, dtype in kinds.items():
        shown = F.when(F.col("kind") == kind, show_value(F.col("num"), F.col("lng"), F.col("txt"), dtype)).otherwise(shown)
    return (
        top.join(bounded_broadcast(catalog.select("cid", "kind"), len(columns)), "cid")
        .groupBy("cid")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("rank"), shown.alias("value")))).alias("ranked"))
        .select("cid", F.transform("ranked", lambda e: e["value"]).alias("top_values"))
    )


def missing_counts(df: DataFrame, columns: Sequence[ColumnInfo]) -> DataFrame:
    """``(cid, rows, missing_rows)`` of one table's columns from one global aggregate."""
    counted = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(missing(quoted(c.name), c.dtype)).alias(f"missing_{c.cid}") for c in columns],
    )
    entries = [F.struct(F.lit(c.cid).alias("cid"), F.col(f"missing_{c.cid}").alias("missing_rows")) for c in columns]
    return counted.select("rows", F.inline(F.array(*entries))).select("cid", "rows", "missing_rows")


def number_values(df: DataFrame, columns: Sequence[ColumnInfo]) -> list[DataFrame]:
    """The present values of each numeric column as ``(cid, num)`` rows; each branch reads one column."""
    return [
        df.select(F.lit(c.cid).alias("cid"), numeric_value(quoted(c.name), c.dtype).alias("num")).where("num is not null")
        for c in columns
        if c.numeric
    ]


def _bounds(value: Column, probs: Sequence[float]) -> Column:
    """Sketched quantiles just below and just above each of ``probs``, in one array."""
    around = [F.lit(min(max(q + side, 0.0), 1.0)) for q in probs for side in (-SKETCH_MARGIN, SKETCH_MARGIN)]
    return F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double(value, SKETCH_K), F.array(*around))


def _sketch(value: Column) -> Column:
    steps = [i / SKETCH_STEPS for i in range(SKETCH_STEPS + 1)]
    return F.percentile_approx(value, steps, 10 * SKETCH_STEPS)


@dataclass
class _Bracket:
    """Two values that enclose the wanted ranks of one column, and about how many values lie between them."""

    cid: int
    index: int
    position: float
    lo: float
    hi: float
    between: float

    def narrowed(self, sketch: Sequence[float], skipped: int, between: int) -> None:
        """Move the bounds to the sketched quantiles around the wanted ranks, one step to spare each way.

        ``sketch`` describes the ``between`` values that follow the first ``skipped`` of the column.
        """
        first = math.floor((math.floor(self.position) - skipped) * SKETCH_STEPS / between) - 1
        last = math.ceil((math.ceil(self.position) - skipped) * SKETCH_STEPS / between) + 1
        if first >= 0:
            self.lo = sketch[min(first, SKETCH_STEPS)]
        if last <= SKETCH_STEPS:
            self.hi = sketch[max(last, 0)]


def _with_brackets(values: DataFrame, brackets: Sequence[_Bracket]) -> DataFrame:
    rows = [(b.cid, b.index, b.lo, b.hi, math.floor(b.position), math.ceil(b.position)) for b in brackets]
    bounds = values.sparkSession.createDataFrame(rows, "cid int, q int, lo double, hi double, first long, last long")
    return values.join(bounded_broadcast(bounds, len(rows)), "cid")


def _narrow(values: DataFrame, wide: Sequence[_Bracket], ranked_values: int) -> None:
    """Move the bounds of ``wide`` until at most ``ranked_values`` lie between; each scan leaves about a fiftieth."""
    while wide:
        num, inside = F.col("num"), (F.col("num") > F.col("lo")) & (F.col("num") < F.col("hi"))
        counted = _with_brackets(values, wide).groupBy("cid", "q").agg(
            F.count_if(num <= F.col("lo")).alias("skipped"),
            F.count_if(inside).alias("between"),
            _sketch(F.when(inside, num)).alias("sketch"),
        )
        found = {(r.cid, r.q): r for r in counted.collect()}
        wide = [b for b in wide if found[(b.cid, b.index)].between > ranked_values]
        for b in wide:
            r = found[(b.cid, b.index)]
            b.narrowed(r.sketch, r.skipped, r.between)


def _at_ranks(values: DataFrame, brackets: Sequence[_Bracket]) -> dict[tuple[int, int], tuple[float | None, float | None]]:
    """The values at the ranks on either side of each position; None for a rank outside the bounds."""
    # Values below the bounds are counted together, under a null that sorts first.
    held = F.when(F.col("num") >= F.col("lo"), F.col("num")).alias("num")
    ends = ["first", "last"]
    by_value = _with_brackets(values, brackets).where("num <= hi").groupBy("cid", "q", *ends, held).agg(F.count("*").alias("cnt"))
    up_to = F.sum("cnt").over(Window.partitionBy("cid", "q").orderBy("num"))
    hits = by_value.withColumn("up_to", up_to).groupBy("cid", "q").agg(
        *[F.min_by("num", F.when(F.col("up_to") >= F.col(end), F.col("up_to"))).alias(end) for end in ends]
    )
    return {(r.cid, r.q): (r["first"], r["last"]) for r in hits.collect()}


def exact_quantiles(
    values: DataFrame, summaries: Sequence, probs: Sequence[float], ranked_values: int = RANKED_VALUES
) -> dict[tuple[int, int], float]:
    """Exact linearly interpolated quantiles: ``(cid, index in probs) -> value``.

    ``summaries`` has ``cid, n, min_x, max_x, bounds`` per column. For ``n`` values the
    q-quantile sits at 1-based position ``1 + q(n-1)``, between the values of the ranks on either
    side. Once about ``ranked_values`` lie between the bounds, they are counted by value and ranked.
    """
    whole = {s.cid: (s.min_x, s.max_x, s.n) for s in summaries}
    brackets = []
    for s in summaries:
        for i, q in enumerate(probs):
            span = (*s.bounds[2 * i : 2 * i + 2], 2 * SKETCH_MARGIN * s.n) if s.n > ranked_values else whole[s.cid]
            brackets.append(_Bracket(s.cid, i, 1.0 + float(q) * (s.n - 1), *span))
    found = {}
    while brackets:
        _narrow(values, [b for b in brackets if b.between > ranked_values], ranked_values)
        at = _at_ranks(values, brackets)
        missed = []
        for b in brackets:
            ends = at.get((b.cid, b.index), (None, None))
            if None in ends:
                b.lo, b.hi, b.between = whole[b.cid]
                missed.append(b)
            else:
                found[(b.cid, b.index)] = _lerp(*ends, b.position % 1)
        brackets = missed
    return found


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation in the form NumPy uses (exact at both ends)."""
    return b - (b - a) * (1 - t) if t >= 0.5 else a + (b - a) * t


def number_statistics(
    spark: SparkSession, values: Sequence[DataFrame], quartiles: bool = True, ranked_values: int = RANKED_VALUES
) -> DataFrame:
    """Mean, sample standard deviation, extrema and quartiles, unrounded: one local row per numeric column."""
    rows = []
    if values:
        numbers = union_all(values)
        x = F.col("num")
        # Only columns with many values need bounds.
        probs = [0.25, 0.75]
        bounds = [F.when(F.count(x) > ranked_values, _bounds(x, probs)).alias("bounds")] if quartiles else []
        summaries = numbers.groupBy("cid").agg(
            F.count(x).alias("n"),
            F.avg(x).alias("mean_x"),
            F.stddev_samp(x).alias("std_x"),
            F.min(x).alias("min_x"),
            F.max(x).alias("max_x"),
            *bounds,
        ).collect()
        found = exact_quantiles(numbers, summaries, probs, ranked_values) if quartiles else {}
        rows = [
            (s.cid, s.mean_x, s.std_x, s.min_x, s.max_x, found.get((s.cid, 0)), found.get((s.cid, 1))) for s in summaries
        ]
    return spark.createDataFrame(
        rows, "cid int, mean_x double, std_x double, min_x double, max_x double, p25_x double, p75_x double"
    )


def _catalogued(tables: Sequence[tuple[str, str, DataFrame]]) -> list[tuple[DataFrame, list[ColumnInfo]]]:
    """Each table that has columns, with column ids that are unique across the tables."""
    found, width = [], 0
    for dataset, table_name, df in tables:
        cols = columns_of(df, dataset, table_name, first_cid=width + 1)
        width += len(cols)
        if cols:
            found.append((df, cols))
    return found


def number_profile(df: DataFrame, quartiles: bool = True) -> DataFrame:
    """``ordinal, column_name, mean, std, min_val, max_val, p25, p75`` of every column; reads numeric columns only."""
    spark = df.sparkSession
    columns = columns_of(df)
    numbers = number_statistics(spark, number_values(df, columns), quartiles)
    return (
        column_catalog(spark, columns)
        .join(bounded_broadcast(numbers, len(columns)), "cid", "left")
        .select("ordinal", "column_name", *_number_fields())
    )


def number_profiles_by_day(tables: Sequence[tuple[str, str, DataFrame, str]], start: date, end: date) -> DataFrame:
    """Number statistics of each numeric column within each UTC day of its table's date column.

    ``tables`` holds ``(dataset, table_name, rows, date column)``. One local row per table, day and column.
    """
    spark = tables[0][2].sparkSession
    # The id of a column and day: days since 1970 stay below this number until the year 2243.
    days = 100_000
    values, columns = [], []
    for (_, _, _, date_col), (df, cols) in zip(tables, _catalogued([t[:3] for t in tables]), strict=True):
        day = F.unix_date(utc_date(quoted(date_col)))
        rows = df.withColumn("day number", day).where(F.col("day number").between(F.unix_date(F.lit(start)), F.unix_date(F.lit(end))))
        columns += cols
        values += [
            rows.select(
                (F.lit(c.cid * days) + F.col("day number")).alias("cid"), numeric_value(quoted(c.name), c.dtype).alias("num")
            ).where("num is not null")
            for c in cols
            if c.numeric
        ]
    numbers = number_statistics(spark, values).withColumn("day", F.col("cid") % days)
    catalog = column_catalog(spark, columns)
    return (
        numbers.withColumn("cid", (F.col("cid") / days).cast("int"))
        .join(bounded_broadcast(catalog, len(columns)), "cid")
        .select(
            "dataset", "table_name", F.date_from_unix_date("day").alias("dt"), "ordinal", "column_name", *_number_fields()
        )
    )


def value_profile(df: DataFrame, top_k: int = TOP_VALUES) -> DataFrame:
    """``ordinal, column_name, cardinality, top_values`` of every column, from one shuffle of its distinct values."""
    columns = columns_of(df)
    catalog = column_catalog(df.sparkSession, columns)
    return _with_values(catalog, value_frequencies(value_keys(df, columns)), catalog, columns, top_k).select(
        "ordinal", "column_name", *_value_fields()
    )


def _number_fields() -> list[Column]:
    names = {"mean_x": "mean", "std_x": "std", "min_x": "min_val", "max_x": "max_val", "p25_x": "p25", "p75_x": "p75"}
    return [round4(F.col(raw)).alias(name) for raw, name in names.items()]


def _value_fields() -> list[Column]:
    return [
        F.coalesce("cardinality", F.lit(0)).cast("long").alias("cardinality"),
        F.coalesce("top_values", F.array().cast("array<string>")).alias("top_values"),
    ]


def _with_values(
    profile: DataFrame, freq: DataFrame, catalog: DataFrame, columns: Sequence[ColumnInfo], top_k: int
) -> DataFrame:
    # No broadcast hint for the frequent values: their texts may be long.
    return profile.join(bounded_broadcast(distinct_counts(freq), len(columns)), "cid", "left").join(
        render_top_values(top_value_keys(freq, top_k), catalog, columns), "cid", "left"
    )


def profile_many(
    tables: Sequence[tuple[str, str, DataFrame]], top_k: int = TOP_VALUES, with_values: bool = True
) -> DataFrame:
    """Profile the columns of several tables in one job, side by side in the result.

    Without ``with_values`` the result lacks ``cardinality`` and ``top_values`` and is a local
    relation of one row per column: all that the anomaly rules read, without a shuffle
    of distinct values.
    """
    if not tables:
        raise ValueError("no tables to profile")
    spark = tables[0][2].sparkSession
    opened = _catalogued(tables)
    columns = [c for _, cols in opened for c in cols]
    catalog = column_catalog(spark, columns)
    counts = union_all(missing_counts(df, cols) for df, cols in opened).collect()
    counted = spark.createDataFrame(counts, "cid int, rows long, missing_rows long")
    numbers = number_statistics(spark, [v for df, cols in opened for v in number_values(df, cols)])
    width = len(columns)
    out = catalog.join(bounded_broadcast(counted, width), "cid").join(bounded_broadcast(numbers, width), "cid", "left")
    if with_values:
        freq = value_frequencies(union_all(value_keys(df, cols) for df, cols in opened))
        out = _with_values(out, freq, catalog, columns, top_k)
    return out.select(
        "dataset",
        "table_name",
        "ordinal",
        "column_name",
        "data_type",
        F.col("rows").alias("row_count"),
        round4(F.try_divide(F.col("missing_rows"), F.col("rows").cast("double"))).alias("null_rate"),
        *(_value_fields() if with_values else []),
        *_number_fields(),
    )


def profile_columns(df: DataFrame, top_k: int = TOP_VALUES) -> DataFrame:
    """Full profile of every column: one row per column, in schema order.

    Statistics are rounded to 4 decimals as the anomaly rules compare them.
    Columns with no present values keep their row: rate 1, cardinality 0, an
    empty list and NULL statistics.
    """
    return profile_many([("", "", df)], top_k).select(*PROFILE_COLUMNS)


def profile_tables(
    tables: Sequence[tuple[str, str, DataFrame]],
    profiled_at: datetime,
    samples: dict[tuple[str, str], DataFrame] | None = None,
) -> DataFrame:
    """Whole-table profiles with table fields on every column row (``TABLE_PROFILE_COLUMNS``).

    ``row_count`` counts every stored row. For a table listed in ``samples``
    the statistics describe the sample and ``sample_rows`` says how many rows
    it held; otherwise ``sample_rows`` equals ``row_count``.
    """
    samples = samples or {}
    profiled = [(ds, t, samples.get((ds, t), df)) for ds, t, df in tables]
    prof = profile_many(profiled)
    if samples:
        spark = tables[0][2].sparkSession
        totals = union_counts(spark, [(ds, t, df) for ds, t, df in tables if (ds, t) in samples])
        prof = prof.join(bounded_broadcast(totals, len(samples)), ["dataset", "table_name"], "left")
        table_rows = F.coalesce(F.col("table_rows"), F.col("row_count"))
    else:
        table_rows = F.col("row_count")
    return prof.select(
        "dataset",
        "table_name",
        table_rows.cast("long").alias("row_count"),
        F.col("row_count").cast("long").alias("sample_rows"),
        instant_literal(profiled_at).alias("profiled_at"),
        *PROFILE_COLUMNS,
    )


def union_counts(spark: SparkSession, tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """``(dataset, table_name, table_rows)`` for each table: one global count each."""
    return union_all(
        df.agg(F.count(F.lit(1)).alias("table_rows")).select(
            F.lit(ds).alias("dataset"), F.lit(t).alias("table_name"), "table_rows"
        )
        for ds, t, df in tables
    )


def profile_table(
    df: DataFrame,
    dataset: str,
    table_name: str,
    profiled_at: datetime,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Profile of one whole table (or of ``sample``, with ``row_count`` of the whole table)."""
    samples = {(dataset, table_name): sample} if sample is not None else None
    return profile_tables([(dataset, table_name, df)], profiled_at, samples)


def scan_statistics(df: DataFrame) -> DataFrame:
    """Missing share, minimum and maximum of every column from one global aggregation.

    The cheap path when no distinct counts or quartiles are needed: partial
    aggregates per task, one row per column after ``inline``.
    """
    columns = columns_of(df)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        col = quoted(c.name)
        aggs.append(F.count_if(missing(col, c.dtype)).alias(f"__m{c.ordinal}"))
        x = numeric_value(col, c.dtype)
        aggs += [F.min(x).alias(f"__lo{c.ordinal}"), F.max(x).alias(f"__hi{c.ordinal}")]
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c.ordinal).alias("ordinal"),
            F.lit(c.name).alias("column_name"),
            F.col(f"__m{c.ordinal}").alias("missing_rows"),
            F.col(f"__lo{c.ordinal}").alias("min_x"),
            F.col(f"__hi{c.ordinal}").alias("max_x"),
        )
        for c in columns
    ]
    return one.select(F.col("__rows").alias("rows"), F.inline(F.array(*entries))).select(
        "ordinal",
        "column_name",
        round4(F.try_divide(F.col("missing_rows"), F.col("rows").cast("double"))).alias("null_rate"),
        round4("min_x").alias("min_val"),
        round4("max_x").alias("max_val"),
    )


def column_null_rates_by(df: DataFrame, group: Column, group_name: str) -> DataFrame:
    """Missing share of every column within each group (e.g. a day or a load hour).

    One aggregation pass: per group the row count and one missing-count per
    column, then unpivoted to one row per group and column.
    """
    columns = columns_of(df)
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(missing(quoted(c.name), c.dtype)).alias(f"__m{c.ordinal}") for c in columns
    ]
    per_group = df.groupBy(group.alias(group_name)).agg(*aggs)
    entries = [
        F.struct(
            F.lit(c.ordinal).alias("ordinal"),
            F.lit(c.name).alias("column_name"),
            F.col(f"__m{c.ordinal}").alias("missing_rows"),
        )
        for c in columns
    ]
    return per_group.select(group_name, F.col("__rows").alias("row_count"), F.inline(F.array(*entries))).select(
        group_name,
        "ordinal",
        "column_name",
        "row_count",
        round4(F.try_divide(F.col("missing_rows"), F.col("row_count").cast("double"))).alias("null_rate"),
    )
