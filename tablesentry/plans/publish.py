"""Loads are checked before anyone reads them.

The distinct rows of a load are stored first, in a partition of their own that no reader looks at. Then the load is judged
by what was stored, and its verdict is written. Readers see the partitions of published loads only, so a verdict publishes a
load at once and as a whole, and no row is copied for it.

A stop before the verdict leaves the load unjudged: the next run replaces its partition. A load with a verdict is never stored again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import MIN_VOLUME_DAYS, NULL_RATE_CRITICAL, VOLUME_DROP_RATIO
from ..functions.numbers import round4
from ..functions.times import instant_literal, utc_date
from ..functions.values import missing, quoted
from ..sources.storage import VersionedTable

VERDICTS = (
    "load_date date, load_rows bigint, distinct_rows bigint, baseline_mean double, ratio double, null_findings int, verdict string, reason string"
)


@dataclass(frozen=True)
class LoadGate:
    """Publishes the daily loads of a table, or holds them back with a reason."""

    root: str
    load_col: str
    required: Sequence[str]
    lookback_loads: int = 7
    min_loads: int = MIN_VOLUME_DAYS
    volume_drop: float = VOLUME_DROP_RATIO
    null_critical: float = NULL_RATE_CRITICAL

    @property
    def stored(self) -> str:
        return f"{self.root}/loads"

    @property
    def verdict_table(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/verdicts")

    def verdicts(self, spark: SparkSession) -> DataFrame:
        return self.verdict_table.read(spark) if self.verdict_table.exists(spark) else spark.createDataFrame([], VERDICTS)

    def _rows(self, spark: SparkSession, verdict: str) -> DataFrame:
        loads = self.verdicts(spark).where(F.col("verdict") == verdict).select("load_date", "reason")
        return spark.read.parquet(self.stored).join(F.broadcast(loads), "load_date")  # a row per day

    def published(self, spark: SparkSession) -> DataFrame:
        """The distinct rows of all published loads."""
        return self._rows(spark, "published").drop("reason")

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """The distinct rows of the loads held back, with the reason."""
        return self._rows(spark, "held")

    def run(self, table: DataFrame) -> DataFrame:
        """Judge the loads without a verdict, in order of date; return all verdicts. Rows without a load time belong to no load."""
        spark = table.sparkSession
        table = table.where(F.col(self.load_col).isNotNull())
        day = utc_date(self.load_col)
        judged = {r.load_date: r for r in self.verdicts(spark).collect()}
        sizes = {r.load_date: r["count"] for r in table.groupBy(day.alias("load_date")).count().collect()}
        due = sorted(set(sizes) - set(judged))
        if due:
            midnight = lambda d: instant_literal(datetime.combine(d, time(), timezone.utc))
            span = (F.col(self.load_col) >= midnight(due[0])) & (F.col(self.load_col) < midnight(due[-1] + timedelta(days=1)))
            rows = table.where(span & day.isin(due)).distinct().withColumn("load_date", day)
            writer = rows.hint("rebalance", "load_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("load_date").parquet(self.stored)
            self.verdict_table.append(spark.createDataFrame(self._judge(spark, table, due, sizes, judged), VERDICTS).coalesce(1))
        return self.verdicts(spark)

    def _judge(self, spark: SparkSession, table: DataFrame, due: list, sizes: dict, judged: dict) -> list[tuple]:
        """Verdicts of the stored loads ``due``, from one row of counts per load."""
        count = F.count("*").alias("distinct_rows")
        absent = [
            (round4(F.count_if(missing(quoted(c), table.schema[c].dataType)) / F.count("*").cast("double")) >= self.null_critical).alias(c)
            for c in self.required
        ]
        loads = spark.read.parquet(self.stored).where(F.col("load_date").isin(due)).groupBy("load_date").agg(count, *absent)
        passed = {d: r.distinct_rows for d, r in judged.items() if r.verdict == "published"}
        found = []
        for load in sorted(loads.collect(), key=lambda r: r.load_date):
            before = [passed[d] for d in sorted(passed) if d < load.load_date][-self.lookback_loads :]
            mean = sum(before) / len(before) if len(before) >= self.min_loads else None
            ratio = load.distinct_rows / mean if mean else None
            reasons = [f"{c} is missing too often" for c in self.required if load[c]]
            if ratio is not None and ratio < self.volume_drop:
                reasons.insert(0, f"only {ratio:.2f} of the usual rows")
            if not reasons:
                passed[load.load_date] = load.distinct_rows
            nulls = sum(load[c] for c in self.required)
            verdict = "held" if reasons else "published"
            found.append((load.load_date, sizes[load.load_date], load.distinct_rows, mean, ratio, nulls, verdict, "; ".join(reasons) or None))
        return found
