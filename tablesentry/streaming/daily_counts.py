"""Per-day row counts and volume alerts over a stream of table loads.

Rows belong to the UTC day ``dt`` of their event time (``created_at``). A row
counts for its day when it was loaded (``ingested_at``) before the day closes,
at 00:00 UTC of ``dt + 1 + lateness`` days; later rows are tallied as late.
Rows without an event time are dropped.

Each micro-batch adds its counts per day to a running table of one row per day
(see ``batches``), so the counts survive restarts without double counting. The
stream's progress in loads is the greatest ``ingested_at`` seen; every day
whose closing time it passes is closed in that batch: any volume finding of the day
is written, then its count, and last a row that says through which day all is
closed. A batch replayed after a stop ignores what its first attempt wrote, so it writes the same again.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_LOOKBACK_DAYS, MIN_VOLUME_DAYS, VOLUME_DROP_RATIO, VOLUME_SPIKE_RATIO
from ..functions.times import MICROS_PER_DAY, utc_date
from ..operators.volume import volume_drift_daily
from .batches import BatchTable, RunningTable

TOTALS_SCHEMA = "dt date, row_count bigint, late_rows bigint, max_loaded_micros bigint"
CLOSED_SCHEMA = "dt date, row_count bigint, late_rows bigint"
THROUGH_SCHEMA = "closed_through date"
FINDING_SCHEMA = (
    "dt date, day_rows bigint, baseline_days int, baseline_mean double, ratio double, severity string, threshold double"
)


@dataclass(frozen=True)
class DayCountStream:
    """Sinks and parameters of one day-count stream, all under ``root`` in the shared folder."""

    root: str
    lateness_days: int = 2
    date_col: str = "created_at"
    load_col: str = "ingested_at"
    judge_until: date | None = None
    lookback_days: int = DEFAULT_LOOKBACK_DAYS

    @property
    def running(self) -> RunningTable:
        return RunningTable(f"{self.root}/day_totals", TOTALS_SCHEMA)

    @property
    def closed(self) -> BatchTable:
        return BatchTable(f"{self.root}/closed_days")

    @property
    def closed_through(self) -> BatchTable:
        return BatchTable(f"{self.root}/closed_through")

    @property
    def findings(self) -> BatchTable:
        return BatchTable(f"{self.root}/findings")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/progress"

    def _close_micros(self, day: str = "dt"):
        return (F.unix_date(F.col(day)).cast("long") + 1 + self.lateness_days) * F.lit(MICROS_PER_DAY)

    def partial_counts(self, rows: DataFrame) -> DataFrame:
        """Counted and late rows per day in one batch, with the batch's load progress."""
        dated = rows.where(F.col(self.date_col).isNotNull()).select(
            utc_date(self.date_col).alias("dt"), F.unix_micros(F.col(self.load_col)).alias("loaded")
        )
        on_time = F.col("loaded") < self._close_micros()
        return dated.groupBy("dt").agg(
            F.count_if(on_time).alias("row_count"),
            F.count_if(~on_time).alias("late_rows"),
            F.max("loaded").alias("max_loaded_micros"),
        )

    def totals(self, spark: SparkSession) -> DataFrame:
        """Current counts per day over every batch so far."""
        return self.running.read(spark).select("dt", "row_count", "late_rows")

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        sums = [F.sum(c).cast("long").alias(c) for c in ("row_count", "late_rows")]
        self.running.update(
            batch.sparkSession,
            batch_id,
            lambda before: before.unionByName(self.partial_counts(batch))
            .groupBy("dt")
            .agg(*sums, F.max("max_loaded_micros").alias("max_loaded_micros")),
        )

    def _closed_until(self, spark: SparkSession, before_batch: int | None = None) -> date | None:
        through = self.closed_through.read(spark, THROUGH_SCHEMA)
        if before_batch is not None:
            through = through.where(F.col("batch_id") < F.lit(before_batch))
        return through.agg(F.max("closed_through")).first()[0]

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._add(batch, batch_id)
        counted = self.running.read(spark)
        progress, first_day = counted.agg(F.max("max_loaded_micros"), F.min("dt")).first()
        if progress is None:
            return
        # Day d closes at 00:00 UTC of d + 1 + lateness; it is closed once the progress reaches that instant.
        last_closed = date(1970, 1, 1) + timedelta(days=progress // MICROS_PER_DAY - 1 - self.lateness_days)
        previous = self._closed_until(spark, before_batch=batch_id)
        if previous is not None and last_closed <= previous:
            return
        if last_closed < first_day:
            return
        totals = counted.select("dt", "row_count", "late_rows")
        start = first_day if previous is None else max(first_day, previous + timedelta(days=1))
        if self.judge_until is not None:
            judge_to = min(last_closed, self.judge_until)
            if judge_to >= start:
                found = self.judge(totals, start, judge_to)
                self.findings.write(found, batch_id)
        self.closed.write(totals.where((F.col("dt") >= F.lit(start)) & (F.col("dt") <= F.lit(last_closed))), batch_id)
        self.closed_through.write(spark.createDataFrame([(last_closed,)], THROUGH_SCHEMA), batch_id)

    def judge(self, totals: DataFrame, start: date, end: date) -> DataFrame:
        """Volume findings for the days ``start..end`` against the days before them."""
        counts = totals.select("dt", F.col("row_count").alias("day_rows")).where(F.col("day_rows") > 0)
        drift = volume_drift_daily(
            counts, end, self.lookback_days, drop=VOLUME_DROP_RATIO, spike=VOLUME_SPIKE_RATIO, min_days=MIN_VOLUME_DAYS
        )
        return drift.where(F.col("dt") >= F.lit(start))

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start the stream over ``source`` (a streaming DataFrame of loaded rows)."""
        writer = source.writeStream.foreachBatch(self.handle_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def final_counts(self, spark: SparkSession) -> DataFrame:
        """Counts after the whole stream: one row per day with a counted or late row."""
        return self.totals(spark).where((F.col("row_count") > 0) | (F.col("late_rows") > 0))

    def final_findings(self, spark: SparkSession) -> DataFrame:
        """Findings after the whole stream: those written at closing, plus the days still open.

        Days that have not closed when the stream ends are judged on their
        current counts, so the result covers every day through ``judge_until``.
        """
        if self.judge_until is None:
            raise ValueError("volume alerting is off for this stream")
        written = self.findings.read(spark, FINDING_SCHEMA).drop("batch_id")
        closed_through = self._closed_until(spark)
        totals = self.totals(spark)
        first_day = totals.agg(F.min("dt")).first()[0]
        if first_day is None:
            return written
        start = first_day if closed_through is None else closed_through + timedelta(days=1)
        columns = [field.split()[0] for field in FINDING_SCHEMA.split(", ")]
        if start > self.judge_until:
            return written.select(*columns)
        rest = self.judge(totals, start, self.judge_until)
        return written.select(*columns).unionByName(rest.select(*columns))
