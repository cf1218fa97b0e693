"""Alarms while a stream runs when a group's rows stop arriving.

A row is fresh if it arrives soon after its event; late and future-dated rows say nothing about whether a
group still delivers. The clock is the latest arrival time in the whole stream, so the other groups' rows reveal
a silence while it lasts. Rows are expected in order of arrival, as load files bring them.

Each micro-batch is first cut down to one row per group and hour, since no longer silence fits between two rows of
an hour. Then a group that brings most of the rows is as cheap to judge as any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import utc_hour_start
from .batches import BatchTable, RunningTable


@dataclass(frozen=True)
class SilenceAlarms:
    """Watches the groups given by ``group``; one alarm per silence longer than ``silence`` (an hour at least)."""

    root: str
    group: Column
    name: str
    event_col: str = "created_at"
    arrival_col: str = "ingested_at"
    silence: timedelta = timedelta(hours=12)
    fresh_within: timedelta = timedelta(hours=24)

    def __post_init__(self) -> None:
        if self.silence < timedelta(hours=1):
            raise ValueError(f"silence must last an hour at least, got {self.silence}")

    @property
    def raised(self) -> BatchTable:
        return BatchTable(f"{self.root}/alarms")

    @property
    def last_rows(self) -> RunningTable:
        """Per group, when its latest fresh row and its latest row of any kind arrived."""
        return RunningTable(f"{self.root}/last_rows", "grp string, fresh_at timestamp, seen_at timestamp")

    def _by_hour(self, rows: DataFrame) -> DataFrame:
        event, arrival = F.col(self.event_col), F.col(self.arrival_col)
        fresh = F.when((arrival >= event) & (arrival < event + F.lit(self.fresh_within)), arrival)
        hours = rows.groupBy(self.group.alias("grp"), utc_hour_start(self.arrival_col).alias("hour"))
        return hours.agg(F.min(fresh).alias("first"), F.max(fresh).alias("last"), F.max(arrival).alias("seen_at"))

    def new_alarms(self, before: DataFrame, hours: DataFrame) -> DataFrame:
        """Silences that end or pass the limit with these rows and had not passed it before."""
        was, now = (df.agg(F.max("seen_at")).first()[0] for df in (before, hours))
        clock = F.greatest(F.lit(was).cast("timestamp"), F.lit(now).cast("timestamp"))
        spans = hours.select("grp", "first", "last").union(before.select("grp", "fresh_at", "fresh_at")).where("last is not null")
        following = F.lead("first").over(Window.partitionBy("grp").orderBy("first", "last"))
        due = F.col("last") + F.lit(self.silence)
        known = F.coalesce(F.lit(was).cast("timestamp") > due, F.lit(False))
        return (
            spans.withColumn("until", F.coalesce(following, clock))
            .where((F.col("until") > due) & ~known)
            .select("grp", F.col("last").alias("silent_since"), due.alias("alarm_at"))
        )

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's alarms, then what the next batch has to know; a replay replaces both."""
        spark = batch.sparkSession
        hours = self._by_hour(batch).persist()
        self.raised.write(self.new_alarms(self.last_rows.before(spark, batch_id), hours), batch_id)
        latest = hours.select("grp", F.col("last").alias("fresh_at"), "seen_at")
        merged = lambda rows: rows.union(latest).groupBy("grp").agg(F.max("fresh_at").alias("fresh_at"), F.max("seen_at").alias("seen_at"))
        self.last_rows.update(spark, batch_id, merged)
        hours.unpersist()

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.handle_batch).option("checkpointLocation", f"{self.root}/progress")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def alarms(self, spark: SparkSession) -> DataFrame:
        """All alarms so far, each once."""
        rows = self.raised.read(spark, "grp string, silent_since timestamp, alarm_at timestamp")
        return rows.select(F.col("grp").alias(self.name), "silent_since", "alarm_at")
