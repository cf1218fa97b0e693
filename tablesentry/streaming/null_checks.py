"""Missing-value checks per hourly load batch of a streamed table.

A load batch is every row whose ``ingested_at`` falls in one UTC hour. Each
micro-batch adds, per load hour, its row count and per-column missing counts
to a batch table (one aggregation pass, one row per hour and column), so an
hour spread over several micro-batches is summed, and a replayed micro-batch
replaces its own partial counts. Grading happens on the summed counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import NULL_RATE_CRITICAL, NULL_RATE_WARNING
from ..functions.numbers import round4
from ..functions.times import utc_hour_start
from ..functions.values import missing, quoted
from ..operators.profile import columns_of
from .batches import BatchTable

PARTIAL_SCHEMA = "batch_hour timestamp, ordinal int, column_name string, batch_rows bigint, missing_rows bigint"


@dataclass(frozen=True)
class HourlyNullStream:
    root: str
    load_col: str = "ingested_at"
    warning: float = NULL_RATE_WARNING
    critical: float = NULL_RATE_CRITICAL

    @property
    def partials(self) -> BatchTable:
        return BatchTable(f"{self.root}/partials")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/progress"

    def partial_counts(self, rows: DataFrame) -> DataFrame:
        columns = columns_of(rows)
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count_if(missing(quoted(c.name), c.dtype)).alias(f"__m{c.ordinal}") for c in columns
        ]
        per_hour = rows.groupBy(utc_hour_start(self.load_col).alias("batch_hour")).agg(*aggs)
        entries = [
            F.struct(
                F.lit(c.ordinal).alias("ordinal"),
                F.lit(c.name).alias("column_name"),
                F.col(f"__m{c.ordinal}").alias("missing_rows"),
            )
            for c in columns
        ]
        return per_hour.select("batch_hour", F.col("__rows").alias("batch_rows"), F.inline(F.array(*entries))).select(
            "batch_hour", "ordinal", "column_name", "batch_rows", "missing_rows"
        )

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.partials.write(self.partial_counts(batch), batch_id)

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.handle_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def graded(self, spark: SparkSession) -> DataFrame:
        """Graded (hour, column) pairs over everything streamed so far."""
        parts = self.partials.read(spark, PARTIAL_SCHEMA)
        summed = parts.groupBy("batch_hour", "column_name").agg(
            F.sum("batch_rows").cast("long").alias("batch_rows"), F.sum("missing_rows").alias("missing_rows")
        )
        rate = round4(F.try_divide(F.col("missing_rows"), F.col("batch_rows").cast("double")))
        with_rate = summed.select("batch_hour", "column_name", "batch_rows", rate.alias("null_rate"))
        severity = F.when(F.col("null_rate") >= F.lit(self.critical), F.lit("critical")).when(
            F.col("null_rate") >= F.lit(self.warning), F.lit("medium")
        )
        return with_rate.select("*", severity.alias("severity")).where(F.col("severity").isNotNull())
