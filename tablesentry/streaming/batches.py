"""Exactly-once bookkeeping for micro-batch sinks.

A ``BatchTable`` keeps what each micro-batch produced in its own partition
``batch_id=N`` of a Parquet table in the shared folder. Writing a batch
overwrites only that partition, so a batch replayed after a failure (Spark
re-runs the last uncommitted batch with the same id and the same input)
replaces its earlier, possibly partial output instead of adding to it.
Readers sum or take the latest over all batches.

A ``RunningTable`` keeps only what all micro-batches so far add up to, so that
a stream that never ends reads no more with every batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import path_exists


@dataclass(frozen=True)
class BatchTable:
    path: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace this batch's partition with ``df``."""
        (
            df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All batches so far (``batch_id`` included); empty with ``schema`` when none."""
        if not self.exists(spark):
            return spark.createDataFrame([], schema + ", batch_id bigint")
        return spark.read.schema(schema + ", batch_id bigint").parquet(self.path)


@dataclass(frozen=True)
class RunningTable:
    """The small running result of a stream, in two slots that the micro-batches use in turn.

    A batch reads the slot of the batch before it and replaces the other one, so a stop
    while it writes leaves that result whole, and a replay starts from it again.
    """

    path: str
    schema: str

    def _slots(self, spark: SparkSession, before_batch: int | None) -> tuple[DataFrame, int | None]:
        """The rows of both slots, and the slot of the latest batch (before ``before_batch``, if given)."""
        stored = f"{self.schema}, batch_id bigint, slot int"
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], stored), None
        rows = spark.read.schema(stored).parquet(self.path)
        earlier = rows if before_batch is None else rows.where(F.col("batch_id") < F.lit(before_batch))
        latest = earlier.agg(F.max(F.struct("batch_id", "slot")).alias("latest")).first().latest
        return rows, None if latest is None else latest.slot

    def read(self, spark: SparkSession) -> DataFrame:
        """The result after the latest batch; empty before the first one."""
        rows, slot = self._slots(spark, None)
        return rows.where(F.col("slot") == F.lit(slot)).drop("batch_id", "slot")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The result that ``batch_id`` starts from, also when that batch is replayed."""
        rows, slot = self._slots(spark, batch_id)
        return rows.where(F.col("slot") == F.lit(slot)).drop("batch_id", "slot")

    def update(self, spark: SparkSession, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Store ``merge(result of the batch before)`` as the result after this batch."""
        rows, slot = self._slots(spark, batch_id)
        before = rows.where(F.col("slot") == F.lit(slot)).drop("batch_id", "slot")
        (
            merge(before)
            .coalesce(1)
            .withColumns({"batch_id": F.lit(int(batch_id)).cast("long"), "slot": F.lit(1 - slot if slot is not None else 0)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot")
            .parquet(self.path)
        )
