"""The full table check on every micro-batch of a streamed table.

Each micro-batch is profiled and checked as a table of its own (missing
values and outliers; volume needs a day history and is left to the day-count
stream). The run time of a batch is the latest load time in it, and its run id
ends in the batch number; so a replayed batch gets the same run id, and the
audit and outbox appends, keyed by run, skip what an earlier attempt already
wrote, while two batches that end in the same second are both recorded.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import CheckConfig
from ..functions.values import is_numeric, missing, quoted
from ..plans.monitor import CheckedTable, MonitorState, run_checks, write_side_effects


@dataclass(frozen=True)
class BatchMonitor:
    state: MonitorState
    dataset: str
    table_name: str
    base: CheckConfig
    load_col: str = "ingested_at"

    @property
    def checkpoint(self) -> str:
        return f"{self.state.root}/stream_progress"

    def checked_values(self, source: DataFrame) -> DataFrame:
        """All rows and columns of ``source`` with just what a check reads: numbers, load times, and elsewhere whether there is a value.

        So long texts and nested values are neither copied out of the load files nor kept with the batch.
        """
        return source.select(
            *[
                quoted(f.name) if is_numeric(f.dataType) or f.name == self.load_col else F.when(~missing(quoted(f.name), f.dataType), True).alias(f.name)
                for f in source.schema.fields
            ]
        )

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Every column is profiled on its own: keep the batch instead of reading it again for each.
        batch = batch.persist()
        try:
            self._check(batch, batch_id)
        finally:
            batch.unpersist()

    def _check(self, batch: DataFrame, batch_id: int) -> None:
        micros = batch.agg(F.max(F.unix_micros(self.load_col))).first()[0]
        if micros is None:
            return
        latest = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)
        cfg = self.base.with_(run_time=latest, as_of=latest.date(), date_col=None, run_suffix=f"_{batch_id}")
        table = CheckedTable(self.dataset, self.table_name, batch, None)
        runs = run_checks(batch.sparkSession, [table], cfg, state=self.state)
        write_side_effects(runs, cfg, self.state, None)

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = self.checked_values(source).writeStream.foreachBatch(self.handle_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
        return writer.start()
