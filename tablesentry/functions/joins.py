"""Broadcast hints behind a size check.

Every small relation joined in this library has a row count bounded by
something the driver knows before the job runs: the number of profiled
columns, of monitored tables, of ranges, of channels. ``bounded_broadcast``
broadcasts only when that bound is below ``BROADCAST_ROW_LIMIT``; above it the
hint is dropped and Spark plans a shuffle join (or adaptive execution picks a
broadcast at run time if the real size turns out small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast relation may have; the relations here are a few dozen bytes per row.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, row_bound: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``row_bound`` rows and that bound is small."""
    return F.broadcast(df) if row_bound <= BROADCAST_ROW_LIMIT else df
