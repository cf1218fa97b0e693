"""Helpers shared by the document operators."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesentry.functions.joins import bounded_broadcast
from tablesentry.session import shared_dir

#: ASCII white space, as Python's ``bytes.split()`` has it too.
WHITE_SPACE = r"[\x20\x09-\x0D]"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Cuts the lineage and survives lost executors. Each call writes a folder of
    its own under ``<spark.checkpoint.dir>/llm-work``, which may be emptied
    once no result that reads it is in use.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm-work/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give freed memory back to the system: a Python worker lives on between tasks and would keep it beside its executor."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run``, a function for ``mapInArrow``, which gives its memory back at the end of each task."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return whole


def map_batches(df: DataFrame, rows: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``rows`` to every Arrow batch of ``df``; a batch that yields None is left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := rows(batch)) is not None:
                yield out

    return df.mapInArrow(releasing(run), schema)


def fold_of(id_column: Column, folds: int = 4) -> Column:
    """Stable fold number of a row, from the CRC-32 of its id as text (null ids: fold 0)."""
    return F.coalesce(F.crc32(id_column.cast("string")) % folds, F.lit(0))


def numbered(df: DataFrame, groups: list[str], order: list[Column], name: str, size: str = "size") -> DataFrame:
    """``df``, stored in order, with columns ``name``, the place of each row within its group from 0, and ``size``, the group's rows.

    Rows are dealt by ranges of the whole order, so a group of any size is spread over
    many tasks. A place is the row's number within its range plus the rows of the group
    in earlier ranges, of which there are as many as partitions. Group columns must not be null.
    """
    line = df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    line = stored(line.withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, 33).alias("part")
    pieces = stored(line.groupBy(*groups, part).agg(F.min(name).alias("first"), F.count("*").alias("rows")))
    earlier = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")
    shifts = pieces.select(*groups, "part", shift.alias("shift"), F.sum("rows").over(Window.partitionBy(*groups)).alias(size))
    shifts = bounded_broadcast(shifts, pieces.count())
    return line.withColumn("part", part).join(shifts, [*groups, "part"]).withColumn(name, F.col(name) + F.col("shift")).drop("part", "shift")


def join_common(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per ``key``, where one key may hold any share of ``rows``.

    Fewer than 1000 keys can hold over a thousandth of the rows each; what the table has for
    those is sent to the rows, and only the other rows are dealt out by key.
    """
    limit = rows.count() // 1000
    common = F.broadcast(stored(rows.groupBy(key).count().where(F.col("count") > limit).select(key)))
    few = rows.join(F.broadcast(table.join(common, key, "left_semi")), key)
    return few.unionByName(rows.join(common, key, "left_anti").join(table, key))
