"""Structured Streaming jobs: day counts with late data, volume alerts, hourly null checks, per-batch checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet load files arriving under ``path`` (oldest first)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
