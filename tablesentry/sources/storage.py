"""Parquet tables in the shared folder that are appended to or replaced as a unit.

Layout: ``{root}/v000001/``, ``{root}/v000002/``, ... Each version directory is
written by one Spark job; the job commit writes its ``_SUCCESS`` marker, and
the current version is the newest directory that has one. So:

* ``replace`` writes the next version; readers switch to it only once it is
  complete, and a failed rewrite leaves the previous version current.
* ``append`` adds files to the current version; callers make appends
  idempotent by anti-joining on the table's key first (``append_new``), so a
  rerun after a failure writes only what is still missing.

Directory listing goes through the Hadoop FileSystem of the session, so the
same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


@dataclass(frozen=True)
class VersionedTable:
    root: str
    partition_by: Sequence[str] = field(default_factory=tuple)

    def _versions(self, spark: SparkSession) -> list[tuple[int, str, bool]]:
        fs, hpath = _fs(spark, self.root)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                full = status.getPath().toString()
                done = bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(full + "/_SUCCESS")))
                found.append((int(name[len(_PREFIX):]), full, done))
        return sorted(found)

    def current_path(self, spark: SparkSession) -> str | None:
        committed = [p for _, p, done in self._versions(spark) if done]
        return committed[-1] if committed else None

    def exists(self, spark: SparkSession) -> bool:
        return self.current_path(spark) is not None

    def read(self, spark: SparkSession) -> DataFrame:
        path = self.current_path(spark)
        if path is None:
            raise LookupError(f"no committed version under {self.root}")
        described = f"{path}.schema.json"
        fs, hpath = _fs(spark, described)
        if not fs.exists(hpath):
            return spark.read.parquet(path)
        schema = StructType.fromJson(json.loads(spark.read.text(described, wholetext=True).first()[0]))
        return spark.read.schema(schema).parquet(path)

    def _next_path(self, spark: SparkSession) -> str:
        versions = self._versions(spark)
        nxt = (versions[-1][0] + 1) if versions else 1
        return f"{self.root.rstrip('/')}/{_PREFIX}{nxt:06d}"

    def replace(self, df: DataFrame) -> str:
        """Write ``df`` as the next version; it becomes current when its job commits.

        The schema is kept beside the data: a partitioned write of no rows leaves no file to
        read it from, and partition values that look like numbers stay text.
        """
        path = self._next_path(df.sparkSession)
        fs, hpath = _fs(df.sparkSession, f"{path}.schema.json")
        out = fs.create(hpath, True)
        out.write(bytearray(df.schema.json(), "utf-8"))
        out.close()
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        return path

    def _partitions_of(self, spark: SparkSession, path: str) -> list[str]:
        """The columns that the version at ``path`` is partitioned by, as its folders name them."""
        fs, folder = _fs(spark, path)
        columns = []
        while folder := next((s.getPath() for s in fs.listStatus(folder) if s.isDirectory() and "=" in s.getPath().getName()), None):
            columns.append(folder.getName().split("=")[0])
        return columns or list(self.partition_by)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the current version, in that version's layout (creating the first one if needed)."""
        path = self.current_path(df.sparkSession)
        if path is None:
            self.replace(df)
            return
        writer = df.write.mode("append")
        if columns := self._partitions_of(df.sparkSession, path):
            writer = writer.partitionBy(*columns)
        writer.parquet(path)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append the rows of ``df`` whose ``key`` is not stored yet; return what was appended.

        The stored files are listed once, when the comparison is planned, so a
        retried task compares against the same table state and the files this
        write adds are never part of the comparison.
        """
        spark = df.sparkSession
        if not self.exists(spark):
            self.replace(df)
            return df
        current = self.read(spark)
        fresh = df.join(current.select(*key).distinct(), list(key), "left_anti")
        self.append(fresh)
        return fresh
