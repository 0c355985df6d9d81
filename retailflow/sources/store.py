"""Stored tables: write a result once and read it back, replace a report, append new keys.

Parquet tables cannot be updated in place, and these helpers never delete or overwrite
anything: every write goes to a new folder, and a new numbered pointer file, written after
the data is complete, names the folder (or folders) that make up the current table. A crashed
write leaves an unreferenced folder behind and the previous version stays current; a plan
that is still reading an older version is never broken.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CURRENT = "_CURRENT"
PARTS = "_PARTS"


class Files:
    """Small file operations through the cluster's Hadoop file system."""

    def __init__(self, spark):
        self.jvm = spark._jvm
        self.conf = spark._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self.jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def names(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def make_folder(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.mkdirs(p)

    def write_new(self, path: str, text: str) -> None:
        """Create ``path``; fails if it exists, so a pointer is never overwritten."""
        fs, p = self._fs(path)
        out = fs.create(p, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        reader = self.jvm.java.io.BufferedReader(self.jvm.java.io.InputStreamReader(stream))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


def _latest_pointer(files: Files, path: str, prefix: str) -> tuple[int, str | None]:
    numbered = [n for n in files.names(path) if n.startswith(prefix + "-")]
    if not numbered:
        return 0, None
    latest = max(numbered, key=lambda n: int(n.rsplit("-", 1)[1]))
    return int(latest.rsplit("-", 1)[1]), files.read(os.path.join(path, latest))


def _new_pointer(files: Files, path: str, prefix: str, text: str) -> None:
    number, _ = _latest_pointer(files, path, prefix)
    files.write_new(os.path.join(path, f"{prefix}-{number + 1:012d}"), text)


def fresh_folder(path: str, stem: str = "v") -> str:
    return os.path.join(path, f"{stem}-{uuid.uuid4().hex[:16]}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet into the new folder ``path`` and return a scan of the stored copy.

    This cuts the lineage: later steps read the stored rows, and a lost executor re-reads them
    instead of recomputing the plan. ``path`` must not exist yet.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the current version of the table at ``path`` and return a scan of it."""
    spark = df.sparkSession
    files = Files(spark)
    version = fresh_folder(path)
    df.write.mode("errorifexists").parquet(version)
    _new_pointer(files, path, CURRENT, os.path.basename(version))
    return spark.read.parquet(version)


def read_table(spark, path: str) -> DataFrame:
    _, version = _latest_pointer(Files(spark), path, CURRENT)
    if version is None:
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(os.path.join(path, version.strip()))


def table_exists(spark, path: str) -> bool:
    return _latest_pointer(Files(spark), path, CURRENT)[1] is not None


def stored_parts(spark, path: str) -> list[str]:
    """The folders that make up the append-only table at ``path``, in the order in which they were added."""
    _, listing = _latest_pointer(Files(spark), path, PARTS)
    return [p for p in (listing or "").split("\n") if p.strip()]


def commit_parts(spark, path: str, parts: list[str]) -> None:
    """Make ``parts``, which are complete, the folders of the table at ``path``."""
    _new_pointer(Files(spark), path, PARTS, "\n".join(parts))


#: Partition columns of an append-only table: the append, and the day of its rows' times.
PART, DAY = "part", "part_day"
#: Stands for the day of rows without a time.
NO_DAY = dt.date(1900, 1, 1)


def read_appended(spark, path: str, schema) -> DataFrame | None:
    """All committed parts of an append-only table, with ``PART`` and ``DAY``, or None when nothing is stored yet."""
    parts = stored_parts(spark, path)
    if not parts:
        return None
    with_day = T.StructType([*schema.fields, T.StructField(DAY, T.DateType())])
    return spark.read.schema(with_day).option("basePath", path).parquet(*[os.path.join(path, p) for p in parts])


def append_new_keys(batch: DataFrame, path: str, key: str, time: str) -> DataFrame:
    """Append the rows of ``batch`` whose ``key`` is not stored yet; repeated keys in the batch
    count once, and rerunning a batch adds nothing. Only the new rows are written, as one new
    part; the new part list is committed after the part is complete. Returns the whole table.

    Rows of one key share their ``time``, so a row can only be stored under its own day: of the stored
    rows, only those of the batch's days are read. The batch's different days are the one thing collected.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates([key]).withColumn(DAY, F.coalesce(F.to_date(time), F.lit(NO_DAY)))
    stored = read_appended(spark, path, batch.schema)
    if stored is not None:
        days = [r[0] for r in batch.select(F.coalesce(F.to_date(time), F.lit(NO_DAY))).distinct().collect()]
        fresh = fresh.join(stored.filter(F.col(DAY).isin(days)).select(key), key, "left_anti")
    part = f"{PART}={uuid.uuid4().hex[:16]}"
    # A day's rows come together in few files, and a day with many rows is divided.
    fresh.hint("rebalance", DAY).write.mode("errorifexists").partitionBy(DAY).parquet(os.path.join(path, part))
    commit_parts(spark, path, [*stored_parts(spark, path), part])
    return read_appended(spark, path, batch.schema).select(*batch.columns)
