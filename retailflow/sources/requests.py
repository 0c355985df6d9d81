"""The stored request log: typed ingest with repeated deliveries removed, and idempotent appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.schemas import REQUEST_SCHEMA
from retailflow.sources.store import DAY, append_new_keys, read_appended, replace_table
from retailflow.sources.tables import distinct_requests, read_requests


def ingest_requests(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Read the raw log with its declared schema (failing on a mismatch), keep one row per seq
    and replace the typed request table at ``out``."""
    return replace_table(distinct_requests(read_requests(spark, source)), out)


def append_requests(batch: DataFrame, log: str) -> DataFrame:
    """Append a batch of requests to the log at ``log``: only seq values not stored yet are
    written, so re-delivered rows and reruns of a batch add nothing. Returns the whole log."""
    return append_new_keys(batch.select(*REQUEST_SCHEMA.fieldNames()), log, "seq", "ts")


def days_of_log(spark: SparkSession, log: str) -> list[dt.date]:
    """The calendar days that have requests, in order."""
    stored = read_appended(spark, log, REQUEST_SCHEMA)
    return [] if stored is None else sorted(r[0] for r in stored.select(DAY).distinct().collect())


def requests_of_day(spark: SparkSession, log: str, day: dt.date) -> DataFrame:
    """The requests with a ts on ``day``, however late they arrived; no other day's files are read."""
    return read_appended(spark, log, REQUEST_SCHEMA).filter(F.col(DAY) == F.lit(day)).select(*REQUEST_SCHEMA.fieldNames())
