"""Helpers that several jobs share: stored intermediate tables, and the choice of rows by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: after the loss of an executor, later steps read the files again
    instead of repeating the work. The types of ``df`` are kept.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_one_each(docs: DataFrame, keys: dict[str, Column], kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each different row of ``kept``, with the columns of ``docs``.

    ``keys`` gives for each key column of ``kept`` its value in ``docs``; null equals null.
    """
    wanted = stored(kept.groupBy(*keys).count(), "kept-rows")
    rows = docs.select(F.struct("*").alias("row"), *(value.alias(f"key_{name}") for name, value in keys.items()))
    names = [f"key_{name}" for name in keys]

    def matching(some: DataFrame) -> DataFrame:
        same = [F.col(f"key_{name}").eqNullSafe(F.col(name)) for name in keys]
        return rows.join(some.drop("count"), same, "left_semi")

    found = matching(wanted.where("count = 1"))
    repeated = wanted.where("count > 1")
    if not repeated.isEmpty():
        found = found.unionByName(matching(repeated).dropDuplicates(names))
    return found.select("row.*")
