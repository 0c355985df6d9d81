"""Exact deduplication by merging sorted runs of text digests in a tree of exchanges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.storage import keep_one_each, stored

#: Runs that one round merges, as bits: 2**5 neighbours exchange their runs.
FAN_BITS = 5
#: Digests that one merged run should hold at most, on average.
RUN_ROWS = 2_000_000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, and length and SHA-256 of its normalised text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("text")) \
        .select("doc_id", F.octet_length("text").cast("long").alias("text_bytes"),
                F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))


def first_runs(digests: DataFrame) -> DataFrame:
    """Combine the copies within each batch of rows before anything is sent."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by(["digest", "text_bytes"]) \
                .aggregate([("doc_id", "min"), ([], "count_all")]).sort_by("digest")
            yield from found.select(["digest", "text_bytes", "doc_id_min", "count_all"]) \
                .rename_columns(["digest", "text_bytes", "keep_id", "group_size"]).to_batches()

    return digests.select("digest", "text_bytes", "doc_id") \
        .mapInArrow(combine, "digest binary, text_bytes long, keep_id long, group_size long")


def merge_runs(runs: DataFrame, bits: int) -> DataFrame:
    """Merge the sorted runs of all partitions into 2**bits runs, one for each range of digests.

    A run's number has ``bits`` bits. In each round the runs whose numbers differ in the next
    ``FAN_BITS`` bits only exchange parts: each receives the digests that start with those bits and
    merges them in order, keeping for each text the smallest id, the number of rows, and its
    length, which must agree. After the last round run r holds all digests that start with r's
    bits, and none was ever gathered whole. A round sends at most one row for each text and run,
    so copies, however many, melt away on the way.
    """
    start = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    runs, done = runs.withColumn("run", F.spark_partition_id().bitwiseAND(F.lit((1 << bits) - 1))), 0
    text = Window.partitionBy("run", "digest")
    while done < bits:
        step = min(FAN_BITS, bits - done)
        low = bits - done - step
        digit = F.shiftright(start, 32 - done - step).bitwiseAND(F.lit((1 << step) - 1))
        rest = F.col("run").bitwiseAND(F.lit(((1 << bits) - 1) ^ (((1 << step) - 1) << low)))
        runs = runs.withColumn("run", rest.bitwiseOR(F.shiftleft(digit, low)).cast("int")) \
            .repartitionById(1 << bits, F.col("run")) \
            .select("run", "digest", "keep_id",
                    F.row_number().over(text.orderBy(F.col("keep_id").asc_nulls_last())).alias("place"),
                    F.sum("group_size").over(text).alias("group_size"),
                    F.min("text_bytes").over(text).alias("text_bytes"),
                    F.max("text_bytes").over(text).alias("most_bytes")) \
            .where(F.when(F.col("text_bytes") == F.col("most_bytes"), F.col("place") == 1)
                   .otherwise(F.raise_error("texts of different lengths share a digest").cast("boolean"))) \
            .drop("place", "most_bytes")
        done += step
    return runs.select("digest", "keep_id", "group_size")


def find_copies(docs: DataFrame) -> DataFrame:
    """For each document, the one that stays of all with equal text.

    Texts are equal when they are identical after each run of ASCII white space is replaced by one
    space; a null text equals an empty one. Returns one row for each row of ``docs``: doc_id,
    keep_id (the smallest doc_id with that text; null only if none has one), group_size, kept and
    text_sha256. Rows that repeat with the same doc_id all count as kept here;
    ``drop_copies`` keeps one of them.
    """
    digests = stored(text_digests(docs), "text-digests")
    spark = docs.sparkSession
    runs = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")), digests.count() // RUN_ROWS)
    groups = merge_runs(first_runs(digests), (runs - 1).bit_length())
    return digests.join(groups, "digest") \
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those whose text another row with a smaller doc_id has."""
    kept = find_copies(docs).where("kept")
    return keep_one_each(docs, {"doc_id": F.col("doc_id").cast("long"),
                                "text_sha256": F.sha2(normalised(F.col("text")).cast("binary"), 256)}, kept)
