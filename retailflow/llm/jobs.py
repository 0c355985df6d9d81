"""The text jobs over a data folder: each reads ``documents`` and returns its result.

Every function takes (spark, folder); ``folder`` holds one Parquet table for each name. The
tokenizer is read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import exact_dedup, jaccard_join, license_scan, packing, quality_model, quality_rules, secret_scan, \
    sharding, simhash_dedup, source_mixing, token_records
from retailflow.session import scratch_path

#: The id after each document.
END_ID = 0


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def tokenizer_file() -> str:
    """A byte-level tokenizer with 50,257 ids."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_record_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token records, read them back and describe each record."""
    index = token_records.write_token_records(read_documents(spark, folder), scratch_path(spark, "token-records"),
                                              tokenizer_file(), END_ID)
    return token_records.read_token_records(index, with_ids=False)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 token ids."""
    return packing.pack_documents(read_documents(spark, folder), tokenizer_file(), 1024, END_ID, with_ids=False)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many stand there plainly, and all spans with the encoded ones."""
    rows = secret_scan.scan_secrets(read_documents(spark, folder))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(listed("plain").cast("binary"), 256).alias("base_sha256"),
                       listed("found").alias("spans"), "n_skipped")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and the verdict of the latest policy for each document."""
    ledger = quality_rules.apply_policy(quality_rules.rule_ledger(read_documents(spark, folder)))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality_rules.failed(quality_rules.BASE_RULES).alias("base_failed"), "kept", "failures",
                         "policy")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, with the places of the best-known phrases."""
    rows = license_scan.scan_licenses(read_documents(spark, folder))
    exact = F.filter("matches", lambda m: m["exact"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform(exact, lambda m: m["start"])
    return rows.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
                       F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                       labels(exact).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                       F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from the labelled ones that aren't held out."""
    return quality_model.score_quality(read_documents(spark, folder), read_labels(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each document, of all with equal text."""
    return exact_dedup.find_copies(read_documents(spark, folder)) \
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 3-word shingles differ in 3 bits or fewer."""
    return simhash_dedup.find_near_copies(read_documents(spark, folder), shingle=3, distance=3)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times all words takes of each document."""
    docs = read_documents(spark, folder)
    mix = source_mixing.mix_sources(docs, F.array(F.col("source").cast("string")),
                                    source_mixing.word_count(F.col("text")))
    return mix.documents.withColumn("source", F.col("sources")[0]) \
        .join(source_mixing.broadcast_if(mix.few, mix.sources.withColumnRenamed("source", "name")),
              F.col("source").eqNullSafe(F.col("name"))) \
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in 24 shards of nearly equal bytes, and tell from these where each lies."""
    written = sharding.write_shards(read_documents(spark, folder), scratch_path(spark, "shards"), 24)
    return sharding.describe_shards(written) \
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their 5-word shingles."""
    return jaccard_join.similar_groups(read_documents(spark, folder), shingle=5, percent=80)
