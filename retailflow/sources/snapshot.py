"""Import of an exported auction season: nested bid lists become a flat bid table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.sources.store import replace_table
from retailflow.sources.tables import read_snapshot

SNAPSHOT_AUCTION_COLUMNS = ["auction_id", "product_id", "initial_bid_price", "last_bid_price",
                            "start_date", "expire_date", "auction_status", "max_bid_price",
                            "exported_at"]


def snapshot_auctions(snapshot: DataFrame) -> DataFrame:
    """The auction table of the export: every column but the nested bids, values unchanged."""
    return snapshot.select(*SNAPSHOT_AUCTION_COLUMNS)


def snapshot_bids(snapshot: DataFrame) -> DataFrame:
    """One row per element of each auction's bid list, fields exactly as exported.

    Null and empty lists contribute no rows. The explode runs per auction row inside one task,
    so no shuffle is needed.
    """
    el = snapshot.select("auction_id", "product_id", F.explode("bids").alias("b"))
    return el.select("auction_id", "product_id", F.col("b.bid_id").alias("bid_id"),
                     F.col("b.customer_id").alias("customer_id"),
                     F.col("b.bid_value").alias("bid_value"),
                     F.col("b.bid_status").alias("bid_status"),
                     F.col("b.bid_date").alias("bid_date"))


def import_snapshot(spark: SparkSession, snapshot_path: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the auction table without bids and the flat bid table under ``out``."""
    snap = read_snapshot(spark, snapshot_path)
    auctions = replace_table(snapshot_auctions(snap), os.path.join(out, "auctions"))
    bids = replace_table(snapshot_bids(snap), os.path.join(out, "bids"))
    return auctions, bids
