"""Jobs over the imported auction season and the request log, one per report.

Each takes (spark, folder) where ``folder`` holds the base tables, ``auction_snapshot`` and
``auction_requests``, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import audit, auctions as A
from retailflow.schemas import ADD, BID, HISTORY
from retailflow.sources.snapshot import snapshot_auctions, snapshot_bids
from retailflow.sources.tables import (distinct_requests, load_tables, read_requests,
                                       read_snapshot, requests_of, table_path)

# The instant the imported season is settled at: the start of the new request log.
SETTLE_AS_OF = dt.datetime(2026, 11, 16, 0, 0, 0)


def snapshot_state(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    snap = read_snapshot(spark, table_path(folder, "auction_snapshot"))
    return snapshot_auctions(snap), snapshot_bids(snap)


def request_log(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The request log, one row per request; with ``columns`` (seq among them) only those are read."""
    log = read_requests(spark, table_path(folder, "auction_requests"))
    return distinct_requests(log.select(*columns) if columns else log)


def ingest_requests(spark: SparkSession, folder: str) -> DataFrame:
    return request_log(spark, folder)


def import_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_state(spark, folder)[1].select(
        "auction_id", "product_id", "bid_id", "customer_id", "bid_value", "bid_status", "bid_date")


def eligible_products(spark: SparkSession, folder: str) -> DataFrame:
    auctions, _ = snapshot_state(spark, folder)
    return A.eligible_products(load_tables(spark, folder).products, auctions)


def price_listings(spark: SparkSession, folder: str) -> DataFrame:
    adds = requests_of(request_log(spark, folder), ADD)
    return A.price_listings(adds, load_tables(spark, folder).products)


def current_prices(spark: SparkSession, folder: str) -> DataFrame:
    return A.current_prices(snapshot_state(spark, folder)[0])


def validate_bids(spark: SparkSession, folder: str) -> DataFrame:
    auctions, _ = snapshot_state(spark, folder)
    bids = requests_of(request_log(spark, folder), BID)
    return A.validate_bids(bids, auctions, load_tables(spark, folder).customers)


def mark_outbid(spark: SparkSession, folder: str) -> DataFrame:
    _, bids = snapshot_state(spark, folder)
    return A.mark_outbid(bids).select("auction_id", "bid_id", "bid_status")


def close_by_price(spark: SparkSession, folder: str) -> DataFrame:
    auctions, bids = A.close_by_price(*snapshot_state(spark, folder))
    return A.bid_rows_with_auction(auctions, bids)


def expire_auctions(spark: SparkSession, folder: str) -> DataFrame:
    auctions, _ = snapshot_state(spark, folder)
    return A.expire_auctions(auctions, SETTLE_AS_OF).select("auction_id", "auction_status")


def settle_auctions(spark: SparkSession, folder: str) -> DataFrame:
    auctions, bids = A.settle_auctions(*snapshot_state(spark, folder), SETTLE_AS_OF)
    return A.settlement_summary(auctions, bids)


def settle_auctions_bids(spark: SparkSession, folder: str) -> DataFrame:
    _, bids = A.settle_auctions(*snapshot_state(spark, folder), SETTLE_AS_OF)
    return bids.select("auction_id", "bid_id", "bid_status")


def repair_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    auctions, bids = A.repair_state(*snapshot_state(spark, folder), SETTLE_AS_OF)
    return A.bid_rows_with_auction(auctions, bids)


def audit_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    auctions, bids = snapshot_state(spark, folder)
    return audit.audit_snapshot(auctions, bids, t.products, t.customers)


def audit_base_tables(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_base_tables(load_tables(spark, folder))


def bid_history(spark: SparkSession, folder: str) -> DataFrame:
    auctions, bids = snapshot_state(spark, folder)
    history = requests_of(request_log(spark, folder), HISTORY)
    return A.bid_history(history, auctions, bids, load_tables(spark, folder).customers)


def bid_history_rejects(spark: SparkSession, folder: str) -> DataFrame:
    history = requests_of(request_log(spark, folder), HISTORY)
    return A.history_rejects(history, load_tables(spark, folder).customers)

