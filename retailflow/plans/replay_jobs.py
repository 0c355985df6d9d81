"""Jobs that replay the auction request log, and the reports built on the replayed tables.

Each query function takes (spark, folder) and returns a DataFrame. ``run_process_commands``
and ``run_resume_from_snapshot`` are the stored-table jobs: they write auction, bid and reject
tables and can continue from a stored state.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import reports
from retailflow.operators.replay import Replay, replay
from retailflow.plans.snapshot_jobs import request_log, snapshot_state
from retailflow.session import scratch_path
from retailflow.schemas import (ADD, AUCTION_COLUMNS, BID, BID_COLUMNS, CANCEL, DEFAULT_CONFIG,
                                REJECT_COLUMNS, REJECT_REASONS, AuctionConfig)
from retailflow.sources.store import read_table, replace_table, table_exists
from retailflow.sources.tables import load_tables, read_requests, requests_of, table_path

# The season ends at this instant; the closing sweep runs then.
SEASON_END = dt.datetime(2026, 12, 1, 0, 0, 0)


# The replay behind the last report built in this process. Its cached request log is released
# when the next report starts, so a session that builds many reports holds one cached log, not
# one per report (planning time grows with the number of cached plans).
_LAST: list[Replay] = []


def replay_log(spark: SparkSession, folder: str, from_snapshot: bool = False,
               ops: tuple[str, ...] | None = None, extra_sweeps: DataFrame | None = None,
               config: AuctionConfig = DEFAULT_CONFIG) -> Replay:
    while _LAST:
        _LAST.pop().release()
    r = _replay_log(spark, folder, from_snapshot, ops, extra_sweeps, config)
    _LAST.append(r)
    return r


def _replay_log(spark, folder, from_snapshot, ops, extra_sweeps, config) -> Replay:
    t = load_tables(spark, folder)
    requests = read_requests(spark, table_path(folder, "auction_requests"))
    if ops is not None:
        requests = requests.filter(F.col("op").isin(*ops))
    state = snapshot_state(spark, folder) if from_snapshot else None
    return replay(requests, t.products, t.customers, config, state, extra_sweeps,
                  work_dir=scratch_path(spark, "replay"))


# ------------------------------------------------------------------ the replayed tables

def process_commands(spark: SparkSession, folder: str) -> DataFrame:
    return replay_log(spark, folder).auctions.select(*AUCTION_COLUMNS)


def process_commands_bids(spark: SparkSession, folder: str) -> DataFrame:
    return replay_log(spark, folder).bids.select(*BID_COLUMNS)


def process_commands_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return replay_log(spark, folder).rejects.select(*REJECT_COLUMNS)


def resume_from_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return replay_log(spark, folder, from_snapshot=True).auctions.select(*AUCTION_COLUMNS)


# ------------------------------------------------------------------ one operation on the snapshot

def add_listings(spark: SparkSession, folder: str) -> DataFrame:
    r = replay_log(spark, folder, from_snapshot=True, ops=(ADD,))
    opened = r.verdicts.filter((F.col("op") == ADD) & F.col("error_code").isNull()).select(
        F.col("seq").alias("auction_id"))
    return r.auctions.join(opened, "auction_id").select(*AUCTION_COLUMNS)


def add_listings_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return replay_log(spark, folder, from_snapshot=True, ops=(ADD,)).rejects


def place_bids(spark: SparkSession, folder: str) -> DataFrame:
    return replay_log(spark, folder, from_snapshot=True, ops=(BID,)).new_bids.select(*BID_COLUMNS)


def place_bids_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return replay_log(spark, folder, from_snapshot=True, ops=(BID,)).rejects


def cancel_auctions(spark: SparkSession, folder: str) -> DataFrame:
    r = replay_log(spark, folder, from_snapshot=True, ops=(CANCEL,))
    _, stored_bids = snapshot_state(spark, folder)
    return reports.cancelled_auctions(r.verdicts, r.auctions, stored_bids)


def cancel_auctions_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return replay_log(spark, folder, from_snapshot=True, ops=(CANCEL,)).rejects


# ------------------------------------------------------------------ reports on the replay

def auction_winners(spark: SparkSession, folder: str) -> DataFrame:
    r = replay_log(spark, folder)
    return reports.auction_winners(r.auctions, r.bids, load_tables(spark, folder).products)


def closed_season(spark: SparkSession, folder: str) -> Replay:
    """The replayed log with one more sweep at the season end."""
    close = spark.createDataFrame([(SEASON_END, (1 << 63) - 1)], "ts timestamp_ntz, seq long")
    return replay_log(spark, folder, extra_sweeps=close)


def second_chance_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Whom to offer more units of what was sold, once the season is closed."""
    r = closed_season(spark, folder)
    return reports.second_chance_offers(r.auctions, r.bids)


def season_close_winners(spark: SparkSession, folder: str) -> DataFrame:
    """The winners once the season is closed."""
    r = closed_season(spark, folder)
    return reports.auction_winners(r.auctions, r.bids, load_tables(spark, folder).products)


def clearance_summary(spark: SparkSession, folder: str) -> DataFrame:
    r = replay_log(spark, folder)
    return reports.clearance_summary(r.auctions, r.bids, load_tables(spark, folder))


def customer_bid_activity(spark: SparkSession, folder: str) -> DataFrame:
    r = replay_log(spark, folder)
    return reports.customer_bid_activity(requests_of(r.requests, BID), r.bids, r.rejects)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reject_summary(replay_log(spark, folder).rejects)


def most_contested_products(spark: SparkSession, folder: str) -> DataFrame:
    r = replay_log(spark, folder)
    return reports.most_contested_products(requests_of(r.requests, BID), r.bids, r.auctions)


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    r = replay_log(spark, folder)
    return reports.unsold_products(r.auctions, r.bids)


def hourly_bid_load(spark: SparkSession, folder: str) -> DataFrame:
    r = replay_log(spark, folder)
    return reports.hourly_bid_load(requests_of(r.requests, BID), r.bids, r.rejects)


def winning_price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    r = replay_log(spark, folder)
    t = load_tables(spark, folder)
    winners = reports.auction_winners(r.auctions, r.bids, t.products)
    return reports.winning_price_quantiles(winners, t)


def distinct_bidders_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_bidders_per_day(requests_of(request_log(spark, folder), BID))


def bidder_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    r = replay_log(spark, folder)
    return reports.bidder_win_rate(r.bids, r.auctions)


def replay_bid_history(spark: SparkSession, folder: str) -> DataFrame:
    r = replay_log(spark, folder)
    t = load_tables(spark, folder)
    history = requests_of(request_log(spark, folder), "history")
    return reports.history_as_of(history, r, t.customers)


# ------------------------------------------------------------------ stored-table jobs

def with_reasons(rejects: DataFrame) -> DataFrame:
    """Rejects with the reason for each code in words."""
    pairs = [x for code, text in sorted(REJECT_REASONS.items()) for x in (F.lit(code), F.lit(text))]
    return rejects.select(*REJECT_COLUMNS, F.create_map(*pairs)[F.col("error_code")].alias("reason"))


def write_replay(r: Replay, out: str) -> dict[str, DataFrame]:
    """Replace the auction, bid and reject tables under ``out``."""
    return {
        "auctions": replace_table(r.auctions.select(*AUCTION_COLUMNS), os.path.join(out, "auctions")),
        "bids": replace_table(r.bids.select(*BID_COLUMNS), os.path.join(out, "bids")),
        "rejects": replace_table(with_reasons(r.rejects), os.path.join(out, "rejects")),
    }


def run_process_commands(spark: SparkSession, folder: str, out: str, since=None, until=None,
                         config: AuctionConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Replay the request log of ``folder`` into auction, bid and reject tables under ``out``.

    ``until`` stops before requests with ts >= until. With ``since``, only requests with
    ts >= since are applied, on top of the tables an earlier run stored under ``out`` for the
    requests before ``since``; the result equals one replay of the whole log. A rerun on the
    same log writes a new version of the same tables.
    """
    t = load_tables(spark, folder)
    requests = read_requests(spark, table_path(folder, "auction_requests"))
    if until is not None:
        requests = requests.filter(F.col("ts") < F.lit(until).cast("timestamp_ntz"))
    state = None
    if since is not None:
        requests = requests.filter(F.col("ts") >= F.lit(since).cast("timestamp_ntz"))
        if table_exists(spark, os.path.join(out, "auctions")):
            state = (read_table(spark, os.path.join(out, "auctions")),
                     read_table(spark, os.path.join(out, "bids")))
    r = replay(requests, t.products, t.customers, config, state,
               work_dir=scratch_path(spark, "replay"))
    if state is not None:
        old_rejects = read_table(spark, os.path.join(out, "rejects")).select(*REJECT_COLUMNS)
        r.rejects = old_rejects.join(r.rejects.select("seq"), "seq", "left_anti").unionByName(r.rejects)
    return write_replay(r, out)
