"""The clearance season, run one day after another on stored state.

``start_season`` imports and repairs the exported season. Each ``run_day`` then reads the open auctions that
the day before left, applies the requests of one calendar day, and stores what came of them: auctions that
are still open, auctions closed that day, the refused requests and the day's figures. So the files of an
auction and its bids are written while it is open and never again after the day that closed it.

Each table below ``out`` has a folder for each run, and in it one for open and one for closed auctions. A run
counts once it is in the list of runs, which is written last.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.columns import attach_one_row, money_sum
from retailflow.operators import auctions as A
from retailflow.operators.replay import LOG_COLUMNS, Replay, replay
from retailflow.plans.auction_jobs import stored_snapshot
from retailflow.plans.season_jobs import stored_config
from retailflow.plans.snapshot_jobs import SETTLE_AS_OF
from retailflow.schemas import (ACTIVE, ADD, AUCTION_SCHEMA, BID, BID_SCHEMA, CANCELLED, FINISHED_BY_PRICE, FINISHED_BY_TIME,
                                MONEY_SUM, REJECT_COLUMNS, WINNER)
from retailflow.session import scratch_path
from retailflow.sources.config import setting_periods
from retailflow.sources.requests import append_requests, days_of_log, requests_of_day
from retailflow.sources.store import commit_parts, stored_parts
from retailflow.sources.tables import load_tables, read_requests, table_path

OPEN, CLOSED = "open", "closed"
_STATE = T.StructType([T.StructField("state", T.StringType())])
_SCHEMAS = {
    "auctions": T.StructType(AUCTION_SCHEMA.fields + _STATE.fields),
    "bids": T.StructType(BID_SCHEMA.fields + _STATE.fields),
    "rejects": "seq long, op string, error_code int",
    "days": "day date, opened long, bids_accepted long, refused long, cancelled long, closed_by_price long, "
            "closed_by_time long, revenue decimal(29,4), open_auctions long",
}


def _write(df: DataFrame, out: str, name: str, run: str) -> None:
    writer = df.write.mode("errorifexists")
    if "state" in df.columns:
        writer = writer.partitionBy("state")
    writer.parquet(os.path.join(out, name, run))


def _read(spark: SparkSession, out: str, name: str, runs: list[str]) -> DataFrame:
    """The rows of ``runs``; ``run`` names the run of each."""
    base = os.path.join(out, name)
    return spark.read.schema(_SCHEMAS[name]).option("basePath", base).parquet(*[os.path.join(base, r) for r in runs])


def _write_state(spark: SparkSession, out: str, run: str, auctions: DataFrame, bids: DataFrame) -> None:
    state = F.when(F.col("auction_status") == ACTIVE, OPEN).otherwise(CLOSED).alias("state")
    _write(auctions.select(*AUCTION_SCHEMA.fieldNames(), state), out, "auctions", run)
    written = _read(spark, out, "auctions", [run]).select("auction_id", "state")
    _write(bids.select(*BID_SCHEMA.fieldNames()).join(written, "auction_id"), out, "bids", run)


def _run_name(day: str) -> str:
    return f"run={day}-{uuid.uuid4().hex[:12]}"


def _day_of(run: str) -> str:
    return run[4:14]


def start_season(spark: SparkSession, folder: str, out: str) -> None:
    """Import the exported season and repair it. Does nothing where a season has been started."""
    if stored_parts(spark, out):
        return
    run = _run_name("0000-00-00")
    _write_state(spark, out, run, *A.repair_state(*stored_snapshot(spark, folder, out), SETTLE_AS_OF))
    commit_parts(spark, out, [run])


def _day_figures(r: Replay, auctions: DataFrame, bids: DataFrame, day: dt.date) -> DataFrame:
    """One row: what a day's requests did. ``auctions`` and ``bids`` are those that the day wrote."""
    op, good, status = F.col("op"), F.col("error_code").isNull(), F.col("auction_status")
    requests = r.verdicts.agg(F.count_if(good & (op == ADD)).alias("opened"), F.count_if(good & (op == BID)).alias("bids_accepted"),
                              F.count_if(~good).alias("refused"))
    won = bids.filter((F.col("state") == CLOSED) & (F.col("bid_status") == WINNER)).select("auction_id").distinct()
    sold = F.when(status.isin(FINISHED_BY_PRICE, FINISHED_BY_TIME) & F.col("won"), F.col("last_bid_price"))
    closed = auctions.join(won.withColumn("won", F.lit(True)), "auction_id", "left").agg(
        F.count_if(status == CANCELLED).alias("cancelled"), F.count_if(status == FINISHED_BY_PRICE).alias("closed_by_price"),
        F.count_if(status == FINISHED_BY_TIME).alias("closed_by_time"),
        F.coalesce(money_sum(sold), F.lit(0)).cast(MONEY_SUM).alias("revenue"), F.count_if(F.col("state") == OPEN).alias("open_auctions"))
    return attach_one_row(requests, closed).select(F.lit(day).alias("day"), "*")


def run_day(spark: SparkSession, folder: str, out: str, log: str, day: dt.date) -> None:
    """Apply the requests of ``day`` in the stored ``log`` to the auctions that were open before it.

    The settings are those in force at each request's time. Running a day again gives the same tables. If later
    days were run, they no longer count and have to be run again, as they build on this one.
    """
    earlier = [run for run in stored_parts(spark, out) if _day_of(run) < day.isoformat()]
    if not earlier:
        raise ValueError(f"no season has been started at {out}")
    is_open = F.col("state") == OPEN
    state = tuple(_read(spark, out, name, earlier[-1:]).filter(is_open) for name in ("auctions", "bids"))
    t = load_tables(spark, folder)
    periods = setting_periods(stored_config(spark, out), spark.read.parquet(table_path(folder, "auction_config_changes")))
    r = replay(requests_of_day(spark, log, day).select(*LOG_COLUMNS), t.products, t.customers, periods, state,
               work_dir=scratch_path(spark, "replay"))
    run = _run_name(day.isoformat())
    _write_state(spark, out, run, r.auctions, r.bids)
    _write(r.rejects.select(*REJECT_COLUMNS), out, "rejects", run)
    written = [_read(spark, out, name, [run]) for name in ("auctions", "bids")]
    _write(_day_figures(r, *written, day).coalesce(1), out, "days", run)
    commit_parts(spark, out, [*earlier, run])
    r.release()


def season_so_far(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The season's auctions, bids, rejects and days as the last day's run left them."""
    runs = stored_parts(spark, out)
    if len(runs) < 2:
        raise ValueError(f"no day of a season has been run at {out}")
    last = runs[-1].removeprefix("run=")
    tables = {name: _read(spark, out, name, runs).filter((F.col("state") == CLOSED) | (F.col("run") == last)).drop("run", "state")
              for name in ("auctions", "bids")}
    return tables | {name: _read(spark, out, name, runs[1:]).drop("run") for name in ("rejects", "days")}


def season_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Run every day of the request log and report each day's business."""
    out, log = scratch_path(spark, "daily-season"), scratch_path(spark, "request-log")
    append_requests(read_requests(spark, table_path(folder, "auction_requests")), log)
    start_season(spark, folder, out)
    for day in days_of_log(spark, log):
        run_day(spark, folder, out, log, day)
    return season_so_far(spark, out)["days"]
