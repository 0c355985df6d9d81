"""Replay of an auction request log into auction, bid and reject tables.

The result equals applying the requests one at a time in (ts, seq) order, starting from an
optional state (for example an imported season). The work splits into Spark steps:

1. requests with null ids are refused at once, so null product ids cannot pile up in one partition; listings
   look up their product, and bids their customer. All but the bids are few, and are kept for the steps that need
   them; bids, most of a log, are read and shuffled once;
2. each listing is given the sweep that closes it if nothing else does, the first one after its expiry, by a
   bounded as-of lookup (``retailflow.functions.asof``);
3. each product's log is hash-partitioned and sorted, and one ``mapInArrow`` pass per partition runs the fold of
   ``retailflow.operators.fold``, which also leaves out repeated deliveries of a bid; the log of a product that draws very many requests is cut into pieces at its
   cancels, after which no auction is open, so that many tasks share it;
4. auctions, bids, rejects and sweep outcomes are derived from the fold's rows with joins and
   aggregates on auction_id.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.asof import nearest_event
from retailflow.sources.config import with_settings
from retailflow.sources.store import materialize
from retailflow.sources.tables import distinct_requests
from retailflow.operators import fold as fold_mod
from retailflow.operators.auctions import opening_multiplier
from retailflow.schemas import (ACTIVE, ADD, ADD_NULL_PRODUCT, ADD_UNKNOWN_PRODUCT, BID,
                                BID_NULL_IDS, BID_UNKNOWN_CUSTOMER, CANCEL, CANCEL_NULL_PRODUCT,
                                CANCELLED, DEFAULT_CONFIG, FINISHED_BY_PRICE, FINISHED_BY_TIME,
                                INACTIVE, LOST, MONEY, SWEEP, WINNER, AuctionConfig)

EPOCH = dt.datetime(1970, 1, 1)
UNITS = 10000
# Lower than every seq.
BEFORE_ALL = -(1 << 63)
# What a replay reads from the request log.
LOG_COLUMNS = ["seq", "ts", "op", "product_id", "customer_id", "amount", "expire_date"]


def to_micros(col: Column) -> Column:
    """Microseconds since 1970 of a timestamp without zone, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), col)


def from_micros(col: Column) -> Column:
    return F.timestamp_add("MICROSECOND", col, F.lit(EPOCH).cast("timestamp_ntz"))


def to_units(col: Column) -> Column:
    """Money as a whole number of ten-thousandths."""
    return (col * F.lit(UNITS)).cast("long")


def from_units(col: Column) -> Column:
    return (col.cast("decimal(20,0)") / F.lit(UNITS)).cast(MONEY)


@dataclass
class Replay:
    """The tables a replay produces.

    ``verdicts`` has one row per add, bid and cancel request (seq, op, product_id, customer_id,
    ts, error_code, auction_id, bid_value); ``sweeps`` one row per sweep (seq, ts, closed).
    ``closures`` has one row per auction closed during the replay with the (ts, seq) point of
    the request that closed it. ``requests`` is the replayed log, each request once; ``kept`` its cached part.
    """

    requests: DataFrame
    auctions: DataFrame
    bids: DataFrame
    new_bids: DataFrame
    rejects: DataFrame
    verdicts: DataFrame
    sweeps: DataFrame
    closures: DataFrame
    kept: DataFrame

    def release(self) -> None:
        """Drop the cached part of the request log; tables read after this recompute it from its scan."""
        self.kept.unpersist()


# ------------------------------------------------------------------ preparation

def _is_plain_bid() -> Column:
    return (F.col("op") == BID) & F.col("product_id").isNotNull() & F.col("customer_id").isNotNull()


def stateless_verdicts(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct add, bid and cancel requests into those refused for a null id, and the others."""
    op, no_product = F.col("op"), F.col("product_id").isNull()
    code = (F.when((op == ADD) & no_product, ADD_NULL_PRODUCT)
            .when((op == BID) & (no_product | F.col("customer_id").isNull()), BID_NULL_IDS)
            .when((op == CANCEL) & no_product, CANCEL_NULL_PRODUCT))
    r = requests.filter(op.isin(ADD, BID, CANCEL)).withColumn("error_code", code.cast("int"))
    return r.filter(F.col("error_code").isNotNull()), r.filter(F.col("error_code").isNull()).drop("error_code")


def _closing_sweep(auctions: DataFrame, sweeps: DataFrame, start: Column, start_seq: Column) -> DataFrame:
    """``auctions`` with close_t and close_seq: the first sweep after both their start and their expire_date."""
    never = F.lit(dt.datetime(9999, 12, 30)).cast("timestamp_ntz")
    expiry = F.coalesce(F.col("expire_date"), never)
    late = expiry >= start
    placed = auctions.withColumns({
        "_from": F.when(late, F.timestamp_add("MICROSECOND", F.lit(1), expiry)).otherwise(start),
        "_from_seq": F.when(late, F.lit(BEFORE_ALL)).otherwise(start_seq)})
    return nearest_event(placed, sweeps, forward=True, ts="_from", seq="_from_seq", out="_sweep").withColumns({
        "close_t": to_micros(F.col("_sweep.ts")), "close_seq": F.col("_sweep.seq")}).drop("_from", "_from_seq", "_sweep")


def _listing(**fields) -> Column:
    """What opens an auction, in the fold's order; fields that aren't given are null."""
    kinds = {x: "boolean" if x == "sellable" else "long" for x in fold_mod.LISTING}
    value = lambda x: F.lit(None) if x not in fields else F.col(fields[x]) if isinstance(fields[x], str) else fields[x]
    return F.struct(*[value(x).cast(kind).alias(x) for x, kind in kinds.items()]).alias("listing")


def _fold_commands(passing: DataFrame, bids: DataFrame, sweeps: DataFrame, products: DataFrame, customers: DataFrame,
                   config: AuctionConfig | DataFrame) -> DataFrame:
    """Commands for the fold: listings with prices, eligibility and closing sweep, bids with the increment in force.

    ``passing`` has the listings and cancels; ``bids`` may hold repeated deliveries.
    ``refused`` has the code of a listing of an unknown product or a bid of an unknown customer.
    """
    common = ["product_id", to_micros(F.col("ts")).alias("t"), "seq", "op", "customer_id"]
    passing, bids = (with_settings(x.filter(F.col("ts").isNotNull()), config) for x in (passing, bids))
    p = products.select("product_id", "list_price", "make_flag", F.lit(True).alias("_known"),
                        (F.col("sell_end_date").isNull() & F.col("discontinued_date").isNull())
                        .alias("sellable"))
    opening = (F.col("list_price") * opening_multiplier(
        F.col("make_flag"), F.col("make_flag0_multiplier"), F.col("make_flag1_multiplier"))).cast(MONEY)
    cap = (F.col("list_price") * F.col("max_bid_multiplier")).cast(MONEY)
    expire = F.coalesce(F.col("expire_date"), F.col("ts") + F.expr("INTERVAL 7 DAYS"))
    listed = passing.filter(F.col("op") == ADD).withColumn("expire_date", expire)
    adds = _closing_sweep(listed, sweeps, F.col("ts"), F.col("seq")).join(p, "product_id", "left").select(
        *common, F.when(F.col("_known").isNull(), F.lit(ADD_UNKNOWN_PRODUCT)).cast("int").alias("refused"),
        _listing(sellable="sellable", auction_id="seq", initial_u=to_units(F.coalesce(F.col("amount"), opening)), cap_u=to_units(cap),
                 expire_t=to_micros(F.col("expire_date")), start_t=to_micros(F.col("ts")), close_t="close_t", close_seq="close_seq"))
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    bids = bids.join(known, "customer_id", "left").select(
        *common, to_units(F.col("amount")).alias("amount_u"), to_units(F.col("min_bid_increment")).alias("increment_u"),
        F.when(F.col("_known").isNull(), F.lit(BID_UNKNOWN_CUSTOMER)).cast("int").alias("refused"))
    cancels = passing.filter(F.col("op") == CANCEL).select(*common)
    return bids.unionByName(adds, allowMissingColumns=True).unionByName(cancels, allowMissingColumns=True)


def _state_rows(auctions: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Open auctions of a starting state, as rows that the fold holds before any command."""
    held = auctions.filter(F.col("auction_status") == F.lit(ACTIVE))
    before = F.lit(dt.datetime(1, 1, 1)).cast("timestamp_ntz")
    return _closing_sweep(held, sweeps, before, F.lit(BEFORE_ALL)).select("product_id", _listing(
        auction_id="auction_id", initial_u=to_units(F.col("initial_bid_price")), cap_u=to_units(F.col("max_bid_price")),
        expire_t=to_micros(F.col("expire_date")), last_u=to_units(F.col("last_bid_price")),
        start_t=to_micros(F.col("start_date")), close_t="close_t", close_seq="close_seq"))


def _sweep_points(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("op") == F.lit(SWEEP)).select("ts", "seq")


HOUR = 3_600_000_000
#: Requests for one product up to which its log stays in one piece.
PIECE_REQUESTS = 100_000


def number_pieces(commands: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """``commands`` (product_id, t, seq, op) with the piece of its product's log that each belongs to.

    A piece ends with a cancel that leaves nothing open, so no piece depends on another. ``held`` has the auctions
    that are open at the start; a product with k of them has none left after its k-th cancel.

    Cancels are counted per product and hour, and the counts of earlier hours are carried forward over one row
    for each hour; only within an hour are requests put in order. So no step sees a whole product. Each cancel
    must be there once; copies of other commands get the same piece.
    """
    is_cancel = F.col("op") == CANCEL
    placed = commands.withColumn("_hour", F.floor(F.col("t") / HOUR))
    earlier = Window.partitionBy("product_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = placed.groupBy("product_id", "_hour").agg(F.count_if(is_cancel).alias("_cancels")) \
        .select("product_id", "_hour", F.coalesce(F.sum("_cancels").over(earlier), F.lit(0)).alias("_earlier"))
    if held is None:
        hours = hours.withColumn("_held", F.lit(1))
    else:
        hours = hours.join(held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_held")), "product_id", "left") \
            .withColumn("_held", F.coalesce("_held", F.lit(1)))
    so_far = Window.partitionBy("product_id", "_hour").orderBy("t", "seq").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_earlier") + F.coalesce(F.count_if(is_cancel).over(so_far), F.lit(0))
    piece = F.greatest(F.lit(0), before - F.col("_held") + 1).cast("long")
    return placed.join(hours, ["product_id", "_hour"]).withColumn("piece", piece).drop("_hour", "_earlier", "_held")


def _in_pieces(commands: DataFrame, requests: DataFrame, held: DataFrame | None) -> DataFrame:
    """``commands`` with piece: only the few products with more than ``PIECE_REQUESTS`` in ``requests`` are cut."""
    counts = requests.filter(F.col("op").isin(ADD, BID, CANCEL) & F.col("product_id").isNotNull()).groupBy("product_id").count()
    busy = [r[0] for r in counts.filter(F.col("count") > PIECE_REQUESTS).select("product_id").collect()]
    if not busy:
        return commands.withColumn("piece", F.lit(0).cast("long"))
    is_busy = F.col("product_id").isin(busy)
    cut = number_pieces(commands.filter(is_busy), held.filter(is_busy) if held is not None else None)
    return commands.filter(~is_busy).withColumn("piece", F.lit(0).cast("long")).unionByName(cut)


def run_fold(cmds: DataFrame, requests: DataFrame, held: DataFrame | None) -> DataFrame:
    """Cut into pieces, partition, sort and fold. Returns the fold's rows. ``held`` has the rows of open auctions."""
    c = _in_pieces(cmds, requests, held)
    if held is not None:
        c = c.unionByName(held.withColumn("piece", F.lit(0).cast("long")), allowMissingColumns=True)
    # Auctions that were open at the start have no time, and nulls come first.
    ordered = (c.select(*fold_mod.INPUT_COLUMNS).repartition("product_id", "piece")
               .sortWithinPartitions("product_id", "piece", "t", "seq"))
    return ordered.mapInArrow(fold_mod.fold_partition, fold_mod.OUTPUT_SCHEMA)


# ------------------------------------------------------------------ derivation

def replay(requests: DataFrame, products: DataFrame, customers: DataFrame,
           config: AuctionConfig | DataFrame = DEFAULT_CONFIG, state: tuple[DataFrame, DataFrame] | None = None,
           extra_sweeps: DataFrame | None = None, work_dir: str | None = None) -> Replay:
    """Replay ``requests`` on top of ``state`` (auctions, bids). Rows that share a seq are copies and count once.

    ``config`` holds for the whole log, or is a table of the periods in which settings held (see
    ``retailflow.sources.config``). A bid follows the increment in force at its time; a listing keeps
    the opening price and cap of its own time.

    ``extra_sweeps`` (ts, seq) adds sweeps that are not in the log, such as a season close.
    With ``work_dir`` (a folder on shared storage) the fold's output is written there and read
    back, which cuts the lineage: every derived table reads the stored rows, and a lost
    executor never re-runs the fold. Without it the output is persisted.
    """
    requests = requests.select(*LOG_COLUMNS)
    # Several derived tables read what isn't a plain bid: Spark keeps it and rebuilds lost blocks from the scan.
    kept = distinct_requests(requests.filter(F.col("op").isin(ADD, BID, CANCEL, SWEEP) & ~_is_plain_bid())).persist()
    sweeps = _sweep_points(kept)
    if extra_sweeps is not None:
        sweeps = sweeps.unionByName(extra_sweeps.select("ts", "seq"))
    refused_early, passing = stateless_verdicts(kept)
    out = run_fold(_fold_commands(passing, requests.filter(_is_plain_bid()), sweeps, products, customers, config), requests,
                   _state_rows(state[0], sweeps) if state else None)
    if work_dir is not None:
        out = materialize(out, os.path.join(work_dir, "fold"))
    else:
        out = out.persist()

    fold_v = out.filter(F.col("status").isNull())
    a_rows = out.filter(F.col("status").isNotNull())

    verdicts = (fold_v.select("seq", "op", "error_code", "auction_id",
                              from_units(F.col("amount_u")).alias("bid_value"), "prev_bid",
                              from_micros(F.col("t")).alias("ts"), "product_id", "customer_id")
                .unionByName(refused_early.select(
                    "seq", "op", "error_code", F.lit(None).cast("long").alias("auction_id"),
                    F.lit(None).cast(MONEY).alias("bid_value"),
                    F.lit(None).cast("long").alias("prev_bid"), "ts", "product_id",
                    "customer_id")))
    rejects = verdicts.filter(F.col("error_code").isNotNull()).select("seq", "op", "error_code")

    auctions = a_rows.select(
        "auction_id", "product_id", from_units(F.col("initial_u")).alias("initial_bid_price"),
        from_units(F.col("last_u")).alias("last_bid_price"),
        from_micros(F.col("start_t")).alias("start_date"),
        from_micros(F.col("expire_t")).alias("expire_date"),
        F.col("status").alias("auction_status"),
        from_units(F.col("cap_u")).alias("max_bid_price"))
    new_bids = (verdicts.filter((F.col("op") == BID) & F.col("error_code").isNull())
                .select(F.col("seq").alias("bid_id"), "auction_id", "customer_id", "bid_value",
                        F.col("ts").alias("bid_date")))
    final = a_rows.select("auction_id", F.col("status").alias("_status"), "last_bid",
                          "from_state", "last_u")

    closed = a_rows.filter(F.col("status").isin(CANCELLED, FINISHED_BY_PRICE, FINISHED_BY_TIME))
    closures = closed.select("auction_id", from_micros(F.col("closed_t")).alias("closed_ts"), "closed_seq")
    sweep_counts = closed.filter(F.col("status") == FINISHED_BY_TIME).groupBy(F.col("closed_seq").alias("seq")).agg(
        F.count(F.lit(1)).alias("closed"))
    sweep_out = (kept.filter(F.col("op") == SWEEP).select("seq", "ts")
                 .join(sweep_counts, "seq", "left")
                 .withColumn("closed", F.coalesce(F.col("closed"), F.lit(0)).cast("long")))

    fresh = _new_bid_statuses(new_bids, final)
    if state is None:
        bids = fresh
    else:
        auctions, bids = _merge_state(state, auctions, new_bids, final, has_sweep=sweeps)
    return Replay(requests=distinct_requests(requests), kept=kept, auctions=auctions, bids=bids, new_bids=fresh, rejects=rejects, verdicts=verdicts,
                  sweeps=sweep_out, closures=closures)


def _new_bid_statuses(new_bids: DataFrame, final: DataFrame) -> DataFrame:
    """Bid statuses from an empty start: accepted bids strictly increase, so a bid's status
    depends only on its auction's final status and whether it is the auction's last bid."""
    b = new_bids.join(final, "auction_id")
    last = F.col("bid_id") == F.col("last_bid")
    status = (F.when(F.col("_status") == CANCELLED, F.lit(CANCELLED))
              .when(F.col("_status").isin(FINISHED_BY_PRICE, FINISHED_BY_TIME),
                    F.when(last, F.lit(WINNER)).otherwise(F.lit(LOST)))
              .when(last, F.lit(ACTIVE)).otherwise(F.lit(INACTIVE)))
    return b.select("bid_id", "auction_id", "customer_id", "bid_value",
                    status.alias("bid_status"), "bid_date")


def _merge_state(state, new_auctions: DataFrame, new_bids: DataFrame, final: DataFrame,
                 has_sweep: DataFrame):
    """Final auction and bid tables when the replay started from a stored state.

    Auctions the fold held replace their stored rows; the others keep their stored values.
    Stored bids of a held auction follow the service's updates: a new accepted bid demotes
    lower 'Active' bids, a cap bid wins and the other open bids lose, a cancel cancels them
    all, and a sweep makes the latest 'Active' bid at the last price the winner.
    """
    from retailflow.operators.auctions import settle_auctions
    s_auctions, s_bids = state
    cols = new_auctions.columns
    held = new_auctions.select("auction_id")
    auctions = (s_auctions.select(*cols).join(held, "auction_id", "left_anti")
                .unionByName(new_auctions))

    top_new = new_bids.groupBy("auction_id").agg(F.max("bid_value").alias("_top_new"))
    last_new = final.select("auction_id", "last_bid")
    new_b = (new_bids.join(last_new, "auction_id")
             .withColumn("bid_status", F.when(F.col("bid_id") == F.col("last_bid"), F.lit(ACTIVE))
                         .otherwise(F.lit(INACTIVE))).drop("last_bid"))
    old_b = (s_bids.select("bid_id", "auction_id", "customer_id", "bid_value", "bid_status",
                           "bid_date")
             .join(top_new, "auction_id", "left")
             .withColumn("bid_status",
                         F.when((F.col("bid_status") == ACTIVE) & (F.col("bid_value") < F.col("_top_new")),
                                F.lit(INACTIVE)).otherwise(F.col("bid_status")))
             .drop("_top_new"))
    bids = old_b.unionByName(new_b.select(*old_b.columns))

    f = final.select("auction_id", "_status", F.col("last_u"))
    b = bids.join(f, "auction_id", "left")
    last_price = from_units(F.col("last_u"))
    st = F.col("bid_status")
    status = (F.when(F.col("_status") == CANCELLED, F.lit(CANCELLED))
              .when(F.col("_status") == FINISHED_BY_PRICE,
                    F.when(F.col("bid_value") == last_price, F.lit(WINNER))
                    .when(st.isin(ACTIVE, INACTIVE), F.lit(LOST)).otherwise(st))
              .otherwise(st))
    bids = b.withColumn("bid_status", status).select(*old_b.columns)
    # Time closures follow the sweep rule; it only touches auctions finished by time and is
    # idempotent, so applying it once after the replay equals applying it at each sweep.
    far_past = dt.datetime(1, 1, 1)
    swept = has_sweep.limit(1).count() > 0
    if swept:
        _, bids = settle_auctions(auctions, bids, F.lit(far_past).cast("timestamp_ntz"))
    return auctions, bids
