"""Auction rules over a stored state: an auction table and a flat bid table.

These are the set-based forms of the service's rules, applied to every auction at once: list
eligible products, price listings, quote prices, judge bids against a snapshot, demote outbid
bids, close auctions at the cap, expire and settle auctions, and answer history requests.

Statuses are compared exactly; a misspelled status is never open and never changed. Per-auction
facts are computed with an aggregate on auction_id and joined back, so a very hot auction is
split by adaptive skew-join handling instead of being buffered whole by a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.columns import lookup

from retailflow.functions.ranges import join_in_range
from retailflow.schemas import (ACTIVE, BID_ABOVE_CAP, BID_EXPIRED, BID_NO_OPEN_AUCTION,
                                BID_NOT_HIGHER, BID_NULL_IDS, BID_SMALL_INCREMENT,
                                BID_UNKNOWN_CUSTOMER, DEFAULT_CONFIG, FINISHED_BY_PRICE,
                                FINISHED_BY_TIME, HISTORY, HISTORY_NULL_CUSTOMER,
                                HISTORY_NULL_RANGE, HISTORY_UNKNOWN_CUSTOMER, INACTIVE, LOST,
                                MONEY, WINNER, AuctionConfig)

OPEN_OR_OUTBID = [ACTIVE, INACTIVE]


def _lit_money(v) -> Column:
    return F.lit(v).cast(MONEY)


def open_auctions(auctions: DataFrame) -> DataFrame:
    """Auctions whose status is exactly 'Active', expired or not."""
    return auctions.filter(F.col("auction_status") == F.lit(ACTIVE))


def open_auction_per_product(auctions: DataFrame) -> DataFrame:
    """The auction requests act on: the highest open auction_id of each product."""
    top = open_auctions(auctions).groupBy("product_id").agg(F.max("auction_id").alias("auction_id"))
    return open_auctions(auctions).join(top, ["product_id", "auction_id"])


def eligible_products(products: DataFrame, auctions: DataFrame) -> DataFrame:
    """Products still sold, not discontinued, and without an open auction."""
    still_sold = products.filter(F.col("sell_end_date").isNull() & F.col("discontinued_date").isNull())
    return (still_sold.join(open_auctions(auctions).select("product_id"), "product_id", "left_anti")
            .select("product_id", "list_price", "make_flag", "subcategory_id"))


def opening_multiplier(make_flag: Column, bought_in: Column, in_house: Column) -> Column:
    """Bought-in products (make flag false) open at one multiplier; made in-house and unknown
    make flags at the other."""
    return F.when(make_flag == F.lit(False), bought_in).otherwise(in_house)


def price_listings(adds: DataFrame, products: DataFrame,
                   config: AuctionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Opening price, cap and expiry of every add request for a known product.

    Multiplied prices round half up to four places; supplied prices and expiries are kept.
    """
    p = products.select("product_id", "list_price", "make_flag")
    joined = adds.join(p, "product_id")
    opening = (F.col("list_price") * opening_multiplier(
        F.col("make_flag"), F.lit(config.make_flag0_multiplier), F.lit(config.make_flag1_multiplier))).cast(MONEY)
    cap = (F.col("list_price") * F.lit(config.max_bid_multiplier)).cast(MONEY)
    return joined.select(
        "seq", "product_id", F.col("ts").alias("start_date"),
        F.coalesce(F.col("amount"), opening).alias("initial_bid_price"),
        cap.alias("max_bid_price"),
        F.coalesce(F.col("expire_date"), F.col("ts") + F.expr("INTERVAL 7 DAYS")).alias("expire_date"))


def current_prices(auctions: DataFrame, config: AuctionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current price and default next bid of every open auction; the next bid is not clamped."""
    current = F.coalesce(F.col("last_bid_price"), F.col("initial_bid_price"))
    return open_auctions(auctions).select(
        "auction_id", "product_id", current.alias("current_price"),
        (current + _lit_money(config.min_bid_increment)).cast(MONEY).alias("next_bid"),
        "max_bid_price", "expire_date")


def validate_bids(bids_requested: DataFrame, auctions: DataFrame, customers: DataFrame,
                  config: AuctionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Judge each bid request on its own against a fixed state.

    A comparison with a null passes its check, except that a null resolved amount fails 50015.
    """
    known = customers.select("customer_id").withColumn("_known", F.lit(True))
    target = open_auction_per_product(auctions).select(
        "product_id", "auction_id", "max_bid_price", F.col("expire_date").alias("_expire"),
        F.coalesce(F.col("last_bid_price"), F.col("initial_bid_price")).alias("current_price"))
    r = lookup(lookup(bids_requested, known, "customer_id", "seq"), target, "product_id", "seq")
    inc = _lit_money(config.min_bid_increment)
    amount = F.when(F.col("auction_id").isNotNull(),
                    F.coalesce(F.col("amount"), (F.col("current_price") + inc).cast(MONEY)))
    r = r.withColumn("resolved", amount)
    a, cur, cap = F.col("resolved"), F.col("current_price"), F.col("max_bid_price")
    code = (F.when(F.col("product_id").isNull() | F.col("customer_id").isNull(), BID_NULL_IDS)
            .when(F.col("_known").isNull(), BID_UNKNOWN_CUSTOMER)
            .when(F.col("auction_id").isNull(), BID_NO_OPEN_AUCTION)
            .when(F.col("ts") > F.col("_expire"), BID_EXPIRED)
            .when(a > cap, BID_ABOVE_CAP)
            .when(a.isNull() | (a <= cur), BID_NOT_HIGHER)
            .when(((a - cur) < inc) & (a < cap), BID_SMALL_INCREMENT))
    return r.select("seq", "product_id", "customer_id", "auction_id", "current_price",
                    F.col("resolved").alias("amount"), code.cast("int").alias("error_code"))


# ---------------------------------------------------------------- state repairs

def mark_outbid(bids: DataFrame) -> DataFrame:
    """'Active' bids below their auction's highest bid value become 'Inactive'."""
    top = bids.groupBy("auction_id").agg(F.max("bid_value").alias("_top"))
    out = bids.join(top, "auction_id")
    status = (F.when((F.col("bid_status") == F.lit(ACTIVE)) & (F.col("bid_value") < F.col("_top")),
                     F.lit(INACTIVE)).otherwise(F.col("bid_status")))
    return out.withColumn("bid_status", status).drop("_top")


def close_by_price(auctions: DataFrame, bids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Open auctions with a bid equal to the cap finish by price; bids at the cap win and the
    other open or outbid bids lose."""
    caps = open_auctions(auctions).select("auction_id", "max_bid_price")
    closing = (bids.join(caps, "auction_id").filter(F.col("bid_value") == F.col("max_bid_price"))
               .select("auction_id", "max_bid_price").distinct()
               .withColumn("_closes", F.lit(True)))
    new_auctions = (auctions.join(closing.select("auction_id", "_closes"), "auction_id", "left")
                    .withColumn("auction_status",
                                F.when(F.col("_closes"), F.lit(FINISHED_BY_PRICE))
                                .otherwise(F.col("auction_status")))
                    .drop("_closes"))
    b = bids.join(closing, "auction_id", "left")
    status = (F.when(~F.coalesce(F.col("_closes"), F.lit(False)), F.col("bid_status"))
              .when(F.col("bid_value") == F.col("max_bid_price"), F.lit(WINNER))
              .when(F.col("bid_status").isin(*OPEN_OR_OUTBID), F.lit(LOST))
              .otherwise(F.col("bid_status")))
    new_bids = b.withColumn("bid_status", status).drop("_closes", "max_bid_price")
    return new_auctions.select(*auctions.columns), new_bids.select(*bids.columns)


def expire_auctions(auctions: DataFrame, as_of) -> DataFrame:
    """Open auctions whose expiry is strictly before ``as_of`` become 'FINISHED by TIME'."""
    cutoff = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    expired = (F.col("auction_status") == F.lit(ACTIVE)) & (F.col("expire_date") < cutoff)
    return auctions.withColumn("auction_status",
                               F.when(expired, F.lit(FINISHED_BY_TIME)).otherwise(F.col("auction_status")))


def settle_auctions(auctions: DataFrame, bids: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Sweep: expire auctions, then in every auction finished by time make the latest 'Active'
    bid at the last price the winner (highest bid_id on a tie) and mark the other 'Active' and
    'Inactive' bids lost. Sweeping twice changes nothing."""
    expired = expire_auctions(auctions, as_of)
    timed = expired.filter(F.col("auction_status") == F.lit(FINISHED_BY_TIME)).select(
        "auction_id", "last_bid_price")
    at_last = bids.join(timed, "auction_id").filter(F.col("bid_value") == F.col("last_bid_price"))
    # The latest bid date at the last price decides; among bids of that date an 'Active' one is
    # preferred, then the highest bid_id. If the latest is not 'Active' there is no winner.
    latest = at_last.groupBy("auction_id").agg(F.max(F.struct(
        F.col("bid_date"), (F.col("bid_status") == F.lit(ACTIVE)).alias("active"),
        F.col("bid_id"))).alias("m"))
    winners = latest.filter(F.col("m.active")).select("auction_id", F.col("m.bid_id").alias("_winner"))
    flags = timed.select("auction_id").withColumn("_timed", F.lit(True)).join(winners, "auction_id", "left")
    b = bids.join(flags, "auction_id", "left")
    status = (F.when(~F.coalesce(F.col("_timed"), F.lit(False)), F.col("bid_status"))
              .when(F.col("bid_id") == F.col("_winner"), F.lit(WINNER))
              .when(F.col("bid_status").isin(*OPEN_OR_OUTBID), F.lit(LOST))
              .otherwise(F.col("bid_status")))
    new_bids = b.withColumn("bid_status", status).select(*bids.columns)
    return expired, new_bids


def settlement_summary(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Per auction: status, last price and the 'Winner' bid (highest bid_id if several)."""
    win = (bids.filter(F.col("bid_status") == F.lit(WINNER)).groupBy("auction_id")
           .agg(F.max(F.struct("bid_id", "customer_id")).alias("w")))
    return auctions.join(win, "auction_id", "left").select(
        "auction_id", "auction_status", "last_bid_price",
        F.col("w.bid_id").alias("winner_bid_id"), F.col("w.customer_id").alias("winner_customer_id"))


def repair_state(auctions: DataFrame, bids: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Demote outbid bids, close auctions at the cap, then sweep expired ones."""
    bids = mark_outbid(bids)
    auctions, bids = close_by_price(auctions, bids)
    return settle_auctions(auctions, bids, as_of)


def bid_rows_with_auction(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Per bid: auction_id, bid_id, and the auction's and bid's statuses."""
    return bids.join(auctions.select("auction_id", "auction_status"), "auction_id").select(
        "auction_id", "bid_id", "auction_status", "bid_status")


# ---------------------------------------------------------------- history

def history_verdicts(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Each history request with the code of its first failing check (null when valid)."""
    known = customers.select("customer_id").withColumn("_known", F.lit(True))
    r = lookup(history, known, "customer_id", "seq")
    code = (F.when(F.col("customer_id").isNull(), HISTORY_NULL_CUSTOMER)
            .when(F.col("_known").isNull(), HISTORY_UNKNOWN_CUSTOMER)
            .when(F.col("start_time").isNull() | F.col("end_time").isNull(), HISTORY_NULL_RANGE))
    return r.withColumn("error_code", code.cast("int")).drop("_known")


def history_rejects(history: DataFrame, customers: DataFrame) -> DataFrame:
    return (history_verdicts(history, customers).filter(F.col("error_code").isNotNull())
            .select("seq", F.lit(HISTORY).alias("op"), "error_code"))


def bid_history(history: DataFrame, auctions: DataFrame, bids: DataFrame,
                customers: DataFrame) -> DataFrame:
    """Bids of each valid request's customer dated within [start, end], on open auctions only
    unless the request's active flag is false; newest first.

    A request meets only its customer's bids of the days it asks for.
    """
    valid = history_verdicts(history, customers).filter(F.col("error_code").isNull()).select(
        "seq", "customer_id", "start_time", "end_time", "active")
    b = bids.drop("product_id").join(
        auctions.select("auction_id", "product_id", "auction_status"), "auction_id")
    rows = join_in_range(valid, b, "customer_id", "bid_date", "start_time", "end_time").filter(
        (F.col("active") == F.lit(False)) | (F.col("auction_status") == F.lit(ACTIVE)))
    return rows.select("seq", "bid_id", "auction_id", "product_id", "bid_value", "bid_status",
                       "bid_date", "auction_status").orderBy(
        "seq", F.desc("bid_date"), F.desc("bid_id"))

