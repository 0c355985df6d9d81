"""Reports over replayed auction tables: winners, campaign summary, bidder activity, load and
contention, unsold products, and bid history as of each request's turn.

All of them are joins and aggregates on the replay's outputs; the approximate ones use Spark's
HyperLogLog and quantile sketches, which merge partial results across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.columns import lookup, position
from retailflow.functions.ranges import join_in_range
from retailflow.operators.auctions import history_verdicts
from retailflow.schemas import (ACTIVE, ADD, BID, BID_SMALL_INCREMENT, CANCEL, CANCELLED, FINISHED_BY_TIME, INACTIVE, MONEY_SUM,
                                WINNER)
from retailflow.sources.config import with_period
from retailflow.sources.tables import Tables


def _winning_bids(bids: DataFrame) -> DataFrame:
    return bids.filter(F.col("bid_status") == F.lit(WINNER))


def auction_winners(auctions: DataFrame, bids: DataFrame, products: DataFrame) -> DataFrame:
    """Every auction with a 'Winner' bid: the winner, the price to charge and the list price."""
    w = _winning_bids(bids).select("auction_id", "customer_id",
                                   F.col("bid_value").alias("winning_price"), "bid_date")
    return (auctions.join(w, "auction_id")
            .join(products.select("product_id", "list_price"), "product_id", "left")
            .select("auction_id", "product_id", "customer_id", "winning_price", "bid_date",
                    "auction_status", "list_price"))


def second_chance_offers(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """The losing bidders of each sold product, with the highest price that each offered.

    A customer has one row for a product, however often they bid; those who won one of its auctions
    have none. Ties go to the later bid, then to the higher bid_id.
    """
    sold = _winning_bids(bids).select("auction_id").distinct()
    rows = bids.join(sold, "auction_id", "left_semi").join(auctions.select("auction_id", "product_id"), "auction_id")
    best = rows.groupBy("product_id", "customer_id").agg(
        F.max(F.struct("bid_value", "bid_date", "bid_id", "auction_id")).alias("best"),
        F.max(F.col("bid_status") == F.lit(WINNER)).alias("won")).filter(~F.col("won"))
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("best")))
    return best.select("product_id", "customer_id", F.col("best.bid_value").alias("offer_price"), "best.bid_id",
                       "best.auction_id", place.alias("offer_rank"))


def product_categories(t: Tables) -> DataFrame:
    """Each product's category name, null when its subcategory or category is missing."""
    subs = t.product_subcategories.select("subcategory_id", "category_id")
    cats = t.product_categories.select("category_id", F.col("name").alias("category"))
    prod = t.products.select("product_id", "subcategory_id", "list_price")
    return lookup(lookup(prod, subs, "subcategory_id", "product_id"), cats, "category_id",
                  "product_id").select(
        "product_id", "category", "list_price")


def clearance_summary(auctions: DataFrame, bids: DataFrame, t: Tables) -> DataFrame:
    """Per category: auctions opened, sold, cancelled and open; winning revenue and list value."""
    w = _winning_bids(bids).groupBy("auction_id").agg(F.sum("bid_value").alias("_won"))
    a = (auctions.join(w, "auction_id", "left")
         .join(product_categories(t), "product_id", "left"))
    sold = F.col("_won").isNotNull()
    return a.groupBy("category").agg(
        F.count(F.lit(1)).alias("auctions"),
        F.count(F.when(sold, 1)).alias("sold"),
        F.count(F.when(F.col("auction_status") == CANCELLED, 1)).alias("cancelled"),
        F.count(F.when(F.col("auction_status") == ACTIVE, 1)).alias("open_auctions"),
        F.coalesce(F.sum("_won"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.sum(F.when(sold, F.col("list_price"))), F.lit(0)).cast(MONEY_SUM)
        .alias("list_value"))


def customer_bid_activity(bid_requests: DataFrame, bids: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per bidder: requests sent, accepted and refused, auctions won and the amount won."""
    sent = (bid_requests.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("bids_sent")))
    acc = bids.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count(F.when(F.col("bid_status") == WINNER, 1)).alias("won"),
        F.coalesce(F.sum(F.when(F.col("bid_status") == WINNER, F.col("bid_value"))), F.lit(0))
        .cast(MONEY_SUM).alias("spent"))
    rej = (rejects.filter(F.col("op") == "bid").join(bid_requests.select("seq", "customer_id"), "seq")
           .filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("rejected")))
    out = sent.join(acc, "customer_id", "left").join(rej, "customer_id", "left")
    return out.select("customer_id", "bids_sent",
                      F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
                      F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
                      F.coalesce("won", F.lit(0)).cast("long").alias("won"),
                      F.coalesce("spent", F.lit(0)).cast(MONEY_SUM).alias("spent"))


def reject_summary(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("op", "error_code").agg(F.count(F.lit(1)).alias("requests"))


def most_contested_products(bid_requests: DataFrame, bids: DataFrame, auctions: DataFrame,
                            n: int = 20) -> DataFrame:
    """The n products with the most bid requests, with accepted bids and auctions."""
    req = (bid_requests.filter(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("bid_requests")))
    top = req.orderBy(F.desc("bid_requests"), "product_id").limit(n)
    acc = (bids.join(auctions.select("auction_id", "product_id"), "auction_id")
           .groupBy("product_id").agg(F.count(F.lit(1)).alias("accepted_bids")))
    auc = auctions.groupBy("product_id").agg(F.count(F.lit(1)).alias("auctions"))
    out = (top.join(F.broadcast(acc.join(top.select("product_id"), "product_id", "left_semi")),
                    "product_id", "left")
           .join(auc, "product_id", "left"))
    order = [F.desc("bid_requests"), F.asc("product_id")]
    return out.select(position(order).alias("rank"), "product_id", "bid_requests",
                      F.coalesce("accepted_bids", F.lit(0)).cast("long").alias("accepted_bids"),
                      F.coalesce("auctions", F.lit(0)).cast("long").alias("auctions"))


def unsold_products(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Products whose latest auction was cancelled or finished by time without a winner."""
    latest = auctions.groupBy("product_id").agg(F.max("auction_id").alias("auction_id"))
    a = auctions.join(latest, ["product_id", "auction_id"])
    stats = bids.groupBy("auction_id").agg(
        F.count(F.lit(1)).alias("bid_count"),
        F.count(F.when(F.col("bid_status") == WINNER, 1)).alias("_winners"))
    a = a.join(stats, "auction_id", "left")
    unsold = ((F.col("auction_status") == CANCELLED)
              | ((F.col("auction_status") == FINISHED_BY_TIME)
                 & (F.coalesce(F.col("_winners"), F.lit(0)) == 0)))
    return a.filter(unsold).select("product_id", "auction_id", "auction_status",
                                   F.coalesce("bid_count", F.lit(0)).cast("long").alias("bid_count"),
                                   "expire_date")


def hourly_bid_load(bid_requests: DataFrame, bids: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per event hour: bid requests, acceptances, refusals and distinct products touched."""
    acc = bids.select(F.col("bid_id").alias("seq"), F.lit(1).alias("_acc"))
    rej = rejects.filter(F.col("op") == "bid").select("seq", F.lit(1).alias("_rej"))
    r = (bid_requests.select("seq", "ts", "product_id")
         .join(acc, "seq", "left").join(rej, "seq", "left")
         .withColumn("hour_start", F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz")))
    return r.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("bid_requests"), F.count("_acc").alias("accepted"),
        F.count("_rej").alias("rejected"), F.countDistinct("product_id").alias("products"))


def winning_price_quantiles(winners: DataFrame, t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of winning price over list price per category.

    ``percentile_approx`` returns a value of the input whose rank error is at most 1/accuracy.
    """
    cats = product_categories(t).select("product_id", "category")
    w = (winners.filter(F.col("list_price") > 0).join(cats, "product_id", "left")
         .withColumn("ratio", (F.col("winning_price") / F.col("list_price")).cast("double")))
    return w.groupBy("category").agg(
        F.count(F.lit(1)).alias("winners"),
        F.percentile_approx("ratio", 0.5, accuracy).alias("p50"),
        F.percentile_approx("ratio", 0.9, accuracy).alias("p90"))


def distinct_bidders_per_day(bid_requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event day: exact bid requests with a customer, and estimated distinct bidders."""
    r = bid_requests.filter(F.col("customer_id").isNotNull()).withColumn("day", F.to_date("ts"))
    return r.groupBy("day").agg(F.count(F.lit(1)).alias("requests"),
                                F.approx_count_distinct("customer_id", rsd).alias("bidders"))


def cancelled_auctions(verdicts: DataFrame, auctions: DataFrame, stored_bids: DataFrame) -> DataFrame:
    """One row per auction a cancel request cancelled, with the request and the bid count."""
    c = verdicts.filter((F.col("op") == CANCEL) & F.col("error_code").isNull()).select(
        "auction_id", "seq", F.col("ts").alias("cancelled_at"))
    counts = stored_bids.groupBy("auction_id").agg(F.count(F.lit(1)).alias("bid_count"))
    return (c.join(auctions.select("auction_id", "product_id"), "auction_id")
            .join(counts, "auction_id", "left")
            .select("auction_id", "product_id", "seq", "cancelled_at",
                    F.coalesce("bid_count", F.lit(0)).cast("long").alias("bid_count")))


def history_as_of(history: DataFrame, r, customers: DataFrame,
                  prior: DataFrame | None = None) -> DataFrame:
    """Answer each valid history request against the state at its own turn in the replay ``r``.

    A bid's status at a point follows from three instants: its acceptance, the acceptance of
    the next bid on its auction (which demotes it), and the auction's closing request. All are
    (ts, seq) points, so the answer is a join on the customer and the days asked for,
    followed by point comparisons.

    ``prior`` holds the bids that existed before the replayed requests (bid_id, auction_id,
    product_id, customer_id, bid_value, bid_date, bid_status, auction_status), with statuses
    as of the first replayed request.
    """
    valid = history_verdicts(history, customers).filter(F.col("error_code").isNull()).select(
        F.col("seq").alias("h_seq"), F.col("ts").alias("h_ts"), "customer_id",
        "start_time", "end_time", "active")
    point = lambda ts, seq: F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq"))
    nb = r.verdicts.filter((F.col("op") == "bid") & F.col("error_code").isNull())
    nxt = nb.filter(F.col("prev_bid").isNotNull()).select(
        F.col("prev_bid").alias("bid_id"), point("ts", "seq").alias("demoted_at"))
    final = r.auctions.select("auction_id", "product_id", F.col("auction_status").alias("final_status"))
    closed = r.closures.select("auction_id", point("closed_ts", "closed_seq").alias("closed_at"))
    final_bid = r.bids.select("bid_id", F.col("bid_status").alias("final_bid_status"))
    new_b = (nb.select(F.col("seq").alias("bid_id"), "auction_id", "customer_id", "bid_value",
                       F.col("ts").alias("bid_date"), point("ts", "seq").alias("placed_at"))
             .join(nxt, "bid_id", "left").join(final, "auction_id")
             .withColumn("prior_bid_status", F.lit(ACTIVE))
             .withColumn("prior_auction_status", F.lit(ACTIVE)))
    b = new_b
    if prior is not None:
        # A carried-in 'Active' bid is demoted by the first new bid above it on its auction.
        active_prior = prior.filter(F.col("bid_status") == ACTIVE).select("bid_id", "auction_id",
                                                                         F.col("bid_value").alias("_v"))
        demote = (active_prior.join(nb.select("auction_id", F.col("bid_value").alias("_nv"),
                                              point("ts", "seq").alias("_at")), "auction_id")
                  .filter(F.col("_nv") > F.col("_v")).groupBy("bid_id")
                  .agg(F.min("_at").alias("demoted_at")))
        old_b = (prior.select("bid_id", "auction_id", "customer_id", "bid_value", "bid_date",
                              F.lit(None).cast(new_b.schema["placed_at"].dataType).alias("placed_at"),
                              F.col("bid_status").alias("prior_bid_status"),
                              F.col("auction_status").alias("prior_auction_status"),
                              F.col("product_id").alias("_pid"))
                 .join(demote, "bid_id", "left").join(final, "auction_id", "left")
                 .withColumn("product_id", F.coalesce("product_id", "_pid")).drop("_pid"))
        b = new_b.unionByName(old_b)
    b = b.join(closed, "auction_id", "left").join(final_bid, "bid_id", "left")
    at = point("h_ts", "h_seq")
    j = join_in_range(valid, b, "customer_id", "bid_date", "start_time", "end_time") \
        .filter(F.col("placed_at").isNull() | (F.col("placed_at") < at))
    is_closed = F.col("closed_at").isNotNull() & (F.col("closed_at") < at)
    demoted = F.col("demoted_at").isNotNull() & (F.col("demoted_at") < at)
    auction_status = F.when(is_closed, F.col("final_status")).otherwise(F.col("prior_auction_status"))
    bid_status = (F.when(is_closed, F.col("final_bid_status"))
                  .when((F.col("prior_bid_status") == ACTIVE) & demoted, F.lit(INACTIVE))
                  .otherwise(F.col("prior_bid_status")))
    j = j.withColumn("auction_status", auction_status).withColumn("bid_status", bid_status)
    j = j.filter((F.col("active") == F.lit(False)) | (F.col("auction_status") == F.lit(ACTIVE)))
    return j.select(F.col("h_seq").alias("seq"), "bid_id", "auction_id", "product_id", "bid_value",
                    "bid_status", "bid_date", "auction_status")


def bidder_win_rate(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Per bidder with accepted bids: auctions entered, auctions won among those now closed
    with a winner, and the win rate over auctions that have closed."""
    closed = auctions.select("auction_id", (F.col("auction_status") != F.lit(ACTIVE)).alias("_closed"))
    per = (bids.join(closed, "auction_id").groupBy("customer_id", "auction_id")
           .agg(F.max(F.col("bid_status") == F.lit(WINNER)).alias("_won"),
                F.first("_closed").alias("_closed"), F.count(F.lit(1)).alias("_bids")))
    agg = per.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("auctions_entered"),
        F.count(F.when(F.col("_closed"), 1)).alias("auctions_closed"),
        F.count(F.when(F.col("_won"), 1)).alias("auctions_won"),
        F.sum("_bids").alias("accepted_bids"))
    rate = F.when(F.col("auctions_closed") > 0,
                  (F.col("auctions_won") / F.col("auctions_closed")).cast("double"))
    return agg.select("customer_id", "auctions_entered", "auctions_closed", "auctions_won",
                      "accepted_bids", rate.alias("win_rate"))


def period_outcomes(periods: DataFrame, verdicts: DataFrame, bids: DataFrame, products: DataFrame) -> DataFrame:
    """For each period of settings: bids accepted and refused in it, and the auctions opened in it
    with their sales, whenever the winning bid came. Periods without requests count 0."""
    placed = with_period(verdicts.filter(F.col("op").isin(ADD, BID)), periods)
    accepted = F.col("error_code").isNull()
    counts = placed.groupBy("valid_from").agg(
        F.count_if((F.col("op") == BID) & accepted).alias("bids_accepted"),
        F.count_if((F.col("op") == BID) & ~accepted).alias("bids_refused"),
        F.count_if(F.col("error_code") == BID_SMALL_INCREMENT).alias("below_increment"),
        F.count_if((F.col("op") == ADD) & accepted).alias("listings"))
    won = _winning_bids(bids).groupBy("auction_id").agg(F.max_by("bid_value", "bid_id").alias("price"))
    sales = (placed.filter((F.col("op") == ADD) & accepted).select("auction_id", "product_id", "valid_from")
             .join(won, "auction_id").join(products.select("product_id", "list_price"), "product_id")
             .groupBy("valid_from").agg(F.count(F.lit(1)).alias("sold"), F.sum("price").alias("revenue"),
                                        F.sum("list_price").alias("list_value")))
    out = periods
    for part in (counts, sales):
        part = part.withColumnRenamed("valid_from", "_from")
        out = out.join(part, F.col("valid_from").eqNullSafe(F.col("_from")), "left").drop("_from")
    or_zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return out.select(*periods.columns,
                      *[or_zero(c, "long") for c in ("bids_accepted", "bids_refused", "below_increment", "listings", "sold")],
                      or_zero("revenue", MONEY_SUM), or_zero("list_value", MONEY_SUM))
