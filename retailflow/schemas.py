"""Declared schemas, status labels, reject codes and the auction configuration."""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
# Sums of money keep four places and gain ten integer digits, like Spark's own sum of decimal(19,4).
MONEY_SUM = T.DecimalType(29, 4)
MULTIPLIER = T.DecimalType(5, 2)
TS = T.TimestampNTZType()

# Auction and bid status labels, spelled exactly as the rules compare them.
ACTIVE = "Active"
CANCELLED = "Cancelled"
FINISHED_BY_TIME = "FINISHED by TIME"
FINISHED_BY_PRICE = "FINISHED by PRICE"
INACTIVE = "Inactive"
WINNER = "Winner"
LOST = "Lost"
AUCTION_STATUSES = (ACTIVE, CANCELLED, FINISHED_BY_TIME, FINISHED_BY_PRICE)
BID_STATUSES = (ACTIVE, INACTIVE, CANCELLED, WINNER, LOST)

# Request operations.
ADD, BID, CANCEL, SWEEP, HISTORY = "add", "bid", "cancel", "sweep", "history"

# Reject codes; within one operation the first failing check in this order decides.
ADD_NULL_PRODUCT = 50000
ADD_UNKNOWN_PRODUCT = 50001
ADD_ALREADY_OPEN = 50002
ADD_NOT_SOLD = 50003
BID_NULL_IDS = 50010
BID_UNKNOWN_CUSTOMER = 50011
BID_NO_OPEN_AUCTION = 50012
BID_EXPIRED = 50013
BID_ABOVE_CAP = 50014
BID_NOT_HIGHER = 50015
BID_SMALL_INCREMENT = 50016
CANCEL_NULL_PRODUCT = 50020
CANCEL_NO_OPEN_AUCTION = 50021
HISTORY_NULL_CUSTOMER = 50030
HISTORY_UNKNOWN_CUSTOMER = 50031
HISTORY_NULL_RANGE = 50032

REJECT_REASONS = {
    ADD_NULL_PRODUCT: "product id is missing",
    ADD_UNKNOWN_PRODUCT: "product is not in the catalog",
    ADD_ALREADY_OPEN: "product already has an open auction",
    ADD_NOT_SOLD: "product has a sell-end or discontinued date",
    BID_NULL_IDS: "product or customer id is missing",
    BID_UNKNOWN_CUSTOMER: "customer is unknown",
    BID_NO_OPEN_AUCTION: "product has no open auction",
    BID_EXPIRED: "auction has expired",
    BID_ABOVE_CAP: "bid is above the price cap",
    BID_NOT_HIGHER: "bid does not beat the current price",
    BID_SMALL_INCREMENT: "bid increment is below the minimum",
    CANCEL_NULL_PRODUCT: "product id is missing",
    CANCEL_NO_OPEN_AUCTION: "product has no open auction",
    HISTORY_NULL_CUSTOMER: "customer id is missing",
    HISTORY_UNKNOWN_CUSTOMER: "customer is unknown",
    HISTORY_NULL_RANGE: "start or end time is missing",
}


@dataclass(frozen=True)
class AuctionConfig:
    """The single configuration row of the auction service.

    ``make_flag0_multiplier`` prices bought-in products, ``make_flag1_multiplier`` products made
    in-house (and products whose make flag is unknown).
    """

    min_bid_increment: Decimal = Decimal("0.05")
    max_bid_multiplier: Decimal = Decimal("1.00")
    make_flag0_multiplier: Decimal = Decimal("0.75")
    make_flag1_multiplier: Decimal = Decimal("0.50")

    def updated(self, **changes) -> "AuctionConfig":
        """Return a copy with the given thresholds changed; unknown names raise."""
        return replace(self, **{k: Decimal(str(v)) for k, v in changes.items()})


DEFAULT_CONFIG = AuctionConfig()

REQUEST_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", TS),
    T.StructField("received_at", TS),
    T.StructField("op", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("expire_date", TS),
    T.StructField("start_time", TS),
    T.StructField("end_time", TS),
    T.StructField("active", T.BooleanType()),
    T.StructField("channel", T.StringType()),
])

SNAPSHOT_BID = T.StructType([
    T.StructField("bid_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("bid_value", MONEY),
    T.StructField("bid_status", T.StringType()),
    T.StructField("bid_date", TS),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("auction_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("initial_bid_price", MONEY),
    T.StructField("last_bid_price", MONEY),
    T.StructField("start_date", TS),
    T.StructField("expire_date", TS),
    T.StructField("auction_status", T.StringType()),
    T.StructField("max_bid_price", MONEY),
    T.StructField("exported_at", TS),
    T.StructField("bids", T.ArrayType(SNAPSHOT_BID)),
])

AUCTION_COLUMNS = ["auction_id", "product_id", "initial_bid_price", "last_bid_price",
                   "start_date", "expire_date", "auction_status", "max_bid_price"]
BID_COLUMNS = ["bid_id", "auction_id", "customer_id", "bid_value", "bid_status", "bid_date"]
REJECT_COLUMNS = ["seq", "op", "error_code"]

AUCTION_SCHEMA = T.StructType([
    T.StructField("auction_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("initial_bid_price", MONEY),
    T.StructField("last_bid_price", MONEY),
    T.StructField("start_date", TS),
    T.StructField("expire_date", TS),
    T.StructField("auction_status", T.StringType()),
    T.StructField("max_bid_price", MONEY),
])

BID_SCHEMA = T.StructType([
    T.StructField("bid_id", T.LongType()),
    T.StructField("auction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("bid_value", MONEY),
    T.StructField("bid_status", T.StringType()),
    T.StructField("bid_date", TS),
])
