"""Hand cases for the ordered replay: bid acceptance, expiry and sweeps, listing edges.

All rows are made up for the test: one or two products, one customer, explicit timestamps.
"""

import datetime as dt
from decimal import Decimal as D

import pyarrow as pa
import pytest

from retailflow.operators import fold
from retailflow.operators.replay import replay
from retailflow.schemas import AuctionConfig

T0 = dt.datetime(2026, 11, 20, 12, 0, 0)
REQ = ("seq long, ts timestamp_ntz, op string, product_id long, customer_id long, "
       "amount decimal(19,4), expire_date timestamp_ntz")
PRODUCTS = ("product_id long, list_price decimal(19,4), make_flag boolean, "
            "sell_end_date timestamp_ntz, discontinued_date timestamp_ntz")


def run(spark, rows, products, config=AuctionConfig(), state=None):
    req = spark.createDataFrame(rows, REQ)
    prod = spark.createDataFrame(products, PRODUCTS)
    cust = spark.createDataFrame([(7,), (8,)], "customer_id long")
    return replay(req, prod, cust, config, state)


def verdicts(r):
    return {row.seq: row.error_code for row in r.verdicts.collect()}


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_bids_follow_the_last_accepted_price(spark):
    rows = [
        (1, at(1), "add", 1, None, None, None),
        (2, at(2), "add", 1, None, None, None),
        (3, at(3), "bid", 1, 7, D("75.00"), None),
        (4, at(4), "bid", 1, 7, D("75.04"), None),
        (5, at(5), "bid", 1, 7, D("75.06"), None),
        (6, at(6), "bid", 1, 7, None, None),
        (7, at(7), "bid", 1, 7, D("100.01"), None),
        (8, at(8), "bid", 1, 7, D("99.98"), None),
        (9, at(9), "bid", 1, 7, None, None),
        (10, at(10), "bid", 1, 7, D("100.00"), None),
        (11, at(11), "bid", 1, 7, None, None),
        (12, at(12), "add", 1, None, None, None),
    ]
    r = run(spark, rows, [(1, D("100.00"), False, None, None)])
    v = verdicts(r)
    assert v == {1: None, 2: 50002, 3: 50015, 4: 50016, 5: None, 6: None, 7: 50014, 8: None,
                 9: 50014, 10: None, 11: 50012, 12: None}
    auctions = {a.auction_id: a for a in r.auctions.collect()}
    first = auctions[1]
    assert (first.initial_bid_price, first.max_bid_price) == (D("75.0000"), D("100.0000"))
    assert first.expire_date == at(1) + dt.timedelta(days=7)
    assert first.auction_status == "FINISHED by PRICE" and first.last_bid_price == D("100.0000")
    assert auctions[12].auction_status == "Active"
    bids = {b.bid_id: (b.bid_value, b.bid_status) for b in r.bids.collect()}
    assert bids == {5: (D("75.0600"), "Lost"), 6: (D("75.1100"), "Lost"),
                    8: (D("99.9800"), "Lost"), 10: (D("100.0000"), "Winner")}


def test_expiry_is_closed_only_by_a_later_sweep(spark):
    e = at(100)
    rows = [
        (1, at(0), "add", 1, None, None, e),
        (2, e, "sweep", None, None, None, None),
        (3, e, "bid", 1, 7, None, None),
        (4, e + dt.timedelta(seconds=1), "bid", 1, 7, None, None),
        (5, e + dt.timedelta(seconds=2), "add", 1, None, None, None),
        (6, e + dt.timedelta(seconds=3), "sweep", None, None, None, None),
        (7, e + dt.timedelta(seconds=4), "sweep", None, None, None, None),
        (8, e + dt.timedelta(seconds=5), "cancel", 1, None, None, None),
    ]
    r = run(spark, rows, [(1, D("100.00"), True, None, None)])
    assert verdicts(r) == {1: None, 3: None, 4: 50013, 5: 50002, 8: 50021}
    (a,) = r.auctions.collect()
    assert a.auction_status == "FINISHED by TIME"
    (b,) = r.bids.collect()
    assert (b.bid_value, b.bid_status) == (D("50.0500"), "Winner")
    assert {s.seq: s.closed for s in r.sweeps.collect()} == {2: 0, 6: 1, 7: 0}


def test_listing_edges(spark):
    future = dt.datetime(2030, 1, 1)
    products = [(1, D("100.00"), None, None, None),      # unknown make flag: in-house multiplier
                (2, D("0.00"), False, None, None),       # zero list price
                (3, D("50.00"), False, future, None),    # sell-end date in the future
                (4, D("50.00"), False, None, None)]
    rows = [
        (1, at(1), "add", 1, None, None, None),
        (2, at(2), "add", 2, None, None, None),
        (3, at(3), "bid", 2, 7, None, None),
        (4, at(4), "bid", 2, 7, D("0"), None),
        (5, at(5), "add", 3, None, None, None),
        (6, at(6), "add", None, None, None, None),
        (7, at(7), "add", 99, None, None, None),
        (8, at(8), "bid", 1, None, None, None),
        (9, at(9), "bid", 1, 123, None, None),
        (10, at(10), "cancel", None, None, None, None),
        (11, at(11), "add", 4, None, D("-5.00"), dt.datetime(2020, 1, 1)),
        (12, at(12), "bid", 4, 7, None, None),
        (13, at(13), "cancel", 4, None, None, None),
    ]
    r = run(spark, rows, products)
    assert verdicts(r) == {1: None, 2: None, 3: 50014, 4: 50015, 5: 50003, 6: 50000, 7: 50001,
                           8: 50010, 9: 50011, 10: 50020, 11: None, 12: 50013, 13: None}
    auctions = {a.auction_id: a for a in r.auctions.collect()}
    assert auctions[1].initial_bid_price == D("50.0000")
    assert auctions[11].initial_bid_price == D("-5.0000")
    assert auctions[11].auction_status == "Cancelled"


def test_increment_change_applies_to_running_auctions_but_not_the_cap(spark):
    rows = [(1, at(1), "add", 1, None, None, None), (2, at(2), "bid", 1, 7, None, None)]
    r = run(spark, rows, [(1, D("100.00"), False, None, None)],
            AuctionConfig().updated(min_bid_increment="1.00", max_bid_multiplier="0.90"))
    (a,) = r.auctions.collect()
    assert a.max_bid_price == D("90.0000") and a.last_bid_price == D("76.0000")


def test_cancel_after_expiry_before_a_sweep_cancels_bids(spark):
    rows = [(1, at(0), "add", 1, None, None, at(10)), (2, at(5), "bid", 1, 7, None, None),
            (3, at(20), "cancel", 1, None, None, None)]
    r = run(spark, rows, [(1, D("100.00"), False, None, None)])
    (a,) = r.auctions.collect()
    (b,) = r.bids.collect()
    assert (a.auction_status, b.bid_status) == ("Cancelled", "Cancelled")


def test_result_ignores_input_order_and_partitioning(spark):
    rows = [(i, at(i), "bid" if i % 3 else "add", i % 4, 7, None, None) for i in range(1, 60)]
    rows += [(100, at(30), "sweep", None, None, None, None)]
    products = [(p, D("10.00"), p % 2 == 0, None, None) for p in range(4)]
    a = run(spark, rows, products)
    b = run(spark, list(reversed(rows)), products)
    key = lambda r: sorted(tuple(x) for x in r.verdicts.select("seq", "error_code", "bid_value").collect())
    assert key(a) == key(b)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        c = run(spark, rows, products)
        assert key(a) == key(c)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("n", [1, 250])
def test_a_hot_product_stays_serial(spark, n):
    """Every bid on one product in one burst: accepted values strictly increase."""
    rows = [(1, at(0), "add", 5, None, None, None)]
    rows += [(i + 2, at(1 + i), "bid", 5, 7 + i % 2, None, None) for i in range(n)]
    r = run(spark, rows, [(5, D("1000.00"), False, None, None)])
    values = [b.bid_value for b in r.bids.orderBy("bid_id").collect()]
    assert values == sorted(values) and len(set(values)) == len(values) == n


def test_the_fold_carries_an_open_auction_from_batch_to_batch():
    """Each command in a batch of its own: a listing, a bid by default, a bid at the cap, and one that comes too late."""
    listing = dict(sellable=True, auction_id=1, initial_u=100, cap_u=200, expire_t=99, last_u=None, start_t=1, close_t=None,
                   close_seq=None)
    commands = [("add", None, listing), ("bid", None, None), ("bid", 200, None), ("bid", None, None)]
    kinds = [pa.int64()] * 4 + [pa.string()] + [pa.int64()] * 3 + [pa.int32()]
    kinds.append(pa.struct([(x, pa.bool_() if x == "sellable" else pa.int64()) for x in fold.LISTING]))
    batches = [pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip((5, 0, k, k, op, 7, amount, 10, None, opened), kinds)],
                                          names=fold.INPUT_COLUMNS) for k, (op, amount, opened) in enumerate(commands, 1)]
    rows = [row for batch in fold.fold_partition(iter(batches)) for row in batch.to_pylist()]
    assert [(r["seq"], r["error_code"], r["amount_u"], r["prev_bid"]) for r in rows if r["status"] is None] == \
        [(1, None, None, None), (2, None, 110, None), (3, None, 200, 2), (4, 50012, None, None)]
    assert [(r["auction_id"], r["status"], r["last_u"], r["closed_seq"]) for r in rows if r["status"]] == \
        [(1, "FINISHED by PRICE", 200, 3)]


def test_a_request_that_was_delivered_twice_is_judged_once(spark):
    rows = [(1, at(1), "add", 1, None, None, None), (2, at(2), "bid", 1, 7, D("80.00"), None),
            (3, at(3), "bid", 1, None, None, None), (4, at(4), "bid", 1, 8, D("79.00"), None),
            (5, at(5), "cancel", 1, None, None, None)]
    r = run(spark, [row for row in rows for _ in range(3)], [(1, D("100.00"), False, None, None)])
    assert sorted((v.seq, v.error_code) for v in r.verdicts.collect()) == \
        [(1, None), (2, None), (3, 50010), (4, 50015), (5, None)]
    assert r.requests.count() == 5
