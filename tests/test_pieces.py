"""Cutting a product's log at its cancels: where the pieces end, and that they don't change the result.

The requests are made up: one product whose imported season has three open auctions, and a busy hour.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from retailflow.operators import replay as replay_module
from retailflow.operators.replay import number_pieces, replay
from retailflow.schemas import AUCTION_SCHEMA, BID_SCHEMA
from tests import serial_model

T0 = dt.datetime(2026, 11, 20)
REQ = ("seq long, ts timestamp_ntz, op string, product_id long, customer_id long, "
       "amount decimal(19,4), expire_date timestamp_ntz")
PRODUCT = "product_id long, list_price decimal(19,4), make_flag boolean, sell_end_date timestamp_ntz, discontinued_date timestamp_ntz"


@pytest.fixture(autouse=True)
def every_product_is_cut(monkeypatch):
    monkeypatch.setattr(replay_module, "PIECE_REQUESTS", 0)


def commands():
    """Twenty rounds of add, two bids and a cancel, a second cancel in every third, over several hours."""
    rows, seq = [], 0
    for k in range(20):
        for op in ["add", "bid", "bid", "cancel"] + ["cancel"] * (k % 3 == 0):
            seq += 1
            rows.append((seq, T0 + dt.timedelta(minutes=11 * k, seconds=seq % 7), op, 1, 7 if op == "bid" else None, None, None))
    return rows


@pytest.mark.parametrize("held", [0, 1, 3])
def test_a_piece_ends_with_the_cancel_that_leaves_nothing_open(spark, held):
    rows = [(r[3], int((r[1] - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000, r[0], r[2]) for r in commands()]
    df = spark.createDataFrame(rows, "product_id long, t long, seq long, op string")
    open_now = spark.createDataFrame([(1,)] * held, "product_id long") if held else None
    got = {r["seq"]: r["piece"] for r in number_pieces(df, open_now).collect()}
    cancels, want = 0, {}
    for _, _, seq, op in sorted(rows, key=lambda r: (r[1], r[2])):
        want[seq] = max(0, cancels - max(held, 1) + 1)
        cancels += op == "cancel"
    assert got == want and len(set(got.values())) > 10


@pytest.mark.parametrize("held", [0, 1, 3])
def test_pieces_give_the_result_of_the_serial_model(spark, held):
    auctions = [(-k, 1, D("5.0000"), None, T0 - dt.timedelta(days=1), T0 + dt.timedelta(days=9), "Active", D("100.0000"))
                for k in range(1, held + 1)]
    names = ["auction_id", "product_id", "initial", "last", "start", "expire", "status", "cap"]
    products = [(1, D("100.0000"), False, None, None)]
    state = (spark.createDataFrame(auctions, AUCTION_SCHEMA), spark.createDataFrame([], BID_SCHEMA)) if held else None
    r = replay(spark.createDataFrame(commands(), REQ), spark.createDataFrame(products, PRODUCT),
               spark.createDataFrame([(7,)], "customer_id long"), state=state)
    requests = sorted(((*c, None, None, None) for c in commands()), key=lambda x: (x[1], x[0]))
    want_a, want_b, want_r, _, _ = serial_model.run(requests, {1: products[0][1:]}, {7},
                                                    {a[0]: dict(zip(names, a)) for a in auctions})
    assert sorted((a.auction_id, a.auction_status, a.last_bid_price) for a in r.auctions.collect()) == \
        sorted((a["auction_id"], a["status"], a["last"]) for a in want_a.values())
    assert sorted((b.bid_id, b.bid_status) for b in r.bids.collect()) == sorted((b["bid_id"], b["status"]) for b in want_b.values())
    assert sorted((x.seq, x.op, x.error_code) for x in r.rejects.collect()) == sorted((s, *v) for s, v in want_r.items())
