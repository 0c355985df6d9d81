"""Replay reports against the same reports computed by hand from the serial model's tables."""

import datetime as dt
from decimal import Decimal

import pytest

from retailflow.operators import reports
from retailflow.plans import replay_jobs
from tests import serial_model
from tests.compare import _norm


@pytest.fixture(scope="module")
def model(sf001):
    req, products, customers = serial_model.load(sf001)
    return req, products, serial_model.run(req, products, customers)


def n(rows):
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def winners(auctions, bids, products):
    out = []
    for b in bids.values():
        if b["status"] == "Winner":
            a = auctions[b["auction_id"]]
            out.append((a["auction_id"], a["product_id"], b["customer_id"], b["value"], b["date"],
                        a["status"], products[a["product_id"]][0]))
    return out


def test_auction_winners(spark, sf001, model):
    _, products, (auctions, bids, *_) = model
    assert n(replay_jobs.auction_winners(spark, sf001).collect()) == n(winners(auctions, bids, products))


def test_season_close_winners(spark, sf001, model):
    req, products, _ = model
    close = (1 << 63) - 1, dt.datetime(2026, 12, 1), "sweep", None, None, None, None, None, None, None
    auctions, bids, *_ = serial_model.run(req + [close], products,
                                          serial_model.load(sf001)[2])
    got = n(replay_jobs.season_close_winners(spark, sf001).collect())
    assert got == n(winners(auctions, bids, products))
    assert set(n(replay_jobs.auction_winners(spark, sf001).collect())) <= set(got)


def test_reject_summary(spark, sf001, model):
    _, _, (_, _, rejects, _, _) = model
    want = {}
    for op, code in rejects.values():
        want[(op, code)] = want.get((op, code), 0) + 1
    got = {(r.op, r.error_code): r.requests for r in replay_jobs.reject_summary(spark, sf001).collect()}
    assert got == want


def test_unsold_products(spark, sf001, model):
    _, _, (auctions, bids, *_) = model
    latest = {}
    for a in auctions.values():
        if a["auction_id"] > latest.get(a["product_id"], (-1,))[0]:
            latest[a["product_id"]] = (a["auction_id"], a)
    want = []
    for pid, (aid, a) in latest.items():
        mine = [b for b in bids.values() if b["auction_id"] == aid]
        won = any(b["status"] == "Winner" for b in mine)
        if a["status"] == "Cancelled" or (a["status"] == "FINISHED by TIME" and not won):
            want.append((pid, aid, a["status"], len(mine), a["expire"]))
    assert n(replay_jobs.unsold_products(spark, sf001).collect()) == n(want)


def test_customer_bid_activity_and_hourly_load(spark, sf001, model):
    req, _, (_, bids, rejects, _, _) = model
    bid_reqs = [r for r in req if r[2] == "bid"]
    want = {}
    for seq, ts, op, pid, cid, *_ in bid_reqs:
        if cid is None:
            continue
        d = want.setdefault(cid, [0, 0, 0, 0, 0])
        d[0] += 1
        if seq in bids:
            d[1] += 1
            if bids[seq]["status"] == "Winner":
                d[3] += 1
                d[4] += bids[seq]["value"]
        else:
            d[2] += 1
    got = {r.customer_id: [r.bids_sent, r.accepted, r.rejected, r.won, r.spent]
           for r in replay_jobs.customer_bid_activity(spark, sf001).collect()}
    assert got == want
    hours = {}
    for seq, ts, op, pid, cid, *_ in bid_reqs:
        h = hours.setdefault(ts.replace(minute=0, second=0, microsecond=0), [0, 0, 0, set()])
        h[0] += 1
        h[1] += seq in bids
        h[2] += seq in rejects
        if pid is not None:
            h[3].add(pid)
    got_h = {r.hour_start: [r.bid_requests, r.accepted, r.rejected, r.products]
             for r in replay_jobs.hourly_bid_load(spark, sf001).collect()}
    assert got_h == {k: [a, b, c, len(s)] for k, (a, b, c, s) in hours.items()}


def test_second_chance_offers_list_each_loser_once(spark):
    """Made-up auctions: 1 and 2 sell product 5, auction 3 isn't sold; customer 12 wins one and loses the other."""
    day = lambda d: dt.datetime(2026, 11, d)
    bids = [(1, 1, 10, "5.00", "Lost", day(1)), (2, 1, 11, "6.00", "Lost", day(2)), (3, 1, 12, "7.00", "Winner", day(3)),
            (4, 2, 10, "6.00", "Lost", day(4)), (5, 2, 12, "6.50", "Lost", day(5)), (6, 2, 13, "9.00", "Winner", day(6)),
            (7, 3, 14, "9.50", "Lost", day(7)), (8, 2, 10, "6.00", "Lost", day(4))]
    got = reports.second_chance_offers(
        spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "auction_id long, product_id long"),
        spark.createDataFrame([(*b[:3], Decimal(b[3]), *b[4:]) for b in bids], "bid_id long, auction_id long, customer_id long, "
                              "bid_value decimal(19,4), bid_status string, bid_date timestamp_ntz"))
    assert sorted((r.offer_rank, r.customer_id, float(r.offer_price), r.bid_id, r.auction_id) for r in got.collect()) == \
        [(1, 10, 6.0, 8, 2), (2, 11, 6.0, 2, 1)]
