"""The Spark replay against the brute-force serial model, on generated and dirty tables."""

import os

import pytest

from retailflow.plans import replay_jobs
from tests import serial_model
from tests.compare import rows_of_spark, _norm
from tests.conftest import data_root


def folders():
    return [os.path.join(data_root(), n) for n in ("sf0.01", "odd")
            if os.path.isdir(os.path.join(data_root(), n))]


def _n(row):
    return tuple(_norm(x) for x in row)


@pytest.fixture(scope="module", params=folders(), ids=lambda p: os.path.basename(p))
def replayed(request, spark):
    folder = request.param
    req, products, customers = serial_model.load(folder)
    model = serial_model.run(req, products, customers)
    return folder, replay_jobs.replay_log(spark, folder), model


def test_auctions_match_serial_model(replayed):
    _, r, (auctions, _, _, _, _) = replayed
    got = sorted(rows_of_spark(r.auctions.select(
        "auction_id", "product_id", "initial_bid_price", "last_bid_price", "start_date",
        "expire_date", "auction_status", "max_bid_price")))
    want = sorted(_n((a["auction_id"], a["product_id"], a["initial"], a["last"], a["start"],
                      a["expire"], a["status"], a["cap"])) for a in auctions.values())
    assert got == want


def test_bids_match_serial_model(replayed):
    _, r, (_, bids, _, _, _) = replayed
    got = sorted(rows_of_spark(r.bids.select("bid_id", "auction_id", "customer_id", "bid_value",
                                             "bid_status", "bid_date")))
    want = sorted(_n((b["bid_id"], b["auction_id"], b["customer_id"], b["value"], b["status"],
                      b["date"])) for b in bids.values())
    assert got == want


def test_rejects_match_serial_model(replayed):
    _, r, (_, _, rejects, _, _) = replayed
    got = sorted(rows_of_spark(r.rejects.select("seq", "op", "error_code")))
    want = sorted((s, op, code) for s, (op, code) in rejects.items())
    assert got == want


def test_sweep_closures_match_serial_model(replayed):
    _, r, (_, _, _, closed, _) = replayed
    got = dict(rows_of_spark(r.sweeps.select("seq", "closed")))
    assert got == closed


def _auction_rows(auctions):
    return sorted(_n((a["auction_id"], a["product_id"], a["initial"], a["last"], a["start"],
                      a["expire"], a["status"], a["cap"])) for a in auctions.values())


AUCTION_COLS = ["auction_id", "product_id", "initial_bid_price", "last_bid_price", "start_date",
                "expire_date", "auction_status", "max_bid_price"]


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_resume_from_snapshot_matches_serial_model(spark, folder):
    req, products, customers = serial_model.load(folder)
    s_auctions, s_bids = serial_model.load_snapshot(folder)
    auctions, bids, rejects, _, _ = serial_model.run(req, products, customers, s_auctions, s_bids)
    r = replay_jobs.replay_log(spark, folder, from_snapshot=True)
    assert sorted(rows_of_spark(r.auctions.select(*AUCTION_COLS))) == _auction_rows(auctions)
    got_b = sorted(rows_of_spark(r.bids.select("bid_id", "auction_id", "customer_id", "bid_value",
                                               "bid_status", "bid_date")))
    want_b = sorted(_n((b["bid_id"], b["auction_id"], b["customer_id"], b["value"], b["status"],
                        b["date"])) for b in bids.values())
    assert got_b == want_b
    assert sorted(rows_of_spark(r.rejects)) == sorted((s, o, c) for s, (o, c) in rejects.items())


@pytest.mark.parametrize("op", ["add", "bid", "cancel"])
def test_single_operation_on_snapshot_matches_serial_model(spark, sf001, op):
    req, products, customers = serial_model.load(sf001, ops={op})
    s_auctions, s_bids = serial_model.load_snapshot(sf001)
    auctions, bids, rejects, _, _ = serial_model.run(req, products, customers, s_auctions, s_bids)
    r = replay_jobs.replay_log(spark, sf001, from_snapshot=True, ops=(op,))
    assert sorted(rows_of_spark(r.rejects)) == sorted((s, o, c) for s, (o, c) in rejects.items())
    assert sorted(rows_of_spark(r.auctions.select(*AUCTION_COLS))) == _auction_rows(auctions)
    if op == "bid":
        got = sorted(rows_of_spark(replay_jobs.place_bids(spark, sf001).select(
            "bid_id", "auction_id", "bid_value", "bid_status")))
        want = sorted(_n((b["bid_id"], b["auction_id"], b["value"], b["status"]))
                      for b in bids.values() if b["bid_id"] not in s_bids)
        assert got == want


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_history_as_of_matches_serial_model(spark, folder):
    req, products, customers = serial_model.load(folder)
    *_, answers = serial_model.run(req, products, customers, history_at=True)
    got = sorted(rows_of_spark(replay_jobs.replay_bid_history(spark, folder)))
    assert got == sorted(_n(a) for a in answers)


def test_bidder_win_rate_matches_serial_model(spark, sf001):
    req, products, customers = serial_model.load(sf001)
    auctions, bids, *_ = serial_model.run(req, products, customers)
    want = {}
    for b in bids.values():
        a = auctions[b["auction_id"]]
        d = want.setdefault(b["customer_id"], {"entered": set(), "closed": set(), "won": set(), "n": 0})
        d["entered"].add(a["auction_id"])
        d["n"] += 1
        if a["status"] != "Active":
            d["closed"].add(a["auction_id"])
        if b["status"] == "Winner":
            d["won"].add(a["auction_id"])
    got = {r.customer_id: r for r in replay_jobs.bidder_win_rate(spark, sf001).collect()}
    assert set(got) == set(want)
    for c, d in want.items():
        r = got[c]
        assert (r.auctions_entered, r.auctions_closed, r.auctions_won, r.accepted_bids) == (
            len(d["entered"]), len(d["closed"]), len(d["won"]), d["n"])
