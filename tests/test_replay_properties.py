"""Random request logs, replayed by Spark and by the serial model, must agree.

The logs are made up by Hypothesis: three products, two known customers and one unknown, sweeps
with no product, timestamps drawn from a few instants so that ties and sweeps exactly at expiry
occur, explicit and default bid amounts, and null ids.
"""

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailflow.operators.replay import replay
from tests import serial_model

T0 = dt.datetime(2026, 11, 20)
REQ = ("seq long, ts timestamp_ntz, op string, product_id long, customer_id long, "
       "amount decimal(19,4), expire_date timestamp_ntz")
PRODUCTS = [(1, D("10.00"), False, None, None), (2, D("0.40"), True, None, None),
            (3, D("5.00"), None, dt.datetime(2027, 1, 1), None)]

instant = st.integers(0, 12).map(lambda m: T0 + dt.timedelta(minutes=m))
amount = st.one_of(st.none(), st.sampled_from(["0", "0.20", "0.25", "5.00", "7.51", "7.56", "10.00",
                                               "10.01", "-1.00"]).map(D))
request = st.tuples(
    st.sampled_from(["add", "add", "bid", "bid", "bid", "bid", "cancel", "sweep"]),
    instant, st.sampled_from([1, 1, 2, 3, 9, None]), st.sampled_from([7, 7, 8, 99, None]), amount,
    st.one_of(st.none(), instant))


def to_rows(reqs):
    rows = []
    for seq, (op, ts, pid, cid, amt, exp) in enumerate(reqs, start=1):
        rows.append((seq, ts, op, None if op == "sweep" else pid, cid if op == "bid" else None,
                     amt if op in ("add", "bid") else None, exp if op == "add" else None))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(request, min_size=1, max_size=40))
def test_random_logs_match_the_serial_model(spark, reqs):
    rows = to_rows(reqs)
    r = replay(spark.createDataFrame(rows, REQ), spark.createDataFrame(PRODUCTS, serial_model_products()),
               spark.createDataFrame([(7,), (8,)], "customer_id long"))
    model_req = sorted(((s, ts, op, p, c, a, e, None, None, None) for s, ts, op, p, c, a, e in rows),
                       key=lambda x: (x[1], x[0]))
    products = {p[0]: p[1:] for p in PRODUCTS}
    auctions, bids, rejects, closed, _ = serial_model.run(model_req, products, {7, 8})
    got_a = sorted((a.auction_id, a.auction_status, a.last_bid_price) for a in r.auctions.collect())
    want_a = sorted((a["auction_id"], a["status"], a["last"]) for a in auctions.values())
    assert got_a == want_a
    got_b = sorted((b.bid_id, b.bid_status, b.bid_value) for b in r.bids.collect())
    assert got_b == sorted((b["bid_id"], b["status"], b["value"]) for b in bids.values())
    assert sorted(tuple(x) for x in r.rejects.collect()) == sorted(
        (s, op, code) for s, (op, code) in rejects.items())
    assert {s.seq: s.closed for s in r.sweeps.collect()} == closed
    opened = [a for a in r.auctions.collect() if a.auction_status == "Active"]
    assert len({a.product_id for a in opened}) == len(opened)


def serial_model_products():
    return ("product_id long, list_price decimal(19,4), make_flag boolean, "
            "sell_end_date timestamp_ntz, discontinued_date timestamp_ntz")
