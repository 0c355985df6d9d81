"""A brute-force serial model of the auction service, for checking the Spark replay.

It keeps whole auction and bid tables in memory and applies each request in (ts, seq) order
exactly as the service rules say: a sweep scans every auction, a bid rewrites the
statuses of its auction's bids. It is slow and simple on purpose.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

INC = Decimal("0.05")
Q = Decimal("0.0001")


def _money(x):
    return None if x is None else Decimal(x).quantize(Q)


def load(folder: str, ops=None):
    con = duckdb.connect()
    req = con.execute(f"""SELECT DISTINCT ON (seq) seq, ts, op, product_id, customer_id, amount,
                          expire_date, start_time, end_time, active
                          FROM read_parquet('{folder}/auction_requests.parquet')""").fetchall()
    req.sort(key=lambda r: (r[1], r[0]))
    if ops:
        req = [r for r in req if r[2] in ops]
    products = {r[0]: r[1:] for r in con.execute(
        f"SELECT product_id, list_price, make_flag, sell_end_date, discontinued_date "
        f"FROM read_parquet('{folder}/products.parquet')").fetchall()}
    customers = {r[0] for r in con.execute(
        f"SELECT customer_id FROM read_parquet('{folder}/customers.parquet')").fetchall()}
    return req, products, customers


def load_snapshot(folder: str):
    con = duckdb.connect()
    auctions = {}
    for r in con.execute(f"""SELECT auction_id, product_id, initial_bid_price, last_bid_price,
                             start_date, expire_date, auction_status, max_bid_price
                             FROM read_parquet('{folder}/auction_snapshot.parquet')""").fetchall():
        auctions[r[0]] = dict(auction_id=r[0], product_id=r[1], initial=r[2], last=r[3],
                              start=r[4], expire=r[5], status=r[6], cap=r[7])
    bids = {}
    for r in con.execute(f"""SELECT auction_id, u.b.bid_id, u.b.customer_id, u.b.bid_value,
                             u.b.bid_status, u.b.bid_date FROM (SELECT auction_id, unnest(bids) AS b
                             FROM read_parquet('{folder}/auction_snapshot.parquet')) u""").fetchall():
        bids[r[1]] = dict(bid_id=r[1], auction_id=r[0], customer_id=r[2], value=r[3], status=r[4],
                          date=r[5])
    return auctions, bids


def run(requests, products, customers, auctions=None, bids=None, history_at=False, settings=None):
    """Apply requests in order. Returns auctions, bids, rejects {seq: (op, code)}, and with
    ``history_at`` the history answers as of each request. ``settings`` gives the increment and the
    cap, bought-in and in-house multipliers at a time."""
    settings = settings or (lambda ts: (INC, Decimal("1.00"), Decimal("0.75"), Decimal("0.50")))
    auctions = {k: dict(v) for k, v in (auctions or {}).items()}
    bids = {k: dict(v) for k, v in (bids or {}).items()}
    by_auction: dict = {}
    for b in bids.values():
        by_auction.setdefault(b["auction_id"], []).append(b["bid_id"])
    rejects = {}
    sweep_closed = {}
    answers = []

    by_product: dict = {}
    for a in auctions.values():
        by_product.setdefault(a["product_id"], []).append(a["auction_id"])

    def open_of(pid):
        ids = [i for i in by_product.get(pid, []) if auctions[i]["status"] == "Active"]
        return auctions[max(ids)] if ids else None

    for seq, ts, op, pid, cid, amount, expire, start, end, active in requests:
        amount = _money(amount)
        inc, cap_multiplier, bought_in, in_house = settings(ts)
        if op == "add":
            if pid is None:
                rejects[seq] = (op, 50000); continue
            if pid not in products:
                rejects[seq] = (op, 50001); continue
            if open_of(pid) is not None:
                rejects[seq] = (op, 50002); continue
            lp, mf, sell_end, disc = products[pid]
            if sell_end is not None or disc is not None:
                rejects[seq] = (op, 50003); continue
            lp = Decimal(lp)
            exp = expire if expire is not None else ts + dt.timedelta(days=7)
            mult = bought_in if mf is False else in_house
            init = amount if amount is not None else (lp * mult).quantize(Q, "ROUND_HALF_UP")
            auctions[seq] = dict(auction_id=seq, product_id=pid, initial=init, last=None, start=ts,
                                 expire=exp, status="Active", cap=(lp * cap_multiplier).quantize(Q, "ROUND_HALF_UP"))
            by_product.setdefault(pid, []).append(seq)
        elif op == "bid":
            if pid is None or cid is None:
                rejects[seq] = (op, 50010); continue
            if cid not in customers:
                rejects[seq] = (op, 50011); continue
            a = open_of(pid)
            if a is None:
                rejects[seq] = (op, 50012); continue
            if a["expire"] is not None and ts > a["expire"]:
                rejects[seq] = (op, 50013); continue
            cur = a["last"] if a["last"] is not None else a["initial"]
            cap = a["cap"]
            val = amount if amount is not None else (cur + inc if cur is not None else None)
            if val is not None and cap is not None and val > cap:
                rejects[seq] = (op, 50014); continue
            if val is None or (cur is not None and val <= cur):
                rejects[seq] = (op, 50015); continue
            if cur is not None and cap is not None and val - cur < inc and val < cap:
                rejects[seq] = (op, 50016); continue
            bids[seq] = dict(bid_id=seq, auction_id=a["auction_id"], customer_id=cid, value=val,
                             status="Active", date=ts)
            for bid in by_auction.get(a["auction_id"], []):
                b = bids[bid]
                if b["status"] == "Active" and b["value"] is not None and b["value"] < val:
                    b["status"] = "Inactive"
            by_auction.setdefault(a["auction_id"], []).append(seq)
            a["last"] = val
            if cap is not None and val == cap:
                a["status"] = "FINISHED by PRICE"
                for bid in by_auction[a["auction_id"]]:
                    b = bids[bid]
                    if b["value"] == val:
                        b["status"] = "Winner"
                for bid in by_auction[a["auction_id"]]:
                    b = bids[bid]
                    if b["status"] in ("Active", "Inactive"):
                        b["status"] = "Lost"
        elif op == "cancel":
            if pid is None:
                rejects[seq] = (op, 50020); continue
            a = open_of(pid)
            if a is None:
                rejects[seq] = (op, 50021); continue
            a["status"] = "Cancelled"
            for bid in by_auction.get(a["auction_id"], []):
                bids[bid]["status"] = "Cancelled"
            a["cancelled_by"] = (seq, ts)
        elif op == "sweep":
            n = 0
            for a in auctions.values():
                if a["status"] == "Active" and a["expire"] is not None and a["expire"] < ts:
                    a["status"] = "FINISHED by TIME"
                    n += 1
            sweep_closed[seq] = n
            for a in auctions.values():
                if a["status"] != "FINISHED by TIME":
                    continue
                mine = [bids[i] for i in by_auction.get(a["auction_id"], [])]
                at_last = [b for b in mine if a["last"] is not None and b["value"] == a["last"]]
                if at_last:
                    d = max(b["date"] for b in at_last)
                    cands = [b for b in at_last if b["status"] == "Active" and b["date"] == d]
                    if cands:
                        max(cands, key=lambda b: b["bid_id"])["status"] = "Winner"
                for b in mine:
                    if b["status"] in ("Active", "Inactive"):
                        b["status"] = "Lost"
        elif op == "history" and history_at:
            if cid is None or cid not in customers or start is None or end is None:
                continue
            for b in bids.values():
                if b["customer_id"] == cid and start <= b["date"] <= end:
                    a = auctions[b["auction_id"]]
                    if active is False or a["status"] == "Active":
                        answers.append((seq, b["bid_id"], a["auction_id"], a["product_id"],
                                        b["value"], b["status"], b["date"], a["status"]))
    return auctions, bids, rejects, sweep_closed, answers
