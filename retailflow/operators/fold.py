"""The ordered per-product fold that accepts or refuses auction commands one at a time.

Bid acceptance is a recurrence: each verdict depends on the price the last *accepted* bid left,
and default amounts do too, so no window or running aggregate reproduces it. Products never
interact, and nothing is open after a cancel, so a product's log falls into independent pieces.
The commands are hash-partitioned by product and piece and sorted by (product, piece, ts, seq), with
the auctions that were open at the start first; this module then walks each partition once, keeping
only the open auctions of the current piece. Memory is constant however many commands a piece has, and state carries across Arrow batches.

Money arrives as integer ten-thousandths and times as integer microseconds, so every comparison
is exact. Nulls follow the service's rules: a comparison with an unknown value passes its
check, except that an unknown resolved bid amount is refused as not higher.

A request that was delivered more than once has its copies next to each other; only the first is judged.

The functions here take and return Arrow batches; ``retailflow.operators.replay`` prepares the
input with Spark and derives the auction, bid and reject tables from the output. What a verdict
repeats from its command is passed on as whole columns.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa

from retailflow.schemas import (ACTIVE, ADD, ADD_ALREADY_OPEN, ADD_NOT_SOLD, BID, BID_ABOVE_CAP,
                                BID_EXPIRED, BID_NO_OPEN_AUCTION, BID_NOT_HIGHER,
                                BID_SMALL_INCREMENT, CANCEL, CANCEL_NO_OPEN_AUCTION, CANCELLED,
                                FINISHED_BY_PRICE, FINISHED_BY_TIME)

# Columns of the fold's input, in order. op is null for an auction that was open at the start. ``listing`` has
# what opens an auction: it is set for those and for listings alone. (close_t, close_seq) is the first sweep
# after an auction's expiry. ``refused`` is the code of a command that is refused whatever is open.
LISTING = ["sellable", "auction_id", "initial_u", "cap_u", "expire_t", "last_u", "start_t", "close_t", "close_seq"]
INPUT_COLUMNS = ["product_id", "piece", "t", "seq", "op", "customer_id", "amount_u", "increment_u", "refused", "listing"]

# The fold emits two kinds of rows in one schema: verdicts (one per command) and auctions (one per auction
# it opened or held, with its final values), which alone have a status. (closed_t, closed_seq) is the
# request that closed an auction: a cancel, a bid at the cap, or the first sweep after its expiry.
_COMMAND = {"product_id": pa.int64(), "seq": pa.int64(), "op": pa.string(), "customer_id": pa.int64(), "t": pa.int64()}
_VERDICT = {"error_code": pa.int32(), "auction_id": pa.int64(), "amount_u": pa.int64(), "prev_bid": pa.int64()}
_AUCTION = {"product_id": pa.int64(), "auction_id": pa.int64(), "initial_u": pa.int64(), "cap_u": pa.int64(),
            "expire_t": pa.int64(), "start_t": pa.int64(), "last_u": pa.int64(), "last_bid": pa.int64(),
            "status": pa.string(), "from_state": pa.bool_(), "closed_t": pa.int64(), "closed_seq": pa.int64()}
_OUTPUT = pa.schema(list((_COMMAND | _VERDICT | _AUCTION).items()))
OUTPUT_SCHEMA = ("product_id long, seq long, op string, customer_id long, t long, error_code int, auction_id long, "
                 "amount_u long, prev_bid long, initial_u long, cap_u long, expire_t long, start_t long, last_u long, "
                 "last_bid long, status string, from_state boolean, closed_t long, closed_seq long")


class _Auction:
    __slots__ = ("auction_id", "initial_u", "cap_u", "expire_t", "start_t", "last_u", "last_bid", "from_state", "close")

    def __init__(self, from_state, auction_id, initial_u, cap_u, expire_t, last_u, start_t, close_t, close_seq):
        self.auction_id = auction_id
        self.initial_u = initial_u
        self.cap_u = cap_u
        self.expire_t = expire_t
        self.start_t = start_t
        self.last_u = last_u
        self.last_bid = None
        self.from_state = from_state
        # The sweep that finishes the auction by time if it is still open then.
        self.close = None if close_t is None else (close_t, close_seq)

    def judge(self, t, amount, inc) -> tuple[int | None, int | None]:
        """The code that refuses a bid, or None and the amount that it offers."""
        if self.expire_t is not None and t > self.expire_t:
            return BID_EXPIRED, None
        cur, cap = self.last_u if self.last_u is not None else self.initial_u, self.cap_u
        if amount is None and cur is not None:
            amount = cur + inc
        if amount is not None and cap is not None and amount > cap:
            return BID_ABOVE_CAP, None
        if amount is None or (cur is not None and amount <= cur):
            return BID_NOT_HIGHER, None
        if cur is not None and amount - cur < inc and cap is not None and amount < cap:
            return BID_SMALL_INCREMENT, None
        return None, amount


class ProductFold:
    """State of one piece of a product's log: the open auctions (usually none or one)."""

    def __init__(self, product_id):
        self.product_id = product_id
        self.open: list[_Auction] = []

    def hold(self, a: _Auction):
        self.open.append(a)
        self.open.sort(key=lambda x: x.auction_id)

    def close(self, a: _Auction, status: str, point: tuple | None, out: list):
        # Fields in the order of _AUCTION.
        out.append((self.product_id, a.auction_id, a.initial_u, a.cap_u, a.expire_t, a.start_t, a.last_u, a.last_bid,
                    status, a.from_state, *(point or (None, None))))

    def expire(self, point: tuple | None, out: list):
        """Finish the auctions whose closing sweep comes before ``point``, or at all."""
        keep = []
        for a in self.open:
            if a.close is not None and (point is None or a.close < point):
                self.close(a, FINISHED_BY_TIME, a.close, out)
            else:
                keep.append(a)
        self.open = keep

    def finish(self, out: list):
        """After the piece's last command: finish what a later sweep closes, then report the auctions still open."""
        self.expire(None, out)
        for a in self.open:
            self.close(a, ACTIVE, None, out)
        self.open = []


def _values(column: pa.Array) -> list:
    """A column as Python values, with None for null. Numbers stay exact, which they don't in a float column."""
    if not column.null_count or pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    out = np.full(len(column), None, object)
    known = column.is_valid().to_numpy(zero_copy_only=False)
    out[known] = column.drop_null().to_numpy(zero_copy_only=False)
    return out.tolist()


def _batch(columns: dict, n: int) -> pa.RecordBatch:
    """A batch of the fold's output; columns that aren't given are null."""
    return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in _OUTPUT],
                                      schema=_OUTPUT)


def _auction_batch(rows: list) -> pa.RecordBatch:
    return _batch({name: pa.array(values, kind) for (name, kind), values in zip(_AUCTION.items(), zip(*rows))}, len(rows))


def _without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches without repeated deliveries of a command, which follow one another; never an empty batch."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(INPUT_COLUMNS.index(c)).fill_null(0).to_numpy() for c in ("seq", "t", "piece", "product_id")]
        copy = np.ones(batch.num_rows, bool)
        for key in keys:
            copy[1:] &= key[1:] == key[:-1]
        copy[0] = last == [key[0] for key in keys]
        last = [key[-1] for key in keys]
        if copy.any():
            # Auctions that were open at the start have no seq.
            copy &= batch.column(INPUT_COLUMNS.index("op")).is_valid().to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(~copy))
        if batch.num_rows:
            yield batch


def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk one sorted partition of commands, yielding verdict and auction rows per batch."""
    state: ProductFold | None = None
    current = None
    for batch in _without_copies(batches):
        col = {name: batch.column(i) for i, name in enumerate(INPUT_COLUMNS)}
        product, piece = (col[c].to_numpy() for c in ("product_id", "piece"))
        begins = np.ones(len(product), bool)
        begins[1:] = (product[1:] != product[:-1]) | (piece[1:] != piece[:-1])
        begins[0] = (product[0], piece[0]) != current
        current = (product[-1], piece[-1])
        listings = zip(*(_values(field) for field in col["listing"].drop_null().flatten()))
        n = batch.num_rows
        code, auction_id, offered, prev_bid = [None] * n, [None] * n, [None] * n, [None] * n
        closed: list = []
        rows = zip(begins.tolist(), *(_values(col[c]) for c in ("op", "t", "seq", "amount_u", "increment_u", "refused")))
        for i, (begin, op, t, seq, amount, increment, refused) in enumerate(rows):
            if begin:
                if state is not None and state.open:
                    state.finish(closed)
                state = ProductFold(int(product[i]))
            if op is None or op == ADD:
                sellable, *listing = next(listings)
            if op is None:
                state.hold(_Auction(True, *listing))
                continue
            if refused is not None:
                code[i] = refused
                continue
            target = state.open[-1] if state.open else None
            if target is not None and (len(state.open) > 1 or (target.close is not None and target.close < (t, seq))):
                state.expire((t, seq), closed)
                target = state.open[-1] if state.open else None
            if op == BID:
                if target is None:
                    code[i] = BID_NO_OPEN_AUCTION
                    continue
                code[i], amount = target.judge(t, amount, increment)
                if code[i] is None:
                    auction_id[i], offered[i], prev_bid[i] = target.auction_id, amount, target.last_bid
                    target.last_u, target.last_bid = amount, seq
                    if amount == target.cap_u:
                        state.open.pop()
                        state.close(target, FINISHED_BY_PRICE, (t, seq), closed)
            elif op == ADD:
                if target is not None:
                    code[i] = ADD_ALREADY_OPEN
                elif not sellable:
                    code[i] = ADD_NOT_SOLD
                else:
                    state.hold(_Auction(False, *listing))
                    auction_id[i] = seq
            elif op == CANCEL:
                if target is None:
                    code[i] = CANCEL_NO_OPEN_AUCTION
                else:
                    state.open.pop()
                    state.close(target, CANCELLED, (t, seq), closed)
                    auction_id[i] = target.auction_id
        verdicts = {name: col[name] for name in _COMMAND} | {
            name: pa.array(values, kind) for (name, kind), values in zip(_VERDICT.items(), (code, auction_id, offered, prev_bid))}
        out = _batch(verdicts, n)
        # Auctions that were open at the start have no command, so they get no verdict.
        yield out.filter(col["op"].is_valid()) if col["op"].null_count else out
        if closed:
            yield _auction_batch(closed)
    if state is not None:
        closed = []
        state.finish(closed)
        if closed:
            yield _auction_batch(closed)
