"""The streamed auction service against the batch replay, including a restart and late rows.

The request rows are made up for the test: two products, a few bids, a sweep, and one request
that arrives after the watermark has passed its event time.
"""

import datetime as dt
import os
from decimal import Decimal as D

from retailflow.operators.replay import replay
from retailflow.schemas import REQUEST_SCHEMA
from retailflow.streaming.service import AuctionStream, close_request_rate, read_request_rate, request_rate_stream

T0 = dt.datetime(2026, 11, 20, 0, 0, 0)


def req(seq, minutes, op, product=None, customer=None, amount=None, arrive_after=1):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (seq, ts, ts + dt.timedelta(minutes=arrive_after), op, product, customer,
            None if amount is None else D(amount), None, None, None, None, "web")


BATCHES = [
    [req(1, 0, "add", 1), req(2, 1, "add", 2), req(3, 5, "bid", 1, 7), req(3, 5, "bid", 1, 7)],
    [req(4, 70, "bid", 1, 8, "80.00"), req(5, 71, "bid", 2, 7), req(6, 72, "cancel", 2),
     req(2, 1, "add", 2)],
    [req(7, 200, "bid", 1, 7, "100.00"), req(8, 201, "add", 2), req(9, 202, "sweep"),
     req(10, 10, "bid", 1, 8, "99.00", arrive_after=300)],
]


def stage(spark, source, batches):
    rows = spark.createDataFrame
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    for i, batch in enumerate(batches):
        out = os.path.join(source, f"b{i:03d}")
        rows(batch, REQUEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(out)
        p = jvm.org.apache.hadoop.fs.Path(out)
        fs = p.getFileSystem(conf)
        for st in fs.listStatus(p):
            fs.setTimes(st.getPath(), 1_600_000_000_000 + i * 1000, -1)


def tables(spark):
    products = spark.createDataFrame(
        [(1, D("100.00"), False, None, None), (2, D("40.00"), True, None, None)],
        "product_id long, list_price decimal(19,4), make_flag boolean, "
        "sell_end_date timestamp_ntz, discontinued_date timestamp_ntz")
    customers = spark.createDataFrame([(7,), (8,)], "customer_id long")
    return products, customers


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_equals_batch_and_survives_a_restart(spark, scratch):
    products, customers = tables(spark)
    source = os.path.join(scratch, "source")
    glob = os.path.join(source, "*", "*.parquet")
    delay = dt.timedelta(hours=1)
    stage(spark, source, BATCHES[:2])
    job = AuctionStream(spark, glob, products, customers, os.path.join(scratch, "state"), delay=delay)
    job.run_available()
    stage(spark, source, BATCHES)
    restarted = AuctionStream(spark, glob, products, customers, os.path.join(scratch, "state"),
                              delay=delay)
    restarted.run_available()
    restarted.flush()

    late = rows(restarted.late(), ["seq"])
    assert late == [(10,)] and restarted.dropped() == 1
    stored = spark.read.parquet(os.path.join(scratch, "state", "requests"))
    assert sorted(r.seq for r in stored.collect()) == list(range(1, 10)), "each request is written once"
    on_time = spark.createDataFrame([r for b in BATCHES for r in b if r[0] != 10],
                                    REQUEST_SCHEMA).distinct()
    batch = replay(on_time, products, customers)
    cols = ["seq", "op", "error_code", "auction_id"]
    streamed = restarted.outcomes()
    assert rows(streamed.filter("op != 'sweep'"), cols) == rows(batch.verdicts, cols)
    assert rows(streamed.filter("op = 'sweep'"), ["seq", "closed"]) == rows(batch.sweeps, ["seq", "closed"])
    acols = ["auction_id", "auction_status", "last_bid_price"]
    assert rows(restarted.auctions(), acols) == rows(batch.auctions, acols)
    assert streamed.count() == streamed.select("seq").distinct().count()


def test_every_request_has_one_place_after_a_flush(spark, scratch):
    products, customers = tables(spark)
    source = os.path.join(scratch, "source")
    job = AuctionStream(spark, os.path.join(source, "*", "*.parquet"), products, customers,
                        os.path.join(scratch, "state"), delay=dt.timedelta(hours=1))
    stage(spark, source, BATCHES)
    job.run_available()
    job.flush()
    job.flush()
    after = [
        # newer than all before, a new late one, and copies of an applied and of a listed request
        [req(11, 300, "bid", 2, 8), req(12, 50, "cancel", 1), req(3, 5, "bid", 1, 7), BATCHES[2][3]],
        [req(12, 50, "cancel", 1), req(13, 301, "sweep"), req(11, 300, "bid", 2, 8)],
        [req(14, 500, "bid", 2, 7), req(11, 300, "bid", 2, 8)],
    ]
    for k, batch in enumerate(after):
        stage(spark, os.path.join(source, f"after-{k}"), [batch])
    job.source = os.path.join(source, "after-*", "*", "*.parquet")
    job.run_available()
    waiting = rows(job.waiting(), ["seq"])
    assert waiting == [(14,)]
    assert rows(job.late(), ["seq"]) == [(10,), (12,)]
    assert sorted(rows(job.outcomes(), ["seq"]) + waiting + rows(job.late(), ["seq"])) == [(k,) for k in range(1, 15)]
    job.flush()
    assert rows(job.waiting(), ["seq"]) == []
    assert rows(job.outcomes().filter("error_code is null and op = 'bid'"), ["seq"])[-2:] == [(11,), (14,)]


def test_request_rate_counts_each_distinct_request_once(spark, scratch):
    source = os.path.join(scratch, "source")
    stage(spark, source, BATCHES)
    glob, root = os.path.join(source, "*", "*.parquet"), os.path.join(scratch, "rate")
    request_rate_stream(spark, glob, root, delay="1 hour").awaitTermination()
    early = rows(read_request_rate(spark, root), ["window_start", "op", "requests"])
    assert 0 < len(early) and max(r[0] for r in early) < T0 + dt.timedelta(minutes=142)
    close_request_rate(spark, glob, root, delay=dt.timedelta(hours=1))
    windows = rows(read_request_rate(spark, root), ["window_start", "op", "requests"])
    assert set(early) <= set(windows) and len({r[:2] for r in windows}) == len(windows)
    got = {(r.window_start, r.op): r.requests for r in read_request_rate(spark, os.path.join(scratch, "rate")).collect()}
    want = {}
    for r in {row[0]: row for b in BATCHES for row in b}.values():
        key = (r[1].replace(second=0, microsecond=0), r[3])
        want[key] = want.get(key, 0) + 1
    assert got == want
