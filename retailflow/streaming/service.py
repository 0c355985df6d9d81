"""The auction service on a request stream.

Requests arrive as Parquet files in a folder, in arrival order, up to a bounded delay after
their event time. Structured Streaming tracks which files each micro-batch read (its checkpoint
gives exactly-once delivery into ``foreachBatch``); each micro-batch then runs one epoch:

1. drop re-deliveries, within and across batches: copies share their event time, so only requests that
   aren't newer than all stored ones are searched for, and only among the stored requests of their hours;
2. keep aside rows older than the current watermark (too late to be ordered), each once;
3. store the rest by event hour, once, and advance the watermark to (latest event time seen - delay);
4. release the whole hours that the watermark has passed, in (ts, seq) order, to the same
   replay the batch jobs use, on top of the stored open auctions and their bids;
5. append the verdicts, sweep outcomes, closed auctions and bids, and history answers, and
   store the new open state and reject counts.

Every table an epoch writes goes to a folder named after the epoch, and a small manifest per
epoch, written last, names the current version of each table. A restarted epoch therefore
is never applied twice, and a lost executor only re-reads stored tables. Closed auctions are terminal
and leave the state. A request is written once; what waits is the part of the stored requests that lies
after the last release.

No auction closes on a timer: only bids at the cap, cancels and sweep requests close them.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from retailflow.operators.auctions import current_prices
from retailflow.operators.replay import EPOCH, HOUR, replay, to_micros
from retailflow.operators.reports import history_as_of, reject_summary
from retailflow.sources.store import Files, fresh_folder
from retailflow.sources.tables import distinct_requests
from retailflow.schemas import (ACTIVE, AUCTION_SCHEMA, BID_SCHEMA, DEFAULT_CONFIG, HISTORY,
                                REQUEST_SCHEMA, SWEEP, AuctionConfig)

STORED_SCHEMA = StructType([*REQUEST_SCHEMA.fields, StructField("event_hour", LongType())])
OUTCOME_SCHEMA = "seq long, op string, error_code int, auction_id long, closed long"
HISTORY_SCHEMA = ("seq long, bid_id long, auction_id long, product_id long, "
                  "bid_value decimal(19,4), bid_status string, bid_date timestamp_ntz, "
                  "auction_status string")
LATE_SCHEMA = REQUEST_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ") + \
    ", watermark timestamp_ntz"
CLOSED_BID_SCHEMA = BID_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ") + \
    ", product_id bigint, auction_status string"


class AuctionStream:
    """A restartable streaming run of the auction service over one request folder.

    ``root`` holds the stream's checkpoint, state and output tables; pass a folder below the
    cluster's shared checkpoint root. Re-creating the object on the same ``root`` resumes.
    """

    def __init__(self, spark: SparkSession, source: str, products: DataFrame, customers: DataFrame,
                 root: str, delay: dt.timedelta = dt.timedelta(days=4),
                 config: AuctionConfig = DEFAULT_CONFIG, max_files_per_trigger: int = 1):
        self.spark = spark
        self.source = source
        self.products = products
        self.customers = customers
        self.root = root.rstrip("/")
        self.delay = delay
        self.config = config
        self.max_files = max_files_per_trigger
        self.fs = Files(spark)

    # ---------------------------------------------------------------- manifests
    def _meta(self) -> dict:
        names = [n for n in self.fs.names(os.path.join(self.root, "meta")) if n.endswith(".json")]
        if not names:
            return {"epoch": -1, "watermark": None, "tables": {}, "parts": {}}
        latest = max(names, key=lambda n: int(n.split(".")[0]))
        return json.loads(self.fs.read(os.path.join(self.root, "meta", latest)))

    def _commit(self, meta: dict):
        self.fs.write_new(os.path.join(self.root, "meta", f"{meta['epoch']:012d}.json"), json.dumps(meta))

    def _read(self, meta: dict, name: str, schema) -> DataFrame:
        version = meta["tables"].get(name)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(os.path.join(self.root, name, version))

    def _read_parts(self, meta: dict, name: str, schema) -> DataFrame:
        parts = meta["parts"].get(name, [])
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[os.path.join(self.root, name, p) for p in parts])

    def _requests(self, meta: dict, first: dt.datetime | None = None, last: dt.datetime | None = None) -> DataFrame:
        """The stored requests from the hour of ``first`` to that of ``last``; other hours aren't read."""
        parts = meta["parts"].get("requests", [])
        base = os.path.join(self.root, "requests")
        if not parts:
            return self.spark.createDataFrame([], REQUEST_SCHEMA)
        rows = self.spark.read.schema(STORED_SCHEMA).option("basePath", base) \
            .parquet(*[os.path.join(base, p) for p in parts])
        for at, after in ((first, True), (last, False)):
            if at is not None:
                hour = (at - EPOCH) // dt.timedelta(hours=1)
                rows = rows.filter(F.col("event_hour") >= hour if after else F.col("event_hour") <= hour)
        return rows.select(*REQUEST_SCHEMA.fieldNames())

    def _write_requests(self, new: DataFrame, epoch: int) -> str:
        path = fresh_folder(os.path.join(self.root, "requests"), f"part=e{epoch:012d}")
        hour = F.floor(to_micros(F.col("ts")) / HOUR)
        # Copies share their hour, so one shuffle serves both to drop them and to bring an hour's rows together.
        distinct_requests(new.withColumn("event_hour", hour).repartition("event_hour")).write.mode("errorifexists") \
            .partitionBy("event_hour").parquet(path)
        return os.path.basename(path)

    def _write(self, df: DataFrame, name: str, epoch: int) -> str:
        """Write one table of an epoch into a new folder; only the manifest makes it current,
        so the folders of an interrupted attempt are simply never read."""
        path = fresh_folder(os.path.join(self.root, name), f"e{epoch:012d}")
        df.write.mode("errorifexists").parquet(path)
        return os.path.basename(path)

    # ---------------------------------------------------------------- the stream
    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start the streaming query. With ``available_now`` it reads the files present now,
        in batches of ``max_files_per_trigger``, and stops."""
        stream = (self.spark.readStream.schema(REQUEST_SCHEMA)
                  .option("maxFilesPerTrigger", self.max_files).parquet(self.source))
        writer = (stream.writeStream.foreachBatch(self._epoch)
                  .option("checkpointLocation", os.path.join(self.root, "_checkpoint")))
        writer = writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime=processing_time or "10 seconds")
        return writer.start()

    def run_available(self) -> None:
        q = self.start(available_now=True)
        q.awaitTermination()

    def flush(self) -> None:
        """Release every buffered request now and move the watermark past the last of them.

        The stream can go on afterwards: newer requests are buffered as before, and those older
        than the released ones are listed as late.
        """
        meta = self._meta()
        latest = self.waiting().agg(F.max("ts")).first()[0]
        if latest is not None:
            self._apply(self.spark.createDataFrame([], REQUEST_SCHEMA), meta,
                        watermark=latest + dt.timedelta(microseconds=1))

    def _epoch(self, batch: DataFrame, batch_id: int) -> None:
        meta = self._meta()
        if batch_id > meta.get("source_epoch", -1):
            self._apply(batch, meta, source_epoch=batch_id)

    def _apply(self, batch: DataFrame, meta: dict, watermark: dt.datetime | None = None, source_epoch=None):
        """Run one epoch. The watermark follows the batch's latest event time, and whole hours before it are
        released, unless one is given: then all before it are."""
        epoch = meta["epoch"] + 1
        old_wm, old_line = (meta.get(k) and dt.datetime.fromisoformat(meta[k]) for k in ("watermark", "released_to"))
        tables = dict(meta["tables"])
        parts = {k: list(v) for k, v in meta["parts"].items()}

        def append(name, df):
            parts.setdefault(name, []).append(self._write(df, name, epoch))

        batch = batch.select(*REQUEST_SCHEMA.fieldNames())
        # A request without event time can't be ordered either.
        wm = F.lit(old_wm).cast("timestamp_ntz")
        too_late = F.col("ts").isNull() | F.coalesce(F.col("ts") < wm, F.lit(False))
        first, latest, n_rows, n_late = batch.agg(F.min("ts"), F.max("ts"), F.count(F.lit(1)), F.count_if(too_late)).first()
        newest = meta.get("newest") and dt.datetime.fromisoformat(meta["newest"])
        fresh = batch
        if latest is not None and meta["parts"].get("requests"):
            # Only requests up to the newest stored one can be stored already. Most of a batch is newer.
            newer = F.coalesce(F.col("ts") > F.lit(newest).cast("timestamp_ntz"), F.lit(False))
            stored = self._requests(meta, first, min(latest, newest or latest)).select("seq")
            fresh = batch.filter(newer).unionByName(batch.filter(~newer).join(stored, "seq", "left_anti"))
        if n_rows > n_late:
            parts.setdefault("requests", []).append(self._write_requests(fresh.filter(~too_late), epoch))
        dropped = meta.get("dropped", 0)
        if n_late:
            listed = self._read_parts(meta, "late", LATE_SCHEMA).select("seq")
            append("late", fresh.filter(too_late).dropDuplicates(["seq"]).join(listed, "seq", "left_anti")
                   .select(*REQUEST_SCHEMA.fieldNames(), wm.alias("watermark")))
            dropped += self._read_parts({"parts": {"late": parts["late"][-1:]}}, "late", LATE_SCHEMA).count()

        new_wm = max((t for t in (old_wm, watermark, latest and latest - self.delay) if t), default=None)
        line = watermark or (new_wm and new_wm.replace(minute=0, second=0, microsecond=0))
        line = max((t for t in (old_line, line) if t), default=None)
        released = self.spark.createDataFrame([], REQUEST_SCHEMA)
        if line != old_line:
            released = self._requests({"parts": parts}, old_line, line).filter(F.col("ts") < F.lit(line).cast("timestamp_ntz"))
            if old_line is not None:
                released = released.filter(F.col("ts") >= F.lit(old_line).cast("timestamp_ntz"))

        cached = []
        if released.limit(1).count() > 0:
            open_a = self._read(meta, "open_auctions", AUCTION_SCHEMA)
            open_b = self._read(meta, "open_bids", BID_SCHEMA.simpleString()[7:-1].replace(":", " ")
                                + ", product_id bigint")
            r = replay(released, self.products, self.customers, self.config,
                       (open_a, open_b.drop("product_id")),
                       work_dir=fresh_folder(os.path.join(self.root, "work"), f"e{epoch:012d}"))
            auctions = r.auctions.persist()
            bids = (r.bids.join(auctions.select("auction_id", "product_id", "auction_status"),
                                "auction_id").persist())
            r = replace(r, auctions=auctions, bids=bids)
            cached += [auctions, bids, r.kept]
            outcomes = (r.verdicts.select("seq", "op", "error_code", "auction_id",
                                          F.lit(0).cast("long").alias("closed"))
                        .unionByName(r.sweeps.select("seq", F.lit(SWEEP).alias("op"),
                                                     F.lit(None).cast("int").alias("error_code"),
                                                     F.lit(None).cast("long").alias("auction_id"),
                                                     "closed")))
            asked = released.filter(F.col("op") == HISTORY).dropDuplicates(["seq"])
            since, until = asked.agg(F.min("start_time"), F.max("end_time")).first()
            if since is not None and until is not None:
                # Closed auctions are only read for the dates that someone asks for.
                in_range = F.col("bid_date").between(F.lit(since).cast("timestamp_ntz"), F.lit(until).cast("timestamp_ntz"))
                prior = (open_b.withColumn("auction_status", F.lit(ACTIVE))
                         .unionByName(self._read_parts(meta, "closed_bids", CLOSED_BID_SCHEMA).filter(in_range)))
                append("history", history_as_of(asked, r, self.customers, prior))
            counts = (self._read(meta, "reject_counts", "op string, error_code int, requests long")
                      .unionByName(reject_summary(r.rejects))
                      .groupBy("op", "error_code").agg(F.sum("requests").cast("long").alias("requests")))
            is_open = F.col("auction_status") == F.lit(ACTIVE)
            append("outcomes", outcomes)
            append("closed_auctions", auctions.filter(~is_open))
            append("closed_bids", bids.filter(~is_open).select(
                *BID_SCHEMA.fieldNames(), "product_id", "auction_status"))
            tables["open_auctions"] = self._write(auctions.filter(is_open).select(*AUCTION_SCHEMA.fieldNames()),
                                                  "open_auctions", epoch)
            tables["open_bids"] = self._write(bids.filter(is_open).select(*BID_SCHEMA.fieldNames(), "product_id"),
                                              "open_bids", epoch)
            tables["reject_counts"] = self._write(counts, "reject_counts", epoch)
        newest = max((t for t in (newest, latest) if t), default=None)
        new_meta = {"epoch": epoch, "newest": newest and newest.isoformat(), "watermark": new_wm and new_wm.isoformat(), "released_to": line and line.isoformat(),
                    "dropped": dropped,
                    "tables": tables, "parts": parts,
                    "source_epoch": source_epoch if source_epoch is not None
                    else meta.get("source_epoch", -1)}
        self._commit(new_meta)
        for df in cached:
            df.unpersist()

    # ---------------------------------------------------------------- results
    def outcomes(self) -> DataFrame:
        return self._read_parts(self._meta(), "outcomes", OUTCOME_SCHEMA)

    def auctions(self) -> DataFrame:
        meta = self._meta()
        return (self._read_parts(meta, "closed_auctions", AUCTION_SCHEMA)
                .unionByName(self._read(meta, "open_auctions", AUCTION_SCHEMA)))

    def current_prices(self) -> DataFrame:
        return current_prices(self._read(self._meta(), "open_auctions", AUCTION_SCHEMA), self.config)

    def reject_counts(self) -> DataFrame:
        return self._read(self._meta(), "reject_counts", "op string, error_code int, requests long")

    def history(self) -> DataFrame:
        return self._read_parts(self._meta(), "history", HISTORY_SCHEMA)

    def waiting(self) -> DataFrame:
        """Requests that are held back until the watermark passes their hour."""
        meta = self._meta()
        if not meta.get("released_to"):
            return self._requests(meta)
        line = dt.datetime.fromisoformat(meta["released_to"])
        return self._requests(meta, line).filter(F.col("ts") >= F.lit(line).cast("timestamp_ntz"))

    def late(self) -> DataFrame:
        """Requests that came too late to be applied, each once."""
        return self._read_parts(self._meta(), "late", LATE_SCHEMA)

    def dropped(self) -> int:
        """How many requests came too late to be applied."""
        return self._meta().get("dropped", 0)

    def watermark(self):
        wm = self._meta()["watermark"]
        return dt.datetime.fromisoformat(wm) if wm else None


def request_rate_stream(spark: SparkSession, source: str, root: str,
                        delay: str = "4 days", window: str = "1 minute",
                        max_files_per_trigger: int = 1) -> StreamingQuery:
    """Requests per operation in tumbling event-time windows, with re-deliveries dropped.

    Each window is appended to the table once, when the watermark passes it, so no batch reads or rewrites
    earlier windows. Windows and the seq de-duplication keep state only until then. The last windows of a
    stream that has ended are appended by ``close_request_rate``.
    """
    closing = os.path.join(root, "closing")
    Files(spark).make_folder(closing)

    def read(path: str) -> DataFrame:
        return spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)

    # Watermarks need a zoned timestamp; with the session in UTC the cast and the cast back
    # of the window bounds leave the wall-clock values unchanged.
    events = read(source).unionByName(read(closing)).withColumn("event_time", F.col("ts").cast("timestamp"))
    # The closing row only moves the watermark. The condition names event_time to be checked after that.
    is_request = F.col("seq").isNotNull() | F.col("event_time").isNull()
    counts = (events.withWatermark("event_time", delay).filter(is_request).dropDuplicatesWithinWatermark(["seq"])
              .groupBy(F.window("event_time", window), "op").agg(F.count(F.lit(1)).alias("requests"))
              .select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("window.end").cast("timestamp_ntz").alias("window_end"), "op", "requests"))
    return (counts.writeStream.outputMode("append").format("parquet")
            .option("path", os.path.join(root, "request_rate"))
            .option("checkpointLocation", os.path.join(root, "_rate_checkpoint"))
            .trigger(availableNow=True).start())


def close_request_rate(spark: SparkSession, source: str, root: str, delay: dt.timedelta = dt.timedelta(days=4),
                       window: dt.timedelta = dt.timedelta(minutes=1)) -> None:
    """Append the last windows once the stream has ended: one row without seq moves the watermark past them.

    ``delay`` and ``window`` are those of the stream. Requests that come later and are older are dropped.
    """
    latest = spark.read.schema(REQUEST_SCHEMA).parquet(source).agg(F.max("ts")).first()[0]
    if latest is not None:
        row = dict.fromkeys(REQUEST_SCHEMA.fieldNames()) | {"ts": latest + delay + window}
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REQUEST_SCHEMA.fields)
        spark.createDataFrame([tuple(row.values())], schema).coalesce(1).write.mode("append") \
            .parquet(os.path.join(root, "closing"))
        request_rate_stream(spark, source, root, f"{int(delay.total_seconds())} seconds",
                            f"{int(window.total_seconds())} seconds").awaitTermination()


def read_request_rate(spark: SparkSession, root: str) -> DataFrame:
    """The windows appended so far."""
    return spark.read.schema("window_start timestamp_ntz, window_end timestamp_ntz, op string, requests long") \
        .parquet(os.path.join(root, "request_rate"))
