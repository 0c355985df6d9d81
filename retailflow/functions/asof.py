"""As-of lookup of the nearest event of a keyless, time-ordered series, such as the sweep requests.

Sweeps and configuration changes carry no product, so they cannot be routed to the products'
partitions; instead every row is given the latest event before it (or the earliest after it).
Points are ordered by (ts, seq). The lookup runs in two levels so that no step sees all rows at once:

1. across minutes: a table with one row per minute (bounded by the time span of the log, not by its
   volume) carries the nearest event of earlier (or later) minutes, and is joined to the rows;
2. within a minute: its rows and events are ordered in a window, and a running max (or min) carries the
   nearest event to each row. Rows of a minute without events need no order and are spread over many tasks.

No row is paired with more than one event, so there is no pair explosion in a busy minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Groups into which the rows of a minute without events are spread.
SPREAD = 4096


def nearest_event(rows: DataFrame, events: DataFrame, forward: bool = False, ts: str = "ts",
                  seq: str = "seq", out: str = "event") -> DataFrame:
    """``rows`` with the nearest of ``events`` (ts, seq) strictly before each row's point, or after it
    when ``forward``, as column ``out``, a struct(ts, seq); null when there is none.

    Points of rows and events must never be equal.
    """
    nearest, pick = (F.min, F.least) if forward else (F.max, F.greatest)
    minute = lambda c: F.date_trunc("minute", F.col(c))
    points = events.select(F.col("ts").alias("_ts"), F.col("seq").alias("_seq"),
                           F.struct("ts", "seq").alias("_event"))
    no_event = F.lit(None).cast(points.schema["_event"].dataType)
    minutes = (rows.select(minute(ts).alias("_minute")).distinct().withColumn("_event", no_event)
               .unionByName(points.select(minute("_ts").alias("_minute"), "_event"))
               .groupBy("_minute").agg(nearest("_event").alias("_best")))
    others = Window.orderBy(F.desc("_minute") if forward else F.asc("_minute")).rowsBetween(
        Window.unboundedPreceding, -1)
    carried = minutes.select("_minute", nearest("_best").over(others).alias("_carried"),
                             F.col("_best").isNotNull().alias("_busy"))
    placed = rows.withColumn("_minute", minute(ts)).join(carried, "_minute")

    spread = F.when(F.col("_busy"), F.lit(0)).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)) + 1)
    placed = placed.withColumns({"_spread": spread.cast("long"), "_ts": F.col(ts), "_seq": F.col(seq), "_event": no_event})
    order = [F.desc("_ts"), F.desc("_seq")] if forward else [F.asc("_ts"), F.asc("_seq")]
    so_far = Window.partitionBy("_minute", "_spread").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    events_placed = points.withColumns({"_minute": minute("_ts"), "_spread": F.lit(0).cast("long")})
    return (placed.unionByName(events_placed, allowMissingColumns=True)
            .withColumn("_near", nearest("_event").over(so_far)).filter(F.col("_busy").isNotNull())
            .select(*rows.columns, pick("_near", "_carried").alias(out)))
