"""Joining rows to the time ranges that a keyed request asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days up to which a range is looked up day by day.
SHORT_DAYS = 31


def join_in_range(requests: DataFrame, events: DataFrame, key: str, at: str, start: str, end: str) -> DataFrame:
    """Each of ``requests`` with the ``events`` of the same ``key`` whose time ``at`` lies in [start, end].

    Both are joined by key and day, so a request meets only the days it asks for, not all events of its key. A
    range of more than ``SHORT_DAYS`` days is joined by key alone, as it asks for most events anyway. The tables
    share no column but ``key``.
    """
    days = F.datediff(F.to_date(end), F.to_date(start))
    asked = requests.filter(F.col(start) <= F.col(end))
    inside = F.col(at).between(F.col(start), F.col(end))
    short = asked.filter(days <= SHORT_DAYS).withColumn("_day", F.explode(F.sequence(F.to_date(start), F.to_date(end))))
    near = short.join(events.withColumn("_day", F.to_date(at)), [key, "_day"]).filter(inside).drop("_day")
    far = asked.filter(days > SHORT_DAYS).join(events, key).filter(inside)
    return near.unionByName(far)
