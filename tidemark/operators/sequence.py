"""Neighbours in time among the rows of a key, whatever the key's share of all rows.

A window over a key sorts all of its rows in one task. Here a window covers one key and
day only; what lies beyond a day's ends comes from a summary with one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def with_neighbour(rows: DataFrame, key: str, time: str, value: Column, name: str, following: bool = False,
                   span_ms: int = DAY_MS) -> DataFrame:
    """Add ``name``: ``value`` (a struct) of the key's row just before in ``time``, or just
    after it if ``following``; NULL if there is none. ``time`` (milliseconds) is unique in a key."""
    part = rows.withColumn("_day", F.floor(F.col(time) / span_ms)).withColumn("_value", value)
    order = F.col(time).desc() if following else F.col(time)
    inside = part.withColumn("_near", F.lag("_value").over(Window.partitionBy(key, "_day").orderBy(order)))
    edge = (F.min_by if following else F.max_by)("_value", time)
    days = part.groupBy(key, "_day").agg(edge.alias("_edge"))
    day = F.col("_day").desc() if following else F.col("_day")
    beyond = days.select(key, "_day", F.lag("_edge").over(Window.partitionBy(key).orderBy(day)).alias("_beyond"))
    return inside.join(beyond, [key, "_day"]).withColumn(name, F.coalesce("_near", "_beyond")).drop(
        "_day", "_value", "_near", "_beyond")
