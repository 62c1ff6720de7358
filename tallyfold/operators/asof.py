"""As-of joins: the value in force at the exact time of an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force(events: DataFrame, values: DataFrame, key: str, event_at: str, value_at: str) -> DataFrame:
    """``events`` with ``in_force``: the newest of ``values`` under the same key, not after the event.

    ``in_force`` is a struct of ``value_at`` and the other columns of ``values``; of several values with the
    same time the greatest by those columns, in their order, holds. It is NULL for a NULL key or time and
    for events before the first value. The last value holds without end.

    Events and values go through one sorted stream per key and calendar day, in which the last value is
    carried forward. Each day starts with the value that the days before it left, so a busy key is spread
    over as many tasks as it has days, and no range join is needed.
    """
    others = [c for c in values.columns if c not in (key, value_at)]
    points = values.where(F.col(key).isNotNull() & F.col(value_at).isNotNull()).select(
        F.col(key).alias("key"), F.to_date(value_at).alias("day"), F.struct(value_at, *others).alias("value")
    )
    placed = events.select(
        F.col(key).alias("key"), F.to_date(event_at).alias("day"), F.col(event_at).alias("at"), F.struct(*events.columns).alias("event")
    )
    # What each day leaves to the next ones; days with events alone leave nothing of their own.
    closing = points.groupBy("key", "day").agg(F.max("value").alias("value"))
    days = closing.unionByName(placed.select("key", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("key", "day").agg(F.max("value").alias("value"))
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.withColumn("value", F.last("value", ignorenulls=True).over(before)).where(F.col("value").isNotNull())

    timed = points.unionByName(opening).withColumn("at", F.col("value")[value_at])
    stream = timed.unionByName(placed, allowMissingColumns=True)
    so_far = Window.partitionBy("key", "day").orderBy("at", F.col("event").isNotNull(), "value").rowsBetween(Window.unboundedPreceding, 0)
    carried = stream.withColumn("in_force", F.last("value", ignorenulls=True).over(so_far))
    return carried.where(F.col("event").isNotNull()).select("event.*", "in_force")
