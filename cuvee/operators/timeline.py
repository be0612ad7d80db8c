"""As-of lookups: the latest fact about a key that was known at the time of an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Facts and events of one key within this span are compared in one task.
SPAN = "hour"


def known_at(events: DataFrame, facts: DataFrame, key: str, at: str, known: str) -> DataFrame:
    """Add the column ``fact`` to ``events``: the largest fact of their key known by then, or null.

    ``facts`` has ``key``, the time ``known`` and a struct ``fact``, whose order decides
    which of several facts counts. Facts known exactly at the time ``at`` of an event
    count too. Events with a null key have no fact.

    Rows are never paired. Both tables share one timeline, cut into hours, on which
    the largest fact so far is carried along: first within each hour, then from one
    hour to the next over a table with a single row for each. So a key with a large
    part of all rows is spread over as many tasks as it has hours.
    """
    line = facts.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(known).alias("time"), "fact",
                                                      F.lit(None).cast(events.schema.simpleString()).alias("event"))
    asked = events.select(F.col(key).alias("key"), F.col(at).alias("time"), F.lit(None).cast(facts.schema["fact"].dataType).alias("fact"),
                          F.struct(*[F.col(c) for c in events.columns]).alias("event"))
    line = line.union(asked).withColumn("span", F.date_trunc(SPAN, "time"))
    spans = line.groupBy("key", "span").agg(F.max("fact").alias("fact"))
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.select(F.col("key").alias("of_key"), F.col("span").alias("of_span"), F.max("fact").over(earlier).alias("before")).where(
        "before IS NOT NULL")
    so_far = Window.partitionBy("key", "span").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("so_far", F.max("fact").over(so_far)).where("event IS NOT NULL")
    return (found.join(before, (F.col("key") == F.col("of_key")) & F.col("span").eqNullSafe(F.col("of_span")), "left")
            .select("event.*", F.greatest("so_far", "before").alias("fact")))
