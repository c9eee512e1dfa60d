"""As-of join: for each event the newest version of its key at or before the event's time.

A window over a whole key would sort an account with a tenth of all rows in one task. So versions and the distinct
times of events are ordered within each day of a key, and one row per key and day carries the last version on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_as_of(events: DataFrame, key: str, at: str, versions: DataFrame, out: str) -> DataFrame:
    """Add ``out`` to every row of ``events``: the ``value`` of the version that held then, NULL if there was none.

    ``versions`` has the columns key, at, rank and value (never NULL); of versions at the same time the one with
    the largest rank counts. Rows with a NULL key or time match nothing, and no event is repeated or lost.
    """
    moments = events.select(F.col(key).alias("_key"), F.col(at).alias("_at")).dropna().distinct()
    known = versions.select(F.col("key").alias("_key"), F.col("at").alias("_at"), F.col("rank").alias("_rank"), F.col("value").alias("_value")).dropna(subset=["_key", "_at"])
    both = known.unionByName(moments, allowMissingColumns=True).withColumn("_day", F.to_date("_at"))

    in_day = Window.partitionBy("_key", "_day").orderBy("_at", F.col("_rank").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = both.withColumn("_seen", F.last("_value", ignorenulls=True).over(in_day)).filter(F.col("_value").isNull())

    newest = F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct("_at", "_rank")))
    days = both.groupBy("_key", "_day").agg(newest.alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = seen.join(carried, ["_key", "_day"]).select("_key", "_at", F.coalesce("_seen", "_carried").alias(out))
    return events.join(found, (events[key] == found["_key"]) & (events[at] == found["_at"]), "left").drop("_key", "_at")
