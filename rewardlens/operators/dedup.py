"""Deduplication and one-row-per-key reductions.

All of them reduce rows inside each map task before the shuffle, by partial
aggregation or a rank limit, so a hot key (say one account holding a third of all
rows) does not land whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column; NULLs compare equal."""
    return df.distinct()


def dedup_ignoring(df: DataFrame, ignore: str) -> DataFrame:
    """Drop rows that differ only in ``ignore`` (a surrogate id), keeping its smallest value.

    The column order of ``df`` is kept.
    """
    others = [c for c in df.columns if c != ignore]
    return df.groupBy(*others).agg(F.min(ignore).alias(ignore)).select(*df.columns)


def ascending_nulls_last(c: Column) -> Column:
    """A sort key that orders like ``c ASC NULLS LAST`` inside a struct comparison."""
    return F.struct(c.isNull(), c)


def descending_nulls_last_time(ts: Column) -> Column:
    """A sort key that orders a timestamp like ``ts DESC NULLS LAST`` inside a struct."""
    return F.struct(ts.isNull(), F.timestamp_diff("MICROSECOND", ts, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the smallest row by ``order`` (a list of sort-key columns).

    Expressed as ``min_by`` over a struct, which aggregates partially on the map
    side; NULL keys form one group. Callers must make ``order`` total, or accept
    any of the tied rows. The keys come from the grouping itself, so the planner knows
    that they are unique and leaves out a left join that adds no column in use.
    """
    others = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])


def latest_rows_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Every row whose ``ts`` equals the newest ``ts`` of its key; ties are all kept.

    A NULL time is older than any time, so a key with only NULL times keeps all of
    its rows. NULL keys form one group. Spark applies the rank limit before the
    shuffle too, so of a hot key only each task's newest rows travel.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.col(ts).desc_nulls_last())
    return df.withColumn("_rank", F.rank().over(newest_first)).filter(F.col("_rank") == 1).select(*df.columns)
