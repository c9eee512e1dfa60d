"""Left lookup joins that never drop a left row.

``lookup`` adds columns from a right table matched on equal keys (NULL never
matches). Repeated right keys multiply left rows, as a left outer join does.
No side is broadcast by hint: the planner broadcasts a side whose size
statistics are under ``spark.sql.autoBroadcastJoinThreshold`` (the two status
and reward lookups), and adaptive execution re-checks with the sizes measured
at run time, turning sort-merge joins into broadcasts or splitting skewed
partitions (one referrer may hold a large share of the referrals).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str] | str,
    right_on: Sequence[str] | str,
    columns: Mapping[str, str | Column],
    when: Column | None = None,
    in_place: bool = False,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join ``right`` and add ``columns`` (output name -> right column or expression).

    ``when`` is a condition on left columns that gates the match: rows where it is
    false stay, with NULLs in the added columns. It becomes part of the join
    condition, never a filter. With ``in_place`` the left rows stay where they were stored or
    dealt out by their key; otherwise rows without a key are spread over all tasks, by the columns
    ``spread_by`` (default: all). These travel with every row, also where no later step reads them, so name few.
    """
    left_on = [left_on] if isinstance(left_on, str) else list(left_on)
    right_on = [right_on] if isinstance(right_on, str) else list(right_on)
    r = right.select(
        *[F.col(k).alias(f"_rk{i}") for i, k in enumerate(right_on)],
        *[(F.col(v) if isinstance(v, str) else v).alias(f"_rv_{name}") for name, v in columns.items()],
    )
    cond = None
    for i, k in enumerate(left_on):
        term = left[k] == r[f"_rk{i}"]
        if dict(left.dtypes)[k] == "string" and not in_place:
            # NULL matches nothing, so rows without a key may go to any task instead of all to one.
            spread = F.coalesce(left[k], F.xxhash64(*[left[c] for c in spread_by or left.columns]).cast("string"))
            term = (spread == r[f"_rk{i}"]) & left[k].isNotNull()
        cond = term if cond is None else cond & term
    if when is not None:
        cond = cond & when
    out = left.join(r, cond, "left")
    return out.select(*[left[c] for c in left.columns], *[r[f"_rv_{name}"].alias(name) for name in columns])


def lookup_from_afar(
    left: DataFrame,
    keys: DataFrame,
    place: str,
    right: DataFrame,
    left_on: str,
    right_on: str,
    columns: Mapping[str, str],
    when: Column | None = None,
) -> DataFrame:
    """The rows of :func:`lookup`, for wide ``left`` rows that are dealt out by ``place`` and stay there.

    ``keys`` holds the columns ``place`` and ``left_on`` of all left rows that may match, in any number of copies. Only
    these move to ``right``, and what they find moves back. A place is never NULL and has few different keys.
    """
    # One shuffle makes them distinct and joins them.
    asked = keys.select(F.col(place).alias("_at"), F.col(left_on).alias("_key")).dropna().repartition("_key").distinct()
    found = asked.join(right.select(F.col(right_on).alias("_on"), *[F.col(v).alias(f"_rv_{name}") for name, v in columns.items()]), F.col("_key") == F.col("_on"))
    # As an equality, the second condition would become part of the join key, and the left rows would have to move.
    cond = (left[place] == found["_at"]) & F.array_contains(F.array(found["_key"]), left[left_on])
    if when is not None:
        cond = cond & when
    return left.join(found, cond, "left").select(*[left[c] for c in left.columns], *[found[f"_rv_{name}"].alias(name) for name in columns])


# A key with over one in so many of the rows is hot, so there are fewer hot keys than this.
HOT_PARTS = 1000


def hot_keys(rows: DataFrame, key: str, total: int) -> DataFrame:
    """The keys (column ``_hot``) that each have over 1/HOT_PARTS of the ``total`` rows."""
    counts = rows.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") * HOT_PARTS > total).select("_hot")


def spread_lookup(rows: DataFrame, key: str, table: DataFrame, on: str, value: str, name: str, hot: DataFrame) -> DataFrame:
    """Left-join ``value`` of ``table`` as ``name``, also where a few keys have most of the rows.

    ``table`` has at most one row for each value of ``on``. The values of ``hot`` keys (from :func:`hot_keys`, so
    fewer than HOT_PARTS) are broadcast. Their rows, and rows with a NULL key, need no match in the shuffled join
    and are dealt evenly there.
    """
    found = table.select(F.col(on).alias("_on"), F.col(value).alias("_found"))
    few = hot.join(found, F.col("_hot") == F.col("_on")).select("_hot", F.col("_found").alias("_hot_found"))
    marked = rows.join(F.broadcast(few), F.col(key) == F.col("_hot"), "left")
    by_key = F.col("_hot").isNull() & F.col(key).isNotNull()
    dealt = F.when(by_key, F.col(key).cast("string")).otherwise(F.xxhash64(*rows.columns).cast("string"))
    joined = marked.join(found, (dealt == F.col("_on").cast("string")) & by_key, "left")
    return joined.select(*rows.columns, F.coalesce("_hot_found", "_found").alias(name))
