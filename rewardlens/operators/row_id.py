"""Dense, repeatable positions of rows in a stated order, without funnelling rows through one task.

A global ``row_number()`` sorts every row in a single task. Instead rows are
range-partitioned on the sort key, as a distributed sort does, and numbered
inside each range; range totals (one row per range) give each range's start
offset, joined back as a broadcast of at most one row per range.

Positions follow ``order_by`` ascending with NULLs last, then the remaining columns;
identical rows are interchangeable. They depend only on the rows, never on
partitioning or task order, so a retried task or a rerun gives the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.operators.graph import cut_lineage


def ordered_positions(df: DataFrame, order_by: Sequence[str] = (), partition_by: Sequence[str] = ()) -> DataFrame:
    """Distinct rows of ``df`` with ``_copies`` (how often each occurs) and ``_first``, the 0-based
    position of its first copy within its ``partition_by`` group in the stated order.

    Rows are range-partitioned on (group keys, order), so a group larger than any
    task is split across ranges; each range numbers its rows, and the group's
    per-range totals (one row per group and range) give each range's offset.
    NULL group keys form one group.
    """
    cols = df.columns
    keys = list(partition_by)
    sort_cols = list(order_by) + [c for c in cols if c not in order_by and c not in keys]
    order = [F.col(c).asc_nulls_last() for c in sort_cols]
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    ranged = grouped.repartitionByRange(*[F.col(k).asc_nulls_last() for k in keys], *order).withColumn("_range", F.spark_partition_id())
    # Rows and offsets must agree on the ranges, and a second sampling may draw other ones.
    ranged = ranged.checkpoint()
    in_range = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranged.withColumn("_upto", F.sum("_copies").over(in_range))
    totals = numbered.groupBy("_range", *keys).agg(F.max("_upto").alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select(
        F.col("_range").alias("_o_range"),
        *[F.col(k).alias(f"_o_{i}") for i, k in enumerate(keys)],
        (F.sum("_total").over(before) - F.col("_total")).alias("_offset"),
    )
    if not keys:
        offsets = F.broadcast(offsets)
    cond = [F.col("_range") == F.col("_o_range")] + [F.col(k).eqNullSafe(F.col(f"_o_{i}")) for i, k in enumerate(keys)]
    joined = numbered.join(offsets, cond)
    return joined.select(*cols, "_copies", (F.col("_offset") + F.col("_upto") - F.col("_copies")).alias("_first"))


def with_row_id(df: DataFrame, name: str, order_by: Sequence[str] = (), chunk: int = 1_000_000) -> DataFrame:
    """Add ``name`` (bigint) as the first column: row position 0 .. count-1 in the stated order.

    The rows move once, into ranges of the order. A row's place in the stored copy parts equal rows, so many copies
    of one row are dealt over several ranges too. No file of the numbered rows holds more than ``chunk`` of them.
    """
    cols = df.columns
    order = [F.col(c).asc_nulls_last() for c in [*order_by, *(c for c in cols if c not in order_by)]]
    stored = cut_lineage(df).withColumn("_copy", F.monotonically_increasing_id())
    ranged = stored.repartitionByRange(*order, "_copy").sortWithinPartitions(*order)
    # The id is made of the range's number and, in its lower 33 bits, the row's place there. Rows and offsets must agree on the ranges.
    placed = cut_lineage(ranged.select(F.monotonically_increasing_id().alias("_at"), *cols), chunk)
    totals = placed.groupBy(F.shiftright("_at", 33).alias("_range")).agg(F.count(F.lit(1)).alias("_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select("_range", (F.sum("_total").over(before) - F.col("_total")).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), F.shiftright("_at", 33) == F.col("_range"))
    return numbered.select((F.col("_offset") + F.col("_at").bitwiseAND((1 << 33) - 1)).alias(name), *cols)
