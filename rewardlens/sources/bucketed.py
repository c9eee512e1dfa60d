"""Catalog tables that lie on disk as a join needs them, so that it has nothing to shuffle.

Rows with equal keys are in the same bucket. Two tables with the same number of buckets join bucket by bucket; where
only one side has buckets by the join key, only the other one moves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def store_bucketed(tables: Mapping[str, DataFrame], keys: Mapping[str, str], name: str, root: str, buckets: int) -> None:
    """Store each table as ``<name>_<table>`` in the catalog, its files under ``root``, in buckets by its key.

    Tables without a key are stored as they are. A catalog table of that name must not exist yet.
    """
    for table, df in tables.items():
        key = keys.get(table)
        # One task writes a whole bucket, so each is a single sorted file.
        writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key) if key else df.write
        writer.option("path", f"{root}/{table}").saveAsTable(f"{name}_{table}")


def stored_tables(spark: SparkSession, names, name: str) -> dict[str, DataFrame]:
    """The tables that :func:`store_bucketed` stored as ``name``."""
    return {table: spark.table(f"{name}_{table}") for table in names}
