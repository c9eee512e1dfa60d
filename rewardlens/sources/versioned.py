"""Replace-by-publish tables: every write goes to a new folder, then a commit names it.

Writing never deletes earlier output. A table at ``root`` holds data folders
``root/data/<version>-<token>`` and one commit record per published version
under ``root/_commits``. Readers take the highest committed version, so a write
that stops part way leaves no commit and is simply ignored, and publishing the
same version twice (a replayed streaming batch) keeps the first commit. This is
the small piece of table bookkeeping that upserts, idempotent merges and
restartable stream sinks need when no table format such as Delta is installed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rewardlens.sources.tables import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema("version long, folder string, fmt string").json(f"{root}/_commits/*/*.json")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_commit(spark: SparkSession, root: str, version: int | None = None) -> tuple[int, str, str] | None:
    """(version, folder, format) of the newest commit (of ``version``, if given), or None when there is none."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    if version is not None:
        commits = commits.filter(F.col("version") == version)
    row = commits.orderBy(F.col("version").desc(), F.col("folder")).select("version", "folder", "fmt").first()
    return None if row is None else (row["version"], row["folder"], row["fmt"])


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    commits = _commits(spark, root)
    return commits is not None and commits.filter(F.col("version") == version).limit(1).count() > 0


def publish(
    df: DataFrame,
    root: str,
    version: int | None = None,
    fmt: str = "parquet",
    cluster_by: str | None = None,
    partition_by: str | None = None,
) -> int:
    """Write ``df`` as a new version of the table at ``root`` and commit it.

    ``version`` defaults to one past the newest commit. When that version is
    already committed, nothing is written and the version is returned, which
    makes replays idempotent. ``partition_by`` writes one sub-folder per value of
    that column, so readers filtering on it list only the folders they need.
    """
    spark = df.sparkSession
    if version is None:
        last = latest_commit(spark, root)
        version = 0 if last is None else last[0] + 1
    elif is_committed(spark, root, version):
        return version
    folder = f"{root}/data/{version:012d}-{uuid.uuid4().hex}"
    out = df
    if cluster_by is not None:
        out = out.repartition(cluster_by).sortWithinPartitions(cluster_by)
    writer = out.write.mode("errorifexists")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(folder)
    else:
        writer.parquet(folder)
    record = spark.createDataFrame([(version, folder, fmt)], "version long, folder string, fmt string")
    record.coalesce(1).write.mode("errorifexists").json(f"{root}/_commits/{version:012d}-{uuid.uuid4().hex}")
    return version


def append_part(df: DataFrame, root: str, part: int, partition_by: str | None = None) -> None:
    """Append ``df`` as part number ``part`` of the append log at ``root``.

    All parts share one folder (optionally partitioned by ``partition_by``); each
    row carries its part's token, and the part counts only once its commit record
    exists, so files of a part that stopped half way are ignored. A part already
    committed is skipped.
    """
    spark = df.sparkSession
    if is_committed(spark, root, part):
        return
    token = f"{part:012d}-{uuid.uuid4().hex}"
    writer = df.withColumn("_token", F.lit(token)).write.mode("append")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{root}/log")
    record = spark.createDataFrame([(part, token, "log")], "version long, folder string, fmt string")
    record.coalesce(1).write.mode("errorifexists").json(f"{root}/_commits/{part:012d}-{uuid.uuid4().hex}")


def read_all_parts(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every committed part of the append log at ``root`` as one DataFrame (``schema`` includes any partition column)."""
    return _committed_rows(spark, root, schema).drop("_token")


def _committed_rows(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    commits = _commits(spark, root)
    if commits is None:
        return spark.createDataFrame([], StructType([*schema.fields, StructField("_token", StringType())]))
    tokens = commits.groupBy("version").agg(F.min("folder").alias("_token")).select("_token")
    full = StructType(list(schema.fields) + [StructField("_token", StringType())])
    return spark.read.schema(full).parquet(f"{root}/log").join(tokens, "_token", "left_semi").select(*full.names)


def read_newest_rows(spark: SparkSession, root: str, schema: StructType, key: str) -> DataFrame:
    """For each ``key``, its rows in the newest committed part that has any.

    So a part states anew all there is about the keys it names, and says nothing about others: a keyed table is
    kept up to date by writing the changed keys alone. A task passes on no older rows of a key than its newest.
    """
    newest_first = Window.partitionBy(key).orderBy(F.substring("_token", 1, 12).desc())
    rows = _committed_rows(spark, root, schema).withColumn("_rank", F.rank().over(newest_first))
    return rows.filter(F.col("_rank") == 1).select(*schema.names)


def read_current(spark: SparkSession, root: str, schema: str | None = None, version: int | None = None) -> DataFrame:
    """The newest committed version of the table at ``root``, or the stated one."""
    last = latest_commit(spark, root, version)
    if last is None:
        raise FileNotFoundError(f"no committed version under {root}")
    _, folder, fmt = last
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_READ_OPTIONS).csv(folder)
    return reader.parquet(folder)


def new_run_folder(base: str, name: str) -> str:
    """A fresh folder name under ``base`` for one run of job ``name``."""
    return f"{base.rstrip('/')}/{name}/run-{uuid.uuid4().hex}"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder); jobs
    that write tables or keep streaming state need one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job tables and stream checkpoints")
    return root
