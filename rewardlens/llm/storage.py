"""Tables and files in the folder that the cluster shares for intermediate data (``spark.checkpoint.dir``)."""

from __future__ import annotations

import re
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rewardlens.sources.versioned import new_run_folder, work_root


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of the job ``name``; nothing else writes there."""
    return new_run_folder(work_root(spark), name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, so that a lost executor costs a file read and not the work before it."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", uri))


def create(uri: str) -> BinaryIO:
    """A new file at ``uri``, in any file system that Arrow knows; its folder is made if it is missing."""
    system, path = _locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path)


def reopen(uri: str) -> BinaryIO:
    """The file at ``uri``, for reads at any place."""
    system, path = _locate(uri)
    return system.open_input_file(path)
