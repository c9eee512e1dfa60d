"""The audit report as one CSV file, with totals that tell a complete file from a damaged one."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.plans.quality import row_checksum
from rewardlens.sources.tables import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from rewardlens.sources.versioned import new_run_folder, publish, read_current

READ_AT_ONCE = 8 << 20

# The most rows of the report that one task writes to a file and reads back, before the files become one.
PART_ROWS = 500_000


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", path))


def _pieces(path: str) -> Iterator[bytes]:
    system, place = _locate(path)
    with system.open_input_stream(place) as file:
        while piece := file.read(READ_AT_ONCE):
            yield piece


def sealed(files: DataFrame) -> DataFrame:
    """``path`` with the bytes and the SHA-256 of each file, read piece by piece where a task runs."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                digest, size = hashlib.sha256(), 0
                for piece in _pieces(path):
                    digest.update(piece)
                    size += len(piece)
                yield pa.RecordBatch.from_pylist([{"path": path, "bytes": size, "sha256": digest.hexdigest()}])

    return files.select("path").mapInArrow(read, "path string, bytes long, sha256 string")


def joined(parts: DataFrame) -> DataFrame:
    """Append headed CSV files of one folder to one file with one header: its ``path`` and the SHA-256 of what went in.

    One task copies the bytes piece by piece and parses nothing. Each attempt makes a new folder beside that of the
    parts, so a file that was left half done never lies next to the whole one.
    """

    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for paths in batch.column("paths").to_pylist():
                folder = f"{paths[0].rsplit('/', 2)[0]}/csv-{uuid.uuid4().hex}"
                path, digest, header = f"{folder}/report-{uuid.uuid4().hex}.csv", hashlib.sha256(), b""
                system, place = _locate(path)
                system.create_dir(place.rpartition("/")[0], recursive=True)
                with system.open_output_stream(place) as file:
                    for part in paths:
                        for number, piece in enumerate(_pieces(part)):
                            if number == 0:
                                first_line = piece[: piece.index(b"\n") + 1]
                                if header and first_line != header:
                                    raise ValueError(f"{part} has another header")
                                piece = piece[len(header) :]
                                header = first_line
                            digest.update(piece)
                            file.write(piece)
                yield pa.RecordBatch.from_pylist([{"path": path, "joined_sha256": digest.hexdigest()}])

    return parts.agg(F.sort_array(F.collect_list("path")).alias("paths")).mapInArrow(append, "path string, joined_sha256 string")


def deliver_report(report: DataFrame, root: str) -> DataFrame:
    """Write ``report`` as exactly one headed CSV file under ``root``, and publish its control totals as the delivery.

    Many tasks write the rows as CSV, read them back, compare them with the report and count them. One task then
    appends the bytes of these parts, and the file is read back to see that it holds them all. The totals name it in
    ``path``. They are published last, so readers who take the newest totals find the earlier delivery or the new
    one, each whole. Fails if the file's rows are not the report's.
    """
    spark, folder = report.sparkSession, new_run_folder(root, "files")
    report.write.option("compression", "zstd").parquet(f"{folder}/rows")
    rows = spark.read.schema(report.schema).parquet(f"{folder}/rows")
    rows.write.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=PART_ROWS).csv(f"{folder}/parts")
    written = spark.read.schema(report.schema).options(**CSV_READ_OPTIONS).csv(f"{folder}/parts")
    if row_checksum(rows) != row_checksum(written):
        raise OSError(f"the files in {folder}/parts differ from the report")
    parts = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(f"{folder}/parts").select("path")
    path, joined_sha256 = joined(parts).first()
    file = sealed(spark.createDataFrame([(path,)], "path string")).first()
    if file["sha256"] != joined_sha256:
        raise OSError(f"the file {path} differs from the report")
    verdict = F.col("is_business_logic_valid")
    totals = written.agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct("referral_id").alias("referrals"),
        F.count_if(verdict).alias("valid_rows"),
        F.count_if(~verdict).alias("invalid_rows"),
        F.count_if(verdict.isNull()).alias("undecided_rows"),
        F.coalesce(F.sum("num_reward_days"), F.lit(0)).cast("long").alias("reward_days"),
    )
    named = {"path": path, "file_name": path.rpartition("/")[2], "bytes": file["bytes"], "sha256": file["sha256"]}
    publish(totals.select(*[F.lit(value).alias(name) for name, value in named.items()], *totals.columns), root)
    return read_current(spark, root)
