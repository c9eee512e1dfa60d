"""The seven raw exports of the referral programme and how to read and write them.

Each table lives at ``<prefix>/<name>.<ext>`` (a file or a folder of part files)
on any file system Spark can reach: a local path, ``file://``, ``hdfs://`` or an
object store such as ``s3a://``. The prefix is passed to Spark untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Declared columns and types of the raw exports, text kept as typed.
RAW_SCHEMAS: dict[str, str] = {
    "user_referrals": (
        "referral_id string, referrer_id string, referee_id string, referee_name string, "
        "referee_phone string, referral_source string, referral_at string, updated_at string, "
        "user_referral_status_id bigint, referral_reward_id bigint, transaction_id string"
    ),
    "user_referral_logs": "id bigint, user_referral_id string, created_at string, is_reward_granted string",
    "user_logs": (
        "id bigint, user_id string, name string, phone_number string, homeclub string, "
        "membership_expired_date string, is_deleted string"
    ),
    "user_referral_statuses": "id bigint, description string",
    "referral_rewards": "id bigint, reward_value string",
    "paid_transactions": (
        "transaction_id string, transaction_status string, transaction_at string, "
        "transaction_location string, transaction_type string, timezone_transaction string"
    ),
    "lead_log": "id bigint, lead_id string, source_category string",
}

TABLE_NAMES = tuple(RAW_SCHEMAS)

# Feeds that date the changes of profiles and purchases; the audit does without them.
FEED_SCHEMAS: dict[str, str] = {
    "user_log_times": "id bigint, changed_at string",
    "transaction_status_log": "id bigint, transaction_id string, transaction_status string, changed_at string",
}
_SCHEMAS = RAW_SCHEMAS | FEED_SCHEMAS

_EXTENSIONS = {"parquet": "parquet", "csv": "csv"}

# Headed CSV as other tools write and read it: text as it is, quotes doubled, NULL as nothing and empty text as "".
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# A file with line breaks in its text is read by one task, so large exports should come as many part files. The text
# for NULL is a character that no text may hold, which keeps "" apart from NULL; a value of another type is an error.
CSV_READ_OPTIONS = CSV_WRITE_OPTIONS | {"multiLine": True, "nullValue": "\uffff", "mode": "FAILFAST", "columnPruning": False}

# Types in a Parquet export that hold a declared type without loss.
_ACCEPTED = {"string": {"string", "void"}, "bigint": {"bigint", "int", "smallint", "tinyint", "void"}}


def read_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read any headed CSV, keeping text exactly; ``infer`` types columns from their values.

    Inference costs an extra pass over the file and can turn text such as phone
    number ``0812`` into a number, so the exports are read with declared types
    (:func:`read_table`) instead.
    """
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", infer).csv(path)


def table_path(prefix: str, name: str, fmt: str = "parquet") -> str:
    return f"{prefix.rstrip('/')}/{name}.{_EXTENSIONS[fmt]}"


def read_table(spark: SparkSession, prefix: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one raw export with its declared columns and types.

    Without ``fmt``, the Parquet export is read if there is one, else the CSV export.
    Fails when the columns or types differ from the declared ones; a CSV value that
    does not fit its type fails the job that reads it. CSV text is kept exactly (no
    trimming, no type inference); a headed file is expected.
    """
    if fmt is None:
        try:
            return read_table(spark, prefix, name, "parquet")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        return read_table(spark, prefix, name, "csv")
    if fmt not in _EXTENSIONS:
        raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")
    path, declared = table_path(prefix, name, fmt), _typed_columns(name)
    if fmt == "csv":
        _check_columns(name, read_csv(spark, path).columns, [c for c, _ in declared])
        return spark.read.schema(_SCHEMAS[name]).options(**CSV_READ_OPTIONS).option("enforceSchema", False).csv(path)
    df = spark.read.parquet(path)
    _check_columns(name, df.columns, [c for c, _ in declared])
    for (column, wanted), (_, found) in zip(declared, df.dtypes, strict=True):
        if found not in _ACCEPTED[wanted]:
            raise ValueError(f"column {column} of table {name} has type {found}, expected {wanted}")
    return df.selectExpr(*[f"CAST(`{c}` AS {t})" for c, t in declared])


def _typed_columns(name: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ")[:2]) for part in _SCHEMAS[name].split(",")]


def _check_columns(name: str, found: list[str], declared: list[str]) -> None:
    if [c.lower() for c in found] != [c.lower() for c in declared]:
        raise ValueError(f"table {name} has columns {found}, expected {declared}")


def load_tables(
    spark: SparkSession, prefix: str, names: Iterable[str] = TABLE_NAMES, fmt: str | None = None
) -> dict[str, DataFrame]:
    """Read several raw exports from one prefix into a name -> DataFrame map."""
    return {n: read_table(spark, prefix, n, fmt) for n in names}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a folder of headed CSV files that stands at ``path`` itself, for any tool to open.

    With ``single_file`` one task writes all rows to one file; the work before it still runs in parallel.

    An earlier output there is replaced but kept: it moves to ``<path>.earlier-<token>``. The new files are
    complete before the folders change names, so a job that stops while it writes leaves the earlier output.
    """
    spark, token = df.sparkSession, uuid.uuid4().hex
    rows = df.repartition(1) if single_file else df
    rows.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(f"{path}.new-{token}")
    folder = spark._jvm.org.apache.hadoop.fs.Path
    files = folder(path).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(folder(path)) and not files.rename(folder(path), folder(f"{path}.earlier-{token}")):
        raise OSError(f"can't move the earlier output at {path}")
    if not files.rename(folder(f"{path}.new-{token}"), folder(path)):
        raise OSError(f"can't move the new output to {path}")


def write_read_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` with :func:`write_csv` and return what the files hold, with the columns and types of ``df``."""
    write_csv(df, path)
    return df.sparkSession.read.schema(df.schema).options(**CSV_READ_OPTIONS).csv(path)
