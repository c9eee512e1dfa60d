"""Names and phone numbers of deleted members taken out of the exports, without a row lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.functions.phone import normalize_phone
from rewardlens.functions.text import clean_text
from rewardlens.operators.lookup import lookup
from rewardlens.plans import sqlparts as q
from rewardlens.plans.clean import CLEAN_CTES_SQL, clean_user_logs

# What is erased, by table.
PERSONAL = {"user_logs": ["name", "phone_number"], "user_referrals": ["referee_name", "referee_phone"]}


def deleted_members(user_logs: DataFrame) -> DataFrame:
    """The ids of members with a profile marked as deleted."""
    return clean_user_logs(user_logs).filter(F.col("is_deleted") & F.col("user_id").isNotNull()).select("user_id").distinct()


def erased_where(rows: DataFrame, table: str, condition) -> DataFrame:
    """``rows`` with the personal columns of ``table`` NULL where ``condition`` holds."""
    return rows.withColumns({name: F.when(~condition, F.col(name)) for name in PERSONAL[table]})


def without_deleted_members(user_logs: DataFrame, user_referrals: DataFrame) -> dict[str, DataFrame]:
    """Both raw exports, all rows and columns, without names and phones of deleted members.

    A referee is a deleted member by id, or by a phone number that any profile of such a member has.
    """
    members = deleted_members(user_logs).withColumn("_yes", F.lit(True))
    found = {"_deleted": "_yes"}
    profiles = lookup(user_logs.withColumn("_member", clean_text(F.col("user_id"))), members, "_member", "user_id", found)
    gone = F.coalesce(F.col("_deleted"), F.lit(False))
    phone = normalize_phone(clean_text(F.col("phone_number")))
    phones = profiles.filter(gone).select(phone.alias("_phone")).dropna().distinct().withColumn("_yes", F.lit(True))
    keys = {"_member": clean_text(F.col("referee_id")), "_number": normalize_phone(clean_text(F.col("referee_phone")))}
    referees = lookup(user_referrals.withColumns(keys), members, "_member", "user_id", found)
    referees = lookup(referees, phones, "_number", "_phone", {"_same_phone": "_yes"})
    return {
        "user_logs": erased_where(profiles, "user_logs", gone).select(*user_logs.columns),
        "user_referrals": erased_where(referees, "user_referrals", gone | F.coalesce(F.col("_same_phone"), F.lit(False))).select(*user_referrals.columns),
    }


def erasure_log(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """How many values of each personal column are gone and how many are left; the log holds no values."""
    columns = PERSONAL[table]
    had = before.agg(*[F.count(name).alias(f"_{name}") for name in columns])
    has = after.agg(*[F.count(name).alias(name) for name in columns])
    entries = [F.struct(F.lit(name).alias("column_name"), (F.col(f"_{name}") - F.col(name)).alias("erased"), F.col(name).alias("kept")) for name in columns]
    return had.join(has).select(F.lit(table).alias("table_name"), F.inline(F.array(*entries)))


# ---------------------------------------------------------------------------
# DuckDB statement.


def _log_sql(table: str, column: str, gone: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) FILTER (WHERE {gone}) AS erased,
       count({column}) FILTER (WHERE NOT {gone}) AS kept FROM {table}"""


_MEMBER_GONE = f"COALESCE({q.clean('user_id')} IN (SELECT user_id FROM deleted), FALSE)"
_REFEREE_GONE = (
    f"(COALESCE({q.clean('referee_id')} IN (SELECT user_id FROM deleted), FALSE) "
    f"OR COALESCE({q.phone(q.clean('referee_phone'))} IN (SELECT phone FROM phones), FALSE))"
)

ERASE_DELETED_MEMBERS_SQL = f"""{CLEAN_CTES_SQL},
deleted AS (SELECT user_id FROM clean_user_logs WHERE is_deleted AND user_id IS NOT NULL),
phones AS (SELECT phone FROM (SELECT {q.phone('phone_number')} AS phone FROM clean_user_logs WHERE user_id IN (SELECT user_id FROM deleted))
           WHERE phone IS NOT NULL)
{' UNION ALL '.join([
    *[_log_sql('user_logs', column, _MEMBER_GONE) for column in PERSONAL['user_logs']],
    *[_log_sql('user_referrals', column, _REFEREE_GONE) for column in PERSONAL['user_referrals']],
])}"""
