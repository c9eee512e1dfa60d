"""Cleaning of the seven raw exports.

Order matters and follows the audit's rules: exact copies (or copies under a
new surrogate id) are removed on the raw text first, so rows that differ only
in padding both survive; then text is stripped and nulled, then typed; only
then are the per-key reductions applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.functions.clock import to_local
from rewardlens.functions.parse import parse_date_prefix, parse_flag, parse_quantity, parse_utc_timestamp
from rewardlens.functions.text import clean_strings, clean_text, title_case
from rewardlens.plans import sqlparts as q
from rewardlens.operators.dedup import ascending_nulls_last, dedup_ignoring, distinct_rows, first_per_key, latest_rows_per_key

REFERRAL_TIME_COLUMNS = ("referral_at", "updated_at")


def _parse_times(df: DataFrame, names) -> DataFrame:
    return df.withColumns({n: parse_utc_timestamp(F.col(n)) for n in names})


def _clean_distinct(raw: DataFrame, key: str | None) -> DataFrame:
    """Distinct raw rows, text cleaned. With ``key`` they are dealt out by its cleaned text, so a join on it moves them no more."""
    if key is None:
        return clean_strings(distinct_rows(raw))
    rows = distinct_rows(raw.withColumn("_key", clean_text(F.col(key))).repartition("_key"))
    cleaned = clean_strings(rows.select(F.struct("_key").alias("_kept"), *raw.columns))
    return cleaned.select(*[F.col("_kept._key").alias(key) if c == key else F.col(c) for c in raw.columns])


def clean_user_referrals(raw: DataFrame, join_key: str | None = None) -> DataFrame:
    """Distinct raw referral rows, text cleaned, referral and update times parsed to UTC; ``join_key`` as for purchases."""
    return _parse_times(_clean_distinct(raw, join_key), REFERRAL_TIME_COLUMNS)


# Added column by which referral rows are dealt out: the cleaned id, or without one a text that no cleaned id can be.
PLACE = "_place"


def _place() -> Column:
    spread = F.xxhash64("referrer_id", "referee_id", "transaction_id", "referral_at").cast("string")
    return F.coalesce(clean_text(F.col("referral_id")), F.concat(F.lit(" "), spread))


def placed_user_referrals(raw: DataFrame) -> DataFrame:
    """As :func:`clean_user_referrals`, with PLACE added and dealt out by it, so that joins on it leave the rows there."""
    rows = distinct_rows(raw.withColumn("_key", _place()).repartition("_key"))
    cleaned = clean_strings(rows.select(F.struct("_key").alias("_kept"), *raw.columns))
    return _parse_times(cleaned.select(*raw.columns, F.col("_kept._key").alias(PLACE)), REFERRAL_TIME_COLUMNS)


def placed_referral_keys(raw: DataFrame) -> DataFrame:
    """PLACE, source and the ids of lead and purchase of each raw referral row, copies included: few columns, so cheap to move."""
    keys = ("referral_source", "referee_id", "transaction_id")
    return raw.select(_place().alias(PLACE), *[clean_text(F.col(c)).alias(c) for c in keys])


def grant_log_rows(raw: DataFrame) -> DataFrame:
    """Grant-log rows without copies under a new id (smallest id kept), cleaned and typed."""
    df = clean_strings(dedup_ignoring(raw, "id"))
    return df.withColumns(
        {"created_at": parse_utc_timestamp(F.col("created_at")), "is_reward_granted": parse_flag(F.col("is_reward_granted"))}
    )


def clean_user_referral_logs(raw: DataFrame) -> DataFrame:
    """The latest grant-log rows of each referral, ties kept (NULL times count as oldest)."""
    return latest_rows_per_key(grant_log_rows(raw), ["user_referral_id"], "created_at")


def typed_user_logs(raw: DataFrame) -> DataFrame:
    """Member profile rows with text cleaned, club upper-cased, expiry date and flag parsed; repeats stay."""
    return clean_strings(raw).withColumns(
        {
            "homeclub": F.upper("homeclub"),
            "membership_expired_date": parse_date_prefix(F.col("membership_expired_date")),
            "is_deleted": parse_flag(F.col("is_deleted")),
        }
    )


def clean_user_logs(raw: DataFrame) -> DataFrame:
    """Member profile versions: copies under a new id dropped, then cleaned and typed.

    A member keeps every remaining version, so one user_id can have several rows.
    """
    return typed_user_logs(dedup_ignoring(raw, "id"))


def clean_paid_transactions(raw: DataFrame, join_key: str | None = None) -> DataFrame:
    """Distinct purchases, cleaned, wording title-cased, with the purchase's local clock time.

    A purchase whose status changed keeps one row per exported version. ``join_key`` names a column that is never
    NULL and on which the rows are joined next; one shuffle then serves both.
    """
    df = _clean_distinct(raw, join_key)
    at = parse_utc_timestamp(F.col("transaction_at"))
    return df.select(
        "transaction_id",
        title_case(F.col("transaction_status")).alias("transaction_status"),
        at.alias("transaction_at"),
        to_local(at, F.col("timezone_transaction")).alias("transaction_at_local"),
        "transaction_location",
        title_case(F.col("transaction_type")).alias("transaction_type"),
        "timezone_transaction",
    )


def lead_rows(raw: DataFrame) -> DataFrame:
    """Lead rows without copies under a new id, cleaned (before one row per lead is chosen)."""
    return clean_strings(dedup_ignoring(raw, "id"))


def clean_lead_log(raw: DataFrame) -> DataFrame:
    """One row per cleaned lead_id: the row with the smallest id."""
    return first_per_key(lead_rows(raw), ["lead_id"], [ascending_nulls_last(F.col("id"))])


def clean_statuses(raw: DataFrame) -> DataFrame:
    """Distinct status rows with cleaned descriptions."""
    return clean_strings(distinct_rows(raw))


def clean_rewards(raw: DataFrame) -> DataFrame:
    """Distinct reward rows with cleaned text and the reward in days."""
    df = clean_strings(distinct_rows(raw))
    return df.withColumn("reward_days", parse_quantity(F.col("reward_value"), "days"))


def reward_and_status_lookups(statuses_raw: DataFrame, rewards_raw: DataFrame) -> DataFrame:
    """Both lookup tables as one list of (kind, id, label, reward_days), one row per distinct triple."""
    statuses = clean_statuses(statuses_raw).select(
        F.lit("status").alias("kind"), "id", F.col("description").alias("label"), F.lit(None).cast("int").alias("reward_days")
    )
    rewards = clean_rewards(rewards_raw).select(F.lit("reward").alias("kind"), "id", F.col("reward_value").alias("label"), "reward_days")
    return statuses.unionByName(rewards).distinct()


# ---------------------------------------------------------------------------
# The same cleaning stated in DuckDB SQL over the raw tables (used by the tests).

CLEAN_USER_REFERRALS_SQL = f"""
SELECT referral_id, referrer_id, referee_id, referee_name, referee_phone, referral_source,
       {q.ts('referral_at')} AS referral_at, {q.ts('updated_at')} AS updated_at,
       user_referral_status_id, referral_reward_id, transaction_id
FROM (
  SELECT {q.clean('referral_id')} AS referral_id, {q.clean('referrer_id')} AS referrer_id,
         {q.clean('referee_id')} AS referee_id, {q.clean('referee_name')} AS referee_name,
         {q.clean('referee_phone')} AS referee_phone, {q.clean('referral_source')} AS referral_source,
         {q.clean('referral_at')} AS referral_at, {q.clean('updated_at')} AS updated_at,
         user_referral_status_id, referral_reward_id, {q.clean('transaction_id')} AS transaction_id
  FROM (SELECT DISTINCT * FROM user_referrals)
)"""

GRANT_LOG_ROWS_SQL = f"""
SELECT id, user_referral_id, {q.ts('created_at')} AS created_at, {q.flag('is_reward_granted')} AS is_reward_granted
FROM (
  SELECT id, {q.clean('user_referral_id')} AS user_referral_id, {q.clean('created_at')} AS created_at,
         {q.clean('is_reward_granted')} AS is_reward_granted
  FROM (SELECT min(id) AS id, user_referral_id, created_at, is_reward_granted
        FROM user_referral_logs GROUP BY user_referral_id, created_at, is_reward_granted)
)"""

CLEAN_USER_REFERRAL_LOGS_SQL = f"""
SELECT id, user_referral_id, created_at, is_reward_granted
FROM (SELECT *, max(created_at) OVER (PARTITION BY user_referral_id) AS newest FROM ({GRANT_LOG_ROWS_SQL}))
WHERE newest IS NULL OR created_at = newest"""

CLEAN_USER_LOGS_SQL = f"""
SELECT id, user_id, name, phone_number, upper(homeclub) AS homeclub,
       {q.date_prefix('membership_expired_date')} AS membership_expired_date, {q.flag('is_deleted')} AS is_deleted
FROM (
  SELECT id, {q.clean('user_id')} AS user_id, {q.clean('name')} AS name, {q.clean('phone_number')} AS phone_number,
         {q.clean('homeclub')} AS homeclub, {q.clean('membership_expired_date')} AS membership_expired_date,
         {q.clean('is_deleted')} AS is_deleted
  FROM (SELECT min(id) AS id, user_id, name, phone_number, homeclub, membership_expired_date, is_deleted
        FROM user_logs GROUP BY user_id, name, phone_number, homeclub, membership_expired_date, is_deleted)
)"""

CLEAN_PAID_TRANSACTIONS_SQL = f"""
SELECT transaction_id, {q.title('transaction_status')} AS transaction_status, {q.ts('transaction_at')} AS transaction_at,
       {q.to_local(q.ts('transaction_at'), 'timezone_transaction')} AS transaction_at_local,
       transaction_location, {q.title('transaction_type')} AS transaction_type, timezone_transaction
FROM (
  SELECT {q.clean('transaction_id')} AS transaction_id, {q.clean('transaction_status')} AS transaction_status,
         {q.clean('transaction_at')} AS transaction_at, {q.clean('transaction_location')} AS transaction_location,
         {q.clean('transaction_type')} AS transaction_type, {q.clean('timezone_transaction')} AS timezone_transaction
  FROM (SELECT DISTINCT * FROM paid_transactions)
)"""

LEAD_ROWS_SQL = f"""
SELECT id, {q.clean('lead_id')} AS lead_id, {q.clean('source_category')} AS source_category
FROM (SELECT min(id) AS id, lead_id, source_category FROM lead_log GROUP BY lead_id, source_category)"""

CLEAN_LEAD_LOG_SQL = f"""
SELECT id, lead_id, source_category FROM ({LEAD_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY id) = 1"""

CLEAN_STATUSES_SQL = f"SELECT id, {q.clean('description')} AS description FROM (SELECT DISTINCT * FROM user_referral_statuses)"

CLEAN_REWARDS_SQL = f"""
SELECT id, reward_value, {q.quantity('reward_value')} AS reward_days
FROM (SELECT id, {q.clean('reward_value')} AS reward_value FROM (SELECT DISTINCT * FROM referral_rewards))"""

REWARD_AND_STATUS_LOOKUPS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'status' AS kind, id, description AS label, CAST(NULL AS INTEGER) AS reward_days FROM ({CLEAN_STATUSES_SQL})
  UNION ALL
  SELECT 'reward' AS kind, id, reward_value AS label, reward_days FROM ({CLEAN_REWARDS_SQL})
)"""

# Every cleaned table as a named CTE, for statements built on top of them.
CLEAN_CTES_SQL = f"""
WITH clean_user_referrals AS ({CLEAN_USER_REFERRALS_SQL}),
grant_log_rows AS ({GRANT_LOG_ROWS_SQL}),
clean_user_referral_logs AS ({CLEAN_USER_REFERRAL_LOGS_SQL}),
clean_user_logs AS ({CLEAN_USER_LOGS_SQL}),
clean_paid_transactions AS ({CLEAN_PAID_TRANSACTIONS_SQL}),
lead_rows AS ({LEAD_ROWS_SQL}),
clean_lead_log AS ({CLEAN_LEAD_LOG_SQL}),
clean_statuses AS ({CLEAN_STATUSES_SQL}),
clean_rewards AS ({CLEAN_REWARDS_SQL})"""
