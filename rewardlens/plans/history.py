"""The facts as they stood at a moment, from feeds that date each change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.functions.parse import parse_utc_timestamp
from rewardlens.functions.text import clean_text
from rewardlens.operators.asof import latest_as_of
from rewardlens.plans import sqlparts as q
from rewardlens.plans.clean import typed_user_logs
from rewardlens.plans.state import LATEST_STATE_CTES_SQL

PROFILE = ["name", "phone_number", "homeclub", "membership_expired_date", "is_deleted"]


def dated(rows: DataFrame, times: DataFrame) -> DataFrame:
    """``rows`` with ``changed_at``, the time that ``times`` has for their id; rows without a readable time are left out."""
    changed = times.select("id", parse_utc_timestamp(clean_text(F.col("changed_at"))).alias("changed_at")).dropna()
    return rows.join(changed, "id")


def referrer_profile_at_referral(latest_referrals: DataFrame, user_logs: DataFrame, user_log_times: DataFrame) -> DataFrame:
    """The profile that each referral's referrer had when the referral was made, once per referral.

    Of profiles that changed at the same time the one with the largest id counts.
    """
    referrals = latest_referrals.select("referral_id", "referrer_id", "referral_at").filter(F.col("referrer_id").isNotNull())
    value = F.struct(F.col("changed_at").alias("profile_since"), *PROFILE)
    versions = dated(typed_user_logs(user_logs), user_log_times).select(
        F.col("user_id").alias("key"), F.col("changed_at").alias("at"), F.col("id").alias("rank"), value.alias("value")
    )
    return latest_as_of(referrals, "referrer_id", "referral_at", versions, "profile").select("referral_id", "referrer_id", "referral_at", "profile.*")


# ---------------------------------------------------------------------------
# DuckDB statement.

REFERRER_PROFILE_AT_REFERRAL_SQL = f"""{LATEST_STATE_CTES_SQL},
profiles AS (
  SELECT u.id, {q.clean('u.user_id')} AS user_id, {q.ts(q.clean('t.changed_at'))} AS profile_since, {q.clean('u.name')} AS name,
         {q.clean('u.phone_number')} AS phone_number, upper({q.clean('u.homeclub')}) AS homeclub,
         {q.date_prefix(q.clean('u.membership_expired_date'))} AS membership_expired_date, {q.flag(q.clean('u.is_deleted'))} AS is_deleted
  FROM user_logs u JOIN user_log_times t USING (id))
SELECT referral_id, referrer_id, referral_at, profile_since, name, phone_number, homeclub, membership_expired_date, is_deleted
FROM latest_referral_state r LEFT JOIN profiles p ON r.referrer_id = p.user_id AND p.profile_since <= r.referral_at
WHERE referrer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY profile_since DESC NULLS LAST, p.id DESC) = 1"""
