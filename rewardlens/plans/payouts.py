"""What the audit means for payouts: grants to take back or still to give, and statements for referrers."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.functions.clock import as_date, month_start
from rewardlens.operators.lookup import lookup
from rewardlens.operators.rules import holds
from rewardlens.plans import sqlparts as q
from rewardlens.plans.audit import AUDITED_CTES_SQL, SUCCESSFUL, earned_conditions_sql, earned_reward_conditions
from rewardlens.plans.reports import REPORT_CTES_SQL, earned_referrals
from rewardlens.plans.state import LATEST_STATE_CTES_SQL


def earned_but_for_the_grant(as_of: str | dt.date | None) -> Column:
    """Whether a row meets every condition of an earned reward except that it was granted."""
    conditions = earned_reward_conditions(as_of)
    return holds(reduce(lambda a, b: a & b, [c for name, c in conditions.items() if name != "granted"]))


def conflicting_referrals(audited: DataFrame, as_of: str | dt.date | None) -> DataFrame:
    """Referrals whose grant and verdict disagree, per home club of the referrer and local month.

    ``kind`` is ``clawback`` for a granted reward that the audit finds invalid, where no row of the referral
    earned one, and ``owed`` where only the grant is missing and no row of the referral has one. A referral is
    never both. ``reward_days`` is the largest of its rows of that kind, 0 if unknown.
    """
    granted = F.coalesce(F.col("is_reward_granted"), F.lit(False))
    clawback = granted & holds(~F.col("verdict"))
    owed = earned_but_for_the_grant(as_of) & ~granted
    days = F.coalesce(F.col("reward_days"), F.lit(0))
    per_club = (
        audited.filter(F.col("referral_id").isNotNull())
        .groupBy("referral_id", F.col("homeclub").alias("referrer_homeclub"), month_start(F.col("referral_at")).alias("month"))
        .agg(
            F.max(F.when(clawback, days)).alias("_clawback"),
            F.max(F.when(owed, days)).alias("_owed"),
            F.max("v1").alias("_earned"),
            F.max(granted).alias("_granted"),
        )
    )
    whole = Window.partitionBy("referral_id")
    per_club = per_club.withColumns({"_earned": F.max("_earned").over(whole), "_granted": F.max("_granted").over(whole)})
    kind = F.when(F.col("_clawback").isNotNull() & ~F.col("_earned"), F.lit("clawback")).when(
        F.col("_owed").isNotNull() & ~F.col("_granted"), F.lit("owed")
    )
    found = per_club.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    reward_days = F.when(F.col("kind") == "clawback", F.col("_clawback")).otherwise(F.col("_owed"))
    return found.select("referral_id", "referrer_homeclub", "month", "kind", reward_days.alias("reward_days"))


def grant_verdict_conflicts(conflicts: DataFrame) -> DataFrame:
    """Per club and month, how many rewards to take back and to grant late, and their days."""
    is_clawback, days = F.col("kind") == "clawback", F.col("reward_days")
    return conflicts.groupBy("referrer_homeclub", "month").agg(
        F.count_if(is_clawback).alias("clawbacks"),
        F.sum(F.when(is_clawback, days).otherwise(0)).alias("clawback_days"),
        F.count_if(~is_clawback).alias("owed"),
        F.sum(F.when(~is_clawback, days).otherwise(0)).alias("owed_days"),
    )


def late_grant_backlog(
    state: DataFrame,
    statuses: DataFrame,
    rewards: DataFrame,
    purchases: DataFrame,
    grants: DataFrame,
    as_of: str | dt.date | None,
    grace_days: int,
) -> DataFrame:
    """Successful, paid referrals without a grant more than ``grace_days`` days after the purchase.

    The purchase counts from its earliest paid row, whatever other rows say later. ``grants`` are the latest
    grant rows, so a reward that was withdrawn is waiting again.
    """
    successful = statuses.filter(F.col("description") == SUCCESSFUL).select(F.col("id").alias("user_referral_status_id"))
    given = grants.filter(F.col("is_reward_granted")).select(F.col("user_referral_id").alias("referral_id"))
    paid = (
        purchases.filter((F.col("transaction_status") == "Paid") & F.col("transaction_at").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min("transaction_at").alias("purchased_at"))
    )
    waiting = (
        state.select("referral_id", "referrer_id", "transaction_id", "user_referral_status_id", "referral_reward_id")
        .filter(F.col("transaction_id").isNotNull())
        .join(successful, "user_referral_status_id", "left_semi")
        .join(paid, "transaction_id")
        .withColumn("age_days", F.date_diff(as_date(as_of), F.to_date("purchased_at")))
        .filter(F.col("age_days") > grace_days)
        .join(given, "referral_id", "left_anti")
    )
    age = F.col("age_days")
    bucket = F.when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90").otherwise("91+")
    out = lookup(waiting.withColumn("bucket", bucket), rewards, "referral_reward_id", "id", {"reward_days": "reward_days"})
    return out.select("referral_id", "referrer_id", "transaction_id", "purchased_at", "age_days", "bucket", "reward_days")


def referrer_payout_statement(audited: DataFrame, users: DataFrame) -> DataFrame:
    """Per referrer and month of earning: earned referrals, their reward days and the balance before and after.

    Referrals are summed per month before the balance runs, so even the largest account has one row a month
    there. A referrer with several names is called by the first in alphabetical order.
    """
    monthly = (
        earned_referrals(audited)
        .groupBy("referrer_id", month_start(F.col("earned_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("earned_referrals"), F.sum("reward_days").cast("long").alias("reward_days"))
    )
    upto = Window.partitionBy("referrer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = monthly.withColumn("closing_balance", F.sum("reward_days").over(upto))
    names = users.groupBy("user_id").agg(F.min("name").alias("name"))
    named = lookup(balance, names, "referrer_id", "user_id", {"referrer_name": "name"})
    opening = (F.col("closing_balance") - F.col("reward_days")).alias("opening_balance")
    return named.select("referrer_id", "month", "referrer_name", "earned_referrals", "reward_days", opening, "closing_balance")


# ---------------------------------------------------------------------------
# DuckDB statements.

EARNED_BUT_FOR_THE_GRANT_SQL = "COALESCE(" + " AND ".join(
    f"({c})" for name, c in earned_conditions_sql("2025-01-01").items() if name != "granted"
) + ", FALSE)"

GRANT_VERDICT_CONFLICTS_SQL = f"""{AUDITED_CTES_SQL},
clawback AS (
  SELECT homeclub, {q.month_start('referral_at')} AS month, referral_id, max(COALESCE(reward_days, 0)) AS days
  FROM audited WHERE is_reward_granted AND NOT verdict AND referral_id NOT IN (SELECT referral_id FROM audited WHERE v1 AND referral_id IS NOT NULL)
  GROUP BY ALL),
owed AS (
  SELECT homeclub, {q.month_start('referral_at')} AS month, referral_id, max(COALESCE(reward_days, 0)) AS days
  FROM audited WHERE {EARNED_BUT_FOR_THE_GRANT_SQL}
    AND referral_id NOT IN (SELECT referral_id FROM audited WHERE is_reward_granted AND referral_id IS NOT NULL)
  GROUP BY ALL)
SELECT homeclub AS referrer_homeclub, month, count(*) FILTER (WHERE claw) AS clawbacks,
       CAST(COALESCE(sum(days) FILTER (WHERE claw), 0) AS BIGINT) AS clawback_days,
       count(*) FILTER (WHERE NOT claw) AS owed, CAST(COALESCE(sum(days) FILTER (WHERE NOT claw), 0) AS BIGINT) AS owed_days
FROM (SELECT *, TRUE AS claw FROM clawback UNION ALL SELECT *, FALSE FROM owed) GROUP BY 1, 2"""

LATE_GRANT_BACKLOG_SQL = f"""{LATEST_STATE_CTES_SQL},
late AS (
  SELECT s.referral_id, s.referrer_id, s.transaction_id, s.referral_reward_id,
         (SELECT min(p.transaction_at) FROM clean_paid_transactions p
          WHERE p.transaction_id = s.transaction_id AND p.transaction_status = 'Paid') AS purchased_at
  FROM latest_referral_state s
  WHERE s.user_referral_status_id IN (SELECT id FROM clean_statuses WHERE description = 'Berhasil')
    AND NOT EXISTS (SELECT 1 FROM clean_user_referral_logs l WHERE l.user_referral_id = s.referral_id AND l.is_reward_granted)),
aged AS (SELECT *, CAST(DATE '2025-07-01' - CAST(purchased_at AS DATE) AS INTEGER) AS age_days FROM late WHERE purchased_at IS NOT NULL)
SELECT a.referral_id, a.referrer_id, a.transaction_id, a.purchased_at, a.age_days,
       CASE WHEN age_days <= 7 THEN '0-7' WHEN age_days <= 30 THEN '8-30' WHEN age_days <= 90 THEN '31-90' ELSE '91+' END AS bucket,
       w.reward_days
FROM aged a LEFT JOIN clean_rewards w ON a.referral_reward_id = w.id WHERE age_days > 7"""

REFERRER_PAYOUT_STATEMENT_SQL = f"""{REPORT_CTES_SQL},
earned AS (SELECT referrer_id, referral_id, {q.month_start('min(transaction_at)')} AS month, max(num_reward_days) AS days
           FROM report WHERE v1 AND referrer_id IS NOT NULL GROUP BY 1, 2),
monthly AS (SELECT referrer_id, month, count(*) AS earned_referrals, CAST(sum(days) AS BIGINT) AS reward_days FROM earned GROUP BY 1, 2)
SELECT m.referrer_id, m.month, (SELECT min(u.name) FROM clean_user_logs u WHERE u.user_id = m.referrer_id) AS referrer_name,
       m.earned_referrals, m.reward_days,
       CAST(COALESCE((SELECT sum(e.reward_days) FROM monthly e WHERE e.referrer_id = m.referrer_id AND e.month < m.month), 0) AS BIGINT) AS opening_balance,
       CAST((SELECT sum(e.reward_days) FROM monthly e WHERE e.referrer_id = m.referrer_id AND e.month <= m.month) AS BIGINT) AS closing_balance
FROM monthly m"""
