"""Analytics over audited report rows: verdict summaries, rule hits, club and channel funnels,
rankings, reward liabilities and review samples.

Every function takes the audited rows (:func:`rewardlens.plans.audit.audited_rows`),
so report columns and rule flags line up row by row without re-joining. Counts
of distinct referrals are grouped aggregations with map-side partial
aggregation; no group is collected into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.functions.clock import month_start
from rewardlens.functions.text import club_key
from rewardlens.operators.rules import holds, verdict, verdict_label
from rewardlens.operators.running import running_sum
from rewardlens.plans import sqlparts as q
from rewardlens.plans.audit import (
    AUDITED_CTES_SQL,
    REPORT_COLUMNS_SQL,
    RULES,
    SUCCESSFUL,
    earned_conditions_sql,
    earned_reward_conditions,
    invalid_rules,
    report_exprs,
    valid_rules,
)

FLAGS = [*RULES, "verdict"]


def report_with_flags(audited: DataFrame) -> DataFrame:
    """Report columns (without the row id) followed by v1..i6 and verdict of the same row."""
    return audited.select(*report_exprs(), *FLAGS)


def verdict_summary_by_status(audited: DataFrame) -> DataFrame:
    """Report rows and distinct referrals per (referral_status, verdict label)."""
    return (
        audited.groupBy("referral_status", verdict_label(F.col("verdict")).alias("verdict"))
        .agg(F.count(F.lit(1)).alias("report_rows"), F.count_distinct("referral_id").alias("referrals"))
    )


def rule_hit_counts(audited: DataFrame) -> DataFrame:
    """For each of the eight rules, the rows where it holds and their distinct referrals (zeros included)."""
    spark = audited.sparkSession
    hits = (
        audited.select("referral_id", F.explode(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES])).alias("rule"))
        .filter(F.col("rule").isNotNull())
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("referral_id").alias("referrals"))
    )
    names = spark.createDataFrame([(r,) for r in RULES], "rule string")
    return names.join(hits, "rule", "left").select(
        "rule", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("referrals", F.lit(0)).alias("referrals")
    )


def undecided_referral_reasons(audited: DataFrame, as_of: str | dt.date | None) -> DataFrame:
    """For each undecided row, the earned-reward conditions that are false or unknown, in rule order."""
    missing = F.array_compact(F.array(*[F.when(~holds(c), F.lit(name)) for name, c in earned_reward_conditions(as_of).items()]))
    return audited.filter(F.col("verdict").isNull()).select("referral_id", missing.alias("missing"))


def referrer_reward_summary(audited: DataFrame) -> DataFrame:
    """Per referrer (NULL as one group): row and referral counts, verdict counts and earned reward days."""
    v = F.col("verdict")
    # One row per referral first, so that the audited rows are built and shuffled once.
    per_referral = audited.groupBy("referrer_id", "referral_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(v).alias("_valid"),
        F.count_if(~v).alias("_invalid"),
        F.count_if(v.isNull()).alias("_undecided"),
        F.max(F.when(F.col("v1") & F.col("referral_id").isNotNull(), F.col("reward_days"))).alias("_days"),
    )
    return per_referral.groupBy("referrer_id").agg(
        F.sum("_rows").alias("report_rows"),
        F.count("referral_id").alias("referrals"),
        F.sum("_valid").alias("valid_rows"),
        F.sum("_invalid").alias("invalid_rows"),
        F.sum("_undecided").alias("undecided_rows"),
        F.coalesce(F.sum("_days"), F.lit(0)).cast("long").alias("earned_days"),
    )


def club_monthly_referrals(audited: DataFrame) -> DataFrame:
    """Per referrer home club and local referral month: referrals, successful ones and valid ones."""
    rid = F.col("referral_id")
    return (
        audited.filter(F.col("referral_at").isNotNull())
        .groupBy(F.col("homeclub").alias("referrer_homeclub"), month_start(F.col("referral_at")).alias("month"))
        .agg(
            F.count_distinct(rid).alias("referrals"),
            F.count_distinct(F.when(F.col("referral_status") == SUCCESSFUL, rid)).alias("successful"),
            F.count_distinct(F.when(F.col("verdict"), rid)).alias("valid"),
        )
    )


def source_category_monthly(audited: DataFrame) -> DataFrame:
    """Monthly funnel per referral source category: referrals, with a purchase, with a paid purchase."""
    rep = report_with_flags(audited)
    rid = F.col("referral_id")
    return (
        rep.filter(F.col("referral_at").isNotNull())
        .groupBy("referral_source_category", month_start(F.col("referral_at")).alias("month"))
        .agg(
            F.count_distinct(rid).alias("referrals"),
            F.count_distinct(F.when(F.col("transaction_id").isNotNull(), rid)).alias("with_transaction"),
            F.count_distinct(F.when(F.col("transaction_status") == "Paid", rid)).alias("paid"),
        )
    )


def top_referrers_monthly(audited: DataFrame, k: int = 10) -> DataFrame:
    """Each local month's best ``k`` referrers by valid referrals; ties at the boundary are kept."""
    per = (
        audited.filter(F.col("verdict") & F.col("referrer_id").isNotNull() & F.col("referral_at").isNotNull())
        .groupBy(month_start(F.col("referral_at")).alias("month"), "referrer_id")
        .agg(F.count_distinct("referral_id").alias("valid_referrals"))
    )
    ranked = per.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy(F.col("valid_referrals").desc())))
    return ranked.filter(F.col("rank") <= k).select("month", "referrer_id", "valid_referrals", F.col("rank").cast("int"))


def cross_year_month_matches(audited: DataFrame) -> DataFrame:
    """Rows that earned a reward only because the month test ignores the year."""
    return audited.filter(F.col("v1") & (F.year("transaction_at") != F.year("referral_at"))).select(
        "referral_id", "referral_at", "transaction_at"
    )


def deleted_referrers_with_grants(enriched: DataFrame) -> DataFrame:
    """Granted rewards whose referrer profile is marked deleted."""
    granted = (F.col("is_deleted") == F.lit(True)) & (F.col("is_reward_granted") == F.lit(True))
    return enriched.filter(granted).select("referrer_id", "referral_id", "reward_days").distinct()


def location_mismatch_referrals(audited: DataFrame) -> DataFrame:
    """Referrals whose purchase club differs from the referrer's home club (case and outer space ignored)."""
    home, place = F.col("homeclub"), F.col("transaction_location")
    return (
        audited.filter(home.isNotNull() & place.isNotNull() & (club_key(home) != club_key(place)))
        .select("referral_id", home.alias("referrer_homeclub"), place.alias("transaction_location"))
        .distinct()
    )


def club_flow_matrix(audited: DataFrame) -> DataFrame:
    """Distinct referrals from each referrer home club to each purchase club."""
    return (
        audited.filter(F.col("transaction_id").isNotNull())
        .groupBy(
            club_key(F.col("homeclub"), "UNKNOWN").alias("home_club"),
            club_key(F.col("transaction_location"), "UNKNOWN").alias("purchase_club"),
        )
        .agg(F.count_distinct("referral_id").alias("referrals"))
    )


def earned_referrals(audited: DataFrame) -> DataFrame:
    """Referrals that earned a reward: per (referrer, referral), the largest reward and first purchase time."""
    return (
        audited.filter(F.col("v1") & F.col("referrer_id").isNotNull())
        .groupBy("referrer_id", "referral_id")
        .agg(F.min("transaction_at").alias("earned_at"), F.max("reward_days").alias("reward_days"))
    )


def cumulative_reward_days_per_referrer(audited: DataFrame) -> DataFrame:
    """Running total of each referrer's earned reward days in time order (ties share a total)."""
    earned = earned_referrals(audited)
    out = running_sum(earned, "referrer_id", "earned_at", "reward_days", "cumulative_days")
    return out.select("referrer_id", "referral_id", "earned_at", "reward_days", F.col("cumulative_days").cast("long"))


def reward_days_liability_monthly(audited: DataFrame) -> DataFrame:
    """Reward days owed per local month of earning, with earned referrals and referrers."""
    return (
        earned_referrals(audited)
        .groupBy(month_start(F.col("earned_at")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("earned_referrals"),
            F.sum("reward_days").cast("long").alias("reward_days"),
            F.count_distinct("referrer_id").alias("referrers"),
        )
    )


def rolling_7day_referrals_per_club(audited: DataFrame) -> DataFrame:
    """Per home club and local day: referrals that day and distinct referrals over the trailing seven days."""
    daily = (
        audited.filter(F.col("referral_at").isNotNull())
        .select(F.col("homeclub").alias("referrer_homeclub"), F.to_date("referral_at").alias("day"), "referral_id")
        .distinct()
    )
    days = daily.groupBy("referrer_homeclub", "day").agg(F.count_distinct("referral_id").alias("day_referrals"))
    spread = daily.select(
        F.col("referrer_homeclub").alias("_club"),
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), 6))).alias("_day"),
        "referral_id",
    )
    trailing = spread.groupBy("_club", "_day").agg(F.count_distinct("referral_id").alias("referrals_7d"))
    out = days.join(trailing, days["referrer_homeclub"].eqNullSafe(trailing["_club"]) & (days["day"] == trailing["_day"]), "inner")
    return out.select("referrer_homeclub", "day", "day_referrals", "referrals_7d")


# Keep probabilities of the review sample by verdict.
REVIEW_RATES = {"valid": 0.01, "invalid": 0.05, "undecided": 0.10}


def sample_referrals_for_review(report: DataFrame, seed: int) -> DataFrame:
    """Repeatable stratified sample of report rows, heavier on invalid and undecided verdicts.

    Each row is kept independently: a hash of (seed, row id) gives a uniform
    number in [0, 1), compared with its verdict's rate. The same seed and data
    give the same sample on any cluster layout.
    """
    label = verdict_label(F.col("is_business_logic_valid"))
    uniform = F.xxhash64(F.lit(seed), F.col("referral_details_id")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    rate = F.when(label == "valid", REVIEW_RATES["valid"]).when(label == "invalid", REVIEW_RATES["invalid"]).otherwise(REVIEW_RATES["undecided"])
    return report.filter(uniform < rate).select("referral_details_id", "referral_id", label.alias("verdict"))


def verdict_change_between_dates(enriched: DataFrame, as_of_a: str | dt.date, as_of_b: str | dt.date) -> DataFrame:
    """How many rows move between verdict labels when the audit date changes from a to b."""
    invalid = invalid_rules()
    a = verdict_label(verdict(valid_rules(as_of_a), invalid))
    b = verdict_label(verdict(valid_rules(as_of_b), invalid))
    return enriched.groupBy(a.alias("verdict_a"), b.alias("verdict_b")).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------------------
# DuckDB statements.

REPORT_CTES_SQL = f"""{AUDITED_CTES_SQL},
report AS (SELECT {REPORT_COLUMNS_SQL}, v1, v2, i1, i2, i3, i4, i5, i6, verdict, is_deleted, is_reward_granted FROM audited)"""

VERDICT_SUMMARY_BY_STATUS_SQL = f"""{REPORT_CTES_SQL}
SELECT referral_status, {q.verdict_label('verdict')} AS verdict, count(*) AS report_rows,
       count(DISTINCT referral_id) AS referrals
FROM report GROUP BY 1, 2"""

RULE_HIT_COUNTS_SQL = f"""{REPORT_CTES_SQL}
""" + "\nUNION ALL\n".join(
    f"SELECT '{r}' AS rule, count(*) FILTER (WHERE {r}) AS \"rows\", count(DISTINCT referral_id) FILTER (WHERE {r}) AS referrals FROM report"
    for r in RULES
)

_MISSING_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN NOT COALESCE({expr}, FALSE) THEN '{name}' END" for name, expr in earned_conditions_sql("2025-01-01").items()
) + "], lambda x: x IS NOT NULL)"

UNDECIDED_REFERRAL_REASONS_SQL = f"""{AUDITED_CTES_SQL}
SELECT referral_id, {_MISSING_SQL} AS missing FROM audited WHERE verdict IS NULL"""

REFERRER_REWARD_SUMMARY_SQL = f"""{REPORT_CTES_SQL},
earned AS (SELECT referrer_id, sum(d) AS earned_days
           FROM (SELECT referrer_id, referral_id, max(num_reward_days) AS d FROM report
                 WHERE v1 AND referral_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
counts AS (SELECT referrer_id, count(*) AS report_rows, count(DISTINCT referral_id) AS referrals,
                  count(*) FILTER (WHERE is_business_logic_valid) AS valid_rows,
                  count(*) FILTER (WHERE NOT is_business_logic_valid) AS invalid_rows,
                  count(*) FILTER (WHERE is_business_logic_valid IS NULL) AS undecided_rows
           FROM report GROUP BY 1)
SELECT c.referrer_id, report_rows, referrals, valid_rows, invalid_rows, undecided_rows,
       CAST(COALESCE(e.earned_days, 0) AS BIGINT) AS earned_days
FROM counts c LEFT JOIN earned e ON c.referrer_id IS NOT DISTINCT FROM e.referrer_id"""

CLUB_MONTHLY_REFERRALS_SQL = f"""{REPORT_CTES_SQL}
SELECT referrer_homeclub, {q.month_start('referral_at')} AS month, count(DISTINCT referral_id) AS referrals,
       count(DISTINCT referral_id) FILTER (WHERE referral_status = 'Berhasil') AS successful,
       count(DISTINCT referral_id) FILTER (WHERE is_business_logic_valid) AS valid
FROM report WHERE referral_at IS NOT NULL GROUP BY 1, 2"""

SOURCE_CATEGORY_MONTHLY_SQL = f"""{REPORT_CTES_SQL}
SELECT referral_source_category, {q.month_start('referral_at')} AS month, count(DISTINCT referral_id) AS referrals,
       count(DISTINCT referral_id) FILTER (WHERE transaction_id IS NOT NULL) AS with_transaction,
       count(DISTINCT referral_id) FILTER (WHERE transaction_status = 'Paid') AS paid
FROM report WHERE referral_at IS NOT NULL GROUP BY 1, 2"""

TOP_REFERRERS_MONTHLY_SQL = f"""{REPORT_CTES_SQL},
per AS (SELECT {q.month_start('referral_at')} AS month, referrer_id, count(DISTINCT referral_id) AS valid_referrals
        FROM report WHERE is_business_logic_valid AND referrer_id IS NOT NULL AND referral_at IS NOT NULL GROUP BY 1, 2)
SELECT month, referrer_id, valid_referrals, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY month ORDER BY valid_referrals DESC) AS rank FROM per) WHERE rank <= 10"""

CROSS_YEAR_MONTH_MATCHES_SQL = f"""{REPORT_CTES_SQL}
SELECT referral_id, referral_at, transaction_at FROM report WHERE v1 AND year(transaction_at) <> year(referral_at)"""

DELETED_REFERRERS_WITH_GRANTS_SQL = f"""{AUDITED_CTES_SQL}
SELECT DISTINCT referrer_id, referral_id, reward_days FROM enriched WHERE is_deleted AND is_reward_granted"""

LOCATION_MISMATCH_REFERRALS_SQL = f"""{REPORT_CTES_SQL}
SELECT DISTINCT referral_id, referrer_homeclub, transaction_location FROM report
WHERE referrer_homeclub IS NOT NULL AND transaction_location IS NOT NULL
  AND {q.club('referrer_homeclub')} <> {q.club('transaction_location')}"""

CLUB_FLOW_MATRIX_SQL = f"""{REPORT_CTES_SQL}
SELECT {q.club('referrer_homeclub', 'UNKNOWN')} AS home_club, {q.club('transaction_location', 'UNKNOWN')} AS purchase_club,
       count(DISTINCT referral_id) AS referrals
FROM report WHERE transaction_id IS NOT NULL GROUP BY 1, 2"""

_EARNED_CTE_SQL = """earned AS (SELECT referrer_id, referral_id, min(transaction_at) AS earned_at, max(num_reward_days) AS reward_days
           FROM report WHERE v1 AND referrer_id IS NOT NULL GROUP BY 1, 2)"""

CUMULATIVE_REWARD_DAYS_PER_REFERRER_SQL = f"""{REPORT_CTES_SQL},
{_EARNED_CTE_SQL}
SELECT referrer_id, referral_id, earned_at, reward_days,
       CAST(sum(reward_days) OVER (PARTITION BY referrer_id ORDER BY earned_at
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_days
FROM earned"""

REWARD_DAYS_LIABILITY_MONTHLY_SQL = f"""{REPORT_CTES_SQL},
{_EARNED_CTE_SQL}
SELECT {q.month_start('earned_at')} AS month, count(*) AS earned_referrals, CAST(sum(reward_days) AS BIGINT) AS reward_days,
       count(DISTINCT referrer_id) AS referrers
FROM earned GROUP BY 1"""

ROLLING_7DAY_REFERRALS_PER_CLUB_SQL = f"""{REPORT_CTES_SQL},
daily AS (SELECT DISTINCT referrer_homeclub, CAST(referral_at AS DATE) AS day, referral_id FROM report WHERE referral_at IS NOT NULL),
days AS (SELECT referrer_homeclub, day, count(DISTINCT referral_id) AS day_referrals FROM daily GROUP BY 1, 2)
SELECT d.referrer_homeclub, d.day, d.day_referrals,
       (SELECT count(DISTINCT x.referral_id) FROM daily x
        WHERE x.referrer_homeclub IS NOT DISTINCT FROM d.referrer_homeclub AND x.day BETWEEN d.day - 6 AND d.day) AS referrals_7d
FROM days d"""


VERDICT_CHANGE_BETWEEN_DATES_SQL = f"""{AUDITED_CTES_SQL},
pairs AS (
  SELECT {q.verdict_label("CASE WHEN va1 OR v2 THEN TRUE WHEN i1 OR i2 OR i3 OR i4 OR i5 OR i6 THEN FALSE END")} AS verdict_a,
         {q.verdict_label('verdict')} AS verdict_b
  FROM (SELECT *, COALESCE(({' AND '.join(f'({c})' for c in earned_conditions_sql('2024-07-01').values())}), FALSE) AS va1 FROM audited))
SELECT verdict_a, verdict_b, count(*) AS "rows" FROM pairs GROUP BY 1, 2"""
