"""Analytics straight off the cleaned tables: phone numbers, duplicate and self referrals,
lead funnels, grant-log anomalies, purchase lags, cohorts and approximate dashboards.

Inputs are cleaned DataFrames (see :mod:`rewardlens.plans.clean`) or the
current referral state (:mod:`rewardlens.plans.state`). Joins are equi-joins
on the tables' keys; small per-key aggregates are computed before joining.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.functions.clock import HOME_ZONE, as_date, hours_between, month_start, to_local
from rewardlens.functions.phone import normalize_phone
from rewardlens.functions.text import club_key, unicode_name_key
from rewardlens.operators.lookup import lookup
from rewardlens.operators.row_id import ordered_positions
from rewardlens.plans import sqlparts as q
from rewardlens.plans.audit import LEAD_SOURCE, PENDING, SUCCESSFUL
from rewardlens.plans.clean import CLEAN_CTES_SQL
from rewardlens.plans.state import LATEST_STATE_CTES_SQL

# A grant written more than a week after the purchase counts as late.
LATE_GRANT_HOURS = 168


def _status_of(df: DataFrame, statuses: DataFrame) -> DataFrame:
    return lookup(df, statuses, "user_referral_status_id", "id", {"status": "description"})


def _reward_of(df: DataFrame, rewards: DataFrame) -> DataFrame:
    return lookup(df, rewards, "referral_reward_id", "id", {"reward_days": "reward_days"})


def phone_number_normalization(users: DataFrame, referrals: DataFrame) -> DataFrame:
    """Every distinct member and referee phone text with its international form."""
    members = users.select(F.lit("member").alias("source"), F.col("phone_number").alias("phone_text"))
    referees = referrals.select(F.lit("referee").alias("source"), F.col("referee_phone").alias("phone_text"))
    texts = members.unionByName(referees).filter(F.col("phone_text").isNotNull()).distinct()
    return texts.withColumn("normalized", normalize_phone(F.col("phone_text")))


def duplicate_transaction_claims(referrals: DataFrame) -> DataFrame:
    """Purchases claimed by two or more distinct referrals."""
    claims = referrals.filter(F.col("transaction_id").isNotNull() & F.col("referral_id").isNotNull())
    per = claims.groupBy("transaction_id").agg(
        F.count_distinct("referral_id").alias("referrals"),
        F.count_distinct("referrer_id").alias("referrers"),
        F.array_sort(F.collect_set("referral_id")).alias("referral_ids"),
    )
    return per.filter(F.col("referrals") >= 2)


def self_referral_suspects(referrals: DataFrame, users: DataFrame) -> DataFrame:
    """Referrals whose referee is the referrer, by id or by normalized phone number."""
    same_id = referrals.filter(F.col("referee_id") == F.col("referrer_id")).select(
        "referral_id", "referrer_id", F.lit("same_id").alias("reason")
    )
    phones = users.select(F.col("user_id").alias("_user"), normalize_phone(F.col("phone_number")).alias("_phone")).filter(
        F.col("_phone").isNotNull()
    )
    refs = referrals.withColumn("_referee_phone", normalize_phone(F.col("referee_phone"))).filter(F.col("_referee_phone").isNotNull())
    same_phone = refs.join(
        phones, (refs["referrer_id"] == phones["_user"]) & (refs["_referee_phone"] == phones["_phone"]), "left_semi"
    ).select("referral_id", "referrer_id", F.lit("same_phone").alias("reason"))
    return same_id.unionByName(same_phone).distinct()


def shared_referee_phones(referrals: DataFrame) -> DataFrame:
    """Normalized phone numbers used by two or more distinct referees."""
    rows = referrals.withColumn("phone", normalize_phone(F.col("referee_phone"))).filter(F.col("phone").isNotNull())
    per = rows.groupBy("phone").agg(
        F.count_distinct("referee_id").alias("referees"),
        F.count_distinct("referrer_id").alias("referrers"),
        F.count_distinct("referral_id").alias("referrals"),
    )
    return per.filter(F.col("referees") >= 2)


def repeat_referrer_referee_pairs(referrals: DataFrame) -> DataFrame:
    """Referrer and referee pairs with two or more distinct referrals, with first and last referral time."""
    pairs = referrals.filter(F.col("referrer_id").isNotNull() & F.col("referee_id").isNotNull())
    per = pairs.groupBy("referrer_id", "referee_id").agg(
        F.count_distinct("referral_id").alias("referrals"),
        F.min("referral_at").alias("first_referral_at"),
        F.max("referral_at").alias("last_referral_at"),
    )
    return per.filter(F.col("referrals") >= 2)


def lead_channel_conversion(leads: DataFrame, referrals: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per campaign channel: leads, leads that were referred, and leads whose referral succeeded."""
    lead_refs = referrals.filter((F.col("referral_source") == LEAD_SOURCE) & F.col("referee_id").isNotNull())
    lead_refs = _status_of(lead_refs, statuses)
    touched = lead_refs.groupBy(F.col("referee_id").alias("_lead")).agg(
        F.lit(True).alias("_referred"), F.max(F.col("status") == SUCCESSFUL).alias("_successful")
    )
    joined = leads.join(touched, leads["lead_id"] == touched["_lead"], "left")
    lid = F.col("lead_id")
    return joined.groupBy("source_category").agg(
        F.count_distinct(lid).alias("leads"),
        F.count_distinct(F.when(F.col("_referred"), lid)).alias("referred"),
        F.count_distinct(F.when(F.col("_successful"), lid)).alias("successful"),
    )


def lead_multi_channel_touch(lead_rows: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads seen in two or more channels, with the channel the audit credits and all channels."""
    per = (
        lead_rows.filter(F.col("lead_id").isNotNull() & F.col("source_category").isNotNull())
        .groupBy("lead_id")
        .agg(F.array_sort(F.collect_set("source_category")).alias("categories"))
        .filter(F.size("categories") >= 2)
    )
    credited = leads.select(F.col("lead_id").alias("_lead"), F.col("source_category").alias("credited"))
    return per.join(credited, per["lead_id"] == credited["_lead"], "left").select("lead_id", "credited", "categories")


def multi_profile_members(users: DataFrame) -> DataFrame:
    """Members with two or more profile rows, their home clubs and distinct expiry dates."""
    per = users.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.array_sort(F.collect_set("homeclub")).alias("homeclubs"),
        F.count_distinct("membership_expired_date").alias("expiry_dates"),
    )
    return per.filter(F.col("profiles") >= 2)


def reward_revocations(grant_rows: DataFrame) -> DataFrame:
    """Referrals whose reward was granted and later withdrawn in the grant log."""
    g = grant_rows.filter(F.col("user_referral_id").isNotNull() & F.col("created_at").isNotNull())
    granted = g.filter(F.col("is_reward_granted") == F.lit(True))
    withdrawn = g.filter(F.col("is_reward_granted") == F.lit(False))
    first = granted.groupBy("user_referral_id").agg(F.min("created_at").alias("first_grant_at"))
    revoked = (
        withdrawn.join(first, "user_referral_id")
        .filter(F.col("created_at") > F.col("first_grant_at"))
        .groupBy("user_referral_id", "first_grant_at")
        .agg(F.min("created_at").alias("revoked_at"))
    )
    regrants = (
        granted.join(revoked.select("user_referral_id", "revoked_at"), "user_referral_id")
        .filter(F.col("created_at") > F.col("revoked_at"))
        .select("user_referral_id")
        .distinct()
        .withColumn("regranted", F.lit(True))
    )
    return revoked.join(regrants, "user_referral_id", "left").select(
        "user_referral_id", "first_grant_at", "revoked_at", F.coalesce("regranted", F.lit(False)).alias("regranted")
    )


def successful_without_log(referrals: DataFrame, statuses: DataFrame, rewards: DataFrame, grant_rows: DataFrame) -> DataFrame:
    """Successful referrals with a positive reward and no grant-log row at all."""
    rows = _reward_of(_status_of(referrals, statuses), rewards)
    rows = rows.filter((F.col("status") == SUCCESSFUL) & (F.col("reward_days") > 0))
    logged = grant_rows.select(F.col("user_referral_id").alias("_rid")).filter(F.col("_rid").isNotNull())
    missing = rows.join(logged, rows["referral_id"] == logged["_rid"], "left_anti")
    return missing.select("referral_id", "referrer_id", "reward_days").distinct()


def logs_before_referral(grant_rows: DataFrame, referrals: DataFrame) -> DataFrame:
    """Grant-log rows written before the earliest time their referral was made."""
    made = referrals.filter(F.col("referral_at").isNotNull()).groupBy(F.col("referral_id").alias("_rid")).agg(
        F.min("referral_at").alias("referral_at")
    )
    rows = grant_rows.join(made, grant_rows["user_referral_id"] == made["_rid"]).filter(F.col("created_at") < F.col("referral_at"))
    return rows.select(
        "id", "user_referral_id", "created_at", "referral_at", hours_between(F.col("created_at"), F.col("referral_at")).alias("hours_before")
    )


def transaction_status_changes(purchases: DataFrame) -> DataFrame:
    """Purchases exported with two or more distinct statuses."""
    per = purchases.groupBy("transaction_id").agg(
        F.array_sort(F.collect_set("transaction_status")).alias("statuses"), F.count(F.lit(1)).alias("rows")
    )
    return per.filter(F.size("statuses") >= 2)


def _purchase_pairs(referrals: DataFrame, purchases: DataFrame) -> DataFrame:
    """Referral rows next to the purchase rows they claim (equal transaction_id)."""
    p = purchases.select(
        F.col("transaction_id").alias("_tid"),
        F.col("transaction_at").alias("purchase_at"),
        "transaction_at_local",
        "transaction_location",
        "transaction_status",
    )
    return referrals.join(p, referrals["transaction_id"] == p["_tid"])


def reward_grant_latency(referrals: DataFrame, grant_logs: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per UTC purchase month: grants, mean and max hours from purchase to grant, late and early grants."""
    granted = grant_logs.filter(F.col("is_reward_granted") == F.lit(True)).select(
        F.col("user_referral_id").alias("_rid"), "created_at"
    )
    rows = _purchase_pairs(referrals, purchases).join(granted, F.col("referral_id") == F.col("_rid"))
    grants = (
        rows.filter(F.col("purchase_at").isNotNull() & F.col("created_at").isNotNull())
        .select("referral_id", "transaction_id", F.col("purchase_at").alias("transaction_at"), "created_at")
        .distinct()
        .withColumn("_hours", hours_between(F.col("transaction_at"), F.col("created_at")))
    )
    return grants.groupBy(month_start(F.col("transaction_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("grants"),
        F.avg("_hours").alias("mean_hours"),
        F.max("_hours").alias("max_hours"),
        F.count_if(F.col("_hours") > LATE_GRANT_HOURS).alias("late_grants"),
        F.count_if(F.col("_hours") < 0).alias("early_grants"),
    )


def referrer_cohort_retention(referrals: DataFrame) -> DataFrame:
    """Referrer cohorts by UTC month of first referral and how many are active in each later month."""
    active = (
        referrals.filter(F.col("referrer_id").isNotNull() & F.col("referral_at").isNotNull())
        .select("referrer_id", month_start(F.col("referral_at")).alias("_month"))
        .distinct()
    )
    cohorts = active.groupBy("referrer_id").agg(F.min("_month").alias("cohort_month"))
    rows = active.join(cohorts, "referrer_id")
    return rows.groupBy("cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count_distinct("referrer_id").alias("active_referrers")
    )


def weekday_hour_heatmap(state: DataFrame) -> DataFrame:
    """Current referrals by local weekday (1 = Monday) and hour of day."""
    local = to_local(F.col("referral_at"), HOME_ZONE)
    weekday = ((F.dayofweek(local) + 5) % 7 + 1).cast("int")
    return (
        state.filter(F.col("referral_at").isNotNull())
        .groupBy(weekday.alias("weekday"), F.hour(local).cast("int").alias("hour"))
        .agg(F.count("referral_id").alias("referrals"))
    )


def time_to_status_update(state: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per current status: referrals, mean and max hours from creation to last update, updates before creation."""
    rows = _status_of(state.filter(F.col("referral_at").isNotNull() & F.col("updated_at").isNotNull()), statuses)
    rows = rows.withColumn("_hours", hours_between(F.col("referral_at"), F.col("updated_at")))
    return rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("referrals"),
        F.avg("_hours").alias("mean_hours"),
        F.max("_hours").alias("max_hours"),
        F.count_if(F.col("_hours") < 0).alias("updated_before_referral"),
    )


def unclaimed_transactions_monthly(purchases: DataFrame, referrals: DataFrame) -> DataFrame:
    """Purchases no referral claims, per UTC month and status."""
    claimed = referrals.select(F.col("transaction_id").alias("_tid")).filter(F.col("_tid").isNotNull())
    unclaimed = purchases.join(claimed, purchases["transaction_id"] == claimed["_tid"], "left_anti")
    return unclaimed.groupBy(month_start(F.col("transaction_at")).alias("month"), "transaction_status").agg(
        F.count_distinct("transaction_id").alias("transactions")
    )


def status_reward_matrix(state: DataFrame, statuses: DataFrame, rewards: DataFrame) -> DataFrame:
    """Current referrals cross-counted by status and reward days."""
    rows = _reward_of(_status_of(state, statuses), rewards)
    return rows.groupBy("status", "reward_days").agg(F.count(F.lit(1)).alias("referrals"))


def _age_bucket(age: Column) -> Column:
    return (
        F.when(age < 0, "future")
        .when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .when(age <= 90, "31-90")
        .otherwise("91+")
    )


def pending_referral_aging(state: DataFrame, statuses: DataFrame, as_of: str | dt.date | None) -> DataFrame:
    """Pending referrals by age on ``as_of``, in buckets, with the oldest referral time."""
    rows = _status_of(state, statuses).filter((F.col("status") == PENDING) & F.col("referral_at").isNotNull())
    age = F.datediff(as_date(as_of), F.to_date("referral_at"))
    return rows.groupBy(_age_bucket(age).alias("bucket")).agg(
        F.count(F.lit(1)).alias("referrals"), F.min("referral_at").alias("oldest_referral_at")
    )


def expiring_referrers_with_pending(state: DataFrame, statuses: DataFrame, users: DataFrame, as_of: str | dt.date | None, days: int = 30) -> DataFrame:
    """Members whose membership ends within ``days`` of ``as_of`` and who still have pending referrals."""
    start = as_date(as_of)
    pending = (
        _status_of(state, statuses)
        .filter((F.col("status") == PENDING) & F.col("referrer_id").isNotNull())
        .groupBy("referrer_id")
        .agg(F.count_distinct("referral_id").alias("pending"))
    )
    ending = users.filter(
        F.col("membership_expired_date").between(start, F.date_add(start, days)) & ~F.coalesce(F.col("is_deleted"), F.lit(False))
    )
    expiring = ending.groupBy(F.col("user_id").alias("referrer_id")).agg(F.max("membership_expired_date").alias("expires_on"))
    return pending.join(expiring, "referrer_id").select("referrer_id", "expires_on", "pending")


def referees_became_members(referrals: DataFrame, users: DataFrame) -> DataFrame:
    """Per referrer with at least one referee who became a member: distinct referees and member referees."""
    pairs = referrals.filter(F.col("referrer_id").isNotNull() & F.col("referee_id").isNotNull()).select("referrer_id", "referee_id").distinct()
    members = users.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("_member")).distinct().withColumn("_is", F.lit(True))
    flagged = pairs.join(members, pairs["referee_id"] == members["_member"], "left")
    per = flagged.groupBy("referrer_id").agg(F.count(F.lit(1)).alias("referees"), F.count_if(F.col("_is")).alias("member_referees"))
    return per.filter(F.col("member_referees") >= 1)


def lag_pairs(referrals: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct referral and purchase pairs with both UTC times, the lag in hours and the purchase club."""
    rows = _purchase_pairs(referrals, purchases).filter(F.col("referral_at").isNotNull() & F.col("purchase_at").isNotNull())
    pairs = rows.select(
        "referral_id",
        "transaction_id",
        "referral_at",
        F.col("purchase_at").alias("transaction_at"),
        club_key(F.col("transaction_location"), "UNKNOWN").alias("purchase_club"),
    ).distinct()
    return pairs.withColumn("lag", hours_between(F.col("referral_at"), F.col("transaction_at")))


def exact_quantiles(df: DataFrame, value: str, group: str, quantiles: dict[str, float]) -> DataFrame:
    """Per group, the value at position ceil(q * n) of the ascending order, for each named q.

    Positions come from :func:`rewardlens.operators.row_id.ordered_positions`, so
    a group holding a large share of the rows is still spread over many tasks.
    """
    sizes = df.groupBy(F.col(group).alias("_g")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = ordered_positions(df.select(group, value), order_by=[value], partition_by=[group])
    ranked = ranked.join(sizes, ranked[group].eqNullSafe(sizes["_g"]))
    picks = []
    for name, q in quantiles.items():
        target = F.ceil(F.col("_n") * F.lit(q)) - 1
        covers = (F.col("_first") <= target) & (target < F.col("_first") + F.col("_copies"))
        picks.append(F.max(F.when(covers, F.col(value))).alias(name))
    return ranked.groupBy(group).agg(*picks)


def referral_to_purchase_lag(referrals: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per purchase club: pairs, negative lags, exact median and 90th percentile and mean lag in hours."""
    pairs = lag_pairs(referrals, purchases)
    stats = pairs.groupBy("purchase_club").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("lag") < 0).alias("negative"), F.avg("lag").alias("mean_hours")
    )
    points = exact_quantiles(pairs, "lag", "purchase_club", {"median_hours": 0.5, "p90_hours": 0.9})
    return stats.join(points, "purchase_club").select("purchase_club", "pairs", "negative", "median_hours", "p90_hours", "mean_hours")


# Accuracy of the approximate quantiles: rank error at most pairs / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the approximate distinct counts.
DISTINCT_RSD = 0.01


def approx_lag_quantiles(referrals: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per purchase club: exact pair count and approximate median and 90th percentile lag (mergeable sketches)."""
    per = lag_pairs(referrals, purchases).groupBy("purchase_club").agg(
        F.count(F.lit(1)).alias("pairs"), F.percentile_approx("lag", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q")
    )
    return per.select("purchase_club", "pairs", F.col("_q")[0].alias("approx_median"), F.col("_q")[1].alias("approx_p90"))


def approx_distinct_referees_per_club(referrals: DataFrame, users: DataFrame) -> DataFrame:
    """Approximate distinct referees per referrer home club (HyperLogLog++ sketches)."""
    rows = lookup(referrals, users, "referrer_id", "user_id", {"homeclub": "homeclub"})
    return rows.groupBy("homeclub").agg(F.approx_count_distinct("referee_id", DISTINCT_RSD).cast("double").alias("approx_referees"))


def heavy_hitter_referrers(state: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Referrers holding at least ``min_share`` of all current referrals.

    One aggregation pass (counts combine map-side, so a hot referrer never lands
    whole in one task); the total comes from the per-referrer counts, a one-row
    table joined back by broadcast.
    """
    counts = state.filter(F.col("referrer_id").isNotNull()).groupBy("referrer_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total")).withColumn("_one", F.lit(0))
    shares = counts.withColumn("_one", F.lit(0)).join(F.broadcast(total), "_one")
    shares = shares.select("referrer_id", (F.col("_n") / F.col("_total")).alias("approx_share"))
    return shares.filter(F.col("approx_share") >= min_share)


def zone_order_inversions(referrals: DataFrame, purchases: DataFrame) -> DataFrame:
    """Referral and purchase pairs whose order differs between true instants and the compared local clocks."""

    def order(a: Column, b: Column) -> Column:
        return F.when(a < b, "before").when(a == b, "same").otherwise("after")

    rows = _purchase_pairs(referrals, purchases).filter(
        F.col("referral_at").isNotNull() & F.col("purchase_at").isNotNull() & F.col("transaction_at_local").isNotNull()
    )
    rows = rows.select(
        "referral_id",
        "transaction_id",
        "referral_at",
        F.col("purchase_at").alias("transaction_at"),
        order(F.col("purchase_at"), F.col("referral_at")).alias("utc_order"),
        order(F.col("transaction_at_local"), to_local(F.col("referral_at"), HOME_ZONE)).alias("local_order"),
    )
    return rows.filter(F.col("utc_order") != F.col("local_order")).distinct()


def referee_entity_resolution(referrals: DataFrame) -> DataFrame:
    """Groups of referee ids sharing a normalized name and phone number."""
    keyed = referrals.select(
        unicode_name_key(F.col("referee_name")).alias("name_key"), normalize_phone(F.col("referee_phone")).alias("phone"), "referee_id"
    ).filter(F.col("name_key").isNotNull() & F.col("phone").isNotNull() & F.col("referee_id").isNotNull())
    per = keyed.distinct().groupBy("name_key", "phone").agg(F.array_sort(F.collect_set("referee_id")).alias("referee_ids"))
    return per.filter(F.size("referee_ids") >= 2)


# ---------------------------------------------------------------------------
# DuckDB statements.

PHONE_NUMBER_NORMALIZATION_SQL = f"""{CLEAN_CTES_SQL}
SELECT source, phone_text, {q.phone('phone_text')} AS normalized FROM (
  SELECT DISTINCT * FROM (
    SELECT 'member' AS source, phone_number AS phone_text FROM clean_user_logs
    UNION ALL SELECT 'referee', referee_phone FROM clean_user_referrals) WHERE phone_text IS NOT NULL)"""

DUPLICATE_TRANSACTION_CLAIMS_SQL = f"""{CLEAN_CTES_SQL}
SELECT transaction_id, count(DISTINCT referral_id) AS referrals, count(DISTINCT referrer_id) AS referrers,
       list_sort(list_distinct(list(referral_id))) AS referral_ids
FROM clean_user_referrals WHERE transaction_id IS NOT NULL AND referral_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT referral_id) >= 2"""

SELF_REFERRAL_SUSPECTS_SQL = f"""{CLEAN_CTES_SQL}
SELECT DISTINCT * FROM (
  SELECT referral_id, referrer_id, 'same_id' AS reason FROM clean_user_referrals WHERE referee_id = referrer_id
  UNION ALL
  SELECT r.referral_id, r.referrer_id, 'same_phone' FROM clean_user_referrals r
  JOIN clean_user_logs u ON u.user_id = r.referrer_id AND {q.phone('u.phone_number')} = {q.phone('r.referee_phone')})"""

SHARED_REFEREE_PHONES_SQL = f"""{CLEAN_CTES_SQL}
SELECT phone, count(DISTINCT referee_id) AS referees, count(DISTINCT referrer_id) AS referrers,
       count(DISTINCT referral_id) AS referrals
FROM (SELECT *, {q.phone('referee_phone')} AS phone FROM clean_user_referrals) WHERE phone IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT referee_id) >= 2"""

REPEAT_REFERRER_REFEREE_PAIRS_SQL = f"""{CLEAN_CTES_SQL}
SELECT referrer_id, referee_id, count(DISTINCT referral_id) AS referrals, min(referral_at) AS first_referral_at,
       max(referral_at) AS last_referral_at
FROM clean_user_referrals WHERE referrer_id IS NOT NULL AND referee_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT referral_id) >= 2"""

LEAD_CHANNEL_CONVERSION_SQL = f"""{CLEAN_CTES_SQL},
lead_refs AS (SELECT r.referee_id, s.description FROM clean_user_referrals r
              LEFT JOIN clean_statuses s ON r.user_referral_status_id = s.id
              WHERE r.referral_source = 'Lead' AND r.referee_id IS NOT NULL)
SELECT l.source_category, count(DISTINCT l.lead_id) AS leads,
       count(DISTINCT l.lead_id) FILTER (WHERE l.lead_id IN (SELECT referee_id FROM lead_refs)) AS referred,
       count(DISTINCT l.lead_id) FILTER (WHERE l.lead_id IN (SELECT referee_id FROM lead_refs WHERE description = 'Berhasil')) AS successful
FROM clean_lead_log l GROUP BY 1"""

LEAD_MULTI_CHANNEL_TOUCH_SQL = f"""{CLEAN_CTES_SQL},
per AS (SELECT lead_id, list_sort(list_distinct(list(source_category))) AS categories FROM lead_rows
        WHERE lead_id IS NOT NULL AND source_category IS NOT NULL GROUP BY 1 HAVING count(DISTINCT source_category) >= 2)
SELECT p.lead_id, c.source_category AS credited, p.categories FROM per p LEFT JOIN clean_lead_log c ON p.lead_id = c.lead_id"""

MULTI_PROFILE_MEMBERS_SQL = f"""{CLEAN_CTES_SQL}
SELECT user_id, count(*) AS profiles, list_sort(list_distinct(list(homeclub))) AS homeclubs,
       count(DISTINCT membership_expired_date) AS expiry_dates
FROM clean_user_logs WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

REWARD_REVOCATIONS_SQL = f"""{CLEAN_CTES_SQL},
g AS (SELECT * FROM grant_log_rows WHERE user_referral_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT user_referral_id, min(created_at) AS first_grant_at FROM g WHERE is_reward_granted GROUP BY 1),
r AS (SELECT f.user_referral_id, f.first_grant_at, min(g.created_at) AS revoked_at FROM f
      JOIN g ON g.user_referral_id = f.user_referral_id AND g.is_reward_granted = FALSE AND g.created_at > f.first_grant_at
      GROUP BY 1, 2)
SELECT r.*, EXISTS (SELECT 1 FROM g WHERE g.user_referral_id = r.user_referral_id AND g.is_reward_granted
                    AND g.created_at > r.revoked_at) AS regranted
FROM r"""

SUCCESSFUL_WITHOUT_LOG_SQL = f"""{CLEAN_CTES_SQL}
SELECT DISTINCT r.referral_id, r.referrer_id, w.reward_days FROM clean_user_referrals r
LEFT JOIN clean_statuses s ON r.user_referral_status_id = s.id
LEFT JOIN clean_rewards w ON r.referral_reward_id = w.id
WHERE s.description = 'Berhasil' AND w.reward_days > 0
  AND NOT EXISTS (SELECT 1 FROM grant_log_rows g WHERE g.user_referral_id = r.referral_id)"""

LOGS_BEFORE_REFERRAL_SQL = f"""{CLEAN_CTES_SQL},
made AS (SELECT referral_id, min(referral_at) AS referral_at FROM clean_user_referrals WHERE referral_at IS NOT NULL GROUP BY 1)
SELECT g.id, g.user_referral_id, g.created_at, m.referral_at, {q.hours('g.created_at', 'm.referral_at')} AS hours_before
FROM grant_log_rows g JOIN made m ON g.user_referral_id = m.referral_id WHERE g.created_at < m.referral_at"""

TRANSACTION_STATUS_CHANGES_SQL = f"""{CLEAN_CTES_SQL}
SELECT transaction_id, list_sort(list_distinct(list(transaction_status) FILTER (WHERE transaction_status IS NOT NULL))) AS statuses,
       count(*) AS "rows"
FROM clean_paid_transactions GROUP BY 1 HAVING count(DISTINCT transaction_status) >= 2"""

REWARD_GRANT_LATENCY_SQL = f"""{CLEAN_CTES_SQL},
grants AS (SELECT DISTINCT r.referral_id, r.transaction_id, t.transaction_at, l.created_at
           FROM clean_user_referrals r
           JOIN clean_user_referral_logs l ON l.user_referral_id = r.referral_id AND l.is_reward_granted
           JOIN clean_paid_transactions t ON t.transaction_id = r.transaction_id
           WHERE t.transaction_at IS NOT NULL AND l.created_at IS NOT NULL),
h AS (SELECT *, {q.hours('transaction_at', 'created_at')} AS hours FROM grants)
SELECT {q.month_start('transaction_at')} AS month, count(*) AS grants, avg(hours) AS mean_hours, max(hours) AS max_hours,
       count(*) FILTER (WHERE hours > {LATE_GRANT_HOURS}) AS late_grants, count(*) FILTER (WHERE hours < 0) AS early_grants
FROM h GROUP BY 1"""

REFERRER_COHORT_RETENTION_SQL = f"""{CLEAN_CTES_SQL},
active AS (SELECT DISTINCT referrer_id, {q.month_start('referral_at')} AS month FROM clean_user_referrals
           WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL),
cohorts AS (SELECT referrer_id, min(month) AS cohort_month FROM active GROUP BY 1)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(DISTINCT a.referrer_id) AS active_referrers
FROM active a JOIN cohorts c USING (referrer_id) GROUP BY 1, 2"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""{LATEST_STATE_CTES_SQL}
SELECT CAST(isodow({q.to_local('referral_at')}) AS INTEGER) AS weekday, CAST(hour({q.to_local('referral_at')}) AS INTEGER) AS hour,
       count(referral_id) AS referrals
FROM latest_referral_state WHERE referral_at IS NOT NULL GROUP BY 1, 2"""

TIME_TO_STATUS_UPDATE_SQL = f"""{LATEST_STATE_CTES_SQL},
h AS (SELECT s.description AS status, {q.hours('l.referral_at', 'l.updated_at')} AS hours FROM latest_referral_state l
      LEFT JOIN clean_statuses s ON l.user_referral_status_id = s.id
      WHERE l.referral_at IS NOT NULL AND l.updated_at IS NOT NULL)
SELECT status, count(*) AS referrals, avg(hours) AS mean_hours, max(hours) AS max_hours,
       count(*) FILTER (WHERE hours < 0) AS updated_before_referral
FROM h GROUP BY 1"""

UNCLAIMED_TRANSACTIONS_MONTHLY_SQL = f"""{CLEAN_CTES_SQL}
SELECT {q.month_start('transaction_at')} AS month, transaction_status, count(DISTINCT transaction_id) AS transactions
FROM clean_paid_transactions t
WHERE NOT EXISTS (SELECT 1 FROM clean_user_referrals r WHERE r.transaction_id = t.transaction_id)
GROUP BY 1, 2"""

STATUS_REWARD_MATRIX_SQL = f"""{LATEST_STATE_CTES_SQL}
SELECT s.description AS status, w.reward_days, count(*) AS referrals FROM latest_referral_state l
LEFT JOIN clean_statuses s ON l.user_referral_status_id = s.id
LEFT JOIN clean_rewards w ON l.referral_reward_id = w.id
GROUP BY 1, 2"""

PENDING_REFERRAL_AGING_SQL = f"""{LATEST_STATE_CTES_SQL},
p AS (SELECT l.referral_at, DATE '2025-01-01' - CAST(l.referral_at AS DATE) AS age FROM latest_referral_state l
      JOIN clean_statuses s ON l.user_referral_status_id = s.id
      WHERE s.description = 'Menunggu' AND l.referral_at IS NOT NULL)
SELECT CASE WHEN age < 0 THEN 'future' WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
            ELSE '91+' END AS bucket, count(*) AS referrals, min(referral_at) AS oldest_referral_at
FROM p GROUP BY 1"""

EXPIRING_REFERRERS_WITH_PENDING_SQL = f"""{LATEST_STATE_CTES_SQL},
pending AS (SELECT l.referrer_id, count(DISTINCT l.referral_id) AS pending FROM latest_referral_state l
            JOIN clean_statuses s ON l.user_referral_status_id = s.id
            WHERE s.description = 'Menunggu' AND l.referrer_id IS NOT NULL GROUP BY 1),
expiring AS (SELECT user_id AS referrer_id, max(membership_expired_date) AS expires_on FROM clean_user_logs
             WHERE membership_expired_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-01' + 30
               AND is_deleted IS NOT TRUE GROUP BY 1)
SELECT referrer_id, e.expires_on, p.pending FROM pending p JOIN expiring e USING (referrer_id)"""

REFEREES_BECAME_MEMBERS_SQL = f"""{CLEAN_CTES_SQL},
pairs AS (SELECT DISTINCT referrer_id, referee_id FROM clean_user_referrals WHERE referrer_id IS NOT NULL AND referee_id IS NOT NULL)
SELECT referrer_id, count(*) AS referees,
       count(*) FILTER (WHERE referee_id IN (SELECT user_id FROM clean_user_logs WHERE user_id IS NOT NULL)) AS member_referees
FROM pairs GROUP BY 1 HAVING member_referees >= 1"""

_LAG_PAIRS_SQL = f"""lag_pairs AS (
  SELECT *, {q.hours('referral_at', 'transaction_at')} AS lag FROM (
    SELECT DISTINCT r.referral_id, r.transaction_id, r.referral_at, t.transaction_at,
           {q.club('t.transaction_location', 'UNKNOWN')} AS purchase_club
    FROM clean_user_referrals r JOIN clean_paid_transactions t ON r.transaction_id = t.transaction_id
    WHERE r.referral_at IS NOT NULL AND t.transaction_at IS NOT NULL))"""

REFERRAL_TO_PURCHASE_LAG_SQL = f"""{CLEAN_CTES_SQL},
{_LAG_PAIRS_SQL},
ranked AS (SELECT purchase_club, lag, row_number() OVER (PARTITION BY purchase_club ORDER BY lag) AS pos,
                  count(*) OVER (PARTITION BY purchase_club) AS n FROM lag_pairs)
SELECT purchase_club, max(n) AS pairs, count(*) FILTER (WHERE lag < 0) AS negative,
       max(lag) FILTER (WHERE pos = CAST(ceil(n * 0.5) AS BIGINT)) AS median_hours,
       max(lag) FILTER (WHERE pos = CAST(ceil(n * 0.9) AS BIGINT)) AS p90_hours, avg(lag) AS mean_hours
FROM ranked GROUP BY 1"""

ZONE_ORDER_INVERSIONS_SQL = f"""{CLEAN_CTES_SQL},
p AS (SELECT r.referral_id, r.transaction_id, r.referral_at, t.transaction_at,
             CASE WHEN t.transaction_at < r.referral_at THEN 'before' WHEN t.transaction_at = r.referral_at THEN 'same' ELSE 'after' END AS utc_order,
             CASE WHEN t.transaction_at_local < {q.to_local('r.referral_at')} THEN 'before'
                  WHEN t.transaction_at_local = {q.to_local('r.referral_at')} THEN 'same' ELSE 'after' END AS local_order
      FROM clean_user_referrals r JOIN clean_paid_transactions t ON r.transaction_id = t.transaction_id
      WHERE r.referral_at IS NOT NULL AND t.transaction_at IS NOT NULL AND t.transaction_at_local IS NOT NULL)
SELECT DISTINCT * FROM p WHERE utc_order <> local_order"""
