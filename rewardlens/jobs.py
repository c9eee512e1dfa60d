"""Runnable jobs: each reads the raw exports under a prefix and returns a DataFrame.

Every job has the signature ``job(spark, prefix, ...)``; ``prefix`` is the
folder (local path or object-store URI) holding ``<table>.parquet`` exports.
Audit-dependent jobs take ``as_of``; it defaults to a fixed audit date so that
reruns are repeatable, and ``None`` means today.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.plans import anydate, audit, clean, delivery, erasure, graphs, history, ledger, models, pastaudits, payouts, quality, referrals
from rewardlens.plans import refresh, reports, sharing
from rewardlens.plans import state as state_plans
from rewardlens.sources.bucketed import store_bucketed, stored_tables
from rewardlens.sources.tables import CSV_READ_OPTIONS, TABLE_NAMES, read_table, table_path, write_csv, write_read_csv
from rewardlens.streaming import referral_streams as streams
from rewardlens.sources.versioned import latest_commit, new_run_folder, publish, read_current, work_root

# Default audit date for the jobs below; pass as_of=None to judge as of today.
AUDIT_DATE = "2025-01-01"

AsOf = str | dt.date | None


def _raw(spark: SparkSession, prefix: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, prefix, n) for n in names}


def _all_raw(spark: SparkSession, prefix: str) -> dict[str, DataFrame]:
    return _raw(spark, prefix, *TABLE_NAMES)


# ---------------------------------------------------------------- cleaning


def clean_user_referrals(spark: SparkSession, prefix: str) -> DataFrame:
    """Distinct raw referral rows, text cleaned, referral and update times parsed to UTC."""
    return clean.clean_user_referrals(read_table(spark, prefix, "user_referrals"))


def clean_user_referral_logs(spark: SparkSession, prefix: str) -> DataFrame:
    """The latest grant-log rows of each referral, ties kept (NULL times count as oldest)."""
    return clean.clean_user_referral_logs(read_table(spark, prefix, "user_referral_logs"))


def clean_user_logs(spark: SparkSession, prefix: str) -> DataFrame:
    """Member profile versions: copies under a new id dropped, text cleaned, club upper-cased."""
    return clean.clean_user_logs(read_table(spark, prefix, "user_logs"))


def clean_paid_transactions(spark: SparkSession, prefix: str) -> DataFrame:
    """Distinct purchases, cleaned, wording title-cased, with the purchase's local clock time."""
    return clean.clean_paid_transactions(read_table(spark, prefix, "paid_transactions"))


def clean_lead_log(spark: SparkSession, prefix: str) -> DataFrame:
    """One row per cleaned lead_id: the row with the smallest id."""
    return clean.clean_lead_log(read_table(spark, prefix, "lead_log"))


def reward_and_status_lookups(spark: SparkSession, prefix: str) -> DataFrame:
    """Both lookup tables as one list of (kind, id, label, reward_days), one row per distinct triple."""
    return clean.reward_and_status_lookups(read_table(spark, prefix, "user_referral_statuses"), read_table(spark, prefix, "referral_rewards"))


# ---------------------------------------------------------------- audit


def enriched(spark: SparkSession, prefix: str) -> DataFrame:
    """The wide joined referral row (see :func:`rewardlens.plans.audit.enrich_referrals`)."""
    return audit.enrich_referrals(audit.clean_all(_all_raw(spark, prefix)))


def enrich_referrals(spark: SparkSession, prefix: str) -> DataFrame:
    """Each cleaned referral with its latest grant rows, referrer profile, status, reward, purchase and lead."""
    return enriched(spark, prefix)


def audited(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Enriched rows with the eight rule flags and the verdict."""
    return audit.audited_rows(enriched(spark, prefix), as_of)


def referral_rule_flags(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """referral_id, the eight rule flags and the verdict, one row per enriched row."""
    return audit.referral_rule_flags(enriched(spark, prefix), as_of)


def referral_audit_report(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """The 22-column audit report: one row per enriched row."""
    return audit.referral_report(enriched(spark, prefix), as_of)


# ---------------------------------------------------------------- current state


def _table_root(spark: SparkSession, name: str, root: str | None) -> str:
    return root if root is not None else new_run_folder(work_root(spark), name)


def latest_referral_state(spark: SparkSession, prefix: str, table_root: str | None = None) -> DataFrame:
    """Current row per referral, published as a table keyed by referral_id and read back.

    ``table_root`` defaults to a new folder under the session's checkpoint folder.
    """
    root = _table_root(spark, "latest_referral_state", table_root)
    state = state_plans.latest_referral_state(clean.clean_user_referrals(read_table(spark, prefix, "user_referrals")))
    publish(state, root, cluster_by="referral_id")
    return read_current(spark, root)


# Updates before this instant (UTC) form the base load; later ones arrive as the delta.
DELTA_CUTOFF = dt.datetime(2025, 1, 1)


def merge_referral_delta(
    spark: SparkSession, prefix: str, table_root: str | None = None, cutoff: dt.datetime = DELTA_CUTOFF
) -> DataFrame:
    """Load the referrals updated before ``cutoff`` into a keyed table, then upsert the rest.

    The base becomes the first version of an empty table; a table that has a version already takes it as
    another delta. So running the job again, also after a stop part way, never takes a referral away.
    """
    root = _table_root(spark, "merge_referral_delta", table_root)
    rows = clean.clean_user_referrals(read_table(spark, prefix, "user_referrals"))
    base, delta = state_plans.split_by_update(rows, cutoff)
    if latest_commit(spark, root) is None:
        state_plans.publish_state(base, root)
    else:
        state_plans.merge_delta(spark, root, base)
    state_plans.merge_delta(spark, root, delta)
    return read_current(spark, root)


def _latest_state(spark: SparkSession, prefix: str) -> DataFrame:
    return state_plans.current_rows(clean.clean_user_referrals(read_table(spark, prefix, "user_referrals")))


def referrer_profile_at_referral(spark: SparkSession, prefix: str) -> DataFrame:
    """The profile that each current referral's referrer had when the referral was made."""
    return history.referrer_profile_at_referral(_latest_state(spark, prefix), read_table(spark, prefix, "user_logs"), read_table(spark, prefix, "user_log_times"))


# ---------------------------------------------------------------- report analytics


def verdict_summary_by_status(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Report rows and distinct referrals per (referral_status, verdict label)."""
    return reports.verdict_summary_by_status(audited(spark, prefix, as_of))


def rule_hit_counts(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """For each of the eight rules, the rows where it holds and their distinct referrals (zeros included)."""
    return reports.rule_hit_counts(audited(spark, prefix, as_of))


def undecided_referral_reasons(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """For each undecided row, the earned-reward conditions that are false or unknown, in rule order."""
    return reports.undecided_referral_reasons(audited(spark, prefix, as_of), as_of)


def referrer_reward_summary(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Per referrer (NULL as one group): row and referral counts, verdict counts and earned reward days."""
    return reports.referrer_reward_summary(audited(spark, prefix, as_of))


def club_monthly_referrals(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Per referrer home club and local referral month: referrals, successful ones and valid ones."""
    return reports.club_monthly_referrals(audited(spark, prefix, as_of))


def source_category_monthly(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Monthly funnel per referral source category: referrals, with a purchase, with a paid purchase."""
    return reports.source_category_monthly(audited(spark, prefix, as_of))


def top_referrers_monthly(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Each local month's best ``k`` referrers by valid referrals; ties at the boundary are kept."""
    return reports.top_referrers_monthly(audited(spark, prefix, as_of))


def cross_year_month_matches(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Rows that earned a reward only because the month test ignores the year."""
    return reports.cross_year_month_matches(audited(spark, prefix, as_of))


def deleted_referrers_with_grants(spark: SparkSession, prefix: str) -> DataFrame:
    """Granted rewards whose referrer profile is marked deleted."""
    return reports.deleted_referrers_with_grants(enriched(spark, prefix))


def location_mismatch_referrals(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Referrals whose purchase club differs from the referrer's home club (case and outer space ignored)."""
    return reports.location_mismatch_referrals(audited(spark, prefix, as_of))


def club_flow_matrix(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Distinct referrals from each referrer home club to each purchase club."""
    return reports.club_flow_matrix(audited(spark, prefix, as_of))


def cumulative_reward_days_per_referrer(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Running total of each referrer's earned reward days in time order (ties share a total)."""
    return reports.cumulative_reward_days_per_referrer(audited(spark, prefix, as_of))


def reward_days_liability_monthly(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Reward days owed per local month of earning, with earned referrals and referrers."""
    return reports.reward_days_liability_monthly(audited(spark, prefix, as_of))


def rolling_7day_referrals_per_club(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Per home club and local day: referrals that day and distinct referrals over the trailing seven days."""
    return reports.rolling_7day_referrals_per_club(audited(spark, prefix, as_of))


# Seed of the review sample; change it to draw a different, equally repeatable sample.
REVIEW_SEED = 20250101


def sample_referrals_for_review(spark: SparkSession, prefix: str, seed: int = REVIEW_SEED, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Repeatable stratified sample of report rows, heavier on invalid and undecided verdicts."""
    return reports.sample_referrals_for_review(referral_audit_report(spark, prefix, as_of), seed)


def verdict_change_between_dates(
    spark: SparkSession, prefix: str, as_of_a: AsOf = "2024-07-01", as_of_b: AsOf = AUDIT_DATE
) -> DataFrame:
    """How many rows move between verdict labels when the audit date changes from a to b."""
    return reports.verdict_change_between_dates(enriched(spark, prefix), as_of_a, as_of_b)


def refresh_audit_report(
    spark: SparkSession, prefix: str, table_root: str | None = None, cutoff: dt.datetime = DELTA_CUTOFF, as_of: AsOf = AUDIT_DATE
) -> DataFrame:
    """Store the report over the rows before ``cutoff``, bring it up to date, and return the changed verdicts.

    Each run publishes both reports as new versions of one table, so the job can run again with other rows or
    dates, and after a stop part way. :func:`audit_report_change_feed` keeps one report over many deliveries.
    """
    root = _table_root(spark, "refresh_audit_report", table_root)
    raw = _all_raw(spark, prefix)
    first, later = refresh.split_deliveries(raw, cutoff)
    stored = read_current(spark, root, version=publish(refresh.report_of(first, as_of), root))
    current = read_current(spark, root, version=publish(refresh.refreshed(stored, raw, later, as_of), root))
    return refresh.changed_verdicts(stored, current)


# Times that part the rows into deliveries: a row comes in the first one whose time is after its own.
DELIVERY_CUTOFFS = (dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 4, 1))


def audit_report_change_feed(
    spark: SparkSession, prefix: str, table_root: str | None = None, cutoffs: Sequence[dt.datetime] = DELIVERY_CUTOFFS, as_of: AsOf = AUDIT_DATE
) -> DataFrame:
    """Keep the report current over the deliveries between ``cutoffs``, and return the rows each one added or removed.

    Rows that stay keep their id. Deliveries that are complete under ``table_root`` are skipped, so the job can be
    run again with further cutoffs.
    """
    root = _table_root(spark, "audit_report_change_feed", table_root)
    raw = _all_raw(spark, prefix)
    for number, cutoff in enumerate([*cutoffs, None]):
        delivered = refresh.split_deliveries(raw, cutoff)[0] if cutoff else raw
        later = refresh.split_deliveries(delivered, cutoffs[number - 1])[1] if number else delivered
        refresh.deliver(root, number + 1, delivered, later, as_of)
    return refresh.change_feed(spark, root, read_current(spark, f"{root}/report").schema)


def audit_for_any_date(spark: SparkSession, prefix: str, table_root: str | None = None) -> DataFrame:
    """Store the report with the periods of audit dates for which each row holds, and return the stored table.

    SQL then has the report of any date without a new audit: ``SELECT * FROM referral_report_as_of(DATE '2025-01-01')``.
    """
    root = _table_root(spark, "audit_for_any_date", table_root)
    publish(anydate.verdict_periods(enriched(spark, prefix)), root)
    periods = read_current(spark, root)
    anydate.register_report_function(periods)
    return periods


# Month ends for which the history of the audit is rebuilt.
HISTORY_MONTHS = pastaudits.month_ends(dt.date(2024, 1, 1), dt.date(2025, 6, 1))


def month_end_audit_history(spark: SparkSession, prefix: str, month_ends: Sequence[dt.date] = HISTORY_MONTHS) -> DataFrame:
    """How the audit stood at each month end, from the rows known by then; explains later corrections."""
    feeds = [read_table(spark, prefix, name) for name in ("user_log_times", "transaction_status_log")]
    return pastaudits.audit_history(_all_raw(spark, prefix), *feeds, month_ends)


def report_file_delivery(spark: SparkSession, prefix: str, output_root: str | None = None, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Hand over the audit report as one headed CSV file; returns its control totals, also kept beside it."""
    totals = delivery.deliver_report(referral_audit_report(spark, prefix, as_of), _table_root(spark, "report_file_delivery", output_root))
    return totals.select(
        "file_name", "bytes", "sha256", "report_rows", "referrals", "valid_rows", "invalid_rows", "undecided_rows", "reward_days"
    )


# The session setting with the secret of the pseudonyms; Spark hides settings of such names in its logs.
PSEUDONYM_SECRET = "spark.rewardlens.pseudonym.secret"


def pseudonymized_audit_report(
    spark: SparkSession, prefix: str, output_path: str | None = None, secret: str | None = None, as_of: AsOf = AUDIT_DATE
) -> DataFrame:
    """The audit report with pseudonyms for names and phone numbers, written as headed CSV and read back.

    ``secret`` defaults to the session setting ``spark.rewardlens.pseudonym.secret``. Without either, a new one
    is drawn and forgotten, so the pseudonyms of this report match no other report.
    """
    secret = secret or spark.conf.get(PSEUDONYM_SECRET, None) or secrets.token_hex(32)
    report = sharing.pseudonymized(audit.report_columns(audited(spark, prefix, as_of)), secret.encode())
    return write_read_csv(report, _table_root(spark, "pseudonymized_audit_report", output_path))


def erase_deleted_members(spark: SparkSession, prefix: str, output_prefix: str | None = None) -> DataFrame:
    """Write the profiles and referrals anew without names and phones of deleted members; returns the log of what went.

    The new exports lie under ``output_prefix``, which must not hold any yet. The audit runs on them together
    with the other exports: ``clean_all(load_tables(spark, prefix) | load_tables(spark, output_prefix, PERSONAL))``.
    """
    out = _table_root(spark, "erase_deleted_members", output_prefix)
    raw = _raw(spark, prefix, *erasure.PERSONAL)
    for name, rows in erasure.without_deleted_members(**raw).items():
        rows.write.mode("errorifexists").parquet(table_path(out, name))
    logs = [erasure.erasure_log(name, raw[name], read_table(spark, out, name)) for name in raw]
    publish(logs[0].unionByName(logs[1]), f"{out}/log")
    return read_current(spark, f"{out}/log")


# ---------------------------------------------------------------- payouts


def grant_verdict_conflicts(spark: SparkSession, prefix: str, table_root: str | None = None, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Per club and month, rewards to take back and to grant late; the referrals themselves are published as a table."""
    root = _table_root(spark, "grant_verdict_conflicts", table_root)
    publish(payouts.conflicting_referrals(audited(spark, prefix, as_of), as_of), root)
    return payouts.grant_verdict_conflicts(read_current(spark, root))


def late_grant_backlog(spark: SparkSession, prefix: str, as_of: AsOf = "2025-07-01", grace_days: int = 7) -> DataFrame:
    """Successful, paid referrals still without a grant more than ``grace_days`` days after the purchase."""
    names = ("user_referral_statuses", "referral_rewards", "paid_transactions", "user_referral_logs")
    return payouts.late_grant_backlog(_latest_state(spark, prefix), *[_clean(spark, prefix, n) for n in names], as_of, grace_days)


def reward_ledger(spark: SparkSession, prefix: str, table_root: str | None = None, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Store and return the ledger of reward days: credited once paid and granted, taken back after a refund or withdrawal."""
    root = _table_root(spark, "reward_ledger", table_root)
    publish(ledger.possible_rewards(enriched(spark, prefix), as_of), f"{root}/rewards")
    grants = clean.grant_log_rows(read_table(spark, prefix, "user_referral_logs"))
    statuses = ledger.purchase_statuses(read_table(spark, prefix, "transaction_status_log"))
    publish(ledger.reward_ledger(read_current(spark, f"{root}/rewards"), grants, statuses), f"{root}/ledger")
    return read_current(spark, f"{root}/ledger")


def referrer_payout_statement(spark: SparkSession, prefix: str, output_path: str | None = None, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Monthly statements per referrer, written as headed CSV in place of the earlier ones and read back."""
    statement = payouts.referrer_payout_statement(audited(spark, prefix, as_of), _clean(spark, prefix, "user_logs"))
    return write_read_csv(statement, _table_root(spark, "referrer_payout_statement", output_path))


# ---------------------------------------------------------------- table analytics


def _clean(spark: SparkSession, prefix: str, name: str) -> DataFrame:
    cleaners = {
        "user_referrals": clean.clean_user_referrals,
        "user_referral_logs": clean.clean_user_referral_logs,
        "grant_log_rows": clean.grant_log_rows,
        "user_logs": clean.clean_user_logs,
        "paid_transactions": clean.clean_paid_transactions,
        "lead_log": clean.clean_lead_log,
        "lead_rows": clean.lead_rows,
        "user_referral_statuses": clean.clean_statuses,
        "referral_rewards": clean.clean_rewards,
    }
    raw = {"grant_log_rows": "user_referral_logs", "lead_rows": "lead_log"}.get(name, name)
    return cleaners[name](read_table(spark, prefix, raw))


def phone_number_normalization(spark: SparkSession, prefix: str) -> DataFrame:
    """Every distinct member and referee phone text with its international form."""
    return referrals.phone_number_normalization(_clean(spark, prefix, "user_logs"), _clean(spark, prefix, "user_referrals"))


def duplicate_transaction_claims(spark: SparkSession, prefix: str) -> DataFrame:
    """Purchases claimed by two or more distinct referrals."""
    return referrals.duplicate_transaction_claims(_clean(spark, prefix, "user_referrals"))


def self_referral_suspects(spark: SparkSession, prefix: str) -> DataFrame:
    """Referrals whose referee is the referrer, by id or by normalized phone number."""
    return referrals.self_referral_suspects(_clean(spark, prefix, "user_referrals"), _clean(spark, prefix, "user_logs"))


def shared_referee_phones(spark: SparkSession, prefix: str) -> DataFrame:
    """Normalized phone numbers used by two or more distinct referees."""
    return referrals.shared_referee_phones(_clean(spark, prefix, "user_referrals"))


def repeat_referrer_referee_pairs(spark: SparkSession, prefix: str) -> DataFrame:
    """Referrer and referee pairs with two or more distinct referrals, with first and last referral time."""
    return referrals.repeat_referrer_referee_pairs(_clean(spark, prefix, "user_referrals"))


def lead_channel_conversion(spark: SparkSession, prefix: str) -> DataFrame:
    """Per campaign channel: leads, leads that were referred, and leads whose referral succeeded."""
    return referrals.lead_channel_conversion(
        _clean(spark, prefix, "lead_log"), _clean(spark, prefix, "user_referrals"), _clean(spark, prefix, "user_referral_statuses")
    )


def lead_multi_channel_touch(spark: SparkSession, prefix: str) -> DataFrame:
    """Leads seen in two or more channels, with the channel the audit credits and all channels."""
    return referrals.lead_multi_channel_touch(_clean(spark, prefix, "lead_rows"), _clean(spark, prefix, "lead_log"))


def multi_profile_members(spark: SparkSession, prefix: str) -> DataFrame:
    """Members with two or more profile rows, their home clubs and distinct expiry dates."""
    return referrals.multi_profile_members(_clean(spark, prefix, "user_logs"))


def reward_revocations(spark: SparkSession, prefix: str) -> DataFrame:
    """Referrals whose reward was granted and later withdrawn in the grant log."""
    return referrals.reward_revocations(_clean(spark, prefix, "grant_log_rows"))


def successful_without_log(spark: SparkSession, prefix: str) -> DataFrame:
    """Successful referrals with a positive reward and no grant-log row at all."""
    return referrals.successful_without_log(
        _clean(spark, prefix, "user_referrals"),
        _clean(spark, prefix, "user_referral_statuses"),
        _clean(spark, prefix, "referral_rewards"),
        _clean(spark, prefix, "grant_log_rows"),
    )


def logs_before_referral(spark: SparkSession, prefix: str) -> DataFrame:
    """Grant-log rows written before the earliest time their referral was made."""
    return referrals.logs_before_referral(_clean(spark, prefix, "grant_log_rows"), _clean(spark, prefix, "user_referrals"))


def transaction_status_changes(spark: SparkSession, prefix: str) -> DataFrame:
    """Purchases exported with two or more distinct statuses."""
    return referrals.transaction_status_changes(_clean(spark, prefix, "paid_transactions"))


def reward_grant_latency(spark: SparkSession, prefix: str) -> DataFrame:
    """Per UTC purchase month: grants, mean and max hours from purchase to grant, late and early grants."""
    return referrals.reward_grant_latency(
        _clean(spark, prefix, "user_referrals"), _clean(spark, prefix, "user_referral_logs"), _clean(spark, prefix, "paid_transactions")
    )


def referrer_cohort_retention(spark: SparkSession, prefix: str) -> DataFrame:
    """Referrer cohorts by UTC month of first referral and how many are active in each later month."""
    return referrals.referrer_cohort_retention(_clean(spark, prefix, "user_referrals"))


def weekday_hour_heatmap(spark: SparkSession, prefix: str) -> DataFrame:
    """Current referrals by local weekday (1 = Monday) and hour of day."""
    return referrals.weekday_hour_heatmap(_latest_state(spark, prefix))


def time_to_status_update(spark: SparkSession, prefix: str) -> DataFrame:
    """Per current status: referrals, mean and max hours from creation to last update, updates before creation."""
    return referrals.time_to_status_update(_latest_state(spark, prefix), _clean(spark, prefix, "user_referral_statuses"))


def unclaimed_transactions_monthly(spark: SparkSession, prefix: str) -> DataFrame:
    """Purchases no referral claims, per UTC month and status."""
    return referrals.unclaimed_transactions_monthly(_clean(spark, prefix, "paid_transactions"), _clean(spark, prefix, "user_referrals"))


def status_reward_matrix(spark: SparkSession, prefix: str) -> DataFrame:
    """Current referrals cross-counted by status and reward days."""
    return referrals.status_reward_matrix(
        _latest_state(spark, prefix), _clean(spark, prefix, "user_referral_statuses"), _clean(spark, prefix, "referral_rewards")
    )


def pending_referral_aging(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Pending referrals by age on ``as_of``, in buckets, with the oldest referral time."""
    return referrals.pending_referral_aging(_latest_state(spark, prefix), _clean(spark, prefix, "user_referral_statuses"), as_of)


def expiring_referrers_with_pending(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Members whose membership ends within ``days`` of ``as_of`` and who still have pending referrals."""
    return referrals.expiring_referrers_with_pending(
        _latest_state(spark, prefix), _clean(spark, prefix, "user_referral_statuses"), _clean(spark, prefix, "user_logs"), as_of
    )


def referees_became_members(spark: SparkSession, prefix: str) -> DataFrame:
    """Per referrer with at least one referee who became a member: distinct referees and member referees."""
    return referrals.referees_became_members(_clean(spark, prefix, "user_referrals"), _clean(spark, prefix, "user_logs"))


def referral_to_purchase_lag(spark: SparkSession, prefix: str) -> DataFrame:
    """Per purchase club: pairs, negative lags, exact median and 90th percentile and mean lag in hours."""
    return referrals.referral_to_purchase_lag(_clean(spark, prefix, "user_referrals"), _clean(spark, prefix, "paid_transactions"))


def approx_lag_quantiles(spark: SparkSession, prefix: str) -> DataFrame:
    """Per purchase club: exact pair count and approximate median and 90th percentile lag (mergeable sketches)."""
    return referrals.approx_lag_quantiles(_clean(spark, prefix, "user_referrals"), _clean(spark, prefix, "paid_transactions"))


def approx_distinct_referees_per_club(spark: SparkSession, prefix: str) -> DataFrame:
    """Approximate distinct referees per referrer home club (HyperLogLog++ sketches)."""
    return referrals.approx_distinct_referees_per_club(_clean(spark, prefix, "user_referrals"), _clean(spark, prefix, "user_logs"))


def heavy_hitter_referrers(spark: SparkSession, prefix: str) -> DataFrame:
    """Referrers holding at least ``min_share`` of all current referrals."""
    return referrals.heavy_hitter_referrers(_latest_state(spark, prefix))


def zone_order_inversions(spark: SparkSession, prefix: str) -> DataFrame:
    """Referral and purchase pairs whose order differs between true instants and the compared local clocks."""
    return referrals.zone_order_inversions(_clean(spark, prefix, "user_referrals"), _clean(spark, prefix, "paid_transactions"))


def referee_entity_resolution(spark: SparkSession, prefix: str) -> DataFrame:
    """Groups of referee ids sharing a normalized name and phone number."""
    return referrals.referee_entity_resolution(_clean(spark, prefix, "user_referrals"))


# ---------------------------------------------------------------- data quality


def data_quality_profile(spark: SparkSession, prefix: str, table_root: str | None = None) -> DataFrame:
    """Profile every column of the seven raw exports and publish it as this run's profile table."""
    root = _table_root(spark, "data_quality_profile", table_root)
    publish(quality.data_quality_profile(_all_raw(spark, prefix)), root)
    return read_current(spark, root)


def quarantine_bad_referrals(spark: SparkSession, prefix: str, table_root: str | None = None) -> DataFrame:
    """Route unauditable referral rows to a quarantine table and the rest to a passing table.

    Both are published under ``table_root`` (``quarantine`` and ``passing``);
    the quarantined rows are returned.
    """
    root = _table_root(spark, "quarantine_bad_referrals", table_root)
    bad, good = quality.quarantine_split(
        read_table(spark, prefix, "user_referrals"), _clean(spark, prefix, "user_referral_statuses"), _clean(spark, prefix, "referral_rewards")
    )
    publish(bad, f"{root}/quarantine")
    publish(good, f"{root}/passing")
    return read_current(spark, f"{root}/quarantine")


def referential_integrity_report(spark: SparkSession, prefix: str) -> DataFrame:
    """Per reference between the tables: child rows checked, orphans and distinct orphan keys."""
    names = ("user_referrals", "grant_log_rows", "user_logs", "user_referral_statuses", "referral_rewards", "paid_transactions", "lead_log")
    return quality.referential_integrity_report({n: _clean(spark, prefix, n) for n in names})


def value_vocabularies(spark: SparkSession, prefix: str) -> DataFrame:
    """Raw spellings of coded fields with their cleaned and normalized values and row counts."""
    return quality.value_vocabularies(_raw(spark, prefix, "paid_transactions", "user_referrals", "lead_log", "user_logs"))


def report_row_multiplicity(spark: SparkSession, prefix: str) -> DataFrame:
    """For referrals with several report rows, how many matches each joined side contributes."""
    raw = _all_raw(spark, prefix)
    cleaned = audit.clean_all(raw)
    return quality.report_row_multiplicity(cleaned, audit.enrich_referrals(cleaned))


def ingest_raw_exports(spark: SparkSession, prefix: str, table_root: str | None = None, fmt: str | None = None) -> DataFrame:
    """Land the seven raw exports (Parquet or headed CSV) as columnar tables and summarize the load.

    Each table is read with its declared columns (a mismatch fails the run),
    published as a new version under ``table_root/<table>``, and counted from
    what was written.
    """
    root = _table_root(spark, "ingest_raw_exports", table_root)
    landed = {}
    for name in TABLE_NAMES:
        publish(read_table(spark, prefix, name, fmt), f"{root}/{name}")
        landed[name] = read_current(spark, f"{root}/{name}")
    return quality.load_summary(landed)


def csv_export_round_trip(spark: SparkSession, prefix: str, output_path: str | None = None) -> DataFrame:
    """Write every raw table as ``<output_path>/<table>.csv``, prove that no value changed, and profile what the files hold.

    Every job can read its tables from these files.
    """
    root = _table_root(spark, "csv_export_round_trip", output_path)
    written = {}
    for name in TABLE_NAMES:
        table = read_table(spark, prefix, name)
        write_csv(table, f"{root}/{name}.csv")
        written[name] = read_table(spark, root, name, "csv")
        if quality.row_checksum(table) != quality.row_checksum(written[name]):
            raise ValueError(f"the CSV files of {name} do not hold the rows of the table")
    return quality.value_profile(written)


# ---------------------------------------------------------------- referral graph


def referral_chain_depth(spark: SparkSession, prefix: str) -> DataFrame:
    """Per node reachable from a root referrer: the fewest referral steps from a root and how many roots reach it."""
    return graphs.referral_chain_depth(_clean(spark, prefix, "user_referrals"))


def referral_network_components(spark: SparkSession, prefix: str) -> DataFrame:
    """Connected groups of ids linked by referrals or by a shared normalized phone number."""
    return graphs.referral_network_components(_clean(spark, prefix, "user_referrals"), _clean(spark, prefix, "user_logs"))


def referrer_influence_rank(spark: SparkSession, prefix: str) -> DataFrame:
    """PageRank over referee -> referrer edges, with each node's number of distinct referees."""
    return graphs.referrer_influence_rank(_clean(spark, prefix, "user_referrals"))


# ---------------------------------------------------------------- streams


def _stream_work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir if work_dir is not None else new_run_folder(work_root(spark), name)


def stream_transaction_dedup(spark: SparkSession, prefix: str, work_dir: str | None = None) -> DataFrame:
    """Purchases read as a stream, each distinct row emitted once, cleaned."""
    work = _stream_work(spark, "stream_transaction_dedup", work_dir)
    return streams.transaction_dedup(spark, streams.table_stream(spark, streams.export_glob(prefix, "paid_transactions"), "paid_transactions"), work)


def stream_referral_audit_append(spark: SparkSession, prefix: str, work_dir: str | None = None, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Referrals read as a stream, judged against the other six tables and appended to the report."""
    work = _stream_work(spark, "stream_referral_audit_append", work_dir)
    others = _raw(spark, prefix, "user_referral_logs", "user_logs", "user_referral_statuses", "referral_rewards", "paid_transactions", "lead_log")
    others["user_referrals"] = read_table(spark, prefix, "user_referrals")
    source = streams.table_stream(spark, streams.export_glob(prefix, "user_referrals"), "user_referrals")
    return streams.referral_audit_append(spark, source, others, work, as_of)


def stream_reward_due(spark: SparkSession, prefix: str, work_dir: str | None = None, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Referrals and purchases read as streams, with one notice per referral that has earned its reward."""
    work = _stream_work(spark, "stream_reward_due", work_dir)
    feeds = [streams.table_stream(spark, streams.export_glob(prefix, n), n) for n in ("user_referrals", "paid_transactions")]
    others = {n: _clean(spark, prefix, n) for n in ("user_logs", "user_referral_statuses", "referral_rewards")}
    return streams.reward_due(spark, *feeds, others, work, as_of)


def stream_hourly_referral_counts(spark: SparkSession, prefix: str, work_dir: str | None = None) -> DataFrame:
    """Distinct referrals and distinct cleaned rows per one-hour window of referral time."""
    work = _stream_work(spark, "stream_hourly_referral_counts", work_dir)
    return streams.hourly_referral_counts(spark, streams.table_stream(spark, streams.export_glob(prefix, "user_referrals"), "user_referrals"), work)


def stream_daily_paid_by_location(spark: SparkSession, prefix: str, work_dir: str | None = None) -> DataFrame:
    """Running count of distinct paid purchases per club and local day."""
    work = _stream_work(spark, "stream_daily_paid_by_location", work_dir)
    return streams.daily_paid_by_location(
        spark, streams.table_stream(spark, streams.export_glob(prefix, "paid_transactions"), "paid_transactions"), work
    )


def stream_referral_upsert_sink(spark: SparkSession, prefix: str, work_dir: str | None = None) -> DataFrame:
    """Merge each batch of cleaned referral rows into a table keyed by referral_id."""
    work = _stream_work(spark, "stream_referral_upsert_sink", work_dir)
    return streams.referral_upsert_sink(spark, streams.table_stream(spark, streams.export_glob(prefix, "user_referrals"), "user_referrals"), work)


def stream_latest_grant_state(spark: SparkSession, prefix: str, work_dir: str | None = None) -> DataFrame:
    """Keep each referral's latest grant rows (ties kept) as a table, updated batch by batch."""
    work = _stream_work(spark, "stream_latest_grant_state", work_dir)
    return streams.latest_grant_state(
        spark, streams.table_stream(spark, streams.export_glob(prefix, "user_referral_logs"), "user_referral_logs"), work
    )


def stream_revocation_alerts(spark: SparkSession, prefix: str, work_dir: str | None = None) -> DataFrame:
    """One alert per referral whose granted reward was later withdrawn, kept exact as late rows arrive."""
    work = _stream_work(spark, "stream_revocation_alerts", work_dir)
    return streams.revocation_alerts(
        spark, streams.table_stream(spark, streams.export_glob(prefix, "user_referral_logs"), "user_referral_logs"), work
    )


def stream_referrer_burst_sessions(spark: SparkSession, prefix: str, work_dir: str | None = None) -> DataFrame:
    """Bursts of referrals per referrer, recomputed for the referrers each batch touches."""
    work = _stream_work(spark, "stream_referrer_burst_sessions", work_dir)
    return streams.referrer_burst_sessions(spark, streams.table_stream(spark, streams.export_glob(prefix, "user_referrals"), "user_referrals"), work)


# ---------------------------------------------------------------- history, forecasts, models


def merge_profile_exports(spark: SparkSession, exports: DataFrame, table_root: str | None = None) -> DataFrame:
    """Merge profile exports (raw rows with their ``export_date``) into the dated history kept under ``table_root``.

    Rows of all exports are kept beside the history, so exports may come in any order and more than once.
    """
    root = _table_root(spark, "member_profile_history", table_root)
    rows = clean.typed_user_logs(exports)
    if latest_commit(spark, f"{root}/rows") is not None:
        rows = read_current(spark, f"{root}/rows").unionByName(rows)
    publish(rows.distinct(), f"{root}/rows")
    publish(models.profile_history(read_current(spark, f"{root}/rows")), f"{root}/history")
    return read_current(spark, f"{root}/history")


def member_profile_history(spark: SparkSession, prefix: str, export_date: dt.date, table_root: str | None = None) -> DataFrame:
    """Merge the profile export of ``export_date`` into the dated history of member profiles."""
    return merge_profile_exports(spark, read_table(spark, prefix, "user_logs").withColumn("export_date", F.lit(export_date)), table_root)


def monthly_reward_days_forecast(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Per home club, reward days owed in the next months from a least-squares trend of all its history."""
    return models.monthly_reward_days_forecast(audited(spark, prefix, as_of))


def _success_features(spark: SparkSession, prefix: str) -> DataFrame:
    return models.referral_features(
        _latest_state(spark, prefix), _clean(spark, prefix, "user_referral_statuses"), _clean(spark, prefix, "user_logs"), _clean(spark, prefix, "lead_log")
    )


def referral_success_model(spark: SparkSession, prefix: str) -> DataFrame:
    """Success probability of each pending referral, from a model trained on decided ones.

    The held-out area under the ROC curve is attached as a column, so each
    scoring run carries the quality of the model that produced it.
    """
    scores, auc = models.referral_success_model(_success_features(spark, prefix))
    return scores.withColumn("holdout_auc", F.lit(auc))


def referrer_anomaly_scores(spark: SparkSession, prefix: str) -> DataFrame:
    """Referrers scored by robust z-scores of their referral behaviour and ranked for fraud review."""
    refs = _clean(spark, prefix, "user_referrals")
    bursts = streams.burst_sessions(refs.filter(refs["referrer_id"].isNotNull() & refs["referral_id"].isNotNull() & refs["referral_at"].isNotNull()))
    features = models.referrer_anomaly_features(
        refs, _clean(spark, prefix, "user_logs"), _clean(spark, prefix, "paid_transactions"), _clean(spark, prefix, "grant_log_rows"), bursts
    )
    return models.referrer_anomaly_scores(features)


# ---------------------------------------------------------------- end to end


def audit_end_to_end(spark: SparkSession, prefix: str, output_path: str | None = None, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """The whole audit: load the seven exports, clean, join, judge, write the CSV report, read it back.

    ``output_path`` defaults to a new folder under the checkpoint folder.
    """
    out = _table_root(spark, "audit_end_to_end", output_path)
    report = audit.run_audit(spark, prefix, out, as_of)
    return spark.read.schema(report.schema).options(**CSV_READ_OPTIONS).csv(out)


def store_audit_tables(spark: SparkSession, prefix: str, name: str, table_root: str | None = None, buckets: int | None = None) -> None:
    """Clean the exports and store them in the catalog, bucketed by the keys that the audit joins on.

    ``buckets`` defaults to the session's number of shuffle partitions.
    """
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store_bucketed(audit.clean_all(_all_raw(spark, prefix)), audit.BUCKET_KEYS, name, _table_root(spark, "store_audit_tables", table_root), count)


def report_over_stored_tables(spark: SparkSession, name: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """The audit report over tables that :func:`store_audit_tables` stored; only referrals are shuffled, never what they join."""
    tables = stored_tables(spark, TABLE_NAMES, name)
    return audit.referral_report(audit.enrich_referrals(tables, bucketed=True), as_of)


def bucketed_audit_report(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Store the cleaned tables under a new name, for any number of later reports, and return the first report over them."""
    name = f"audit_{uuid.uuid4().hex}"
    store_audit_tables(spark, prefix, name)
    return report_over_stored_tables(spark, name, as_of)


def sql_over_views(spark: SparkSession, prefix: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """The enriched referral rows read through Spark SQL over the registered views."""
    audit.register_views(audit.clean_all(_all_raw(spark, prefix)), as_of)
    return spark.sql("SELECT * FROM enriched")


# ---------------------------------------------------------------- shared materialization


def publish_audited(spark: SparkSession, prefix: str, table_root: str, as_of: AsOf = AUDIT_DATE) -> DataFrame:
    """Write the audited rows (enriched columns, rule flags, verdict) once and return the written table.

    Every report analytic in :mod:`rewardlens.plans.reports` takes audited rows;
    feeding them this table instead of rebuilding the audit per job turns the
    six-join pipeline into a single scan for each of them.
    """
    publish(audited(spark, prefix, as_of), table_root)
    return read_current(spark, table_root)
