"""Invariants of the audit: every referral reported, ids dense, results independent of session settings, plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, rows_of_spark
from conftest import data_root
from rewardlens import jobs
from rewardlens.plans import audit


@pytest.fixture(scope="module")
def prefix():
    return str(data_root() / "odd")


def test_every_referral_appears_and_ids_are_dense(spark, prefix):
    report = jobs.referral_audit_report(spark, prefix)
    ids = report.agg(F.min("referral_details_id"), F.max("referral_details_id"), F.count_distinct("referral_details_id"), F.count("*")).first()
    assert ids[0] == 0 and ids[1] == ids[3] - 1 and ids[2] == ids[3]
    cleaned = jobs.clean_user_referrals(spark, prefix)
    missing = cleaned.select("referral_id").distinct().join(report.select("referral_id").distinct(), "referral_id", "left_anti")
    assert missing.filter(F.col("referral_id").isNotNull()).count() == 0
    assert report.count() >= cleaned.count()


@pytest.mark.parametrize(
    "settings",
    [
        {"spark.sql.session.timeZone": "America/New_York"},
        {"spark.sql.ansi.enabled": "false"},
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ],
)
def test_report_independent_of_session_settings(spark, prefix, settings):
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert_same(jobs.referral_audit_report(spark, prefix), duck(prefix), audit.REFERRAL_AUDIT_REPORT_SQL)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_rerun_gives_identical_rows(spark, prefix):
    assert rows_of_spark(jobs.referral_audit_report(spark, prefix)) == rows_of_spark(jobs.referral_audit_report(spark, prefix))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["referral_audit_report", "referrer_reward_summary", "club_monthly_referrals", "cumulative_reward_days_per_referrer"])
def test_plans_stay_in_the_jvm_without_nested_loops(spark, prefix, name):
    plan = _plan(getattr(jobs, name)(spark, prefix))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert forbidden not in plan, forbidden


def test_scans_read_only_needed_columns(spark, prefix):
    df = jobs.referral_rule_flags(spark, prefix)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in line]
    assert scans
    status_scan = [s for s in scans if "user_referral_statuses" in s]
    assert status_scan and all("ReadSchema: struct<id:bigint,description:string>" in s for s in status_scan)


def test_published_audit_feeds_report_plans(spark, prefix, scratch):
    from rewardlens.plans import reports

    stored = jobs.publish_audited(spark, prefix, f"{scratch}/audited")
    assert rows_of_spark(reports.club_monthly_referrals(stored)) == rows_of_spark(jobs.club_monthly_referrals(spark, prefix))
