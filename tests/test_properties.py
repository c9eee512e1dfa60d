"""Jobs without an exact SQL statement, checked by their promises and by brute force."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from conftest import data_root
from rewardlens import jobs
from rewardlens.plans import clean, referrals
from rewardlens.plans.reports import REVIEW_RATES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def prefix(request):
    return str(data_root() / request.param)


def test_approx_distinct_referees_within_five_percent(spark, prefix):
    got = {r["homeclub"]: r["approx_referees"] for r in jobs.approx_distinct_referees_per_club(spark, prefix).collect()}
    refs = jobs.clean_user_referrals(spark, prefix)
    users = jobs.clean_user_logs(spark, prefix)
    exact = (
        refs.join(users, refs["referrer_id"] == users["user_id"], "left")
        .groupBy("homeclub")
        .agg(F.count_distinct("referee_id").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for row in exact:
        assert abs(got[row["homeclub"]] - row["n"]) <= 0.05 * row["n"] + 1e-9


def test_approx_lag_quantiles_rank_error(spark, prefix):
    pairs = referrals.lag_pairs(jobs.clean_user_referrals(spark, prefix), jobs.clean_paid_transactions(spark, prefix))
    lags = defaultdict(list)
    for r in pairs.select("purchase_club", "lag").collect():
        lags[r["purchase_club"]].append(r["lag"])
    rows = jobs.approx_lag_quantiles(spark, prefix).collect()
    assert {r["purchase_club"] for r in rows} == set(lags)
    for r in rows:
        values = sorted(lags[r["purchase_club"]])
        n = len(values)
        assert r["pairs"] == n
        for q, got in ((0.5, r["approx_median"]), (0.9, r["approx_p90"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, "the estimate must be a lag present in the group"
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, prefix):
    state = jobs.latest_referral_state(spark, prefix).filter(F.col("referrer_id").isNotNull())
    total = state.count()
    exact = {r["referrer_id"]: r["n"] / total for r in state.groupBy("referrer_id").agg(F.count("*").alias("n")).collect()}
    got = {r["referrer_id"]: r["approx_share"] for r in jobs.heavy_hitter_referrers(spark, prefix).collect()}
    for rid, share in exact.items():
        if share >= 0.01:
            assert rid in got
        if share < 0.005:
            assert rid not in got
    for rid, share in got.items():
        assert abs(share - exact[rid]) <= 0.001
    assert max(exact.values()) >= 0.05 and max(exact, key=exact.get) in got


_SPACES = regex.compile(r"\p{White_Space}+")


def _name_key(text):
    if text is None:
        return None
    key = _SPACES.sub(" ", unicodedata.normalize("NFKC", text).lower()).strip(" ")
    return key or None


def test_review_sample_repeatable_and_stratified(spark, prefix):
    first = jobs.sample_referrals_for_review(spark, prefix).collect()
    again = jobs.sample_referrals_for_review(spark, prefix).collect()
    assert sorted(first) == sorted(again)
    report = jobs.referral_audit_report(spark, prefix)
    by_id = {r["referral_details_id"]: r for r in report.select("referral_details_id", "referral_id", "is_business_logic_valid").collect()}
    label = {True: "valid", False: "invalid", None: "undecided"}
    kept = defaultdict(int)
    for r in first:
        src = by_id[r["referral_details_id"]]
        assert src["referral_id"] == r["referral_id"]
        assert label[src["is_business_logic_valid"]] == r["verdict"]
        kept[r["verdict"]] += 1
    sizes = defaultdict(int)
    for r in by_id.values():
        sizes[label[r["is_business_logic_valid"]]] += 1
    for stratum, n in sizes.items():
        p = REVIEW_RATES[stratum]
        assert abs(kept[stratum] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    other = jobs.sample_referrals_for_review(spark, prefix, seed=7).collect()
    assert sorted(other) != sorted(first)


def test_clean_lead_rows_feed_multi_channel(spark, prefix):
    rows = clean.lead_rows(spark.read.parquet(f"{prefix}/lead_log.parquet"))
    assert set(rows.columns) == {"id", "lead_id", "source_category"}
