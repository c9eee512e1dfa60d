"""Erasing deleted members leaves the audit as it was, and nothing to erase."""

from __future__ import annotations

import tempfile

from conftest import data_root
from rewardlens import jobs
from rewardlens.plans import audit
from rewardlens.plans.erasure import PERSONAL
from rewardlens.sources.tables import load_tables


def verdicts(raw):
    rows = audit.audited_rows(audit.enrich_referrals(audit.clean_all(raw)), jobs.AUDIT_DATE)
    return {(row["referral_id"], row["verdict"]) for row in rows.select("referral_id", "verdict").distinct().collect()}


def test_erased_exports(spark):
    prefix, out = str(data_root() / "odd"), f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/erased"
    raw = load_tables(spark, prefix)
    assert sum(row["erased"] for row in jobs.erase_deleted_members(spark, prefix, out).collect()) > 0
    written = load_tables(spark, out, PERSONAL)
    for name, rows in written.items():
        assert rows.drop(*PERSONAL[name]).exceptAll(raw[name].drop(*PERSONAL[name])).isEmpty() and rows.count() == raw[name].count()
    assert verdicts(raw | written) == verdicts(raw)
    assert sum(row["erased"] for row in jobs.erase_deleted_members(spark, out).collect()) == 0
