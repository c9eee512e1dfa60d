"""The validity and invalidity rules on hand-derived cases: one base row changed one way at a time."""

from __future__ import annotations

import datetime as dt

import pytest

from rewardlens.operators.rules import verdict_label
from rewardlens.plans.audit import RULES, audited_rows

AS_OF = "2024-06-15"
# A made-up joined referral row for the test; each case below changes it one way.
BASE = {
    "status": "Berhasil",
    "days": 10,
    "txn_id": "T1",
    "txn_status": "Paid",
    "txn_type": "New",
    "referral_at": "2024-05-10",
    "txn_at": "2024-05-12",
    "expiry": "2024-12-31",
    "deleted": False,
    "granted": True,
}
NO_TXN = {"txn_id": None, "txn_status": None, "txn_type": None, "txn_at": None}

# (case, changes to the base row, rules that hold, verdict)
CASES = [
    ("G1", {}, {"v1"}, True),
    ("G2", {"txn_at": "2025-05-12"}, {"v1"}, True),
    ("G3", {"status": "Menunggu", "days": None, **NO_TXN}, {"v2"}, True),
    ("G4", {"status": "Tidak Berhasil", "days": None}, {"v2", "i3"}, True),
    ("G5", {"status": "Menunggu", "days": None, "txn_at": "2024-05-09"}, {"v2", "i5"}, True),
    ("G6", {"status": "Menunggu"}, {"i1"}, False),
    ("G7", dict(NO_TXN), {"i2"}, False),
    ("G8", {"status": None, "days": None}, {"i3"}, False),
    ("G9", {"days": 0}, {"i4"}, False),
    ("G10", {"days": None}, {"i3", "i4"}, False),
    ("G11", {"txn_at": "2024-05-09"}, {"i5"}, False),
    ("G12", {"granted": False}, {"i6"}, False),
    ("G13", {"granted": None}, {"i6"}, False),
    ("G14", {"txn_at": "2024-06-02"}, set(), None),
    ("G15", {"txn_at": "2024-05-10"}, set(), None),
    ("G16", {"expiry": "2024-06-15"}, set(), None),
    ("G17", {"deleted": True}, set(), None),
    ("G18", {"txn_type": "Rejoin"}, set(), None),
    ("G19", {"txn_status": "Refunded"}, set(), None),
    ("G20", {"status": "Menunggu", "days": 0}, set(), None),
    ("G21", {"status": None}, set(), None),
    ("G22", {"txn_status": None, "txn_type": None, "txn_at": None}, set(), None),
    ("G23", {"days": -5}, set(), None),
]

SCHEMA = (
    "case string, referral_status string, reward_days int, transaction_id string, transaction_status string, "
    "transaction_type string, referral_at timestamp_ntz, transaction_at timestamp_ntz, membership_expired_date date, "
    "is_deleted boolean, is_reward_granted boolean"
)


def _at_ten(day):
    return None if day is None else dt.datetime.fromisoformat(day + "T10:00:00")


@pytest.fixture(scope="module")
def judged(spark):
    rows = []
    for case, change, _, _ in CASES:
        r = {**BASE, **change}
        rows.append(
            (case, r["status"], r["days"], r["txn_id"], r["txn_status"], r["txn_type"], _at_ten(r["referral_at"]), _at_ten(r["txn_at"]),
             None if r["expiry"] is None else dt.date.fromisoformat(r["expiry"]), r["deleted"], r["granted"])
        )
    df = spark.createDataFrame(rows, SCHEMA)
    judged_rows = audited_rows(df, AS_OF)
    out = judged_rows.select("case", *RULES, "verdict", verdict_label(judged_rows["verdict"]).alias("label"))
    return {r["case"]: r for r in out.collect()}


@pytest.mark.parametrize("case,change,holding,expected", CASES, ids=[c[0] for c in CASES])
def test_rule_case(judged, case, change, holding, expected):
    row = judged[case]
    assert {r for r in RULES if row[r]} == holding
    assert row["verdict"] is expected
    assert row["label"] == {True: "valid", False: "invalid", None: "undecided"}[expected]
