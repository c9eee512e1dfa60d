"""Reports that are stored, delivered and read by date."""

from __future__ import annotations

import csv
import hashlib
import tempfile
from collections import Counter
from pathlib import Path

import pytest

from compare import rows_of_spark
from conftest import data_root
from rewardlens import jobs
from rewardlens.plans import delivery, refresh
from rewardlens.sources.tables import TABLE_NAMES
from rewardlens.sources.versioned import read_current


@pytest.fixture(scope="module")
def prefix():
    return str(data_root() / "odd")


@pytest.fixture(scope="module")
def enriched(spark, prefix):
    return jobs.enriched(spark, prefix).cache()


def test_sql_function_gives_the_report_of_a_date(spark, prefix, enriched):
    from rewardlens.plans.audit import audited_rows, report_columns

    jobs.audit_for_any_date(spark, prefix)
    expiries = [row[0] for row in enriched.select("membership_expired_date").dropna().distinct().orderBy("membership_expired_date").collect()]
    for date in ["1990-01-01", "2025-01-01", "2999-12-31", *map(str, expiries[:: max(1, len(expiries) // 4)])]:
        got = spark.sql(f"SELECT * FROM referral_report_as_of(DATE '{date}')")
        assert rows_of_spark(got) == rows_of_spark(report_columns(audited_rows(enriched, date)))


def test_report_file(spark, prefix):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = jobs.referral_audit_report(spark, prefix)
    for rows in (report, report.limit(0)):
        totals = delivery.deliver_report(rows, root).first()
        file = Path(totals["path"].removeprefix("file:"))
        content = file.read_bytes()
        assert (file.name, len(content), hashlib.sha256(content).hexdigest()) == (totals["file_name"], totals["bytes"], totals["sha256"])
        assert len([*file.parent.glob("*.csv")]) == 1
        with open(file, newline="", encoding="utf-8") as text:
            read = [*csv.reader(text)]
        assert read[0] == report.columns and len(read) - 1 == totals["report_rows"] == rows.count()
        found = Counter(row["is_business_logic_valid"] for row in rows.select("is_business_logic_valid").collect())
        assert (totals["valid_rows"], totals["invalid_rows"], totals["undecided_rows"]) == (found[True], found[False], found[None])


def test_report_file_is_joined_from_parts(spark, prefix, monkeypatch):
    """No task writes or parses more than a part, and the one file still has one header and every row once."""
    monkeypatch.setattr(delivery, "PART_ROWS", 7)
    report = jobs.referral_audit_report(spark, prefix).limit(40)
    totals = delivery.deliver_report(report, tempfile.mkdtemp(prefix="run-", dir="/tmp")).first()
    file = Path(totals["path"].removeprefix("file:"))
    parts = [*file.parent.parent.glob("parts/*.csv")]
    assert len(parts) >= 6 and all(len([*csv.reader(open(part, newline="", encoding="utf-8"))]) <= 8 for part in parts)
    with open(file, newline="", encoding="utf-8") as text:
        read = [*csv.reader(text)]
    assert read[0] == report.columns and sorted(int(row[0]) for row in read[1:]) == sorted(row[0] for row in report.collect())
    assert totals["report_rows"] == 40


def test_change_feed(spark, prefix):
    """Each delivery's changes turn the report before it into a full audit of all rows so far, and ids stay with their rows."""
    root, cutoffs = tempfile.mkdtemp(prefix="run-", dir="/tmp"), jobs.DELIVERY_CUTOFFS[1:]
    feed = [*map(tuple, jobs.audit_report_change_feed(spark, prefix, root, cutoffs).collect())]
    raw = {name: spark.read.parquet(f"{prefix}/{name}.parquet") for name in TABLE_NAMES}
    rows: dict[int, tuple] = {}
    given: set[int] = set()
    for number, cutoff in enumerate([*cutoffs, None], 1):
        now = [row for row in feed if row[0] == number]
        for _, _, row_id, *row in (row for row in now if row[1] == "removed"):
            assert rows.pop(row_id) == tuple(row)
        added = {row[2]: tuple(row[3:]) for row in now if row[1] == "added"}
        assert not given & added.keys() and len(added) == sum(row[1] == "added" for row in now)
        assert not {*added.values()} & {tuple(row[3:]) for row in now if row[1] == "removed"}
        given |= added.keys()
        rows |= added
        audit = refresh.report_of(refresh.split_deliveries(raw, cutoff)[0] if cutoff else raw, jobs.AUDIT_DATE)
        assert Counter(rows.values()) == Counter(map(tuple, audit.collect()))
    assert {tuple(row) for row in read_current(spark, f"{root}/report").collect()} == {(row_id, *row) for row_id, row in rows.items()}
    again = jobs.audit_report_change_feed(spark, prefix, root, cutoffs)
    assert Counter(map(tuple, again.collect())) == Counter(feed)


def test_changes_between_reports_with_copies(spark):
    """Only surplus copies change, and both reports are dealt out once to find them."""
    columns = "referral_id string, referral_at timestamp_ntz"
    stored = spark.createDataFrame([(0, "a", None), (1, "a", None), (2, "a", None), (3, "b", None), (4, None, None)], f"{refresh.ROW_ID} long, {columns}")
    fresh = spark.createDataFrame([("a", None), ("b", None), ("b", None), ("c", None), (None, None)], columns)
    changes = refresh.report_changes(stored, fresh, 5)
    assert "Join" not in changes.filter("change = 'removed'")._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, changes.collect())) == [("added", 5, "b", None), ("added", 6, "c", None), ("removed", 1, "a", None), ("removed", 2, "a", None)]
