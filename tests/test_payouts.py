"""Shared reports, refreshed reports and reward notices: pseudonyms, repeated runs, restarts and row ids."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, rows_of_spark
from conftest import data_root
from rewardlens import jobs
from rewardlens.operators.row_id import with_row_id
from rewardlens.plans.sharing import NAMES, PHONES, pseudonymized


def test_pseudonyms(spark):
    # Made-up people for the test.
    people = [("Ann", "0812 3456 7890", "Bob", "+62 812-3456-7890"), ("ann", "n/a", "Ann", None), (None, "1", "Ann ", "n/a")]
    report = spark.createDataFrame(people, "referrer_name string, referrer_phone_number string, referee_name string, referee_phone string")
    shared = pseudonymized(report, b"one")
    assert "one" not in shared._jdf.queryExecution().toString().split()
    a, b, c = shared.collect()
    assert a.referrer_name == b.referee_name and len({a.referrer_name, a.referee_name, b.referrer_name, c.referee_name}) == 4
    assert a.referrer_phone_number == a.referee_phone and b.referrer_phone_number == c.referee_phone
    assert c.referrer_name is None and b.referee_phone is None
    assert all(len(v) == 32 and int(v, 16) >= 0 for row in (a, b, c) for v in row if v)
    other = pseudonymized(report, b"two").first()
    assert not set(other) & set(a)


def test_pseudonymized_report_keeps_everything_else(spark):
    prefix = str(data_root() / "odd")
    shared = jobs.pseudonymized_audit_report(spark, prefix, secret="made up for the test")
    report = jobs.referral_audit_report(spark, prefix).drop("referral_details_id")
    assert shared.columns == report.columns
    assert rows_of_spark(shared.drop(*NAMES, *PHONES)) == rows_of_spark(report.drop(*NAMES, *PHONES))


def test_row_ids_do_not_depend_on_shared_exchanges(spark):
    before = {name: spark.conf.get(name) for name in ("spark.sql.exchange.reuse", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.exchange.reuse", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        ids = with_row_id(spark.range(200_000).select(F.hash("id").alias("x"), "id"), "row")
        assert ids.agg(F.count_distinct("row"), F.min("row"), F.max("row")).first() == (200_000, 0, 199_999)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
