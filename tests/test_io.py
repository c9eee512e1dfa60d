"""Reading and writing exports: CSV round trips, declared columns, published outputs."""

from __future__ import annotations

import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from conftest import TABLES, data_root
from rewardlens import jobs
from rewardlens.functions.parse import parse_utc_timestamp
from rewardlens.plans import audit
from rewardlens.sources.tables import read_table, write_csv
from rewardlens.sources.versioned import publish, read_current


def _csv_copy(spark, prefix: str) -> str:
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in TABLES:
        write_csv(read_table(spark, prefix, t), f"{out}/{t}.csv")
    return out


def test_csv_exports_read_with_declared_types(spark):
    prefix = str(data_root() / "sf0.001")
    csv_prefix = _csv_copy(spark, prefix)
    for t in TABLES:
        from_csv = read_table(spark, csv_prefix, t, "csv")
        from_parquet = read_table(spark, prefix, t)
        assert from_csv.schema == from_parquet.schema
        assert from_csv.count() == from_parquet.count()
    padded = read_table(spark, csv_prefix, "user_referrals", "csv").filter(F.col("referral_id").startswith(" ")).count()
    expected = read_table(spark, prefix, "user_referrals").filter(F.col("referral_id").startswith(" ")).count()
    assert padded == expected


def test_ingest_from_csv_lands_every_row(spark, scratch):
    prefix = str(data_root() / "sf0.001")
    csv_prefix = _csv_copy(spark, prefix)
    summary = {r["table_name"]: r for r in jobs.ingest_raw_exports(spark, csv_prefix, table_root=f"{scratch}/ingest", fmt="csv").collect()}
    for t in TABLES:
        assert summary[t]["rows"] == spark.read.parquet(f"{prefix}/{t}.parquet").count()


def test_table_with_other_columns_is_rejected(spark, scratch):
    # A made-up rewards export for the test, with a column name the declared schema does not have.
    bad = f"{scratch}/bad"
    spark.createDataFrame([(1, "x")], "id bigint, label string").write.parquet(f"{bad}/referral_rewards.parquet")
    with pytest.raises(ValueError):
        read_table(spark, bad, "referral_rewards")


def test_quarantine_and_passing_cover_distinct_raw_rows(spark, scratch):
    prefix = str(data_root() / "odd")
    root = f"{scratch}/quarantine"
    bad = jobs.quarantine_bad_referrals(spark, prefix, table_root=root)
    good = read_current(spark, f"{root}/passing")
    distinct = spark.read.parquet(f"{prefix}/user_referrals.parquet").distinct().count()
    assert bad.count() + good.count() == distinct
    assert bad.filter(F.size("reasons") == 0).count() == 0


def test_written_report_is_replaced_in_place(spark, scratch):
    prefix = str(data_root() / "sf0.001")
    out = f"{scratch}/audit.csv"
    report = rows_of_spark(audit.run_audit(spark, prefix, as_of="2025-01-01"))
    for earlier in range(2):
        assert rows_of_spark(jobs.audit_end_to_end(spark, prefix, out)) == report
        assert len(list(Path(scratch).glob("audit.csv.earlier-*"))) == earlier
        # Another tool opens the files at the path itself.
        assert duckdb.sql(f"SELECT count(*) FROM read_csv('{out}/*.csv', header = true)").fetchall() == [(sum(report.values()),)]


def test_jobs_run_on_csv_exports(spark):
    prefix = str(data_root() / "odd")
    assert rows_of_spark(jobs.enrich_referrals(spark, _csv_copy(spark, prefix))) == rows_of_spark(jobs.enrich_referrals(spark, prefix))


def test_csv_keeps_every_text(spark, scratch):
    # Made-up texts for the test.
    texts = ["", None, '"', 'a"b,', "\\", '\\"', "a\nb", "a\r\nb", "\r", "\t", " x ", "null", "#c", "e\u0301", "\u00a0"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, None)], "id bigint, reward_value string")
    write_csv(rows, f"{scratch}/texts/referral_rewards.csv")
    assert rows_of_spark(read_table(spark, f"{scratch}/texts", "referral_rewards")) == rows_of_spark(rows)


def test_values_of_another_type_are_errors(spark, scratch):
    # Made-up rewards for the test, with a text for an id.
    rows = spark.createDataFrame([("x", "3 days")], "id string, reward_value string")
    write_csv(rows, f"{scratch}/typed/referral_rewards.csv")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_table(spark, f"{scratch}/typed", "referral_rewards").collect()
    rows.write.parquet(f"{scratch}/typed/referral_rewards.parquet")
    with pytest.raises(ValueError, match="has type string"):
        read_table(spark, f"{scratch}/typed", "referral_rewards")


def test_publish_same_version_twice_keeps_first(spark, scratch):
    root = f"{scratch}/versions"
    publish(spark.range(3), root, version=0)
    publish(spark.range(5), root, version=0)
    assert read_current(spark, root).count() == 3
    publish(spark.range(7), root)
    assert read_current(spark, root).count() == 7


def test_published_csv_keeps_line_breaks_and_quotes(spark, scratch):
    # Made-up names for the test.
    rows = [(1, 'a\nb'), (2, 'say "hi", ok'), (3, "back\\slash"), (4, None)]
    publish(spark.createDataFrame(rows, "id int, name string"), f"{scratch}/breaks", fmt="csv")
    assert sorted(map(tuple, read_current(spark, f"{scratch}/breaks", "id int, name string").collect())) == rows


def test_merging_the_delta_again_keeps_every_referral(spark, scratch):
    prefix = str(data_root() / "odd")
    first = jobs.merge_referral_delta(spark, prefix, f"{scratch}/merged")
    again = jobs.merge_referral_delta(spark, prefix, f"{scratch}/merged")
    counts = [spark.read.parquet(str(folder)).count() for folder in sorted(Path(scratch, "merged", "data").iterdir())]
    assert counts == sorted(counts) and again.count() == first.count()


def test_impossible_times_are_null(spark):
    texts = ["2025-01-01T10:00:00Z\n", "2025-01-01T10:00:00+99:99", "2025-01-01T10:00:00+07:00"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_utc_timestamp(F.col("t")).isNull()).collect()
    assert [r[1] for r in sorted(rows)] == [True, True, False]
