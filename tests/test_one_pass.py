"""What the audit does without reading or moving rows again: counts of unparsable values, joins of stored buckets."""

from __future__ import annotations

import logging
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from conftest import data_root
from rewardlens import jobs
from rewardlens.operators.row_id import with_row_id
from rewardlens.plans import audit, clean, refresh, reports
from rewardlens.sources.bucketed import stored_tables
from rewardlens.sources.tables import RAW_SCHEMAS, TABLE_NAMES


def logged(caplog, spark, prefix):
    caplog.clear()
    with caplog.at_level(logging.WARNING, logger=audit.__name__):
        audit.run_audit(spark, prefix, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/report", jobs.AUDIT_DATE)
    return {record.args for record in caplog.records}


def test_stored_tables_join_without_a_shuffle(spark):
    prefix, name = str(data_root() / "odd"), f"audit_{uuid.uuid4().hex}"
    jobs.store_audit_tables(spark, prefix, name)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = audit.enrich_referrals(stored_tables(spark, TABLE_NAMES, name), bucketed=True)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        # The referrals move for five of six joins; of the joined tables only the two small lookups do.
        assert plan.count("SortMergeJoin") == 6 and plan.count("Exchange hashpartitioning") == 7
        assert rows_of_spark(rows) == rows_of_spark(jobs.enriched(spark, prefix))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_referrals_and_purchases_move_once_to_be_distinct_and_joined(spark):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = audit.clean_all({name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()})
        referrals, logs, purchases = (cleaned[name] for name in ("user_referrals", "user_referral_logs", "paid_transactions"))
        granted = referrals.join(logs, referrals["referral_id"] == logs["user_referral_id"], "left")
        bought = purchases.join(logs, purchases["transaction_id"] == logs["user_referral_id"], "left")
        for rows in (granted, bought):
            plan = rows._jdf.queryExecution().executedPlan().toString()
            # One for the left side, two for the grant log: its copies, and its latest rows, which the join takes as they are.
            assert plan.count("Exchange hashpartitioning") == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_joins_move_only_what_a_report_reads(spark):
    tables = audit.clean_all({name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()})
    plan = reports.rule_hit_counts(audit.audited_rows(audit.enrich_referrals(tables), jobs.AUDIT_DATE))._jdf.queryExecution().optimizedPlan().toString()
    # The rules read no names, and no column of the leads, which match a referral once at most.
    assert "trim(transaction_id" in plan and "trim(referee_name" not in plan and "source_category" not in plan


def test_whole_rows_move_for_the_referral_and_its_referrer_only(spark):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = {name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}
        tables = audit.clean_all(raw) | {"user_referrals": clean.placed_user_referrals(raw["user_referrals"])}
        rows = audit.enrich_referrals(tables, keys=clean.placed_referral_keys(raw["user_referrals"]))
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        steps = rows._jdf.queryExecution().explainString(mode).split("\n\n")
        wide = [step for step in steps if ") Exchange\n" in step and "referee_name" in step]
        # The last two belong to the small lookups, which are broadcast otherwise.
        assert [key for step in wide for key in ("_key", "referrer_id", "status_id", "reward_id") if key in step.partition("hashpartitioning")[2]] == [
            "_key", "referrer_id", "status_id", "reward_id"
        ]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_leads_and_purchases_are_found_from_afar(spark):
    # Made-up rows: ids that repeat with different purchases, rows without an id, copies, and purchases with two versions.
    rows = [("a", "p1", "t1", "Lead"), ("a", "p2", "t2", "Lead"), ("a", "p1", "t2", "Partner"), (" ", "p1", "t1", "Lead"), (None, "p2", None, "Lead"), (None, None, "t2", None)]
    made = {
        "user_referrals": [(i, "r", who, "N", "1", source, "2024-01-01T00:00:00Z", None, 1, None, bought) for i, who, bought, source in rows * 2],
        "paid_transactions": [("t1", s, None, "X", "NEW", None) for s in ("PAID", "REFUNDED", " PAID")] + [("t2", "PAID", None, "Y", "NEW", None)],
        "lead_log": [(1, "p1", "Web"), (2, "p2", None), (3, "p1", "Mail")],
    }
    raw = {name: spark.createDataFrame(made.get(name, []), schema) for name, schema in RAW_SCHEMAS.items()}
    tables = audit.clean_all(raw)
    placed = tables | {"user_referrals": clean.placed_user_referrals(raw["user_referrals"])}
    found = rows_of_spark(audit.enrich_referrals(placed, keys=clean.placed_referral_keys(raw["user_referrals"])))
    assert found == rows_of_spark(audit.enrich_referrals(tables)) and found.total() == 10


def test_row_ids_move_the_rows_once(spark):
    rows = with_row_id(spark.range(100).select((F.col("id") % 7).alias("x"), "id"), "row", ["x"])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # After the rows were put in order, only the number of rows in each range moves.
    assert plan.count("Exchange hashpartitioning") == 1
    assert [row.row for row in rows.orderBy("x", "id").collect()] == [*range(100)]


def test_reward_summary_reads_the_audit_once(spark):
    rows = spark.createDataFrame(
        [("a", "r1", True, True, 10), ("a", "r1", True, True, 20), ("a", "r2", None, False, 5), ("a", None, True, True, 7), (None, "r3", False, False, 5)],
        "referrer_id string, referral_id string, verdict boolean, v1 boolean, reward_days int",
    )
    summary = reports.referrer_reward_summary(rows)
    assert "Join" not in summary._jdf.queryExecution().executedPlan().toString()
    assert {tuple(row) for row in summary.collect()} == {("a", 4, 2, 3, 0, 1, 20), (None, 1, 1, 0, 1, 0, 0)}


def test_touched_referrals_are_picked_where_the_audit_deals_them_out(spark):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = {name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}
        stored = refresh.report_of(raw, jobs.AUDIT_DATE)
        whole, touched = (rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for rows in (
            stored, refresh.report_of_touched(raw, spark.createDataFrame([], "_touched string"), jobs.AUDIT_DATE)
        ))
        # One more than for all referrals: the touched ids.
        assert touched == whole + 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_referrals_without_an_id_are_judged_again(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "referral_id string, n int")
    for touched in ([("a",)], [("a",), (None,)]):
        assert {row.n for row in refresh.of_touched(rows, spark.createDataFrame(touched, "_touched string")).collect()} == {1, 3}
