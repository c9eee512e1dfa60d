"""Edge cases of the column functions and table operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rewardlens.functions.clock import HOME_ZONE, to_local
from rewardlens.functions.parse import parse_date_prefix, parse_flag, parse_quantity, parse_utc_timestamp
from rewardlens.functions.text import clean_strings, title_case
from rewardlens.operators.dedup import ascending_nulls_last, dedup_ignoring, first_per_key, latest_rows_per_key
from rewardlens.operators.lookup import lookup
from rewardlens.operators.row_id import with_row_id


def _one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_clean_strings_trims_spaces_only_and_nulls_tokens(spark):
    df = clean_strings(_one_col(spark, [" a ", "  ", " null ", "NULL", "\ta", " b ", None]))
    assert [r.v for r in df.collect()] == ["a", None, None, "NULL", "\ta", " b ", None]


def test_timestamps_are_strict_and_utc(spark):
    values = ["2024-05-01T12:00:00+07:00", "2024-05-01 12:00:00", "2024-05-01T12:00:00.5Z", "2024-05-01T12:00:00-03:30",
              "junk", "N/A", "0000-00-00 00:00:00", "31/12/2024 10:00", "2024-13-45T99:00:00Z", "2024-05-01", " 2024-05-01T12:00:00Z"]
    got = [r.t for r in _one_col(spark, values).select(parse_utc_timestamp(F.col("v")).alias("t")).collect()]
    assert got[:4] == [dt.datetime(2024, 5, 1, 5), dt.datetime(2024, 5, 1, 12), dt.datetime(2024, 5, 1, 12, 0, 0, 500000),
                       dt.datetime(2024, 5, 1, 15, 30)]
    assert got[4:] == [None] * 7


def test_flags_and_dates(spark):
    flags = ["TRUE", "Y", "yes", "1", "f", "No", "0", "maybe", "", None]
    got = [r.f for r in _one_col(spark, flags).select(parse_flag(F.col("v")).alias("f")).collect()]
    assert got == [True, True, True, True, False, False, False, None, None, None]
    dates = ["2024-02-29", "2025-01-01T00:00:00Z", "9/2/2024", "-", "2023-02-29"]
    got = [r.d for r in _one_col(spark, dates).select(parse_date_prefix(F.col("v")).alias("d")).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2025, 1, 1), None, None, None]


def test_reward_quantities(spark):
    values = ["10 days", "10 days bonus", "-5 days", "1.5 days", "1 day", "7 Days", "10days", "10", "get 10 days", "99999999999 days"]
    got = [r.q for r in _one_col(spark, values).select(parse_quantity(F.col("v")).alias("q")).collect()]
    assert got == [10, 10, -5, 1, None, None, None, None, None, None]


def test_title_case_splits_on_spaces_only(spark):
    got = [r.t for r in _one_col(spark, ["PAID in-FULL", "re-join", "new  member"]).select(title_case(F.col("v")).alias("t")).collect()]
    assert got == ["Paid In-full", "Re-join", "New  Member"]


def test_local_clocks(spark):
    df = spark.createDataFrame([("Asia/Makassar",), (None,), ("Mars/Base",), ("WIB",)], "zone string").withColumn(
        "t", F.lit("2024-05-31 18:00:00").cast("timestamp_ntz")
    )
    fixed = df.select(to_local(F.col("t"), HOME_ZONE).alias("x")).first().x
    assert fixed == dt.datetime(2024, 6, 1, 1, 0)
    got = [r.x for r in df.select(to_local(F.col("t"), F.col("zone")).alias("x")).collect()]
    assert got == [dt.datetime(2024, 6, 1, 2, 0), None, None, None]


def test_dedup_ignoring_id_keeps_smallest(spark):
    # Made-up lead rows for the test.
    df = spark.createDataFrame([(7, "L1", "x"), (3, "L1", "x"), (5, "L1", " x")], "id bigint, lead_id string, cat string")
    assert sorted(tuple(r) for r in dedup_ignoring(df, "id").collect()) == [(3, "L1", "x"), (5, "L1", " x")]


def test_first_per_key_and_latest_rows(spark):
    leads = spark.createDataFrame([(2, "L1", "b"), (1, "L1", "a"), (4, None, "c"), (3, None, "d")], "id bigint, lead_id string, cat string")
    got = sorted((r.lead_id or "", r.id) for r in first_per_key(leads, ["lead_id"], [ascending_nulls_last(F.col("id"))]).collect())
    assert got == [("", 3), ("L1", 1)]
    t = dt.datetime
    logs = spark.createDataFrame(
        [(1, "R", t(2024, 1, 2)), (2, "R", t(2024, 1, 2)), (3, "R", t(2024, 1, 1)), (4, "R", None), (5, "S", None), (6, "S", None)],
        "id bigint, rid string, at timestamp_ntz",
    )
    assert sorted(r.id for r in latest_rows_per_key(logs, ["rid"], "at").collect()) == [1, 2, 5, 6]


def test_lookup_keeps_left_rows_and_gates(spark):
    # Made-up keys for the test, including a NULL key on both sides.
    left = spark.createDataFrame([("a", "Lead"), ("a", "User Sign Up"), (None, "Lead")], "k string, src string")
    right = spark.createDataFrame([("a", "x"), ("a", "y"), (None, "z")], "k string, v string")
    out = lookup(left, right, "k", "k", {"v": "v"}, when=F.col("src") == "Lead")
    assert sorted((r.k or "", r.src, r.v or "") for r in out.collect()) == [("", "Lead", ""), ("a", "Lead", "x"), ("a", "Lead", "y"), ("a", "User Sign Up", "")]


def test_row_ids_dense_with_heavy_copies(spark):
    # Made-up rows for the test: one row repeated many times next to distinct rows and NULLs.
    rows = [("hot", 1)] * 2500 + [(f"r{i}", i) for i in range(50)] + [(None, None)] * 3
    df = spark.createDataFrame(rows, "k string, n int")
    out = with_row_id(df, "rid", order_by=["k"], chunk=1000)
    ids = sorted(r.rid for r in out.collect())
    assert ids == list(range(len(rows)))
    firsts = {r.k: r.rid for r in out.groupBy("k").agg(F.min("rid").alias("rid")).collect()}
    assert firsts["hot"] == 0 and firsts[None] == len(rows) - 3


def test_exact_quantiles_with_a_dominant_group(spark):
    import math

    from rewardlens.plans.referrals import exact_quantiles

    # Made-up values for the test: one group holds most rows, with repeats, next to small and single-row groups.
    rows = [("big", float(i % 97)) for i in range(3000)] + [("small", v) for v in (5.0, 1.0, 3.0)] + [("one", 7.0), (None, 2.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.m, r.p) for r in exact_quantiles(df, "v", "g", {"m": 0.5, "p": 0.9}).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, values in groups.items():
        values.sort()
        n = len(values)
        assert got[g] == (values[math.ceil(0.5 * n) - 1], values[math.ceil(0.9 * n) - 1])
