"""Keeping a stored audit report up to date: only referrals that new rows can touch are judged again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from rewardlens.functions.parse import parse_utc_timestamp
from rewardlens.functions.text import clean_strings, clean_text
from rewardlens.operators.graph import cut_lineage
from rewardlens.operators.row_id import with_row_id
from rewardlens.operators.rules import holds, verdict_label
from rewardlens.plans import sqlparts as q
from rewardlens.plans.audit import AUDITED_CTES_SQL, audited_rows, clean_all, enrich_referrals, report_columns
from rewardlens.sources.versioned import append_part, is_committed, publish, read_all_parts, read_current

# The time that tells when a row of a growing table was delivered.
DELIVERED_AT = {"user_referrals": "updated_at", "user_referral_logs": "created_at", "paid_transactions": "transaction_at"}


def split_deliveries(raw: Mapping[str, DataFrame], cutoff: dt.datetime) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The raw tables before ``cutoff``, and the later rows of those that grow (rows without a time are late)."""
    first, later = dict(raw), {}
    for name, column in DELIVERED_AT.items():
        early = holds(parse_utc_timestamp(clean_text(F.col(column))) < F.lit(cutoff).cast("timestamp_ntz"))
        first[name], later[name] = raw[name].filter(early), raw[name].filter(~early)
    return first, later


def report_of(raw: Mapping[str, DataFrame], as_of: str | dt.date | None) -> DataFrame:
    """The report columns, without the row id, over raw tables."""
    return report_columns(audited_rows(enrich_referrals(clean_all(raw)), as_of))


def touched_referrals(raw: Mapping[str, DataFrame], later: Mapping[str, DataFrame]) -> DataFrame:
    """Cleaned ids (one column, ``_touched``) of the referrals that ``later`` rows are about; NULL is one of them."""
    referrals, logs, purchases = (clean_strings(later[name]) for name in DELIVERED_AT)
    bought = purchases.select("transaction_id").distinct()
    claims = clean_strings(raw["user_referrals"]).join(bought, "transaction_id", "left_semi")
    ids = [referrals.select("referral_id"), logs.select("user_referral_id"), claims.select("referral_id")]
    return ids[0].union(ids[1]).union(ids[2]).distinct().toDF("_touched")


def of_touched(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """The ``rows`` of touched referrals, and those without an id, which are always judged again.

    Rows that are dealt out by their referral_id stay where they are.
    """
    found = rows.join(touched, rows["referral_id"] == touched["_touched"], "left")
    return found.filter(F.col("_touched").isNotNull() | F.col("referral_id").isNull()).select(*rows.columns)


def report_of_touched(raw: Mapping[str, DataFrame], touched: DataFrame, as_of: str | dt.date | None) -> DataFrame:
    """As :func:`report_of`, for touched referrals only; they are picked where the audit deals them out by id anyway."""
    clean = clean_all(raw)
    referrals = of_touched(clean["user_referrals"], touched)
    return report_columns(audited_rows(enrich_referrals(clean | {"user_referrals": referrals}), as_of))


def refreshed(stored: DataFrame, raw: Mapping[str, DataFrame], later: Mapping[str, DataFrame], as_of: str | dt.date | None) -> DataFrame:
    """``stored`` with the rows of touched referrals replaced by those of an audit over all of ``raw``."""
    touched = touched_referrals(raw, later)
    kept = stored.filter(F.col("referral_id").isNotNull()).join(touched, stored["referral_id"] == touched["_touched"], "left_anti")
    return kept.unionByName(report_of_touched(raw, touched, as_of))


def changed_verdicts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Referrals whose set of verdicts differs between two reports, with both sets."""
    label = verdict_label(F.col("is_business_logic_valid"))
    rows = before.select("referral_id", label.alias("_before"), F.lit(None).cast("string").alias("_after")).unionByName(
        after.select("referral_id", F.lit(None).cast("string").alias("_before"), label.alias("_after"))
    )
    sets = rows.filter(F.col("referral_id").isNotNull()).groupBy("referral_id").agg(
        F.array_sort(F.collect_set("_before")).alias("verdicts_before"), F.array_sort(F.collect_set("_after")).alias("verdicts_after")
    )
    return sets.filter(F.col("verdicts_before") != F.col("verdicts_after"))


# The report's row id: a row keeps it for as long as it is in the report, and no other row ever gets it.
ROW_ID = "referral_details_id"


def report_changes(stored: DataFrame, fresh: DataFrame, first_id: int) -> DataFrame:
    """What turns ``stored`` (rows with ids) into ``fresh`` (rows without): change, id and row.

    Equal rows are counted, so only surplus copies are added or removed. New rows are numbered from ``first_id``.
    Both reports are dealt out once, by whole rows, and only what changed is kept.
    """
    rows = stored.select(ROW_ID, *fresh.columns).unionByName(fresh.withColumn(ROW_ID, F.lit(None).cast("long")))
    equal = Window.partitionBy(*fresh.columns)
    # Among equal rows the stored ones come first, so a fresh one has all of them before it.
    counted = rows.withColumn("_nth", F.row_number().over(equal.orderBy(F.col(ROW_ID).asc_nulls_last()))).withColumns(
        {"_held": F.count(ROW_ID).over(equal), "_all": F.count(F.lit(1)).over(equal)}
    )
    surplus = F.when(F.col(ROW_ID).isNull(), F.col("_nth") - F.col("_held") > F.col("_held")).otherwise(F.col("_nth") > F.col("_all") - F.col("_held"))
    changed = cut_lineage(counted.filter(surplus).select(*rows.columns))
    added = with_row_id(changed.filter(F.col(ROW_ID).isNull()).drop(ROW_ID), ROW_ID, ["referral_at"])
    return changed.filter(F.col(ROW_ID).isNotNull()).withColumn("change", F.lit("removed")).unionByName(
        added.withColumns({"change": F.lit("added"), ROW_ID: F.col(ROW_ID) + first_id})
    ).select("change", *rows.columns)


def deliver(root: str, delivery: int, raw: Mapping[str, DataFrame], later: Mapping[str, DataFrame], as_of: str | dt.date | None) -> None:
    """Bring the report under ``root`` up to date with delivery 1, 2, ..., and add the changes to its feed.

    ``raw`` holds all rows delivered so far, ``later`` those of this delivery. The feed is written first and the
    report follows from it, so a delivery that stopped part way can be repeated, and one that is complete is skipped.
    """
    spark = raw["user_referrals"].sparkSession
    reports, feed = f"{root}/report", f"{root}/feed"
    if is_committed(spark, reports, delivery):
        return
    fresh = report_of(raw, as_of)
    schema = StructType([StructField(ROW_ID, LongType()), *fresh.schema.fields])
    before = read_current(spark, reports, version=delivery - 1) if delivery > 1 else spark.createDataFrame([], schema)
    if not is_committed(spark, feed, delivery):
        held = before
        if delivery > 1:
            touched = cut_lineage(touched_referrals(raw, later))
            fresh = report_of_touched(raw, touched, as_of)
            held = of_touched(before, touched)
        last_id = change_feed(spark, root, schema).agg(F.max(ROW_ID)).first()[0]
        changes = report_changes(held, fresh, 0 if last_id is None else last_id + 1)
        append_part(changes.withColumn("delivery", F.lit(delivery)), feed, delivery)
    changes = change_feed(spark, root, schema).filter(F.col("delivery") == delivery)
    gone = changes.filter("change = 'removed'").select(ROW_ID)
    publish(before.join(gone, ROW_ID, "left_anti").unionByName(changes.filter("change = 'added'").select(*schema.names)), reports, version=delivery)


def change_feed(spark: SparkSession, root: str, report_schema: StructType) -> DataFrame:
    """All changes under ``root``: delivery, change ('added' or 'removed') and the report row with its id."""
    head = [StructField("delivery", IntegerType()), StructField("change", StringType())]
    return read_all_parts(spark, f"{root}/feed", StructType([*head, *report_schema.fields]))


# ---------------------------------------------------------------------------
# DuckDB statement: two full audits, the first over views of the rows delivered before 2025.

_FIRST_DELIVERY_SQL = ", ".join(
    f"{table} AS (SELECT * FROM main.{table} WHERE {q.ts(q.clean(column))} < TIMESTAMP '2025-01-01')" for table, column in DELIVERED_AT.items()
)
_VERDICTS_SQL = f"SELECT referral_id, list_sort(list(DISTINCT {q.verdict_label('verdict')})) AS v FROM audited WHERE referral_id IS NOT NULL GROUP BY 1"

REFRESH_AUDIT_REPORT_SQL = f"""
SELECT referral_id, COALESCE(b.v, []) AS verdicts_before, COALESCE(a.v, []) AS verdicts_after
FROM (WITH {_FIRST_DELIVERY_SQL}, {AUDITED_CTES_SQL.strip().removeprefix('WITH')} {_VERDICTS_SQL}) b
FULL JOIN ({AUDITED_CTES_SQL} {_VERDICTS_SQL}) a USING (referral_id)
WHERE b.v IS DISTINCT FROM a.v"""
