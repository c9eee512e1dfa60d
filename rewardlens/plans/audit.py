"""The referral audit: join the cleaned tables, judge each referral row, write the report.

``enrich_referrals`` builds the wide row, ``audited_rows`` adds every rule flag
and the three-valued verdict, and ``referral_report`` projects the 22 report
columns. ``run_audit`` is the whole job from raw exports to a CSV report.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions.clock import HOME_ZONE, as_date, to_local
from rewardlens.operators.lookup import lookup, lookup_from_afar
from rewardlens.operators.row_id import with_row_id
from rewardlens.operators.rules import holds, verdict
from rewardlens.plans import sqlparts as q
from rewardlens.plans.clean import (
    CLEAN_CTES_SQL,
    PLACE,
    clean_lead_log,
    clean_paid_transactions,
    clean_rewards,
    clean_statuses,
    clean_user_logs,
    clean_user_referral_logs,
    clean_user_referrals,
    placed_referral_keys,
    placed_user_referrals,
)
from rewardlens.sources.tables import TABLE_NAMES, load_tables, write_csv

log = logging.getLogger(__name__)

# Status labels as exported: successful, pending, unsuccessful.
SUCCESSFUL = "Berhasil"
PENDING = "Menunggu"
UNSUCCESSFUL = "Tidak Berhasil"

# Referral sources and the category the report gives them; a lead takes its campaign channel.
SOURCE_CATEGORY = {"User Sign Up": "Online", "Draft Transaction": "Offline"}
LEAD_SOURCE = "Lead"

ENRICHED_COLUMNS = (
    "referral_id referrer_id referee_id referee_name referee_phone referral_source referral_at updated_at "
    "user_referral_status_id referral_reward_id transaction_id is_reward_granted log_created_at name phone_number "
    "homeclub membership_expired_date is_deleted referral_status reward_days transaction_status transaction_type "
    "transaction_location transaction_at lead_category"
).split()

RULES = ("v1", "v2", "i1", "i2", "i3", "i4", "i5", "i6")


def clean_all(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The cleaned form of each raw export the audit joins."""
    return {
        "user_referrals": clean_user_referrals(raw["user_referrals"], BUCKET_KEYS["user_referrals"]),
        "user_referral_logs": clean_user_referral_logs(raw["user_referral_logs"]),
        "user_logs": clean_user_logs(raw["user_logs"]),
        "user_referral_statuses": clean_statuses(raw["user_referral_statuses"]),
        "referral_rewards": clean_rewards(raw["referral_rewards"]),
        "paid_transactions": clean_paid_transactions(raw["paid_transactions"], BUCKET_KEYS["paid_transactions"]),
        "lead_log": clean_lead_log(raw["lead_log"]),
    }


# The join key of each cleaned table, by which it is stored in buckets for repeated audits.
BUCKET_KEYS = {
    "user_referrals": "referral_id",
    "user_referral_logs": "user_referral_id",
    "user_logs": "user_id",
    "paid_transactions": "transaction_id",
    "lead_log": "lead_id",
}

# Columns that nearly every report reads, so dealing out referrals without a join key by them adds nothing to the shuffles.
SPREAD_BY = ("referral_id", "referral_at")


def enrich_referrals(
    clean: Mapping[str, DataFrame],
    also: Mapping[str, Mapping[str, str]] | None = None,
    bucketed: bool = False,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Each cleaned referral left-joined to its latest grant log, referrer profile, status,
    reward, purchase and (for lead referrals only) lead; times on local clocks.

    No referral row is lost; repeated keys on a joined side multiply rows. ``also`` names further columns to
    add at the end, by table: new name -> column. Those of the referrals keep their names. ``bucketed`` says
    that the tables are stored in buckets by BUCKET_KEYS. With ``keys``, from :func:`placed_referral_keys`, the referrals
    have the column PLACE too, and leads and purchases are found without moving whole rows; best where all columns are used.
    """
    also = also or {}
    ref = clean["user_referrals"]
    # The referrals come dealt out by their id. Each later join moves them with all columns joined so far, so wide tables come last.
    df = lookup(
        ref,
        clean["user_referral_logs"],
        "referral_id" if keys is None else PLACE,
        "user_referral_id",
        {"is_reward_granted": "is_reward_granted", "log_created_at": to_local(F.col("created_at"), HOME_ZONE)}
        | also.get("user_referral_logs", {}),
        in_place=True,
    )
    is_lead = F.col("referral_source") == F.lit(LEAD_SOURCE)
    category = {"lead_category": "source_category"}
    purchase = {
        "transaction_status": "transaction_status",
        "transaction_type": "transaction_type",
        "transaction_location": "transaction_location",
        "transaction_at": "transaction_at_local",
    } | also.get("paid_transactions", {})
    if keys is None:
        df = lookup(df, clean["lead_log"], "referee_id", "lead_id", category, when=is_lead, spread_by=SPREAD_BY)
        df = lookup(df, clean["paid_transactions"], "transaction_id", "transaction_id", purchase, spread_by=SPREAD_BY)
    else:
        leads = keys.filter(is_lead)
        df = lookup_from_afar(df, leads, PLACE, clean["lead_log"], "referee_id", "lead_id", category, when=df["referral_source"] == F.lit(LEAD_SOURCE))
        df = lookup_from_afar(df, keys, PLACE, clean["paid_transactions"], "transaction_id", "transaction_id", purchase).drop(PLACE)
    df = lookup(
        df,
        clean["user_logs"],
        "referrer_id",
        "user_id",
        {c: c for c in ("name", "phone_number", "homeclub", "membership_expired_date", "is_deleted")} | also.get("user_logs", {}),
        spread_by=SPREAD_BY,
    )
    df = lookup(
        df, clean["user_referral_statuses"], "user_referral_status_id", "id", {"referral_status": "description"}
    )
    df = lookup(df, clean["referral_rewards"], "referral_reward_id", "id", {"reward_days": "reward_days"})
    df = df.withColumns(
        {"referral_at": to_local(F.col("referral_at"), HOME_ZONE), "updated_at": to_local(F.col("updated_at"), HOME_ZONE)}
    )
    return df.select(*ENRICHED_COLUMNS, *[name for columns in also.values() for name in columns])


def earned_reward_conditions(as_of: str | dt.date | None) -> dict[str, Column]:
    """The ten conditions of the earned-reward rule V1, by name, in rule order."""
    d, s = F.col("reward_days"), F.col("referral_status")
    t, r = F.col("transaction_at"), F.col("referral_at")
    return {
        "reward": d > 0,
        "status": s == SUCCESSFUL,
        "transaction_id": F.col("transaction_id").isNotNull(),
        "paid": F.col("transaction_status") == "Paid",
        "new": F.col("transaction_type") == "New",
        "after": t > r,
        "same_month": F.month(t) == F.month(r),
        "active": F.col("membership_expired_date") > as_date(as_of),
        "not_deleted": F.col("is_deleted") == F.lit(False),
        "granted": F.col("is_reward_granted") == F.lit(True),
    }


def valid_rules(as_of: str | dt.date | None) -> dict[str, Column]:
    """V1 earned reward and V2 nothing owed, as possibly-NULL boolean columns."""
    d, s = F.col("reward_days"), F.col("referral_status")
    return {
        "v1": reduce(lambda a, b: a & b, earned_reward_conditions(as_of).values()),
        "v2": s.isin(PENDING, UNSUCCESSFUL) & d.isNull(),
    }


def invalid_rules() -> dict[str, Column]:
    """I1 to I6, as possibly-NULL boolean columns."""
    d, s = F.col("reward_days"), F.col("referral_status")
    t, r = F.col("transaction_at"), F.col("referral_at")
    txn = F.col("transaction_id")
    granted = F.col("is_reward_granted")
    return {
        "i1": (d > 0) & s.isNotNull() & (s != SUCCESSFUL),
        "i2": (d > 0) & txn.isNull(),
        "i3": d.isNull() & txn.isNotNull() & (F.col("transaction_status") == "Paid") & (t > r),
        "i4": (s == SUCCESSFUL) & (d.isNull() | (d == 0)),
        "i5": t < r,
        "i6": (d > 0) & (granted.isNull() | (granted == F.lit(False))),
    }


def audited_rows(enriched: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """The enriched rows plus the eight rule flags (never NULL) and the verdict (may be NULL)."""
    valid, invalid = valid_rules(as_of), invalid_rules()
    flags = {name: holds(rule) for name, rule in {**valid, **invalid}.items()}
    return enriched.withColumns({**flags, "verdict": verdict(valid, invalid)})


def referral_rule_flags(enriched: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """referral_id, the eight rule flags and the verdict, one row per enriched row."""
    return audited_rows(enriched, as_of).select("referral_id", *RULES, "verdict")


def source_category(source: Column, lead_category: Column) -> Column:
    """Online / Offline by referral source, the lead's channel for lead referrals, else NULL."""
    out = F.when(source == F.lit(LEAD_SOURCE), lead_category)
    for name, category in SOURCE_CATEGORY.items():
        out = out.when(source == F.lit(name), F.lit(category))
    return out


def report_exprs() -> list:
    """The 21 report columns after the row id, in report order, as expressions over audited rows."""
    return [
        "referral_id",
        "referral_source",
        source_category(F.col("referral_source"), F.col("lead_category")).alias("referral_source_category"),
        "referral_at",
        "referrer_id",
        F.col("name").alias("referrer_name"),
        F.col("phone_number").alias("referrer_phone_number"),
        F.col("homeclub").alias("referrer_homeclub"),
        "referee_id",
        "referee_name",
        "referee_phone",
        "referral_status",
        F.col("reward_days").alias("num_reward_days"),
        "transaction_id",
        "transaction_status",
        "transaction_at",
        "transaction_location",
        "transaction_type",
        "updated_at",
        F.when(F.col("is_reward_granted"), F.col("log_created_at")).alias("reward_granted_at"),
        F.col("verdict").alias("is_business_logic_valid"),
    ]


def report_columns(audited: DataFrame) -> DataFrame:
    """The 21 report columns after the row id, in report order."""
    return audited.select(*report_exprs())


def referral_report(enriched: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """The 22-column audit report: one row per enriched row.

    referral_details_id numbers the rows 0 .. n-1 by local referral time, then by
    the other report columns in order (NULLs last), so reruns give the same ids.
    """
    return with_row_id(report_columns(audited_rows(enriched, as_of)), "referral_details_id", order_by=["referral_at"])


def register_views(tables: Mapping[str, DataFrame], as_of: str | dt.date | None = None) -> None:
    """Expose cleaned tables, the enriched rows and the report columns to Spark SQL by name.

    Each cleaned table is registered under its export name; ``enriched`` and
    ``referral_report`` (report columns without the row id) are added on top.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    enriched = enrich_referrals(tables)
    enriched.createOrReplaceTempView("enriched")
    report_columns(audited_rows(enriched, as_of)).createOrReplaceTempView("referral_report")


def run_audit(
    spark: SparkSession,
    input_prefix: str,
    output_path: str | None = None,
    as_of: str | dt.date | None = None,
    fmt: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Load, clean, join, judge and (when ``output_path`` is given) write the report there as headed CSV.

    Errors propagate to the caller; nothing is swallowed. Each run replaces the
    earlier report (see :func:`rewardlens.sources.tables.write_csv`); row ids depend only on the data,
    so a rerun after a stop gives the same rows. Values that failed to parse are
    counted per column, while the audit itself reads them, and logged. With ``single_file`` the report is one CSV file. Returns the report DataFrame.
    """
    from rewardlens.plans.quality import counting_unparsable, unparsable_counts

    raw = load_tables(spark, input_prefix, TABLE_NAMES, fmt)
    counted, counts = counting_unparsable(raw)
    tables = clean_all(counted) | {"user_referrals": placed_user_referrals(counted["user_referrals"])}
    report = referral_report(enrich_referrals(tables, keys=placed_referral_keys(raw["user_referrals"])), as_of)
    if output_path is not None:
        write_csv(report, output_path, single_file)
        for found in unparsable_counts(raw, counts):
            log.warning("%s.%s: %d values did not parse", *found)
    return report


# ---------------------------------------------------------------------------
# The same audit stated in DuckDB SQL over the raw tables (used by the tests).

ENRICH_REFERRALS_SQL = f"""
SELECT r.referral_id, r.referrer_id, r.referee_id, r.referee_name, r.referee_phone, r.referral_source,
       {q.to_local('r.referral_at')} AS referral_at, {q.to_local('r.updated_at')} AS updated_at,
       r.user_referral_status_id, r.referral_reward_id, r.transaction_id,
       l.is_reward_granted, {q.to_local('l.created_at')} AS log_created_at,
       u.name, u.phone_number, u.homeclub, u.membership_expired_date, u.is_deleted,
       s.description AS referral_status, w.reward_days,
       t.transaction_status, t.transaction_type, t.transaction_location, t.transaction_at_local AS transaction_at,
       d.source_category AS lead_category
FROM clean_user_referrals r
LEFT JOIN clean_user_referral_logs l ON r.referral_id = l.user_referral_id
LEFT JOIN clean_user_logs u ON r.referrer_id = u.user_id
LEFT JOIN clean_statuses s ON r.user_referral_status_id = s.id
LEFT JOIN clean_rewards w ON r.referral_reward_id = w.id
LEFT JOIN clean_paid_transactions t ON r.transaction_id = t.transaction_id
LEFT JOIN clean_lead_log d ON r.referee_id = d.lead_id AND r.referral_source = 'Lead'"""


def earned_conditions_sql(as_of: str) -> dict[str, str]:
    """The ten V1 conditions as DuckDB expressions over the enriched columns."""
    return {
        "reward": "reward_days > 0",
        "status": "referral_status = 'Berhasil'",
        "transaction_id": "transaction_id IS NOT NULL",
        "paid": "transaction_status = 'Paid'",
        "new": "transaction_type = 'New'",
        "after": "transaction_at > referral_at",
        "same_month": "month(transaction_at) = month(referral_at)",
        "active": f"membership_expired_date > DATE '{as_of}'",
        "not_deleted": "is_deleted = FALSE",
        "granted": "is_reward_granted = TRUE",
    }


def audited_sql(as_of: str) -> str:
    """Enriched rows with the rule flags and verdict, as a SELECT over an ``enriched`` CTE."""
    v1 = "(" + " AND ".join(f"({c})" for c in earned_conditions_sql(as_of).values()) + ")"
    rules = {
        "v1": v1,
        "v2": "(referral_status IN ('Menunggu', 'Tidak Berhasil') AND reward_days IS NULL)",
        "i1": "(reward_days > 0 AND referral_status IS NOT NULL AND referral_status <> 'Berhasil')",
        "i2": "(reward_days > 0 AND transaction_id IS NULL)",
        "i3": "(reward_days IS NULL AND transaction_id IS NOT NULL AND transaction_status = 'Paid' AND transaction_at > referral_at)",
        "i4": "(referral_status = 'Berhasil' AND (reward_days IS NULL OR reward_days = 0))",
        "i5": "(transaction_at < referral_at)",
        "i6": "(reward_days > 0 AND (is_reward_granted IS NULL OR is_reward_granted = FALSE))",
    }
    flags = ", ".join(f"COALESCE({expr}, FALSE) AS {name}" for name, expr in rules.items())
    return f"""
SELECT *, CASE WHEN v1 OR v2 THEN TRUE WHEN i1 OR i2 OR i3 OR i4 OR i5 OR i6 THEN FALSE END AS verdict
FROM (SELECT *, {flags} FROM enriched)"""


AUDITED_CTES_SQL = f"""{CLEAN_CTES_SQL},
enriched AS ({ENRICH_REFERRALS_SQL}),
audited AS ({audited_sql('2025-01-01')})"""

REPORT_COLUMNS_SQL = """
referral_id, referral_source,
CASE WHEN referral_source = 'User Sign Up' THEN 'Online' WHEN referral_source = 'Draft Transaction' THEN 'Offline'
     WHEN referral_source = 'Lead' THEN lead_category END AS referral_source_category,
referral_at, referrer_id, name AS referrer_name, phone_number AS referrer_phone_number, homeclub AS referrer_homeclub,
referee_id, referee_name, referee_phone, referral_status, reward_days AS num_reward_days, transaction_id,
transaction_status, transaction_at, transaction_location, transaction_type, updated_at,
CASE WHEN is_reward_granted THEN log_created_at END AS reward_granted_at, verdict AS is_business_logic_valid"""

_REPORT_ORDER = (
    "referral_at referral_id referral_source referral_source_category referrer_id referrer_name referrer_phone_number "
    "referrer_homeclub referee_id referee_name referee_phone referral_status num_reward_days transaction_id "
    "transaction_status transaction_at transaction_location transaction_type updated_at reward_granted_at "
    "is_business_logic_valid"
).split()

ENRICH_REFERRALS_QUERY_SQL = f"{CLEAN_CTES_SQL}\nSELECT * FROM ({ENRICH_REFERRALS_SQL})"

REFERRAL_RULE_FLAGS_SQL = f"{AUDITED_CTES_SQL}\nSELECT referral_id, v1, v2, i1, i2, i3, i4, i5, i6, verdict FROM audited"

REFERRAL_AUDIT_REPORT_SQL = f"""{AUDITED_CTES_SQL},
report AS (SELECT {REPORT_COLUMNS_SQL} FROM audited)
SELECT row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in _REPORT_ORDER)}) - 1 AS referral_details_id, *
FROM report"""
