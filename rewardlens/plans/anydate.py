"""One stored audit for every audit date.

A verdict depends on the audit date in one way only: the earned-reward rule needs a membership that runs past it.
So the verdict of a row changes at most once, on the day its membership expires, and two periods say it all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.operators.rules import verdict
from rewardlens.plans.audit import AUDITED_CTES_SQL, REPORT_COLUMNS_SQL, audited_sql, invalid_rules, report_exprs, valid_rules

FUNCTION = "referral_report_as_of"


def verdict_periods(enriched: DataFrame) -> DataFrame:
    """The report columns once for each period of audit dates with the same verdict, with valid_from and valid_to.

    ``valid_from`` is a period's first date and ``valid_to`` the first date after it; NULL means no beginning or no end.
    """
    expiry = F.col("membership_expired_date")
    running, expired = (verdict(valid_rules(date), invalid_rules()) for date in (F.date_sub(expiry, 1), expiry))
    never = F.lit(None).cast("date")

    def period(start, end, value):
        return F.struct(start.alias("valid_from"), end.alias("valid_to"), value.alias("verdict"))

    both = F.array(period(never, expiry, F.col("_running")), period(expiry, never, F.col("_expired")))
    same = F.col("_running").eqNullSafe(F.col("_expired"))
    judged = enriched.withColumns({"_running": running, "_expired": expired})
    periods = judged.withColumn("_period", F.explode(F.when(same, F.array(period(never, never, F.col("_running")))).otherwise(both)))
    return periods.withColumn("verdict", F.col("_period.verdict")).select(*report_exprs(), "_period.valid_from", "_period.valid_to")


def register_report_function(periods: DataFrame, name: str = FUNCTION) -> None:
    """Give SQL the report by date: ``SELECT * FROM referral_report_as_of(DATE '2025-01-01')``.

    ``periods`` is a stored table of :func:`verdict_periods`; a query reads it once and audits nothing.
    """
    spark = periods.sparkSession
    periods.createOrReplaceTempView(f"{name}_periods")
    columns = [field for field in periods.schema if field.name not in ("valid_from", "valid_to")]
    returns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in columns)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(audit_date DATE) RETURNS TABLE ({returns}) "
        f"RETURN SELECT {', '.join(field.name for field in columns)} FROM {name}_periods "
        "WHERE (valid_from IS NULL OR valid_from <= audit_date) AND (valid_to IS NULL OR valid_to > audit_date)"
    )


# ---------------------------------------------------------------------------
# DuckDB statement: the audit on the first and on the last of all dates.


def _judged_sql(as_of: str) -> str:
    return audited_sql(as_of).replace("FROM enriched", "FROM numbered")


AUDIT_FOR_ANY_DATE_SQL = f"""{AUDITED_CTES_SQL},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM enriched),
running AS ({_judged_sql('0001-01-01')}),
expired AS ({_judged_sql('9999-12-31')}),
periods AS (
  SELECT r.* EXCLUDE (verdict), r.verdict, NULL::DATE AS valid_from,
         CASE WHEN r.verdict IS DISTINCT FROM e.verdict THEN r.membership_expired_date END AS valid_to
  FROM running r JOIN expired e USING (n)
  UNION ALL
  SELECT e.* EXCLUDE (verdict), e.verdict, e.membership_expired_date, NULL
  FROM running r JOIN expired e USING (n) WHERE r.verdict IS DISTINCT FROM e.verdict)
SELECT {REPORT_COLUMNS_SQL}, valid_from, valid_to FROM periods"""
