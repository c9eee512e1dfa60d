"""Current state per referral, and keeping a keyed table of it up to date by merging.

The state of a referral is its row with the latest ``updated_at`` (a NULL time
is older than any); ties go to the first row in ascending order of the other
columns (NULLs last), so the choice is total and a merge in any order, any
number of times, lands on the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.operators.dedup import ascending_nulls_last, descending_nulls_last_time, first_per_key
from rewardlens.plans.clean import CLEAN_CTES_SQL
from rewardlens.sources.versioned import publish, read_current

REFERRAL_COLUMNS = (
    "referral_id referrer_id referee_id referee_name referee_phone referral_source referral_at updated_at "
    "user_referral_status_id referral_reward_id transaction_id"
).split()


def state_order() -> list[Column]:
    """Sort keys of the state choice: newest update first, then the other columns ascending, NULLs last."""
    rest = [c for c in REFERRAL_COLUMNS if c not in ("referral_id", "updated_at")]
    return [descending_nulls_last_time(F.col("updated_at"))] + [ascending_nulls_last(F.col(c)) for c in rest]


def current_rows(rows: DataFrame) -> DataFrame:
    """One row per non-NULL referral_id: the first by :func:`state_order`."""
    keyed = rows.select(*REFERRAL_COLUMNS).filter(F.col("referral_id").isNotNull())
    return first_per_key(keyed, ["referral_id"], state_order())


def latest_referral_state(clean_referrals: DataFrame) -> DataFrame:
    """Current row per referral plus ``versions``, its number of distinct cleaned rows."""
    keyed = clean_referrals.filter(F.col("referral_id").isNotNull())
    versions = keyed.groupBy("referral_id").agg(
        F.count_distinct(F.struct(*[F.col(c) for c in REFERRAL_COLUMNS])).alias("versions")
    )
    return current_rows(keyed).join(versions, "referral_id").select(*REFERRAL_COLUMNS, "versions")


def split_by_update(clean_referrals: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(rows updated before ``cutoff``, the rest including NULL update times)."""
    before = F.col("updated_at") < F.lit(cutoff).cast("timestamp_ntz")
    return clean_referrals.filter(before), clean_referrals.filter(~F.coalesce(before, F.lit(False)))


def merge_into(target: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert ``delta`` rows into a keyed ``target``: new ids are inserted, an existing id is
    replaced only when the delta's candidate comes first in the state order.

    Rows with a NULL referral_id are not merged. Merging the same delta again is a no-op.
    """
    return current_rows(target.select(*REFERRAL_COLUMNS).unionByName(delta.select(*REFERRAL_COLUMNS)))


def publish_state(rows: DataFrame, root: str) -> int:
    """Write the current state as a new version of the keyed table at ``root``."""
    return publish(current_rows(rows), root, cluster_by="referral_id")


def merge_delta(spark, root: str, delta: DataFrame) -> int:
    """Merge ``delta`` into the keyed table at ``root`` and publish the result as a new version."""
    merged = merge_into(read_current(spark, root), delta)
    return publish(merged, root, cluster_by="referral_id")


# ---------------------------------------------------------------------------
# DuckDB statements.

_STATE_ORDER_SQL = "updated_at DESC NULLS LAST, " + ", ".join(
    f"{c} ASC NULLS LAST" for c in REFERRAL_COLUMNS if c not in ("referral_id", "updated_at")
)

LATEST_STATE_CTES_SQL = f"""{CLEAN_CTES_SQL},
versions AS (SELECT referral_id, count(*) AS versions FROM (SELECT DISTINCT * FROM clean_user_referrals)
             WHERE referral_id IS NOT NULL GROUP BY referral_id),
latest_referral_state AS (
  SELECT c.*, v.versions FROM (
    SELECT * FROM clean_user_referrals WHERE referral_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY {_STATE_ORDER_SQL}) = 1
  ) c JOIN versions v USING (referral_id))"""

LATEST_REFERRAL_STATE_SQL = f"{LATEST_STATE_CTES_SQL}\nSELECT * FROM latest_referral_state"

MERGE_REFERRAL_DELTA_SQL = f"""{LATEST_STATE_CTES_SQL}
SELECT {', '.join(REFERRAL_COLUMNS)} FROM latest_referral_state"""

