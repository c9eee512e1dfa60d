"""Profile history, forecast, success model and anomaly scores: properties and brute-force checks."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from conftest import data_root
from rewardlens import jobs
from rewardlens.functions.text import clean_text
from rewardlens.sources.tables import read_table


@pytest.fixture(scope="module")
def prefix():
    return str(data_root() / "odd")


def test_profile_history_in_any_order_of_exports(spark, prefix):
    # Made-up exports for the test: the members' clubs change from month to month, and one export comes twice.
    users = read_table(spark, prefix, "user_logs")
    days = [dt.date(2025, month, 1) for month in (1, 2, 3)]
    exports = [
        users.withColumn("homeclub", F.when(F.col("id") % 3 == i, "NEW CLUB").otherwise(F.col("homeclub"))).withColumn("export_date", F.lit(day))
        for i, day in enumerate(days)
    ]
    found = []
    for order in ([0, 1, 2], [2, 0, 2, 1]):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for i in order:
            history = jobs.merge_profile_exports(spark, exports[i], root)
        found.append(rows_of_spark(history))
    assert found[0] == found[1]
    members = users.select(clean_text(F.col("user_id")).alias("user_id")).dropna().distinct().count()
    current = history.filter("is_current")
    assert current.count() == current.select("user_id").distinct().count() == members
    assert current.filter("valid_to IS NOT NULL").isEmpty()


def test_success_model_scores_every_pending_referral_once(spark, prefix):
    scores = jobs.referral_success_model(spark, prefix)
    features = jobs._success_features(spark, prefix)
    pending = features.filter(F.col("status") == "Menunggu").select("referral_id").collect()
    rows = scores.collect()
    assert sorted(r["referral_id"] for r in rows) == sorted(r["referral_id"] for r in pending)
    assert all(0.0 <= r["success_probability"] <= 1.0 and 0.0 <= r["holdout_auc"] <= 1.0 for r in rows)
