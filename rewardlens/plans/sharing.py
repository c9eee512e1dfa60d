"""The audit report for readers outside the company: people under stable pseudonyms."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.functions.phone import normalize_phone

NAMES = ("referrer_name", "referee_name")
PHONES = ("referrer_phone_number", "referee_phone")


def pseudonymized(report: DataFrame, secret: bytes) -> DataFrame:
    """``report`` with a pseudonym of 32 hexadecimal digits for every name and phone number.

    A pseudonym is a keyed hash (HMAC-SHA-256), so nobody can confirm a guess without the secret. The secret
    travels with the function's code and not as a value in the query plan, where logs would show it. Phone
    numbers are compared in their international form if they have one. NULL stays NULL.
    """

    @F.pandas_udf("string")
    def pseudonym(kind: pd.Series, values: pd.Series) -> pd.Series:
        known = {
            (k, v): hmac.new(secret, f"{k}:{v}".encode(), hashlib.sha256).hexdigest()[:32]
            for k, v in set(zip(kind, values, strict=True))
            if v is not None
        }
        return pd.Series([known.get(pair) for pair in zip(kind, values, strict=True)], dtype=object)

    names = {c: pseudonym(F.lit("name"), F.col(c)) for c in NAMES}
    phones = {c: pseudonym(F.lit("phone"), F.coalesce(normalize_phone(F.col(c)), F.col(c))) for c in PHONES}
    return report.withColumns(names | phones)
