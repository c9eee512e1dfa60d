"""Three-valued rule evaluation.

A rule is a boolean column that may be NULL when it compares with a missing
value. A rule *holds* only when it is true; an unknown rule does not hold.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds(rule: Column) -> Column:
    """True only when the rule is true; never NULL."""
    return F.coalesce(rule, F.lit(False))


def any_holds(rules: Mapping[str, Column]) -> Column:
    """True when at least one rule holds; never NULL."""
    return reduce(lambda a, b: a | b, [holds(r) for r in rules.values()])


def verdict(valid: Mapping[str, Column], invalid: Mapping[str, Column]) -> Column:
    """TRUE if a validity rule holds, else FALSE if an invalidity rule holds, else NULL."""
    return F.when(any_holds(valid), F.lit(True)).when(any_holds(invalid), F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def verdict_label(v: Column) -> Column:
    """'valid', 'invalid' or 'undecided' for a TRUE, FALSE or NULL verdict."""
    return F.when(v, F.lit("valid")).when(~v, F.lit("invalid")).otherwise(F.lit("undecided"))
