"""Clock-time helpers on ``timestamp_ntz`` values that hold UTC instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rewardlens.functions.parse import is_region_zone

# The programme's home zone: referral, update and grant times are reported on this clock.
HOME_ZONE = "Asia/Jakarta"


def to_local(ts: Column, zone: str | Column) -> Column:
    """Move a UTC ``timestamp_ntz`` to the wall clock of ``zone``.

    A fixed zone name is used as given. A zone column gives NULL where it is NULL
    or not a region zone id (such as 'WIB'), instead of failing the query.
    """
    if isinstance(zone, str):
        return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)
    return F.when(is_region_zone(zone), F.convert_timezone(F.lit("UTC"), zone, ts))


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours, as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(ts), "month")


def follows_in_month(later: Column, earlier: Column) -> Column:
    """``later`` strictly after ``earlier`` and in the same month number; the year is ignored."""
    return (later > earlier) & (F.month(later) == F.month(earlier))


def as_date(as_of: str | dt.date | Column | None) -> Column:
    """A date literal for an audit date; ``None`` means the current date, and a column gives each row its own."""
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def active_as_of(expiry: Column, deleted: Column, as_of: str | dt.date | None = None) -> Column:
    """Membership still running after the audit date and the member not deleted."""
    return (expiry > as_date(as_of)) & (deleted == F.lit(False))
