"""Readers that turn cleaned text into typed values, NULL where the text does not parse.

Every reader is strict and independent of the session time zone and of ANSI
mode: the text is matched against a pattern first, then converted with
``try_cast``, so bad input yields NULL instead of an error.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant: date, 'T' or space, HH:mm:ss, optional fraction, optional
# 'Z' or +HH:mm / -HH:mm offset of at most 18 hours. Text without an offset is UTC.
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-](?:0\d|1[0-7]):[0-5]\d|[+-]18:00)?\z"

# A calendar date, alone or followed by 'T' and a time of day (and optional zone).
ISO_DATE_PREFIX = r"^(\d{4}-\d{2}-\d{2})(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?\z"

# Flag spellings, compared case-insensitively.
TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")

# The integer written before a unit word: optional sign, digits, optional
# decimal part that is dropped. Surrounding white space is tolerated.
_QUANTITY = r"^\s*([+-]?\d+)(\.\d*)?\s*$"


def parse_utc_timestamp(c: Column) -> Column:
    """Parse ISO-8601 text into a UTC ``timestamp_ntz``; NULL for any other text."""
    date_part = F.regexp_extract(c, ISO_INSTANT, 1)
    clock = F.regexp_extract(c, ISO_INSTANT, 2)
    fraction = F.substring(F.regexp_extract(c, ISO_INSTANT, 3), 1, 7)
    offset = F.regexp_extract(c, ISO_INSTANT, 4)
    wall = F.concat(date_part, F.lit(" "), clock, fraction).try_cast("timestamp_ntz")
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        offset.startswith("+") | offset.startswith("-"),
        sign * (F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int")),
    ).otherwise(F.lit(0))
    return F.when(c.rlike(ISO_INSTANT), F.timestamp_add("MINUTE", -offset_minutes, wall))


def is_unparsable_timestamp(c: Column) -> Column:
    """True for non-NULL text that :func:`parse_utc_timestamp` cannot read."""
    return c.isNotNull() & parse_utc_timestamp(c).isNull()


def parse_flag(c: Column) -> Column:
    """Read a yes/no flag case-insensitively; unknown words give NULL."""
    word = F.lower(c)
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def parse_date_prefix(c: Column) -> Column:
    """A ``date`` from text that starts with yyyy-MM-dd (alone or followed by 'T' and a time)."""
    return F.when(c.rlike(ISO_DATE_PREFIX), F.regexp_extract(c, ISO_DATE_PREFIX, 1).try_cast("date"))


def parse_quantity(c: Column, unit: str = "days") -> Column:
    """The integer written immediately before the first ``' ' + unit`` in the text.

    '10 days' and '15 days bonus' give 10 and 15, '1.5 days' gives 1; '1 day',
    '7 Days', '10days', '10' and values outside the 32-bit range give NULL.
    """
    marker = " " + unit
    position = F.instr(c, marker)
    head = F.when(position > 0, F.substring(c, F.lit(1), position - 1))
    return F.when(head.rlike(_QUANTITY), F.regexp_extract(head, _QUANTITY, 1).try_cast("int"))


# Region time-zone ids known to the tz database (for example Asia/Jakarta);
# abbreviations such as WIB are not ids. The list is bounded (about 600 names)
# whatever the data size, so it is shipped inside the expression.
REGION_ZONES = tuple(
    sorted(
        z
        for z in zoneinfo.available_timezones()
        if ("/" in z or z == "UTC") and not z.startswith(("posix/", "right/", "Etc/"))
    )
)


def is_region_zone(c: Column) -> Column:
    """True when the text is a region zone id that the clock conversion accepts."""
    return c.isin(*REGION_ZONES)
