"""Column expressions that clean and normalize free text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; only ``unicode_name_key`` needs Python (Unicode NFKC has no
built-in), and it runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts that mean "no value" once padding is stripped: the empty string and the
# lower-case word null. Other spellings such as NULL are kept as text.
NULL_TOKENS = ("", "null")

# Unicode White_Space for Java regular expressions: UNICODE_CHARACTER_CLASS makes
# \s match tabs, no-break spaces and the other Unicode space characters.
_OUTER_UNICODE_SPACE = r"(?U)^\s+|\s+$"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(c)


def nullify(c: Column, tokens=NULL_TOKENS) -> Column:
    """NULL where the text equals one of ``tokens`` exactly."""
    return F.when(~c.isin(*tokens), c)


def clean_text(c: Column) -> Column:
    """Strip U+0020 padding, then turn empty text and the exact word ``null`` into NULL."""
    return nullify(strip_spaces(c))


def clean_strings(df: DataFrame) -> DataFrame:
    """Apply :func:`clean_text` to every string column in one projection."""
    return df.select(
        *[
            clean_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def title_case(c: Column) -> Column:
    """First letter of every space-separated word upper-case, the rest lower-case."""
    return F.initcap(c)


def strip_unicode_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces, ...)."""
    return F.regexp_replace(c, _OUTER_UNICODE_SPACE, "")


def club_key(c: Column, missing: str | None = None) -> Column:
    """Comparable club name: upper-cased, outer Unicode white space removed.

    ``missing`` replaces NULL when given (reports group unknown clubs under it).
    """
    key = strip_unicode_space(F.upper(c))
    return key if missing is None else F.coalesce(key, F.lit(missing))


_WHITE_SPACE_RUN = regex.compile(r"\p{White_Space}+")


def _name_key(text: str | None) -> str | None:
    if text is None:
        return None
    folded = _WHITE_SPACE_RUN.sub(" ", unicodedata.normalize("NFKC", text).lower()).strip(" ")
    return folded or None


@F.pandas_udf(T.StringType())
def unicode_name_key(names: pd.Series) -> pd.Series:
    """Person-name key: NFKC form, lower case, white-space runs collapsed, trimmed; NULL if empty."""
    return names.map(_name_key, na_action="ignore")
