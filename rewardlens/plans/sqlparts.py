"""DuckDB expression text for the same cleaning and reading rules as the Spark code.

These builders only assemble SQL text; the statements they feed are the
independent statements of what each job returns, used by the tests as a
second implementation over the same raw tables.
"""

from __future__ import annotations

ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-](?:0\d|1[0-7]):[0-5]\d|[+-]18:00)?$"
ISO_DATE_PREFIX = r"^(\d{4}-\d{2}-\d{2})(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"
QUANTITY = r"^\s*([+-]?\d+)(\.\d*)?\s*$"
HOME_ZONE = "Asia/Jakarta"
# Unicode White_Space for RE2.
USPACE = r"[\s\x{0B}\x{85}\p{Z}]"


def clean(x: str) -> str:
    return f"NULLIF(NULLIF(trim({x}, ' '), ''), 'null')"


def ts(x: str) -> str:
    p = ISO_INSTANT
    off = f"regexp_extract({x}, '{p}', 4)"
    minutes = (
        f"(CASE WHEN {off} LIKE '+%' OR {off} LIKE '-%' THEN "
        f"(CASE WHEN {off} LIKE '-%' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({off}, 2, 2) AS INTEGER) * 60 + CAST(substr({off}, 5, 2) AS INTEGER)) ELSE 0 END)"
    )
    wall = (
        f"TRY_CAST(regexp_extract({x}, '{p}', 1) || ' ' || regexp_extract({x}, '{p}', 2) || "
        f"substr(regexp_extract({x}, '{p}', 3), 1, 7) AS TIMESTAMP)"
    )
    return f"(CASE WHEN regexp_matches({x}, '{p}') THEN {wall} - to_minutes({minutes}) END)"


def flag(x: str) -> str:
    return (
        f"(CASE WHEN lower({x}) IN ('t', 'true', 'y', 'yes', '1') THEN TRUE "
        f"WHEN lower({x}) IN ('f', 'false', 'n', 'no', '0') THEN FALSE END)"
    )


def date_prefix(x: str) -> str:
    p = ISO_DATE_PREFIX
    return f"(CASE WHEN regexp_matches({x}, '{p}') THEN TRY_CAST(regexp_extract({x}, '{p}', 1) AS DATE) END)"


def quantity(x: str, unit: str = "days") -> str:
    head = f"(CASE WHEN position(' {unit}' IN {x}) > 0 THEN substr({x}, 1, position(' {unit}' IN {x}) - 1) END)"
    return f"(CASE WHEN regexp_matches({head}, '{QUANTITY}') THEN TRY_CAST(regexp_extract({head}, '{QUANTITY}', 1) AS INTEGER) END)"


def title(x: str) -> str:
    return f"array_to_string(list_transform(string_split(lower({x}), ' '), lambda w: concat(upper(w[1]), w[2:])), ' ')"


def to_local(t: str, zone: str | None = None) -> str:
    if zone is None:
        return f"timezone('{HOME_ZONE}', timezone('UTC', {t}))"
    return (
        f"(CASE WHEN {zone} IN (SELECT name FROM pg_timezone_names()) AND ({zone} LIKE '%/%' OR {zone} = 'UTC') "
        f"AND NOT ({zone} LIKE 'posix/%' OR {zone} LIKE 'right/%' OR {zone} LIKE 'Etc/%') "
        f"THEN timezone({zone}, timezone('UTC', {t})) END)"
    )


def club(x: str, missing: str | None = None) -> str:
    key = f"regexp_replace(upper({x}), '^{USPACE}+|{USPACE}+$', '', 'g')"
    return key if missing is None else f"COALESCE({key}, '{missing}')"


def phone(x: str) -> str:
    digits = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    national = f"(CASE WHEN {digits} LIKE '62%' THEN '0' || substr({digits}, 3) ELSE {digits} END)"
    return f"(CASE WHEN {national} LIKE '08%' AND length({national}) BETWEEN 10 AND 13 THEN '+62' || substr({national}, 2) END)"


def hours(start: str, end: str) -> str:
    return f"(CAST(epoch_us({end}) - epoch_us({start}) AS DOUBLE) / 3600000000.0)"


def month_start(t: str) -> str:
    return f"CAST(date_trunc('month', {t}) AS DATE)"


def verdict_label(v: str) -> str:
    return f"(CASE WHEN {v} THEN 'valid' WHEN NOT {v} THEN 'invalid' ELSE 'undecided' END)"
