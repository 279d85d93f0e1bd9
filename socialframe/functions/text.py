"""Column expressions that parse the delimited text formats.

Every rule about what counts as an integer id, a rating, a birth date or a
category lives here, so the readers and the streaming jobs share one
definition. All of these are built-in JVM expressions: they run inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around ids and tokens: space, tab, line feed,
# vertical tab, form feed and carriage return.
_ASCII_WS_EDGES = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"
# Unicode white space removed around category names.
_UNICODE_WS_EDGES = r"(?U)^\s+|\s+\z"
# A base-10 integer with an optional sign; range is checked by the cast.
_INTEGER = r"^[+-]?[0-9]+\z"
# A rating: digits, optionally a point and more digits.
_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
# month/day/year with a 1-2 digit month and day and a 4-digit year.
_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii_ws(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(col_of(c), _ASCII_WS_EDGES, "")


def trim_unicode_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, like Python's ``str.strip()``."""
    return F.regexp_replace(col_of(c), _UNICODE_WS_EDGES, "")


def parse_bigint(c: Column | str) -> Column:
    """Trimmed text as BIGINT when it is a base-10 integer in range, else NULL."""
    t = trim_ascii_ws(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def is_bad_token(c: Column | str) -> Column:
    """True for a token that is non-empty after trimming but not a BIGINT."""
    t = trim_ascii_ws(c)
    return (F.length(t) > 0) & parse_bigint(c).isNull()


def before_first(c: Column | str, sep: str) -> Column:
    """Text before the first ``sep`` (the whole text if there is none)."""
    return F.substring_index(col_of(c), sep, 1)


def after_first(c: Column | str, sep: str) -> Column:
    """Text after the first ``sep``; only meaningful when ``sep`` occurs."""
    c = col_of(c)
    return c.substr(F.instr(c, sep) + F.lit(len(sep)), F.lit(2**31 - 1))


def split_parts(c: Column | str, sep: str) -> Column:
    """Split on a literal separator keeping empty parts, like Python's ``str.split``."""
    return F.split(col_of(c), _regex_literal(sep), -1)


def split_fields_dropping_trailing_empty(c: Column | str, sep: str) -> Column:
    """Split on ``sep`` after removing trailing empty fields, like Java's ``String.split``."""
    stripped = F.regexp_replace(col_of(c), f"(?:{_regex_literal(sep)})+\\z", "")
    return F.split(stripped, _regex_literal(sep), -1)


def is_decimal_text(c: Column | str) -> Column:
    return col_of(c).rlike(_DECIMAL)


def mdy_date(c: Column | str) -> Column:
    """month/day/year text as a DATE when it names a real calendar day, else NULL."""
    c = col_of(c)
    iso = F.concat_ws(
        "-",
        F.regexp_extract(c, _MDY, 3),
        F.lpad(F.regexp_extract(c, _MDY, 1), 2, "0"),
        F.lpad(F.regexp_extract(c, _MDY, 2), 2, "0"))
    return F.when(c.rlike(_MDY), F.try_to_date(iso, "yyyy-MM-dd"))


def category_pieces(categories_raw: Column | str) -> Column:
    """Cut 5 leading and 1 trailing characters, split on commas and strip each piece.

    The wrapper is cut blindly, so ``List()`` gives one empty piece and text
    shorter than six characters gives one empty piece as well.
    """
    c = col_of(categories_raw)
    inner = F.when(F.length(c) > 6, c.substr(F.lit(6), F.length(c) - 6)).otherwise(F.lit(""))
    return F.transform(F.split(inner, ",", -1), trim_unicode_ws)


def address_state(address: Column | str) -> Column:
    """Text after the last comma of an address, trimmed; '' when there is no comma."""
    a = col_of(address)
    return F.when(F.instr(a, ",") > 0, trim_unicode_ws(F.substring_index(a, ",", -1))).otherwise(F.lit(""))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
