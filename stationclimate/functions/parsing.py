"""Parsing of raw report fields.

Raw fields arrive as text. A field is missing when it is a real null or the
exact word ``null``. Numbers must be plain decimals (an optional sign, digits,
an optional fraction) with optional surrounding white space; anything else,
such as ``M``, ``T``, an empty string or a decimal comma, is unreadable.

Observation times must start with ``year-month-day hour:minute`` in digits,
padded or not, separated by ``-``, ``-``, one space and ``:``. Whatever
follows (seconds, a zone word) is ignored, and the result must be a real
calendar time. Times carry no zone, so they become ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional surrounding white space (the rule the
# parser implements; see ``parse_number``).
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"

# Any character that a plain decimal with surrounding white space cannot contain.
OTHER_CHAR = r"[^0-9.+\- \t\n\r\f]"

# The leading year-month-day hour:minute of an observation time.
TIME_PATTERN = r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when the raw field is null or the word ``null``."""
    c = _col(c)
    return c.isNull() | (c == F.lit("null"))


def text_or_null(c) -> Column:
    """The raw text, with the word ``null`` turned into a real null."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def has_number_chars(c) -> Column:
    """True when the text has no character that plain decimals and white space lack.

    The search for one such character stops at the first and builds no new text.
    """
    return ~_col(c).rlike(OTHER_CHAR)


def parse_number(c) -> Column:
    """The field as a double, or null when missing or unreadable.

    Spark's cast trims white space and rejects malformed layouts such as
    ``1-2`` or ``.``; limiting the characters to digits, sign, point and
    white space removes what the cast would accept beyond a plain decimal
    (exponents, ``Infinity``, ``NaN``, type suffixes). This matches
    ``NUMBER_PATTERN`` without running a regular expression per field.
    """
    c = _col(c)
    return F.when(has_number_chars(c), c.try_cast("double"))


def parse_time_parts(c) -> list[Column]:
    """Year, month, day, hour and minute of a time field, null when unmatched.

    Each part is one regular-expression group cast to an integer; an
    unmatched field gives empty groups and so null parts. No conditional
    wraps the parts, so Spark shares the work between their uses.
    """
    c = _col(c)
    return [F.regexp_extract(c, TIME_PATTERN, i).try_cast("int") for i in range(1, 6)]


def time_matches(c) -> Column:
    """True when the field starts with digits in the year-month-day hour:minute layout."""
    return F.coalesce(_col(c).rlike(TIME_PATTERN), F.lit(False))


def parse_time(c) -> Column:
    """The field as a ``TIMESTAMP_NTZ`` at minute precision, or null.

    Nearly all times are padded and have nothing after them. Spark's cast reads
    these at a fraction of the cost of the pattern, which is left for all others.
    """
    c = _col(c)
    padded = F.when(c.like("____-__-__ __:__"), c.try_cast("timestamp_ntz"))
    y, mo, d, h, mi = parse_time_parts(c)
    return F.coalesce(padded, F.try_make_timestamp_ntz(y, mo, d, h, mi, F.lit(0)))
