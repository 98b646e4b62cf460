"""Parsing of the text fields of the daily extracts.

Each parser returns NULL for text it does not accept and never raises, so one
bad field cannot fail a job under ANSI mode.  All of them are plain Spark
expressions (regular expressions, ``try_cast``, ``try_make_timestamp``) and
run inside whole-stage code generation.  Times are built in UTC explicitly,
so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signup times: a date, optionally followed by a space or 'T' and a time.
SIGNUP_PATTERN = r"^(?!0000)(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):([0-5]\d))?\z"
# Decimal text: optional sign, digits, optionally a point and more digits.
DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?\z"
# Integer text: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?\d+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (only U+0020)."""
    return F.trim(_col(c))


def parse_signup_time(c: Column | str) -> Column:
    """``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd[ T]HH:mm:ss`` after trimming, as a UTC timestamp.

    Anything else, impossible calendar times included, gives NULL.
    """
    t = trim_spaces(c)

    def part(i: int) -> Column:
        return F.regexp_extract(t, SIGNUP_PATTERN, i)

    def num(i: int) -> Column:
        return F.coalesce(part(i).try_cast("int"), F.lit(0))

    ts = F.try_make_timestamp(
        num(1), num(2), num(3), num(4), num(5), num(6).cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(t.rlike(SIGNUP_PATTERN), ts)


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Decimal text after trimming, rounded half away from zero to ``scale`` places.

    NaN, words, thousands separators, exponents and empty text give NULL, as
    does a value with more integer digits than ``precision - scale``.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_int(c: Column | str) -> Column:
    """Integer text after trimming, within the 32-bit range; ``3.0`` and words give NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def char_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))
