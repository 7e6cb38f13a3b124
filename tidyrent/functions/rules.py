"""Column rules that turn raw sheet text into typed values.

Every rule is a pure Column expression, so a whole recipe compiles into one
projection and one filter inside a single whole-stage-codegen span. A rule
yields NULL exactly when the raw text breaks it; recipes keep a row only when
every checked column is non-null, which lets the audit, the quarantine and the
column profile reuse the very same expressions.

The rules deliberately avoid Spark's date parser and plain casts: they must give
the same answer whatever the session's ANSI flag, time parser policy or time
zone is, and never raise on bad input.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# How times are written unless a caller says otherwise.
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Patterns end in \z: in Java, $ would also match before a closing line break.

# Characters a lenient integer cast ignores at both ends: U+0000..U+0020 and DEL.
INT_PADDING = "".join(chr(i) for i in range(0x21)) + "\x7f"
# Optional sign, then digits with an optional fraction, or a bare fraction.
INT_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)\z"

# Characters a double cast ignores at both ends: U+0000..U+0020.
DOUBLE_PADDING = "".join(chr(i) for i in range(0x21))
# Decimal number with optional sign, fraction, exponent and a d/f type suffix.
DOUBLE_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\z"
# Special values, any letter case, optional sign.
DOUBLE_SPECIAL = r"(?i)^[+-]?(nan|inf|infinity)\z"

# yyyy-MM-dd HH:mm:ss with in-range clock fields; the calendar date is checked
# when the timestamp is built.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# White space of any kind, Unicode included, as Python's str.strip() sees it.
ANY_SPACE = r"[\s\p{Z}\x1c-\x1f\x85]"
NULL_TOKEN = r"(?iU)^" + ANY_SPACE + r"*null" + ANY_SPACE + r"*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c: Column | str) -> Column:
    """Strip ordinary spaces (U+0020) from both ends; tabs and others stay."""
    return F.trim(_col(c))


def unicode_strip(c: Column | str) -> Column:
    """Strip white space of any kind from both ends."""
    return F.regexp_replace(_col(c), r"(?U)^" + ANY_SPACE + "+|" + ANY_SPACE + "+$", "")


def int_value(c: Column | str) -> Column:
    """Lenient 32-bit integer: the signed integer part, fraction cut toward zero.

    NULL when the text is null, is not of the integer shape after padding is
    removed, or does not fit 32 bits. One shape check, then plain string
    functions: the padding is a character-set trim and the integer part is the
    text before the first '.', which the int cast reads with its sign.
    """
    s = F.btrim(_col(c), F.lit(INT_PADDING))
    whole = F.substring_index(s, ".", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(s.rlike(INT_SHAPE), value)


def double_value(c: Column | str) -> Column:
    """Double: decimal text with optional exponent and d/f suffix, or NaN/inf."""
    s = F.btrim(_col(c), F.lit(DOUBLE_PADDING))
    special = (
        F.when(F.lower(s).contains("nan"), F.lit(float("nan")))
        .when(s.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return F.when(s.rlike(DOUBLE_SHAPE), s.try_cast("double")).when(s.rlike(DOUBLE_SPECIAL), special)


def timestamp_value(c: Column | str) -> Column:
    """Exact yyyy-MM-dd HH:mm:ss after removing ordinary spaces, read as UTC.

    The zone is written behind it before the cast, so the session's time zone
    does not matter; the cast gives NULL for impossible days.
    """
    s = F.trim(_col(c))
    return F.when(s.rlike(TIMESTAMP_SHAPE), F.concat(s, F.lit("Z")).try_cast("timestamp"))


def standard_time(c: Column | str, pattern: str) -> Column:
    """A time written in another pattern, rewritten as yyyy-MM-dd HH:mm:ss.

    The pattern consists of yyyy, MM, dd, HH, mm, ss and separators, each field
    once at most; a missing field takes its first value. Text that does not
    match exactly, ordinary spaces at its ends aside, gives NULL.
    """
    given = F.trim(_col(c))
    shape = "^" + re.sub("yyyy|MM|dd|HH|mm|ss", lambda field: f"[0-9]{{{len(field[0])}}}", re.escape(pattern)) + r"\z"

    def part(field: str, otherwise: str) -> Column:
        return F.substring(given, pattern.index(field) + 1, len(field)) if field in pattern else F.lit(otherwise)

    day = F.concat_ws("-", part("yyyy", "1970"), part("MM", "01"), part("dd", "01"))
    clock = F.concat_ws(":", part("HH", "00"), part("mm", "00"), part("ss", "00"))
    return F.when(given.rlike(shape), F.concat_ws(" ", day, clock))


def null_token_to_null(c: Column | str) -> Column:
    """A cell spelling NULL in any case and padding becomes a real null."""
    col = _col(c)
    return F.when(col.rlike(NULL_TOKEN), F.lit(None).cast("string")).otherwise(col)


def is_blank(c: Column | str) -> Column:
    """Non-null text that is empty once ordinary spaces are removed."""
    col = _col(c)
    return col.isNotNull() & (F.trim(col) == "")


def is_code(c: Column | str) -> Column:
    """A usable identifier text: not null, not empty, not spelling null."""
    col = _col(c)
    return col.isNotNull() & (col != "") & (F.lower(col) != "null")
