"""Column expressions shared by the line parsers.

Every helper returns a Spark ``Column`` built from built-in functions, so the
parsers stay inside whole-stage code generation and never call Python per row.
All of them are null-safe and never throw under ANSI mode: malformed input
yields NULL, and the parsers turn NULL into "reject this line".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters a line may be padded with: space, tab, LF, CR,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"
WHITESPACE_CLASS = r"[ \t\n\r\f\x0B]"

# An optionally signed run of ASCII digits.
_INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Unsigned ASCII digits only.
_DIGITS_PATTERN = r"^[0-9]+$"

# YYYY-MM-DD HH:MM:SS where every field after the year may have one or two
# digits, with any run of whitespace between the date and the time.
_TIMESTAMP_PATTERN = (
    rf"^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}{WHITESPACE_CLASS}+"
    r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
)


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, CR, LF, ...).

    Only the ends are looked at; a regular expression would search the whole text.
    """
    return F.btrim(col_or_name(c), F.lit(WHITESPACE))


def split_nonempty(c: Column | str, separator_regex: str) -> Column:
    """Split on a separator, strip every piece and drop the empty ones."""
    pieces = F.split(col_or_name(c), separator_regex, -1)
    return F.filter(F.transform(pieces, lambda p: strip(p)), lambda p: p != F.lit(""))


def split_whitespace(c: Column | str) -> Column:
    """Tokens of a stripped line split on runs of whitespace; [] for a blank line."""
    stripped = strip(c)
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, rf"{WHITESPACE_CLASS}+", -1)
    )


def strict_bigint(c: Column | str) -> Column:
    """A 64-bit integer from an optionally signed run of ASCII digits, else NULL.

    '007' and '+5' parse; '1.5', '0x1F', '1_000', non-ASCII digits and values
    outside the signed 64-bit range do not.
    """
    s = col_or_name(c)
    return F.when(s.rlike(_INTEGER_PATTERN), s.try_cast("bigint"))


def strict_unsigned_bigint(c: Column | str) -> Column:
    """Like :func:`strict_bigint` but without a sign: digits only."""
    s = col_or_name(c)
    return F.when(s.rlike(_DIGITS_PATTERN), s.try_cast("bigint"))


def strict_timestamp_ntz(c: Column | str) -> Column:
    """A zone-less timestamp from ``YYYY-M-D H:M:S``, else NULL.

    The format is checked first because a bare cast also accepts dates without
    a time, ISO ``T`` separators and fractional seconds. The cast itself rejects
    impossible calendar dates (June 31), hour 24 and second 60.
    """
    s = col_or_name(c)
    normalized = F.regexp_replace(s, rf"{WHITESPACE_CLASS}+", " ")
    return F.when(s.rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ntz"))


def canonical_itemset(c: Column | str) -> Column:
    """Split an itemset on single spaces into its canonical form.

    Pieces are stripped, empty pieces dropped, repeats removed, and the result
    sorted by Unicode code point (Spark compares strings by their UTF-8 bytes,
    which is the same order). Items are otherwise kept exactly.
    """
    return F.sort_array(F.array_distinct(split_nonempty(c, " ")))


def path_segment(c: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) '/'-separated segment of a path, or NULL."""
    return F.get(F.split(col_or_name(c), "/", -1), index)


def parent_folder(c: Column | str) -> Column:
    """A path without its last '/' segment."""
    return F.regexp_extract(col_or_name(c), r"^(.*)/[^/]*$", 1)


def file_name(c: Column | str) -> Column:
    """The last '/' segment of a path."""
    return F.regexp_extract(col_or_name(c), r"([^/]*)$", 1)
