"""Scalar Column helpers.  All of them are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, in calendar order; the history is keyed by these.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Unicode whitespace as Python's str.strip() sees it: Java's White_Space class plus
# the four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"


def strip_text(col: Column | str) -> Column:
    """Remove Unicode whitespace (tabs, newlines, no-break, narrow and ideographic
    spaces) from both ends.  Spark's ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_WS, "")


def without_spaces(col: Column | str) -> Column:
    """Remove all Unicode whitespace, also between words."""
    return F.regexp_replace(col, f"(?U){_WS}+", "")


def month_name(ts: Column | str) -> Column:
    """Full English month name of a timestamp, without the year.

    Taken from the month field, so a zone-less timestamp never passes through the
    session time zone."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(ts))


def year_month(ts: Column | str) -> Column:
    """'YYYY-MM' of a timestamp, from its year and month fields."""
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def parse_units(col: Column | str) -> Column:
    """Registration count text as a whole number: commas and Unicode space characters
    (space, no-break, narrow and other space separators) are separators; anything else
    left over, or an out-of-range value, gives null."""
    digits = F.regexp_replace(col, r"[\p{Zs},]", "")
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))


def format_currency(col: Column | str) -> Column:
    """'$' then the value with thousands separators and two decimals ('$-1,234.50').

    ``format_number`` rounds the exact binary value half-even, as Python's format does.
    """
    return F.when(F.col(col).isNotNull() if isinstance(col, str) else col.isNotNull(),
                  F.concat(F.lit("$"), F.format_number(col, 2)))


def decode_label(col: Column | str) -> Column:
    """1 reads PASS, any other non-null class FAIL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), None).when(c == 1, "PASS").otherwise("FAIL")


def record_json(*cols: Column | str) -> Column:
    """One row as a JSON object with null fields written out."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def export_name(col: Column | str) -> Column:
    """Lower-cased sheet name plus '.json'."""
    return F.concat(F.lower(col), F.lit(".json"))
