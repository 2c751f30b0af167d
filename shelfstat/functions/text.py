"""Parsing of text fields: numbers, store types and raw line endings.

Exported feature files keep measures as text with missing-value tokens such as
``NA`` or empty strings, padded numbers and trailing zeros. These expressions
turn such text into typed values with NULL for anything that is not a number,
without relying on ANSI-mode casts (which would fail the job) or on lenient
casts (which accept forms the files never mean, such as ``Infinity``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

# These end in \z: in Java, $ also matches before a final line break.
# An optionally signed whole number, e.g. "12", "-3", "+7".
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number without exponent, e.g. "1", "-2.5", "3.", ".75".
SIGNED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A decimal number with an optional exponent, e.g. "202.6452", "1.5e3".
SIGNED_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")


def decimal_from_text(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Trimmed text as a decimal rounded half up to ``scale``; NULL if not a number."""
    t = trim_space(c)
    return F.when(t.rlike(SIGNED_DECIMAL), t.try_cast(DecimalType(precision, scale)))


def double_from_text(c: Column | str) -> Column:
    """Trimmed text as a double; NULL for missing-value tokens and junk.

    Texts that differ only in trailing zeros ("202.6452", "202.645200") give the
    same value, so they form one group when used as a key.
    """
    t = trim_space(c)
    return F.when(t.rlike(SIGNED_NUMBER), t.try_cast(DoubleType()))


def normalise_store_type(c: Column | str) -> Column:
    """Store format trimmed and upper-cased; NULL when NULL or blank."""
    t = F.upper(trim_space(c))
    return F.when(t != "", t)


def strip_one_trailing_cr(c: Column | str) -> Column:
    """Drop one trailing carriage return, so CRLF files read like LF files."""
    return F.regexp_replace(_col(c), r"\r\z", "")
