"""Parsing and printing of comma-separated decimal vectors, as Column expressions.

A field is a *plain decimal* when, trimmed of ASCII spaces, tabs, CR and LF,
it is an optional sign, then digits with an optional fraction (or a point and
digits), then an optional exponent. ``NaN``, ``Infinity``, hexadecimal floats,
words, non-ASCII signs and empty fields are not plain decimals. The value of
a plain decimal is the double nearest its text; a value that overflows is
infinite and therefore rejected by the callers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a field: space, tab, CR, LF.
FIELD_TRIM = " \t\r\n"
# Characters that make a whole line blank: space, tab, LF, VT, FF, CR.
BLANK_LINE = r"\A[ \t\n\x0b\x0c\r]*\z"
# Optional sign; digits[.digits*] or .digits; optional exponent.
PLAIN_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


# A whole line of plain decimals: fields separated by commas, each padded by FIELD_TRIM characters.
# The repeated group gives nothing back once matched, so lines of any number of fields need no deep recursion.
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_PAD = r"[ \t\r\n]*"
PLAIN_DECIMAL_LINE = rf"\A{_PAD}{_DECIMAL}{_PAD}(?:,{_PAD}{_DECIMAL}{_PAD})*+\z"


def is_plain_line(text: Column) -> Column:
    """True when every comma-separated field of ``text`` is a plain decimal (one regex per line)."""
    return text.rlike(PLAIN_DECIMAL_LINE)


def line_values(text: Column) -> Column:
    """The doubles of a line already known to be plain decimals (fields are trimmed by the cast)."""
    return F.split(text, ",", -1).cast("array<double>")


def has_infinity(values: Column) -> Column:
    """True when some value overflowed to infinity."""
    return F.array_contains(values, F.lit(float("inf"))) | F.array_contains(values, F.lit(float("-inf")))


def split_fields(text: Column, trim: str = FIELD_TRIM) -> Column:
    """The trimmed fields of ``text`` split at every comma, empty ones kept."""
    return F.transform(F.split(text, ",", -1), lambda f: F.btrim(f, F.lit(trim)))


def all_plain(fields: Column) -> Column:
    """True when every field is a plain decimal."""
    return F.forall(fields, lambda f: f.rlike(PLAIN_DECIMAL))


def to_doubles(fields: Column) -> Column:
    """Fields as doubles; a field that is not a number becomes NULL (never an error)."""
    return F.transform(fields, lambda f: f.try_cast("double"))


def any_infinite(values: Column) -> Column:
    """True when some value is infinite (overflowing decimals parse to infinity)."""
    return F.exists(values, lambda v: F.abs(v) == F.lit(float("inf")))


def is_blank(text: Column) -> Column:
    """True when the line is empty or only ASCII white space."""
    return text.rlike(BLANK_LINE)


def format_vector(values: Column) -> Column:
    """A vector as one line of comma-separated decimals that read back to the same doubles."""
    return F.array_join(F.transform(values, lambda v: v.cast("string")), ",")
