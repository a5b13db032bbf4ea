"""Strict integer parsing of text fields.

A field is an integer when, after trimming characters U+0000 to U+0020 from
both ends, it is an optional sign followed by ASCII digits, and the value fits
the target width.  ``1.5``, ``x17``, ``NaN``, full-width digits, a leading
byte-order mark or no-break space and 20-digit numbers are not integers.

The check is one regular expression on the raw field, which states the rule,
and ``try_cast``, which trims the same characters, parses and checks the
range.  Both are JVM-side, so dirty input never raises under ANSI mode and
each field is scanned twice at most.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional padding of U+0000..U+0020, an optional sign, ASCII digits.
INTEGER_PATTERN = "^[\\x00-\\x20]*[+-]?[0-9]+[\\x00-\\x20]*$"


def parse_integer(col: Column, type_name: str = "bigint") -> Column:
    """The field as ``type_name`` (``bigint`` or ``int``), NULL when it is not
    a strict integer or does not fit."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(type_name))


def clean_and_parse(col: Column, as_int: bool = False) -> Column:
    """The field trimmed of U+0000 to U+0020 at both ends, or, with
    ``as_int``, parsed as a strict 64-bit integer (NULL when it is not one)."""
    from .text import trim_control

    return parse_long(col) if as_int else trim_control(col)


def parse_long(col: Column) -> Column:
    """Strict 64-bit integer, NULL when the text does not parse."""
    return parse_integer(col, "bigint")


def parse_int(col: Column) -> Column:
    """Strict 32-bit integer, NULL when the text does not parse."""
    return parse_integer(col, "int")
