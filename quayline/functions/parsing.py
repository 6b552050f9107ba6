"""Lenient parsing of producer text into typed columns.

Producers send numbers as JSON numbers or text, in several shapes. Bad values turn
into nulls; parsing never raises, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zoned ISO-8601 date-time: seconds required, an optional fraction of one to six
# digits, and a zone that is either Z or a +hh:mm / -hh:mm offset.
ZONED_ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
ZONED_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Output form of event times: UTC with microseconds.
UTC_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def zoned_timestamp(text: Column) -> Column:
    """The instant a zoned ISO-8601 text names; null for any other text."""
    return F.when(
        text.rlike(ZONED_ISO_PATTERN), F.try_to_timestamp(text, F.lit(ZONED_ISO_FORMAT))
    )


# JSON text up to the next number outside of strings, and that number. Matches follow one
# another without gaps, so that no match starts inside a string.
NEXT_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[\s,}\]])'
# A number that a double may not hold: 17 digits or more, or an exponent.
LONG_NUMBER = r"[:,\[]\s*+-?(?:[0-9.]{17}|[0-9.]++[eE])"
NUMBER_MARK = "\u0001"


def has_long_number(json: Column) -> Column:
    return json.rlike(LONG_NUMBER)


def numbers_as_text(json: Column) -> Column:
    """Turn every number into a marked string, since JSON readers pass numbers through a double."""
    return F.regexp_replace(json, NEXT_NUMBER, r'$1"\\u0001$2"')


def unmarked(text: Column) -> Column:
    """Text with marked numbers as they were, be it a number itself or JSON that holds some."""
    inside = F.regexp_replace(text, r'"\\u0001([^"]*)"', "$1")
    return F.ltrim(inside, F.lit(NUMBER_MARK))


def money(text: Column, precision: int = 12, scale: int = 2) -> Column:
    """Decimal amount: plain or exponent form, spaces ignored, rounded half up.

    Null when unparsable (``n/a``, ``1,234.00``) or too large for the precision.
    """
    return _try_cast(text, f"decimal({precision},{scale})")


def truncated_int(text: Column) -> Column:
    """32-bit integer with any fractional part dropped toward zero.

    ``'3.7'`` gives 3 and ``'-2.5'`` gives -2; text that is not a number
    (``'five'``) or lies outside the 32-bit range gives null.
    """
    whole = F.regexp_replace(text, r"^(\s*[+-]?\d+)\.\d*(\s*)$", "$1$2")
    # Other forms (exponents, a bare fraction) go through a decimal wide enough for
    # every 32-bit integer (10 digits) and 28 fraction digits, then truncate.
    via_decimal = _try_cast(_try_cast(text, "decimal(38,28)"), "int")
    return F.coalesce(_try_cast(whole, "int"), via_decimal)


def _try_cast(column: Column, type_name: str) -> Column:
    return column.try_cast(type_name)
