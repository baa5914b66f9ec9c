"""Strict parsing of raw text fields, null on anything malformed.

Feeds that deliver times and coordinates as text (the 2014 yellow layout, and
every CSV feed) carry blanks, empty strings and junk such as ``NA``,
``40,7512`` or ``2014-02-30 10:15:00``. These expressions trim surrounding
blanks and return null unless the text is a plain decimal number or a real
``YYYY-MM-DD HH:MM:SS`` calendar time. They never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optionally a point followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text) -> Column:
    """Text without surrounding blanks."""
    return F.trim(_col(text))


def parse_decimal(text) -> Column:
    """A trimmed plain decimal number as double; null otherwise."""
    t = trimmed(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_timestamp(text) -> Column:
    """A trimmed ``YYYY-MM-DD HH:MM:SS`` real calendar time as timestamp_ntz; null otherwise."""
    t = trimmed(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).try_cast("int")

    value = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    sane_seconds = part(18, 2) < 60
    return F.when(t.rlike(TIMESTAMP_PATTERN) & sane_seconds, value)
