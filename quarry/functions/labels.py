"""Text labels, year extraction and date/time formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release dates arrive as ISO dates or as US month/day/year text; tried in this order.
DEFAULT_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

# Printed form of an import time: ISO 8601 in UTC with a literal Z.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, formats=DEFAULT_DATE_FORMATS) -> Column:
    """First format that parses the text; NULL for empty, unknown or malformed text."""
    return F.coalesce(*[F.try_to_date(_col(c), f) for f in formats])


def date_reformat(c, formats=DEFAULT_DATE_FORMATS, out_format: str = "dd/MM/yyyy") -> Column:
    """Parse date text with ``formats`` and print it as ``out_format``; NULL if unparsed."""
    return F.date_format(parse_date(c, formats), out_format)


def timestamp_iso(c) -> Column:
    """A timestamp printed as ISO text in UTC ending in Z, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(c), F.current_timezone()), ISO_UTC_FORMAT)


def utc_day(c) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def utc_midnight_after(day, days: int) -> Column:
    """Midnight UTC at the start of the day ``days`` after a date, as a timestamp."""
    return F.timestamp_seconds((F.unix_date(_col(day)) + days).cast("long") * 86400)


def year_prefix(c) -> Column:
    """Integer year from the first four characters of a date text (``2012Q1`` is 2012)."""
    return F.substring(_col(c), 1, 4).try_cast("int")


def two_digit_year(c) -> Column:
    """Last two digits of a year as text, keeping a leading zero (2003 gives ``03``)."""
    return F.lpad((_col(c) % 100).cast("string"), 2, "0")


def concat_label(*parts) -> Column:
    """Concatenate columns and literal text; NULL if any column is NULL (unlike ``concat_ws``).

    Plain strings are literal text, Columns are values: ``concat_label(code, " ", name)``.
    """
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def starts_with_text(c, prefix: str) -> Column:
    """Prefix match on the decimal text of a value (works for integers too)."""
    return _col(c).cast("string").startswith(prefix)
