"""Strict parsers for date, month and fiscal quarter strings. Malformed values parse to null."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FISCAL_QUARTER_PATTERN = r"\AQ[1-4]-[0-9]{4}\z"


def parse_strict_date(value: Column) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null for other formats and invalid dates."""
    return F.when(value.rlike(DATE_PATTERN), value.try_cast("date"))


def month_start(value: Column) -> Column:
    """Parse a strict YYYY-MM string to the first day of that month."""
    return parse_strict_date(F.concat(value, F.lit("-01")))


def quarter_key(fiscal_quarter: Column) -> Column:
    """Convert a fiscal quarter to a chronological sort key, e.g. Q3-2023 to 202303."""
    year = F.substring(fiscal_quarter, 4, 4).try_cast("int")
    quarter = F.substring(fiscal_quarter, 2, 1).try_cast("int")
    return F.when(fiscal_quarter.rlike(FISCAL_QUARTER_PATTERN), year * 100 + quarter)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as YYYY-MM."""
    return F.substring(utc_date(timestamp).cast("string"), 1, 7)


def utc_midnight(day: date) -> Column:
    """Return the start of `day` in UTC as a timestamp literal, which allows predicate pushdown."""
    return F.lit(datetime(day.year, day.month, day.day, tzinfo=UTC))
