"""Date keys and labels, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATE_KEY = -1
NO_DATE_LABEL = "No Date"
MIN_PLAUSIBLE_DATE = date(1900, 1, 1)


def date_literal(value: date) -> Column:
    """Convert a user-supplied date to a literal. Unlike ``lit``, supports years before 1000, such as ``date.min``."""
    return F.lit(value.isoformat()).cast("date")


def date_key(date_col: Column) -> Column:
    """Convert a date or timestamp to an integer YYYYMMDD key, or ``NO_DATE_KEY`` if it is null."""
    return F.coalesce(
        F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col),
        F.lit(NO_DATE_KEY),
    )


def date_from_key(key: Column) -> Column:
    """Convert a date key to a date, or null for ``NO_DATE_KEY``."""
    return F.when(
        key != NO_DATE_KEY,
        F.make_date(F.floor(key / 10000), F.floor(key / 100) % 100, key % 100),
    )


def year_from_key(key: Column) -> Column:
    """Extract the year from a date key. ``NO_DATE_KEY`` is returned unchanged."""
    return F.floor(key / 10000).cast("int")


def month_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col.cast("date"), "month")


def month_label(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date_col, "yyyy-MM")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss.SSSSSS.

    Avoids ``date_format``, which converts through the session time zone and shifts times in a DST gap.
    """
    text = timestamp.cast("string")
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)
