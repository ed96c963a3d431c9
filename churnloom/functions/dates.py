"""Date and timestamp expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, lit, substring, to_date, trunc


def month_start(day: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month, returning a date."""
    return trunc(to_date(day), "month")


def year_month(date_key: str) -> Column:
    """Extract yyyymm as an integer from a yyyymmdd date key."""
    return substring(col(date_key).cast("string"), 1, 6).cast("int")


def valid_on(
    day: Column | date, start_col: str = "from_date", end_col: str = "thru_date"
) -> Column:
    """Check whether `day` is in the validity period. Bounds are inclusive, and a null bound never matches."""
    return lit(day).between(col(start_col), col(end_col))


def in_date_range(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Check whether a local timestamp is within the date range, including all of `end_date`.

    The column is compared without a cast, so the predicate is pushed down to the file scan.
    """
    lower_bound = lit(start_date).cast("timestamp_ntz")
    upper_bound = date_add(lit(end_date), 1).cast("timestamp_ntz")
    return (col(timestamp_col) >= lower_bound) & (col(timestamp_col) < upper_bound)
