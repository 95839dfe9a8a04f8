"""Date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import column

MONTH_YEAR_PATTERN = r"\A(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_PARTS = ("year", "month", "day")


def date_parts(ts: str | Column) -> dict[str, Column]:
    """Extract the integer year, month and day as a mapping for `withColumns`."""
    ts = column(ts)
    return dict(zip(DATE_PARTS, (F.year(ts), F.month(ts), F.dayofmonth(ts))))


def years_since(date_str: str | Column, year: int) -> Column:
    """Return `year` minus the year of a date formatted like 'Mar-1999' or '1999-03-01', or null for other input."""
    date_str = column(date_str)
    parsed_year = F.when(
        date_str.rlike(MONTH_YEAR_PATTERN), F.substring(date_str, 5, 4).try_cast("int")
    )
    return year - parsed_year.when(
        date_str.rlike(ISO_DATE_PATTERN), F.year(date_str.try_cast("date"))
    )


def abs_days_between(first: str | Column, second: str | Column) -> Column:
    """Return the absolute number of calendar days between two dates or timestamps."""
    return F.abs(F.datediff(column(first), column(second)))
