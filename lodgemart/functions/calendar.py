"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The snapshot date of the landed tables, and the first day of the reporting calendar.
AS_OF = date(2026, 1, 1)
CALENDAR_START = date(2022, 1, 1)


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a TIMESTAMP_NTZ literal, allowing Parquet filter pushdown."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def month_start(column: str) -> Column:
    """Truncate a date or TIMESTAMP_NTZ column to the first day of its month."""
    return F.trunc(F.col(column).cast("date"), "month")


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month start dates from the month of ``start`` through that of ``end``."""
    first_month = F.trunc(start, "month")
    month_span = calendar_months_between(first_month, end)
    return F.transform(
        F.sequence(F.lit(0), month_span), lambda i: F.add_months(first_month, i)
    )


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two TIMESTAMP_NTZ values, with six decimal places."""
    return (end - start).cast("decimal(19,6)")


def stay_nights() -> Column:
    """Return the number of nights between a booking's check-in and check-out."""
    return F.datediff("check_out_date", "check_in_date")


def lead_days() -> Column:
    """Return the lead time in days from the booking date to check-in."""
    return F.datediff("check_in_date", F.col("booking_date").cast("date"))
