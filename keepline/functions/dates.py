"""Date arithmetic that is independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from keepline.functions.numeric import as_column


def days_before(reference_date: date | Column, event_time: Column | str) -> Column:
    """Return the number of full days from a date or timestamp to the start of ``reference_date``, rounded down.

    Noon on the previous day gives 0, whereas ``datediff`` alone would give 1.
    """
    event_time = as_column(event_time)
    event_date = event_time.cast("date")
    return F.datediff(F.lit(reference_date), event_date) - (
        event_time > event_date
    ).cast("int")


def months_after(start: date | Column, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    start = F.lit(start)
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_ends(end: date, count: int) -> list[date]:
    """Return the last ``count`` month-end dates on or before ``end``, oldest first."""
    dates = []
    day = end + timedelta(days=1)
    for _ in range(count):
        day = day.replace(day=1) - timedelta(days=1)
        dates.append(day)
    return dates[::-1]


def month_ends_between(start: date, end: date) -> list[date]:
    """Return the month-end dates from ``start`` to ``end`` inclusive, oldest first."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [day for day in month_ends(end, num_months) if day >= start]


def previous_quarter_end(day: date) -> date:
    """Return the last day of the previous calendar quarter, relative to ``day``."""
    return date(day.year, day.month - (day.month - 1) % 3, 1) - timedelta(days=1)
