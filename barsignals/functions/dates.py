"""Date helpers for the refresh plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First date requested for a stock with no stored bars.
COLD_START = dt.date(1991, 1, 1)


def day_after(date: Column) -> Column:
    """The next calendar day (not the next trading day)."""
    return F.date_add(date, 1)


def start_text(last_date: Column) -> Column:
    """First date to request after ``last_date``, written as yyyyMMdd."""
    return F.date_format(day_after(last_date), "yyyyMMdd")


def start_date(last_date: Column) -> Column:
    """Day after the last stored bar, or the cold-start date if none is stored."""
    return F.coalesce(day_after(last_date), F.lit(COLD_START))
