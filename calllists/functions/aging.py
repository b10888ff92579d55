"""How long a debt has been overdue, and its aging bucket."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from calllists.rules import AGING_BUCKETS, AGING_OVERFLOW


def days_overdue(oldest_due: Column | str, as_of: datetime) -> Column:
    """Calendar days from the date of ``oldest_due`` to the date of ``as_of``.

    Midnights crossed, not elapsed 24-hour periods: 23:59 to 00:01 is one day.
    """
    due = F.col(oldest_due) if isinstance(oldest_due, str) else oldest_due
    return F.datediff(F.lit(as_of.date()), F.to_date(due))


def aging_bucket(
    days: Column | str,
    buckets: tuple[tuple[int, str], ...] = AGING_BUCKETS,
    overflow: str = AGING_OVERFLOW,
) -> Column:
    """Label of the first bucket whose inclusive upper bound holds ``days``."""
    d = F.col(days) if isinstance(days, str) else days
    expr = None
    for upper, label in buckets:
        expr = F.when(d <= upper, F.lit(label)) if expr is None else expr.when(d <= upper, F.lit(label))
    return expr.otherwise(F.lit(overflow)) if expr is not None else F.lit(overflow)
