"""Zone-less timestamp literals and arithmetic.

All table timestamps are ``timestamp_ntz``. A Python ``datetime`` passed to
``lit`` becomes a zoned timestamp built from the driver's local zone, and
comparing it with a zone-less column goes through the session zone; the two
can differ. These helpers build and truncate zone-less values directly, so
results never depend on either zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def at(moment: datetime) -> Column:
    """A ``timestamp_ntz`` literal with the clock reading of ``moment``."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """The clock hour holding ``ts``, as ``timestamp_ntz``."""
    return F.timestamp_add("HOUR", F.timestamp_diff("HOUR", at(EPOCH), ts), at(EPOCH))


def as_instant(ts: Column) -> Column:
    """A zone-less value as the instant with the same clock reading in UTC (for watermarks)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", at(EPOCH), ts))


def as_clock(instant: Column) -> Column:
    """Inverse of ``as_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), at(EPOCH))
