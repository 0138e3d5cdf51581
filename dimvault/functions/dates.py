"""Date and timestamp rules, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The end date of a version that is still open.
OPEN_END = dt.date(9999, 12, 31)

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar day (UTC) of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def batch_timestamp(d: Column) -> Column:
    """00:00 UTC of a day, as an instant."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(_MICROS_PER_DAY))


def previous_day(d: Column) -> Column:
    """The day before ``d``."""
    return F.date_sub(d, 1)


def month_start(d: Column) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(d, "month")
