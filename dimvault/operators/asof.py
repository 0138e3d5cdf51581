"""As-of lookup: the dimension version valid on an event's date.

Spark has no as-of join, so it is composed from an equi-join and an
aggregation. The distinct (key, date) pairs of the events are resolved first
(far fewer than events), each against its key's few versions; the choice is
then joined back to the events on (key, date). No event is paired with
versions of other keys, and no group holds more than one key's versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimvault.functions.dates import OPEN_END


def pick_versions(events: DataFrame, versions: DataFrame, key: str, date_col: str, sk: str,
                  carry: list[str] | None = None, end_exclusive: bool = False) -> DataFrame:
    """(key, date, sk, *carry) of the version valid on each distinct (key, date) of ``events``.

    Valid means start_date <= date <= end_date (or date < end_date when
    ``end_exclusive``, except for the open end). Among valid versions the
    largest start_date, then the largest surrogate key wins; with none valid,
    the latest version started by the date; a date before every version takes
    the earliest one. Keys without versions give no row.
    """
    carry = carry or []
    pairs = events.where(F.col(key).isNotNull() & F.col(date_col).isNotNull()).select(key, date_col).distinct()
    cand = pairs.join(versions.select(key, sk, "start_date", "end_date", *carry), key)
    d, start, end = F.col(date_col), F.col("start_date"), F.col("end_date")
    ends_after = (d < end) | (end == F.lit(OPEN_END)) if end_exclusive else d <= end
    valid = (start <= d) & ends_after
    tier = F.when(valid, 2).when(start <= d, 1).otherwise(0)
    days = F.unix_date(start)
    rank = F.struct(tier.alias("t"),
                    F.when(tier > 0, days).otherwise(-days).alias("s"),
                    F.when(tier > 0, F.col(sk)).otherwise(-F.col(sk)).alias("k"))
    chosen = F.max_by(F.struct(F.col(sk), *[F.col(c) for c in carry]), rank)
    return cand.groupBy(key, date_col).agg(chosen.alias("_v")).select(key, date_col, "_v.*")
