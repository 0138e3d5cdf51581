"""Late rows: staged rows that arrive only after the next batch was due."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimvault.functions.dates import batch_timestamp


def is_late(dates: list[dt.date]) -> Column:
    """Whether a row arrived at or after 00:00 UTC of the load date that follows its own in ``dates``; never NULL."""
    if len(dates) < 2:
        return F.lit(False)
    following = F.create_map(*(F.lit(d) for pair in zip(dates, dates[1:]) for d in pair))
    late = F.col("loaded_at") >= batch_timestamp(F.try_element_at(following, F.col("load_date")))
    return F.coalesce(late, F.lit(False))


def with_late_rows_applied(staged: DataFrame, key: str, attrs: tuple[str, ...]) -> DataFrame:
    """The batches (load_date, key, attributes) after their late rows (``late``) have replaced the key's others.

    Late rows of a key that differ from one another are set aside, and the
    other rows stand. Of those that remain one or two are returned for each
    key: two if they differ. Rows without a key are left out.
    """
    row = F.struct(*attrs)
    ends = {name: f(F.when(cond, row)) for cond, names in ((F.col("late"), ("l1", "l2")), (~F.col("late"), ("o1", "o2")))
            for name, f in zip(names, (F.min, F.max))}
    per_key = staged.where(F.col("load_date").isNotNull() & F.col(key).isNotNull()).groupBy("load_date", key).agg(
        *(c.alias(name) for name, c in ends.items()))
    replaced = F.col("l1").isNotNull() & F.col("l1").eqNullSafe(F.col("l2"))
    rows = F.when(replaced, F.array("l1")).when(F.col("o1").isNotNull(), F.array("o1", "o2"))
    return per_key.select("load_date", key, F.explode(rows).alias("row")).select("load_date", key, "row.*").distinct()


def conflicting_late_rows(staged: DataFrame, key: str, attrs: tuple[str, ...]) -> DataFrame:
    """The different late rows (``late``) of keys whose late rows of one batch don't agree."""
    late = staged.where(F.col("late") & F.col(key).isNotNull()).select("load_date", key, *attrs)
    row = F.struct(*attrs)
    differ = late.groupBy("load_date", key).agg(F.min(row).alias("a"), F.max(row).alias("b")).where(~F.col("a").eqNullSafe(F.col("b")))
    return late.join(differ.select("load_date", key), ["load_date", key], "left_semi").distinct()
