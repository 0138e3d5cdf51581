"""Dense, repeatable surrogate keys.

New rows get ``start + 1``, ``start + 2``, ... in a stated order. A global
``row_number()`` would pull every row into one task, and
``monotonically_increasing_id`` alone is neither dense nor repeatable. Here the
rows are range-partitioned and sorted by the stated order (hot values split by
the later columns), stored with their positions so that these are fixed, and
each row's rank is its partition's offset (a running sum over one count per
partition) plus its position inside the partition. Ties in the order are
interchangeable, so any of their numberings is equally right.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS = "_pos"
_PART = "_part"
_OFFSET = "_offset"

#: Rows that one task sorts, about, when the number of rows is known; its memory then doesn't grow with the table.
SORTED_ROWS = 500_000


def assign_sequence(df: DataFrame, order: list[str | Column], start, out_col: str, rows: int = 0,
                    store: Callable[[DataFrame], DataFrame] = lambda rows: rows.checkpoint()) -> DataFrame:
    """Append ``out_col`` = start + 1-based rank of the row in ``order`` (NULLs first).

    ``rows`` is about how many rows there are, when the caller knows it.
    ``store`` keeps the sorted rows and returns them, as a checkpoint does.
    """
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    tasks = rows // SORTED_ROWS
    ordered = df.repartitionByRange(tasks, *order).sortWithinPartitions(*order) if tasks > 1 else df.orderBy(*order)
    located = store(ordered.withColumn(_POS, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_POS), 33)
    counts = located.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: the running sum is over a table of bounded size.
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_rows").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    return (
        located.join(F.broadcast(offsets), part == F.col(_PART))
        .withColumn(
            out_col,
            (start_col + F.col(_OFFSET) + (F.col(_POS) - F.shiftleft(F.col(_PART), 33)) + 1).cast("long"),
        )
        .drop(_POS, _PART, _OFFSET)
    )
