"""Join helpers: broadcast only what has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes up to which a side is broadcast; beyond it the join shuffles (with
# adaptive skew handling) and hashes that side, which has few rows of a key.
# Override with ``dimvault.broadcastBytes``.
DEFAULT_BROADCAST_BYTES = 256 << 20
# Bytes that a text column (at most 100 characters wide) and any other column take in a row.
TEXT_BYTES, OTHER_BYTES = 200, 16


def broadcast_limit(df: DataFrame) -> int:
    """Rows of ``df`` that may be broadcast."""
    row = sum(TEXT_BYTES if isinstance(f.dataType, T.StringType) else OTHER_BYTES for f in df.schema)
    return int(df.sparkSession.conf.get("dimvault.broadcastBytes", str(DEFAULT_BROADCAST_BYTES))) // row


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its size is within the limit, else ``df`` as the hashed side of a shuffled join.

    The other side is then never sorted, so a key that holds a large share of
    its rows costs no memory. Only for sides with few rows of each key.

    ``rows`` is the count when the caller already knows it; otherwise it is
    measured, which is cheap on a checkpointed or freshly written frame.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= broadcast_limit(df) else df.hint("shuffle_hash")
