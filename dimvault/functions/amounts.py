"""Numeric rules: prices compared as decimals, line amounts in decimal(10,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"
# Smallest absolute amount that decimal(10,2) cannot hold.
AMOUNT_LIMIT = 100_000_000


def null_default(c: Column, fill) -> Column:
    """Replace NULL by ``fill``."""
    return F.coalesce(c, F.lit(fill))


def price_equal(a: Column, b: Column, mode: str) -> Column:
    """Price equality; never NULL.

    ``zero``: NULL reads as 0.00, so NULL and 0.00 are equal.
    ``exact``: NULL equals only NULL, so NULL and 0.00 differ.
    """
    if mode == "zero":
        zero = F.lit(0).cast(AMOUNT_TYPE)
        return F.coalesce(a, zero) == F.coalesce(b, zero)
    if mode == "exact":
        return a.eqNullSafe(b)
    raise ValueError(f"unknown price comparison mode {mode!r}")


def line_amount(quantity: Column, price: Column) -> Column:
    """quantity × price stored as decimal(10,2); NULL when either is NULL.

    A value that does not fit raises, whatever the session's ANSI setting, so a
    load with an overflowing amount fails before it publishes anything.
    """
    raw = quantity.cast("decimal(10,0)") * price
    return F.when(
        F.abs(raw) >= F.lit(AMOUNT_LIMIT),
        F.raise_error(F.concat(F.lit("amount does not fit decimal(10,2): "), raw.cast("string"))),
    ).otherwise(raw.cast(AMOUNT_TYPE))
