"""Text rules of the warehouse.

Stored text is never altered by a comparison. Two values are *equal* when they
match after NULL is read as the empty string, trailing U+0020 spaces are
dropped and both sides are lower-cased (Unicode lower case). Leading spaces
and other white space still count. The ``exact`` mode compares raw values,
NULL equal only to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compare_form(c: Column) -> Column:
    """The form in which two texts are compared under the default rule."""
    return F.lower(F.rtrim(F.coalesce(c, F.lit(""))))


def text_equal(a: Column, b: Column, mode: str = "default") -> Column:
    """True when ``a`` and ``b`` count as the same text; never NULL."""
    if mode == "exact":
        return a.eqNullSafe(b)
    if mode != "default":
        raise ValueError(f"unknown text comparison mode {mode!r}")
    return compare_form(a) == compare_form(b)


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """NULL in place of the empty string."""
    return F.nullif(c, F.lit(""))


def clean_text(c: Column) -> Column:
    """Trim spaces, then turn a value left empty into NULL. Case is kept."""
    return blank_to_null(trim_spaces(c))


def normalised_email(c: Column) -> Column:
    """E-mail address for identity matching: white space trimmed, lower-cased, blank as NULL."""
    return F.nullif(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), F.lit(""))
