"""Column expressions shared by the loads: text comparison, cleaning, dates, amounts."""

from dimvault.functions.dates import OPEN_END, batch_timestamp, month_start, previous_day, utc_date
from dimvault.functions.text import (
    blank_to_null,
    clean_text,
    compare_form,
    normalised_email,
    text_equal,
    trim_spaces,
)
from dimvault.functions.amounts import line_amount, null_default, price_equal

__all__ = [
    "OPEN_END",
    "batch_timestamp",
    "blank_to_null",
    "clean_text",
    "compare_form",
    "line_amount",
    "month_start",
    "normalised_email",
    "null_default",
    "previous_day",
    "price_equal",
    "text_equal",
    "trim_spaces",
    "utc_date",
]
