"""Readers of the staging and seed tables with their declared schemas."""

from dimvault.sources.staging import (
    DECLARED,
    WIDTHS,
    conform_schema,
    read_declared,
    read_table,
    width_violations,
)

__all__ = ["DECLARED", "WIDTHS", "conform_schema", "read_declared", "read_table", "width_violations"]
