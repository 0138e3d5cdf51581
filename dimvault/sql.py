"""SQL statements (DuckDB dialect) that state what some queries return.

They are the independent statement of a query's result that the tests
compare the Spark jobs with, over views named after the staging and seed
tables. The statements live beside the job code as ``plans/sql/*.sql``.
"""

from __future__ import annotations

import pathlib

_FOLDER = pathlib.Path(__file__).resolve().parent / "plans" / "sql"

# Query name -> file of the statement that states its result.
STATEMENT_FILES = {
    "check_not_null_keys": "staged_rows_with_null_keys.sql",
    "check_dimension_keys_unique": "seed_key_violations.sql",
    "check_merge_cardinality": "conflicting_staged_keys.sql",
    "check_sales_foreign_keys": "sales_with_unknown_keys.sql",
    "clean_staged_customers": "cleaned_staged_customers.sql",
    "clean_staged_products": "cleaned_staged_products.sql",
    "distinct_staged_stores": "distinct_store_rows.sql",
    "current_customers": "flagged_current_customers.sql",
    "all_customer_versions": "every_customer_version.sql",
    "customer_version_status": "customer_versions_with_status.sql",
    "customers_without_current_version": "staged_customers_without_current.sql",
    "new_product_keys": "unseeded_product_keys.sql",
    "sales_load_lag_profile": "sales_lag_days.sql",
    "validate_staged_stores": "valid_staged_stores.sql",
    "validate_staged_customers": "valid_staged_customers.sql",
    "validate_staged_products": "valid_staged_products.sql",
    "late_arriving_rows": "late_staged_rows.sql",
    "check_column_bounds": "out_of_bounds_columns.sql",
    "staging_rejects": "rejected_staged_rows.sql",
    "product_change_detection_null_aware": "product_changes_against_seed.sql",
    "staging_quality_summary": "staging_batch_quality.sql",
    "check_scd2_integrity": "seed_history_defects.sql",
}


def statement(name: str) -> str:
    return (_FOLDER / STATEMENT_FILES[name]).read_text()


def statements() -> dict[str, str]:
    return {name: statement(name) for name in STATEMENT_FILES}
