"""Spark jobs against the SQL statements of their results, on the test tables and the odd copy."""

import pytest

from dimvault.plans import checks, history, staging
from dimvault.sql import STATEMENT_FILES, statement
from tests.compare import STAGING_TABLES, duckdb_rows, spark_rows

JOBS = {
    "check_not_null_keys": checks.check_not_null_keys,
    "check_dimension_keys_unique": checks.check_dimension_keys_unique,
    "check_merge_cardinality": checks.check_merge_cardinality,
    "check_sales_foreign_keys": checks.check_sales_foreign_keys,
    "clean_staged_customers": staging.clean_staged_customers,
    "clean_staged_products": staging.clean_staged_products,
    "distinct_staged_stores": staging.distinct_staged_stores,
    "current_customers": history.current_customers,
    "all_customer_versions": history.all_customer_versions,
    "customer_version_status": history.customer_version_status,
    "customers_without_current_version": history.customers_without_current_version,
    "new_product_keys": history.new_product_keys,
    "sales_load_lag_profile": staging.sales_load_lag_profile,
    "validate_staged_stores": staging.validate_staged_stores,
    "validate_staged_customers": staging.validate_staged_customers,
    "validate_staged_products": staging.validate_staged_products,
    "late_arriving_rows": staging.late_arriving_rows,
    "check_column_bounds": checks.check_column_bounds,
    "staging_rejects": staging.staging_rejects,
    "product_change_detection_null_aware": history.product_change_detection_null_aware,
    "staging_quality_summary": staging.staging_quality_summary,
    "check_scd2_integrity": checks.check_scd2_integrity,
}


def test_every_statement_has_a_job():
    assert set(JOBS) == set(STATEMENT_FILES)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_job_matches_statement(fresh, request, name, which):
    folder = request.getfixturevalue(which)
    got = spark_rows(JOBS[name](fresh, folder))
    want = duckdb_rows(statement(name), folder, STAGING_TABLES)
    assert got == want
