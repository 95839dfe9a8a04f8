"""Test that every job expressible in SQL returns the same rows as its DuckDB reference query."""

from __future__ import annotations

import pytest

from riskloom.cli import find_jobs
from riskloom.plans import (
    evaluation_sql,
    imputation_sql,
    links_sql,
    loan_book_sql,
    loans_sql,
    passengers_sql,
    resampling_sql,
    thresholds_sql,
)
from tests.support import assert_same_rows, data_dir, run_sql

SQL_MODULES = (
    links_sql,
    loans_sql,
    loan_book_sql,
    imputation_sql,
    passengers_sql,
    resampling_sql,
    thresholds_sql,
    evaluation_sql,
)
JOBS = find_jobs()
STATEMENTS = {
    name.lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.lower() in JOBS
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_standard_data(spark, name):
    input_dir = data_dir("sf0.01")
    assert_same_rows(JOBS[name](spark, input_dir), run_sql(STATEMENTS[name], input_dir))


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_dirty_data_with_tiny_partitions(
    spark, rough_dir, tiny_sizes, name
):
    assert_same_rows(JOBS[name](spark, rough_dir), run_sql(STATEMENTS[name], rough_dir))
