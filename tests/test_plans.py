"""Test physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from riskloom.cli import find_jobs
from tests.support import data_dir

JOBS = find_jobs()


@pytest.fixture
def plan_of(spark, capsys):
    def explain_job(job_name):
        JOBS[job_name](spark, data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "name", ["link_pairs", "status_as_of", "grade_blade_crosstab", "label_sensitivity"]
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(plan_of, tiny_sizes, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InArrow|InPandas", plan_of(name)
    )


@pytest.mark.parametrize("name", ["text_tfidf", "loan_book_prepared", "one_hot_loans"])
def test_applying_fitted_transforms_does_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_horizon_and_feed_filters_are_pushed_down(plan_of):
    pushed_filters = re.search(r"PushedFilters: \[(.*)\]", plan_of("link_edges")).group(
        1
    )
    assert (
        "LessThanOrEqual(start_ts" in pushed_filters
        and "In(feed" in pushed_filters
        and "EqualTo(entity_type,merchant)" in pushed_filters
    )


def test_unused_columns_are_pruned(plan_of):
    assert (
        "ReadSchema: struct<grade:string,int_rate:double,net_return:double>"
        in plan_of("grade_means")
    )


def test_ranking_shuffles_rows_once_by_slice(plan_of, tiny_sizes):
    exchanges = re.findall(
        r"\) Exchange\nInput.*: \[(.*)\]\nArguments: (\S+)",
        plan_of("precision_at_rank"),
    )
    row_shuffles = [
        partitioning for columns, partitioning in exchanges if "score_id" in columns
    ]
    assert len(row_shuffles) == 1 and row_shuffles[0].startswith(
        "hashpartitioning(_slice"
    )
