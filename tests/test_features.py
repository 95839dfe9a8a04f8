"""Tests for feature manifests and predictor selection."""

from __future__ import annotations

import math

import pytest

from riskloom.operators import manifest as mf
from riskloom.sources.schemas import TABLE_SCHEMAS
from tests.support import create_df, collect_sorted_rows

LOANS_SCHEMA = "row_id bigint, y double, size double, flat int, sparse double, colour string, note string"
MODEL_EDITS = [("y", None, "LabelRegress"), ("note", "text", None)]


def build_manifests(df, **edits_by_project):
    edits = [
        (project, *edit, None)
        for project, project_edits in edits_by_project.items()
        for edit in project_edits
    ]
    edits_df = create_df(
        df.sparkSession,
        TABLE_SCHEMAS["manifest_edits"],
        [(i, *edit) for i, edit in enumerate(edits)],
    )
    return mf.apply_edits(mf.infer_manifest(df), edits_df)


@pytest.fixture
def loans(spark):
    rows = [
        (1, 0.1, 10.0, 5, None, "red", "new roof"),
        (2, 0.2, 30.0, 5, None, "Red", "roof"),
        (3, 0.3, 15.0, 5, 1.0, "red", ""),
        (4, None, 99.0, 5, 1.0, "blue", "car"),
        (5, 0.5, None, 5, 1.0, "blue", ""),
        (6, 0.6, 10.0, 5, 1.0, "red", ""),
    ]
    return create_df(spark, LOANS_SCHEMA, rows)


@pytest.mark.parametrize("count_text", [True, False])
def test_infer_manifest_at_cardinality_thresholds(spark, count_text):
    df = spark.range(3000).selectExpr(
        "id AS a_id",
        "'x' AS b",
        "string(id % 1000) AS c",
        "string(id % 1001) AS d",
        "string(id) AS e",
        "now() AS f",
    )
    assert collect_sorted_rows(
        mf.infer_manifest(df, count_text=count_text), "column_name", "treatment", "role"
    ) == [
        ("a_id", "numeric", "IDColumnIgnore"),
        ("b", "Ignore", "Predictor"),
        ("c", "categorical", "Predictor"),
        ("d", "text", "Ignore"),
        ("e", "text", "Ignore"),
        ("f", "Ignore", "Ignore"),
    ]


def test_applies_latest_edit_per_field(loans):
    edits = [
        ("size", "text", "Ignore"),
        ("size", None, "Predictor"),
        ("flat", None, "x"),
        ("flat", None, "Predictor"),
    ]
    manifests_df = build_manifests(loans, p=edits, stray=[("Size", "text", None)])
    assert manifests_df.count() == 2 * len(loans.columns)
    assert collect_sorted_rows(
        manifests_df.filter("is_edited"), "project", "column_name", "treatment", "role"
    ) == [("p", "size", "text", "Predictor")]


def test_validate_manifests_reports_all_findings(spark):
    df = spark.range(150).selectExpr("double(id) AS x", "string(id % 3) AS word")
    manifests_df = build_manifests(
        df,
        sound=[("x", None, "LabelRegress")],
        bare=[("x", "", "Ignore"), ("word", None, "")],
        twice=[("x", None, "LabelRegress"), ("word", None, "LabelBinary")],
        wordy=[("word", None, "LabelRegress")],
        triple=[("word", None, "LabelBinary")],
        many=[("x", None, "LabelMultiClass")],
    )
    assert collect_sorted_rows(
        mf.validate_manifests(df, manifests_df), "project", "finding", "found_ct"
    ) == [
        ("bare", "blank_cell", 2),
        ("bare", "no_label", 0),
        ("bare", "no_predictor", 0),
        ("many", "many_classes", 150),
        ("triple", "label_not_binary", 3),
        ("twice", "no_predictor", 0),
        ("twice", "several_labels", 2),
        ("wordy", "label_not_numeric", 3),
    ]


def test_missing_rate_is_compared_at_three_decimal_places(spark):
    df = spark.range(10_000).selectExpr(
        *[
            f"if(id < {null_count}, NULL, id) AS gaps{null_count}"
            for null_count in (1990, 1996, 2000)
        ]
    )
    selection = mf.select_predictors(df, build_manifests(df, p=[("other", None, None)]))
    assert collect_sorted_rows(
        mf.with_complete_counts(df, selection), "column_name", "is_kept", "dropped_ct"
    ) == [
        ("gaps1990", True, 1990),
        ("gaps1996", False, 1990),
        ("gaps2000", False, 1990),
    ]
