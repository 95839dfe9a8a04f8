"""Test ranking and regression metrics against hand-computed values."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.operators import metrics
from riskloom.operators.binned_metrics import estimate_ranking_metrics
from riskloom.plans import evaluation
from riskloom.sources.tables import read_table
from tests.support import create_df, pairwise_auc, collect_sorted_rows

SCORED_SCHEMA = "g string, key bigint, label int, score double"

# Twenty ranked rows with six negatives. Each scenario maps ranks relabelled as negative to the
# expected (AP score, AUC), computed with exact fractions.
NEGATIVE_RANKS = (6, 12, 15, 16, 18, 19)
SCENARIOS = {
    (): (83.232603, 0.773810),
    (1, 20): (63.257438, 0.739583),
    (4, 17): (77.297083, 0.739583),
    (5, 6): (74.929819, 0.692308),
    (8, 13): (81.358233, 0.739583),
    (21, 99): (83.232603, 0.773810),
}


def test_ap_score_distinguishes_rankings_with_equal_auc(spark, any_sizes):
    scored_df = create_df(
        spark,
        SCORED_SCHEMA,
        [
            (None, rank, int(rank not in NEGATIVE_RANKS), 1 / rank)
            for rank in range(1, 21)
        ],
    )
    sensitivity_df = metrics.label_sensitivity(
        scored_df, "label", "score", "key", {str(ranks): ranks for ranks in SCENARIOS}
    )
    actual = {row.scenario: row for row in sensitivity_df.collect()}
    for ranks, expected in SCENARIOS.items():
        assert (actual[str(ranks)].ap_score, actual[str(ranks)].auc) == pytest.approx(
            expected, abs=1e-6
        )
    assert [actual[str(ranks)].flipped_ct for ranks in SCENARIOS] == [0, 2, 2, 1, 2, 0]


def test_perfect_reversed_tied_and_single_class_rankings(spark):
    groups = {
        "perfect": (1, 1),
        "reversed": (1, -1),
        "tied": (1, 0),
        "one class": (0, 1),
    }
    rows = [
        (name, key, int(key < 2) * top_label, -key * slope)
        for name, (top_label, slope) in groups.items()
        for key in range(4)
    ]
    metrics_df = metrics.ranking_metrics(
        create_df(spark, SCORED_SCHEMA, rows), "label", "score", "key", ["g"]
    )
    actual = {row.g: row for row in metrics_df.collect()}
    assert [actual[name].auc for name in groups] == [1, 0, 0.5, None]
    assert actual["perfect"].ap_score == pytest.approx(100)
    assert actual["reversed"].ap == pytest.approx(actual["reversed"].ap_worst)
    assert actual["one class"].ap_score is None


def test_auc_uses_all_pairs_and_accuracy_ignores_null_predictions(spark, tiny_sizes):
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=300)
    scores = np.round(labels * 0.3 + rng.random(300), 1)
    scored_df = create_df(
        spark, SCORED_SCHEMA, zip([None] * 300, range(300), labels, scores)
    )
    predictions_df = scored_df.selectExpr(
        "*", "if(key < 100, int(score > 0.6), NULL) AS predicted"
    )
    summary = metrics.two_class_summary(
        predictions_df, "label", "score", "predicted", ["g"]
    ).first()
    assert summary.auc == pytest.approx(pairwise_auc(labels, scores))
    assert summary.accuracy == pytest.approx(
        np.mean((scores > 0.6)[:100] == labels[:100])
    )


def test_accuracy_includes_majority_class_baseline(spark):
    df = create_df(
        spark,
        "label string, predicted string",
        [("a", "a"), ("a", "b"), ("b", "b"), ("c", "c")],
    )
    assert collect_sorted_rows(metrics.accuracy(df, "label", "predicted")) == [
        (0.75, 0.5)
    ]


def test_r_squared_is_null_for_constant_labels(spark):
    rows = [("flat", 0.1, 0.6)] * 3 + [("spread", 0.0, 3.0), ("spread", 2.0, 1.0)]
    actual = collect_sorted_rows(
        metrics.regression_metrics(
            create_df(spark, "g string, y double, p double", rows), "y", "p", ["g"]
        )
    )
    assert actual == [
        ("flat", 3, 0.5, 0.5, None),
        ("spread", 2, pytest.approx(5**0.5), 2.0, -4.0),
    ]


def assert_close_to_exact(estimates_df, exact, group_col):
    exact = {row[group_col]: row for row in exact.collect()}
    for row in estimates_df.collect():
        expected = exact.pop(row[group_col])
        assert (row.positive_ct, row.negative_ct) == (
            expected.positive_ct,
            expected.negative_ct,
        )
        assert row.auc == (
            None if expected.auc is None else pytest.approx(expected.auc, abs=0.002)
        )
        assert row.ap == pytest.approx(expected.ap, abs=0.005 + expected.row_ct**-0.5)
    assert not exact


def test_approximate_metrics_handle_clustered_scores_and_ties_broken_by_key(spark):
    scored_df = spark.range(60_000).selectExpr(
        "string(id % 4) AS g",
        "id AS key",
        "int(id % 4 < 3 AND id + abs(hash(id)) % 30000 < 35000) AS label",
        "CASE id % 4 WHEN 0 THEN 0.5D WHEN 1 THEN 1 - id * 1e-14 ELSE hash(id, 1) + label * 1e9 END AS score",
    )
    columns = ("label", "score", "key", ["g"])
    assert_close_to_exact(
        estimate_ranking_metrics(scored_df, *columns),
        metrics.ranking_metrics(scored_df, *columns),
        "g",
    )


def test_approximate_metrics_are_close_to_exact_on_model_scores(spark, rough_dir):
    scores_df = evaluation.filter_valid_scores(
        read_table(spark, rough_dir, "model_scores")
    )
    exact_df = metrics.ranking_metrics(
        scores_df, **evaluation.RANKING_ARGS, by=["model"]
    )
    assert_close_to_exact(
        evaluation.ranking_metrics_approx(spark, rough_dir), exact_df, "model"
    )
