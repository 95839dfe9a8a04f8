"""Test logistic regression, its bootstrap, and the RBF-kernel SVM classifier."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from riskloom.models import newton
from riskloom.models.logistic import (
    bootstrap_logistic,
    coefficient_importance,
    fit_logistic,
)
from riskloom.models.svm import ConvergenceError, SvmSpec, RbfKernel, fit_svms
from tests.support import create_df, pairwise_auc, collect_sorted_rows


def make_synthetic_data(row_ct):
    rng = np.random.default_rng(7)
    x = np.round(rng.normal([100, 0], [20, 1], (row_ct, 2)), 1)
    return x, (rng.logistic(size=row_ct) < (x[:, 0] - 100) / 20 - 2 * x[:, 1]).astype(
        int
    )


def test_coefficients_match_mllib(spark):
    x, y = make_synthetic_data(500)
    df = create_df(spark, "a double, b double, y int", zip(*x.T, y)).withColumn(
        "flat", F.lit(3)
    )
    vectors_df = df.select(
        F.col("y").alias("label"), array_to_vector(F.array("a", "b")).alias("features")
    )
    model = GeneralizedLinearRegression(family="binomial", tol=1e-10).fit(vectors_df)
    a, b = model.coefficients * x.std(axis=0)
    assert collect_sorted_rows(
        coefficient_importance(fit_logistic(df, ["a", "b", "flat"], "y"))
    ) == [
        ("a", pytest.approx(a), pytest.approx(100 * abs(a / b)), 2),
        ("b", pytest.approx(b), 100.0, 1),
        ("flat", 0.0, 0.0, 3),
        (
            "intercept",
            pytest.approx(model.intercept + model.coefficients.dot(x.mean(axis=0))),
            None,
            None,
        ),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 5, 0), (2, 3, 0), (3, 4, 1), (4, 4, 1)],
        [(1, 2, 0), (2, 4, 1), (3, 6, 0), (4, 8, 1)],
        [(1, 5, 1), (2, 3, 1), (3, 4, 1)],
        [],
    ],
    ids=["separable", "collinear", "one class", "empty"],
)
def test_coefficients_are_null_without_unique_mle(spark, rows):
    coefficients = fit_logistic(
        create_df(spark, "a int, b int, y int", rows), ["a", "b"], "y"
    )
    assert (
        collect_sorted_rows(coefficient_importance(coefficients).drop("feature"))
        == [(None, None, None)] * 3
    )


@pytest.mark.parametrize("cells_per_block", [4096, 200])
def test_bootstrap_std_matches_sandwich_standard_error(spark, cells_per_block):
    x, y = make_synthetic_data(1500)
    design = np.column_stack([np.ones(len(y)), x[:, 0]])
    beta = np.zeros(2)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ beta))
        inv_hessian = np.linalg.inv(design.T * probs * (1 - probs) @ design)
        beta += inv_hessian @ design.T @ (y - probs)
    std_errors = np.sqrt(
        np.diag(inv_hessian @ (design.T * (y - probs) ** 2 @ design) @ inv_hessian)
    )

    df = create_df(spark, "x double, y int", [*zip(x[:, 0], y), (None, 1)])
    trials = (
        bootstrap_logistic(df, "x", "y", 1100, cells_per_block=cells_per_block)
        .toArrow()
        .to_pandas()
    )
    assert (
        list(trials.trial) == list(range(1, 1101))
        and trials.converged.all()
        and (trials.draw_ct == 1500).all()
    )
    estimates = trials[["intercept", "slope"]].to_numpy()
    assert (np.abs(estimates.mean(axis=0) - beta) < 0.2 * std_errors).all()
    assert estimates.std(axis=0) == pytest.approx(std_errors, rel=0.1)


def test_separable_resamples_do_not_converge(spark):
    df = create_df(spark, "x int, y int", [(1, 0), (1, 1), (2, 0), (2, 1)])
    trials = bootstrap_logistic(df, "x", "y", 500).toArrow().to_pandas()
    # Only the 24 of 256 resamples that contain all four rows have a finite MLE, which is zero.
    assert trials.converged.mean() == pytest.approx(24 / 256, abs=0.04)
    assert (
        trials.slope.isna().equals(~trials.converged)
        and trials.slope.abs().max() < 1e-9
    )


def test_rbf_svm_learns_circular_decision_boundary(spark):
    x = np.random.default_rng(8).normal(size=(600, 2))
    labels = (np.hypot(*x.T) < 1).astype(int)
    rows = zip(range(600), labels, x.tolist(), [[key % 2 + 1] for key in range(600)])
    df = create_df(
        spark, "key bigint, label int, features array<double>, folds array<int>", rows
    )
    models = fit_svms(df, RbfKernel.fit(df), [SvmSpec(8.0, held_out_fold=1)])
    predictions = models.predict(df).toArrow().to_pandas()
    assert sorted(predictions.key) == list(range(0, 600, 2))
    assert pairwise_auc(predictions.label, predictions.prediction) > 0.99
    assert ((predictions.prediction > 0) == predictions.label).mean() > 0.95


def test_fit_svms_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    df = spark.range(50).selectExpr(
        "id AS key", "int(id > 20) AS label", "array(id / 10) AS features"
    )
    with pytest.raises(ConvergenceError, match="1 of 1"):
        fit_svms(df, RbfKernel.fit(df), [SvmSpec(8.0)])
