"""Batched training of support vector classifiers with an RBF kernel.

An exact kernel SVM needs all pairs of rows. The kernel is instead approximated from a few landmark rows with the
Nystroem method (Williams and Seeger 2001), which makes each model linear, and the squared hinge loss is minimised in
the primal by Newton's method (Chapelle 2007). All cost values and folds share each pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.arrays import to_matrix
from riskloom.concurrency import repartition_for_parallelism
from riskloom.functions.draws import DEFAULT_SEED, random_bits
from riskloom.models.newton import loss_sums, minimise, squared_hinge, sums_width
from riskloom.models.sums import sum_batches
from riskloom.workspace import materialize

LANDMARK_CT = 64
# The intercept is effectively unpenalised; a tiny ridge penalty keeps its second derivative positive.
INTERCEPT_RIDGE = 1e-8


class ConvergenceError(RuntimeError):
    """Raised when a fit fails to converge."""


class SvmSpec(NamedTuple):
    """The cost parameter and held-out fold of one model."""

    cost: float
    repeat: int = 0
    held_out_fold: int | None = None

    def holds_out(self, folds: np.ndarray) -> np.ndarray:
        return (
            np.zeros(len(folds), bool)
            if self.held_out_fold is None
            else folds[:, self.repeat] == self.held_out_fold
        )


class RbfKernel(NamedTuple):
    """A feature map whose inner products approximate exp(-gamma * squared distance)."""

    gamma: float
    landmarks: np.ndarray
    whitening: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, landmark_ct: int = LANDMARK_CT, seed: int = DEFAULT_SEED
    ) -> RbfKernel:
        """Sample landmarks. `gamma` is the mean of the inverse 10% and 90% quantiles of their squared distances."""
        sampled_rows = (
            df.orderBy(random_bits(seed, "landmarks", "key"))
            .select("features")
            .take(landmark_ct)
        )
        if not sampled_rows:
            raise ValueError("There are no rows to fit a model on.")
        landmarks = np.unique([row.features for row in sampled_rows], axis=0)
        sq_dists = ((landmarks[:, None] - landmarks) ** 2).sum(axis=2)
        gamma = (
            float(np.mean(1 / np.quantile(sq_dists[sq_dists > 0], [0.1, 0.9])))
            if sq_dists.any()
            else 1.0
        )
        eigenvalues, eigenvectors = np.linalg.eigh(np.exp(-gamma * sq_dists))
        is_stable = eigenvalues > 1e-10 * eigenvalues[-1]
        return cls(
            gamma,
            landmarks,
            eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable]),
        )

    def expand(self, batch: pa.RecordBatch) -> np.ndarray:
        """Apply the feature map to a batch's `features` and prepend an intercept column of ones."""
        x = to_matrix(batch["features"], self.landmarks.shape[1])
        sq_dists = (
            (x**2).sum(axis=1)[:, None]
            - 2 * x @ self.landmarks.T
            + (self.landmarks**2).sum(axis=1)
        )
        return np.column_stack(
            [
                np.ones(len(x)),
                np.exp(-self.gamma * np.maximum(sq_dists, 0)) @ self.whitening,
            ]
        )


@dataclass(frozen=True)
class SupportVectorModels:
    """Fitted SVMs, in the same order as the specs in `machines`."""

    kernel: RbfKernel
    machines: Sequence[SvmSpec]
    coefficients: np.ndarray

    def predict(self, df: DataFrame) -> DataFrame:
        """Return `model_no`, `key`, `label` and the decision value `prediction`, which is positive for class 1.

        A model with a held-out fold scores only the rows of that fold.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = self.kernel.expand(batch)
                folds = to_matrix(batch["folds"], -1)
                for model_no, spec in enumerate(self.machines):
                    indices = np.flatnonzero(
                        spec.holds_out(folds) | (spec.held_out_fold is None)
                    )
                    scored = batch.select(["key", "label"]).take(indices)
                    yield pa.record_batch(
                        [
                            np.full(len(indices), model_no, np.int32),
                            *scored.columns,
                            x[indices] @ self.coefficients[model_no],
                        ],
                        names=["model_no", "key", "label", "prediction"],
                    )

        return _prepare_model_inputs(df).mapInArrow(
            score_batches, "model_no int, key bigint, label int, prediction double"
        )


def fit_svms(
    df: DataFrame, kernel: RbfKernel, specs: Sequence[SvmSpec]
) -> SupportVectorModels:
    """Fit one SVM per spec. `df` needs a `key`, a 0/1 `label`, standardised `features` and, for holdouts, `folds`."""
    input_df = materialize(_prepare_model_inputs(df))
    coefficient_ct = 1 + kernel.whitening.shape[1]
    ridge = np.array(
        [[INTERCEPT_RIDGE] + [1 / spec.cost] * (coefficient_ct - 1) for spec in specs]
    )

    def evaluate(model_nos: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            folds = to_matrix(batch["folds"], -1)
            train_mask = np.array(
                [~specs[model_no].holds_out(folds) for model_no in model_nos]
            )
            return loss_sums(
                squared_hinge,
                kernel.expand(batch),
                batch["label"].to_numpy(),
                train_mask,
                coefficients,
            )

        return sum_batches(
            input_df, aggregate_batch, (len(model_nos), sums_width(coefficient_ct))
        )

    solution = minimise(
        evaluate, np.zeros((len(specs), coefficient_ct)), ridge, tolerance=1e-4
    )
    if unconverged := [
        spec
        for spec, has_converged in zip(specs, solution.converged)
        if not has_converged
    ]:
        raise ConvergenceError(
            f"{len(unconverged)} of {len(specs)} fits did not converge, such as {unconverged[0]}."
        )
    return SupportVectorModels(kernel, specs, solution.coefficients)


def _prepare_model_inputs(df: DataFrame) -> DataFrame:
    folds = F.col("folds") if "folds" in df.columns else F.array(F.lit(0))
    input_df = df.select(
        F.col("key").cast("bigint"),
        F.col("label").cast("int"),
        "features",
        folds.alias("folds"),
    )
    return repartition_for_parallelism(input_df, df.count())
