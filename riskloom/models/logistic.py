"""Unpenalised logistic regression, fitted once or on each of thousands of bootstrap resamples."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.arrays import to_matrix
from riskloom.functions.columns import finite
from riskloom.functions.draws import DEFAULT_SEED
from riskloom.functions.numbers import safe_ratio
from riskloom.models.newton import log_loss, loss_sums, minimise, sums_width
from riskloom.models.sums import sum_batches
from riskloom.operators.scale import Scaler
from riskloom.sources.tables import literal_table
from riskloom.workspace import materialize

INTERCEPT = "intercept"
CELLS_PER_BLOCK = 4096
TRIALS_PER_TILE = 250


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return the maximum-likelihood `coefficient` of each standardised `feature` and of the intercept.

    Rows must have no missing values and a 0/1 label. Constant features get a coefficient of 0. All coefficients are
    null if there is no unique finite maximum, where MLlib would return arbitrary large numbers.
    """
    scaler = Scaler.standard(df, features)
    x = F.array(F.lit(1.0), *map(scaler.scaled, features))
    train_df = materialize(
        df.select(x.alias("x"), F.col(label).cast("double").alias("label"))
    )
    names = [INTERCEPT, *features]
    has_variance = train_df.agg(
        *[F.bool_or(F.col("x")[i] != 0) for i in range(1, len(names))]
    ).first()
    feature_mask = np.array([True, *map(bool, has_variance)])

    def evaluate(_: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            design_matrix = to_matrix(batch["x"], len(names))[:, feature_mask]
            return loss_sums(
                log_loss,
                design_matrix,
                batch["label"].to_numpy(),
                np.ones((1, len(batch))),
                coefficients,
            )

        return sum_batches(
            train_df, aggregate_batch, (1, sums_width(coefficients.shape[1]))
        )

    solution = minimise(evaluate, np.zeros((1, feature_mask.sum())))
    coefficients = np.zeros(len(names))
    coefficients[feature_mask] = solution.coefficients[0]
    values = coefficients.tolist() if solution.converged[0] else [None] * len(names)
    return literal_table(
        df.sparkSession, zip(names, values), "feature string, coefficient double"
    )


def coefficient_importance(coefficients: DataFrame) -> DataFrame:
    """Add each feature's absolute coefficient as a percentage of the largest, and its rank (null for the intercept)."""
    magnitude = F.when(F.col("feature") != INTERCEPT, F.abs("coefficient"))
    global_window = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(
        global_window.orderBy(magnitude.desc_nulls_last(), "feature")
    )
    importance = 100 * safe_ratio(magnitude, F.max(magnitude).over(global_window))
    return coefficients.withColumns(
        {
            "importance": importance,
            "importance_rank": F.when(magnitude.isNotNull(), rank),
        }
    )


def bootstrap_logistic(
    df: DataFrame,
    feature: str,
    label: str,
    trial_ct: int,
    seed: int = DEFAULT_SEED,
    cells_per_block: int = CELLS_PER_BLOCK,
) -> DataFrame:
    """Fit the `intercept` and `slope` of a 0/1 label on one feature for each of `trial_ct` resamples of all n rows.

    Rows with the same feature value and label are interchangeable, so they are aggregated into frequency table cells,
    and each resample is one multinomial draw over those cells. Resamples are not stored: each Newton iteration
    regenerates the weights from the seed, in tiles that pair a block of cells with a range of trials. Both
    coefficients are null for trials where `converged` is false.
    """
    spark = df.sparkSession
    counts_df = (
        df.groupBy(
            finite(feature).alias("x"), F.col(label).cast("double").alias("label")
        )
        .count()
        .dropna()
    )
    counts_df = materialize(counts_df)
    cell_ct, draw_ct, mean, stddev = counts_df.agg(
        F.count("*"), F.sum("count"), F.avg("x"), F.stddev_pop("x")
    ).first()
    coefficients = np.zeros((trial_ct, 2))
    converged = np.zeros(trial_ct, bool)
    if stddev:
        block_ct = math.ceil(cell_ct / max(cells_per_block, math.isqrt(cell_ct)))
        coefficients, converged = _fit_bootstrap_samples(
            counts_df, mean, stddev, block_ct, trial_ct, seed
        )
        coefficients = coefficients @ np.array([[1, 0], [-mean / stddev, 1 / stddev]])
    trials = {
        "trial": np.arange(1, trial_ct + 1, dtype=np.int32),
        "draw_ct": np.full(trial_ct, draw_ct or 0),
        "intercept": pa.array(coefficients[:, 0], mask=~converged),
        "slope": pa.array(coefficients[:, 1], mask=~converged),
        "converged": converged,
    }
    return spark.createDataFrame(pa.table(trials))


def _fit_bootstrap_samples(
    counts_df: DataFrame,
    mean: float,
    stddev: float,
    block_ct: int,
    trial_ct: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    blocks = materialize(
        counts_df.groupBy(
            F.pmod(F.xxhash64("x", "label"), F.lit(block_ct)).alias("block")
        ).agg(
            F.sum("count").alias("row_ct"),
            F.sort_array(F.collect_list(F.struct(*counts_df.columns))).alias("cells"),
        )
    )
    block_sizes = np.zeros(block_ct, np.int64)
    for block_no, row_ct in blocks.select("block", "row_ct").take(block_ct):
        block_sizes[block_no] = row_ct
    first_trial = F.explode(
        F.sequence(F.lit(0), F.lit(trial_ct - 1), F.lit(TRIALS_PER_TILE))
    )
    tiles = blocks.select(
        "block",
        first_trial.alias("first_trial"),
        "cells.x",
        "cells.label",
        "cells.count",
    )
    tiles = materialize(
        tiles.repartition(counts_df.sparkSession.sparkContext.defaultParallelism)
    )

    def draw_weights(block_no: int, offset: int, counts: np.ndarray) -> np.ndarray:
        """Allocate each trial's n draws across blocks, identically in every tile, then across this block's cells."""
        n = block_sizes.sum()
        block_draws = np.random.default_rng([seed, offset, 0]).multinomial(
            n, block_sizes / n, TRIALS_PER_TILE
        )
        return np.random.default_rng([seed, offset, 1 + block_no]).multinomial(
            block_draws[:, block_no], counts / counts.sum()
        )

    def evaluate(trials: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            sums = np.zeros((len(trials), sums_width(2)))
            for block_no, offset, x, label, counts in zip(
                *[values.to_numpy(False) for values in batch.columns]
            ):
                trial_slice = slice(
                    *np.searchsorted(trials, [offset, offset + TRIALS_PER_TILE])
                )
                if trial_slice.start < trial_slice.stop:
                    weights = draw_weights(block_no, offset, counts)[
                        trials[trial_slice] - offset
                    ]
                    design_matrix = np.column_stack(
                        [np.ones(len(x)), (x - mean) / stddev]
                    )
                    sums[trial_slice] += loss_sums(
                        log_loss,
                        design_matrix,
                        label,
                        weights,
                        coefficients[trial_slice],
                    )
            return sums

        return sum_batches(tiles, aggregate_batch, (len(trials), sums_width(2)))

    return minimise(evaluate, np.zeros((trial_ct, 2)), tolerance=1e-6)
