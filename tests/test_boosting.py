"""Tests and helpers for shared-pass gradient boosting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from riskloom.models import boosting
from tests.support import create_df

ROW_CT = 600
FOLDS = np.arange(ROW_CT) % 3 + 1


def make_synthetic_data(classify):
    """Generate low-cardinality features, so binning is lossless, and a label that depends on two of them."""
    rng = np.random.default_rng(6)
    x = rng.integers(10, size=(ROW_CT, 4)).astype(float)
    signal = (x[:, 0] > 4) * x[:, 1] - 2 + rng.normal(size=ROW_CT)
    return x, (signal > 0).astype(float) if classify else signal


def create_training_df(spark, x, y, variants=None):
    schema = "key bigint, label double, features array<double>, folds array<int>, variants array<double>"
    variant_rows = (x if variants is None else variants).tolist()
    df = create_df(
        spark,
        schema,
        zip(range(len(y)), y, x.tolist(), FOLDS[:, None].tolist(), variant_rows),
    )
    return df.drop("variants") if variants is None else df


def scores(df, boosters, classify=False):
    predictions = (
        boosting.score_boosters(df, boosters, classify)
        .toArrow()
        .to_pandas()
        .sort_values("key")
    )
    return [
        predictions[predictions.booster_no == i].set_index("key").prediction
        for i in range(len(boosters))
    ]


def test_block_size_is_bounded_for_single_model_on_large_input():
    num_blocks, _, _ = boosting._plan_partitions(
        row_ct=4_000_000, cell_ct=8_000_000, group_ct=1, core_ct=4
    )
    assert 4_000_000 / num_blocks <= boosting.BLOCK_ROWS
