"""Test the nearest-neighbour join against a brute-force pairwise search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from riskloom.operators.impute import compute_knn_fills
from riskloom.settings import CELL_ROWS
from tests.support import create_df, collect_sorted_rows

POINTS_SCHEMA = (
    "key bigint, point array<double>, offers array<double>, needs array<int>"
)


def edge_case_points():
    """Generate integer points (a third identical) with many ties, missing values and a two-donor pool."""
    rng = np.random.default_rng(4)
    points = rng.integers(-6, 7, (400, 3)).astype(float)
    points[rng.random(400) < 1 / 3] = 1
    points[rng.random(points.shape) < 0.1] = np.nan
    points[:3] = [[np.nan] * 3, [1e6, 0, 0], [1e6, 0, 1]]
    donor_values = np.where(
        rng.random((400, 3)) < [0.8, 0.15, 0], rng.integers(3, size=(400, 3)), np.nan
    )
    donor_values[[10, 11], 2] = 5
    return points, donor_values


def brute_force_nearest_donors(points, donor_values, query_key, pool_index):
    squared_diffs = (points - points[query_key]) ** 2
    donors = np.flatnonzero(
        ~np.isnan(donor_values[:, pool_index]) & ~np.isnan(squared_diffs).all(axis=1)
    )
    return sorted(
        (np.nanmean(squared_diffs[donor]), donor, donor_values[donor, pool_index])
        for donor in donors
    )[:3]


def test_imputed_values_are_weighted_by_inverse_distance(spark):
    rows = [
        (1, 0.0, None, None),
        (2, 1.0, 10.0, None),
        (3, -2.0, 20.0, None),
        (4, None, 99.0, float("inf")),
    ]
    fills_df = compute_knn_fills(
        create_df(spark, "id int, x double, y double, z double", rows),
        "id",
        ["x", "y", "z"],
    )
    assert collect_sorted_rows(fills_df.filter("id = 1")) == [
        (1, "y", [2, 3], pytest.approx(12.0)),
        (1, "z", [], None),
    ]


def test_distance_ties_are_broken_by_smallest_donor_id(spark):
    rows = []
    for query_index, x in enumerate(range(17, 400, 31)):
        neighbours = [
            (x + step * (-1) ** query_index, 100 if step > 0 else 500)
            for step in (1, 1, 1, -1, -1, -1)
        ]
        rows += [
            (10 * query_index + i, *row)
            for i, row in enumerate([(x, None), *neighbours])
        ]
    fills_df = compute_knn_fills(
        create_df(spark, "id int, x int, y int", rows), "id", ["x", "y"], ["y"]
    )
    assert collect_sorted_rows(fills_df, "donor_ids") == [
        ([query_id + 1, query_id + 2, query_id + 3],) for query_id in range(0, 130, 10)
    ]


def test_imputed_value_is_null_without_donors(spark):
    fills_df = compute_knn_fills(
        create_df(spark, "id int, x double, y double", [(1, 1.0, None)]),
        "id",
        ["x", "y"],
        ["y"],
    )
    assert collect_sorted_rows(fills_df) == [(1, "y", [], None)]


def increasingly_sparse_pools(spark):
    """Generate 300 points and 40 pools whose donor fractions decrease from 90% to 1%."""
    rng = np.random.default_rng(7)
    points = rng.normal(size=(300, 3))
    donor_values = rng.normal(size=(300, 40))
    donor_values[rng.random(donor_values.shape) > np.geomspace(0.9, 0.01, 40)] = np.nan
    missing_indices = [np.flatnonzero(np.isnan(row)).tolist() for row in donor_values]
    return (
        points,
        donor_values,
        create_df(
            spark,
            POINTS_SCHEMA,
            zip(range(300), points.tolist(), donor_values.tolist(), missing_indices),
        ),
    )
