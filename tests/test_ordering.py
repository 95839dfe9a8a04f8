"""Test ranks, running totals, ranges and quantiles against window functions and NumPy."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.ordering import (
    descending_key,
    nulls_last,
    running_totals,
    top_k,
    with_rank,
)
from riskloom.operators.ranges import RangeBounds
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Return a DataFrame with half its rows in one group, a null group, many ties and special float values."""
    rng = random.Random(1)
    groups = ["hot", "hot", "hot", None, "é"]
    scores = [0.5] * 6 + [None, float("nan"), float("inf"), 0.0, -0.0]
    records = [
        (
            rng.choice([*groups, f"rare {key}"]),
            key,
            rng.choice([*scores, rng.random()]),
            key % 3,
        )
        for key in range(400)
    ]
    return create_df(spark, "g string, key int, score double, amount int", records)


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_totals_match_window_function(rows, any_sizes, by):
    partition_clause = "PARTITION BY g" if by else ""
    expected_df = rows.selectExpr(
        "key",
        f"sum(amount) OVER ({partition_clause} ORDER BY -score NULLS LAST, key)",
        f"sum(amount) OVER ({partition_clause})",
    )
    totals_df = running_totals(
        rows, [*nulls_last(descending_key("score")), "key"], {"so_far": "amount"}, by
    )
    assert collect_sorted_rows(
        totals_df, "key", "so_far", "total_so_far"
    ) == collect_sorted_rows(expected_df)


def test_duplicate_rows_get_consecutive_ranks(spark, tiny_sizes):
    ranked_df = with_rank(
        create_df(spark, "x int", [(n % 3,) for n in range(90)]), ["x"]
    )
    assert collect_sorted_rows(ranked_df, "rank_no", "x", "row_ct") == [
        (n + 1, n // 30, 90) for n in range(90)
    ]


def test_ranking_empty_dataframe_returns_no_rows(rows):
    assert with_rank(rows.limit(0), ["key"], ["g"]).count() == 0


def test_sampled_ranges_split_skewed_group_with_tied_scores(rows):
    sort_keys = ["g", "score", "key"]
    range_sizes_df = (
        RangeBounds.sample(rows, sort_keys, 20)
        .number(rows, sort_keys, "range")
        .groupBy("range")
        .count()
    )
    assert range_sizes_df.agg(F.max("count")).first()[0] <= 40


@pytest.mark.parametrize(
    ("row_ct", "range_ct"), [(100, 7), (5, 12), (1, 3), (0, 3), (9, 1)]
)
def test_equal_frequency_ranges_are_exact(spark, tiny_sizes, row_ct, range_ct):
    df = create_df(spark, "n bigint", [(2**62 + i**2,) for i in range(row_ct)])
    bucketed_df = RangeBounds.equal(df, ["n"], range_ct).number(df, ["n"], "range")
    assert [range_id for _, range_id in collect_sorted_rows(bucketed_df)] == [
        range_ct * i // row_ct for i in range(row_ct)
    ]


def test_range_bounds_preserve_microsecond_precision(spark):
    df = create_df(
        spark,
        "ts timestamp_ntz",
        [(datetime(2021, 1, 1) + timedelta(microseconds=n),) for n in range(6)],
    )
    bucketed_df = RangeBounds.equal(df, ["ts"], 3).number(df, ["ts"], "range")
    assert [range_id for _, range_id in collect_sorted_rows(bucketed_df)] == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k(spark, k):
    top_df = top_k(
        spark.range(3000).selectExpr("id", "id % 2 AS g"),
        [descending_key("id")],
        k,
        ["g"],
    )
    assert collect_sorted_rows(top_df) == [
        (n, n % 2, (2999 - n) // 2 + 1) for n in range(3000 - 2 * k, 3000)
    ]
