"""Test that skew-aware joins return the same rows as standard joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators.joins import Lookup, balanced_join, salt_skewed_keys
from riskloom.operators.limits import TooLargeError, collect_at_most, size_in_bytes
from riskloom.settings import BROADCAST_BYTES
from tests.support import create_df, collect_sorted_rows, settings


@pytest.fixture
def sides(spark):
    left_rows = (
        [("hot", n) for n in range(200)]
        + [("hot", 0)] * 20
        + [("cold", 1), ("left only", 2)]
        + [(None, 3)] * 30
    )
    right_rows = [("hot", n) for n in range(60)] + [
        ("cold", 5),
        ("right only", 6),
        (None, 7),
    ]
    return create_df(spark, "k string, a int", left_rows), create_df(
        spark, "k string, b int", right_rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_standard_join(sides, how):
    left, right = sides
    assert collect_sorted_rows(
        balanced_join(left, right, ["k"], how, shard_rows=20)
    ) == collect_sorted_rows(left.join(right, "k", how))


def test_left_join_with_extra_condition_keeps_unmatched_rows(sides, any_sizes):
    left, right = sides
    expected_df = left.join(
        right, (left.k == right.k) & (left.a < right.b), "left"
    ).select(left.k, "a", "b")
    assert collect_sorted_rows(
        Lookup.of(right).join(left, ["k"], "left", F.expr("a < b"))
    ) == collect_sorted_rows(expected_df)


def test_skewed_keys_are_salted_on_both_sides(sides):
    left, right, join_keys = salt_skewed_keys(*sides, ["k"], shard_rows=20)
    for salted_df in (left, right):
        assert (
            salted_df.distinct()
            .groupBy(*join_keys)
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 40
        )


def test_salting_spreads_duplicate_rows_from_different_partitions(spark):
    duplicates_df = spark.range(0, 3200, 1, 32).selectExpr("'hot' AS k")
    left, _, join_keys = salt_skewed_keys(
        duplicates_df, duplicates_df.limit(1), ["k"], shard_rows=100
    )
    assert left.groupBy(*join_keys).count().agg(F.max("count")).first()[0] <= 500


def test_int_and_bigint_join_keys_match(spark):
    left = create_df(spark, "k int", [(1,)] * 50)
    right = create_df(spark, "k bigint", [(1,), (2**40,)])
    assert balanced_join(left, right, ["k"], shard_rows=5).count() == 50


def test_full_outer_join_is_rejected(sides):
    with pytest.raises(ValueError, match="full"):
        balanced_join(*sides, ["k"], "full")


def test_lookup_is_small_only_within_broadcast_threshold(spark):
    lookup = Lookup.of(create_df(spark, "k string", [("x" * 1000,), (None,)]))
    assert lookup.is_small
    with settings(spark, {BROADCAST_BYTES: 1000}):
        assert not lookup.is_small
    assert size_in_bytes(lookup.table.limit(0)) == 0


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooLargeError, match="more than 4 rows"):
        collect_at_most(spark.range(5), 4, "rows")
