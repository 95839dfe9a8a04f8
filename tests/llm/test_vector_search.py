"""Tests for top-k vector search against brute-force inner product search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskloom.llm.jobs import nearest_embeddings
from riskloom.llm.mtree import build_tree, search_tree
from riskloom.llm.vector_search import VectorIndex, quantise
from tests.llm.support import create_documents_df
from tests.support import data_dir, load_test_table, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, rows, k):
    for query_id, query in sorted(queries):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


def test_nearest_embeddings_matches_brute_force(spark):
    table = load_test_table("sf0.01", "embeddings").to_pylist()
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in table
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert collect_sorted_rows(nearest_embeddings(spark, data_dir("sf0.01"))) == list(
        expected
    )


def test_handles_ties_duplicates_and_mixed_dimensions_across_trees(spark, small_parts):
    rng = np.random.default_rng(0)
    rows = [
        (n, [2, 2, -1] if n % 3 == 0 else rng.integers(-3, 4, n % 5).tolist())
        for n in range(-20, 600)
    ]
    rows += [
        rows[7],
        (700, [2**30 + 1, 1]),
        (701, [2**30 + 1, 2]),
        (725, [2**30 + 3, 1]),
    ]
    queries = [row for row in rows if row[0] % 25 in (0, 4)]
    index = VectorIndex.build(
        create_documents_df(spark, rows, VECTORS_SCHEMA), page_entries=3
    )
    assert collect_sorted_rows(
        index.top_k(create_documents_df(spark, queries * 2, VECTORS_SCHEMA), 7)
    ) == list(brute_force_top_k(queries, rows, 7))


def test_invalid_vectors_are_excluded(spark):
    rows = [(1, [1.0, -0.001]), (2, [0.5, 1.0]), (None, [1.0, 1.0]), (3, None)]
    rows += [
        (4 + n, [1.0, invalid_value])
        for n, invalid_value in enumerate(
            [None, math.nan, math.inf, -math.inf, 1e30, 1e9]
        )
    ]
    vectors_df = create_documents_df(
        spark, rows, "vec_id long, vector array<float>"
    ).withColumn("vector", quantise("vector", 256))
    assert collect_sorted_rows(VectorIndex.build(vectors_df).top_k(vectors_df, 5)) == [
        (1, 1, 2, 32512),
        (2, 1, 1, 32512),
    ]


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [], VECTORS_SCHEMA)
    single_row_df = create_documents_df(spark, [(1, [1])], VECTORS_SCHEMA)
    assert (
        VectorIndex.build(empty_df).top_k(single_row_df, 3).collect()
        == VectorIndex.build(single_row_df).top_k(empty_df, 3).collect()
        == []
    )


@pytest.mark.parametrize("page_entries", [4, 32])
def test_tree_search_prunes_most_candidates_on_clustered_vectors(page_entries):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-100, 100, (40, 6))[
        rng.integers(0, 40, 8000)
    ] + rng.integers(-3, 4, (8000, 6))
    pages = build_tree(np.arange(8000), vectors, page_entries)
    results = [search_tree(pages, None, query[None], 5) for query in vectors[:20]]
    expected = np.argsort(-(vectors[:20] @ vectors.T), kind="stable")[:, :5]
    assert np.array_equal(np.vstack([matches.vec_ids for matches in results]), expected)
    assert np.mean([matches.product_ct for matches in results]) < 8000 / 5
