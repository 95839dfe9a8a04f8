"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import jaccard_join
from riskloom.llm.blocks import TOTAL_COUNTS_LAYOUT, Block
from riskloom.llm.components import connected_components
from riskloom.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from riskloom.llm.jobs import similar_documents
from riskloom.llm.prefixes import PrefixScheme
from riskloom.llm.texts import Texts
from tests.llm.support import (
    create_documents_df,
    lower,
    edge_case_documents,
    make_random_text,
    sample_documents,
    split_words,
)
from tests.support import data_dir, create_df, collect_sorted_rows


def build_shingle_sets(rows, shingle_size):
    shingles = defaultdict(set)
    for doc_id, text in rows:
        words = split_words(lower(text or ""))
        shingles[doc_id].update(
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        )
    shingles.pop(None, None)
    return shingles


def find_similar_pairs(shingles, threshold):
    pairs = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    return [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and overlap >= threshold * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(roots[node] for node in edge)
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def brute_force_clusters(rows, shingle_size, threshold):
    shingles = build_shingle_sets(rows, shingle_size)
    roots = find_component_roots(
        shingles, find_similar_pairs(shingles, Fraction(str(threshold)))
    )
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in sorted(shingles)
    ]


def make_near_duplicate_texts(seed, num_texts, vocabulary_size):
    """Generate (doc_id, text) rows of varying length, most within a few edits of an earlier text."""
    rng, texts = random.Random(seed), []
    for i in range(num_texts):
        if i % 25 == 0:
            words = make_random_text(
                i, rng.choice([2, 7, 9, 16, 33, 64, 130]), vocabulary_size
            ).split()
        else:
            words = rng.choice(texts).split()
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = make_random_text(
                rng.getrandbits(30), rng.randrange(2), vocabulary_size
            ).split()
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(num_texts), num_texts), texts))


def test_similar_documents_matches_brute_force(spark):
    assert collect_sorted_rows(
        similar_documents(spark, data_dir("sf0.001"))
    ) == brute_force_clusters(sample_documents(), 3, 0.9)


def test_clusters_edge_cases_and_keeps_one_row_per_group(spark):
    rows = edge_case_documents()
    expected = brute_force_clusters(edge_case_documents(), 5, 0.8)
    assert (
        collect_sorted_rows(near_duplicate_groups(create_documents_df(spark, rows)))
        == expected
    )
    representatives = [
        (doc_id, "mine") for doc_id, _, root in expected if doc_id == root
    ]
    assert (
        collect_sorted_rows(
            drop_near_duplicates(create_documents_df(spark, rows)),
            "doc_id",
            "_first_id",
        )
        == representatives + [(None, "mine")] * 2
    )


def test_clusters_edit_chains_when_hot_keys_are_split(spark, small_parts):
    rows = make_near_duplicate_texts(1, 300, 40)
    assert collect_sorted_rows(
        near_duplicate_groups(create_documents_df(spark, rows), 2, 0.8, (3, 12))
    ) == brute_force_clusters(rows, 2, 0.8)


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.9", "1"])
@pytest.mark.parametrize("class_limits", [(), (1,), (1, 1), (4, 20), (2, 8, 30)])
def test_prefix_filter_has_no_false_negatives(threshold, class_limits):
    rows = sorted(make_near_duplicate_texts(2, 250, 300))
    scheme = PrefixScheme(1, Fraction(threshold), class_limits)
    block = Block(
        0,
        pa.array([doc_id for doc_id, _ in rows]),
        Texts.of(pa.array([text for _, text in rows])),
    )
    doc_counts = scheme.tally(block)[1]
    indexed = scheme.index(
        block,
        TOTAL_COUNTS_LAYOUT.pack(
            TOTAL_COUNTS_LAYOUT.records(doc_ct=doc_counts), np.zeros_like(doc_counts)
        ),
    ).to_pylist()

    def get_candidate_signatures(doc_id, other_id):
        entries = indexed[doc_id]["signatures"]
        other_size = indexed[other_id]["size"]
        return {entry["signature"] for entry in entries if entry["reach"] >= other_size}

    similar_pairs = find_similar_pairs(build_shingle_sets(rows, 1), scheme.threshold)
    assert (
        similar_pairs
        and [
            (a, b)
            for a, b in similar_pairs
            if not get_candidate_signatures(a, b) & get_candidate_signatures(b, a)
        ]
        == []
    )


def test_large_cluster_avoids_quadratic_candidate_pairs(spark, monkeypatch):
    rng = random.Random(0)
    base_words = make_random_text(0, 150).split()
    pair_counts = []
    original_verify = jaccard_join._verify
    rows = [(5000 + n, " ".join(base_words)) for n in range(1000)]
    for doc_id in range(2000):
        edit_positions = rng.sample(range(2, 148, 3), doc_id % 4 + 1)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"new{doc_id}" if i in edit_positions else word
                    for i, word in enumerate(base_words)
                ),
            )
        )

    def counting_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verify", counting_verify)
    groups = collect_sorted_rows(
        near_duplicate_groups(create_documents_df(spark, rows), 3, 0.9),
        "doc_id",
        "component_id",
    )
    assert groups == sorted((n, n if n < 5000 and n % 4 >= 2 else 0) for n, _ in rows)
    assert sum(pair_counts) < 2 * len(rows)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 600)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, "a long, b long", edges))
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
