"""Tests for repeated span removal against a brute-force sliding window lookup."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.jobs import repeated_span_report
from riskloom.llm.multikey import multikey_quicksort
from riskloom.llm.suffix_dedup import remove_repeated_spans
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    make_random_text,
    sample_documents,
)
from tests.support import data_dir, collect_sorted_rows


def brute_force_dedup(rows, width):
    encoded_docs = [
        (np.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(encoded_docs, reverse=True):
        min_rank_by_window.update(
            (data[start : start + width], rank)
            for start in range(len(data) - width + 1)
        )
    for (doc_id, _), (rank, data) in zip(rows, encoded_docs):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                removal_mask[start : start + width] = b"\1" * width
        spans = tuple(
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", removal_mask)
        )
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, width):
    result = remove_repeated_spans(create_documents_df(spark, rows), width).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, width))


def test_repeated_span_report_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(
            sample_documents(), 50
        )
    ]
    assert (
        collect_sorted_rows(repeated_span_report(spark, data_dir("sf0.001")))
        == expected
    )


def test_edge_cases_match_brute_force_across_many_buckets(spark, small_parts):
    assert_matches_brute_force(spark, edge_case_documents(), 50)


def test_span_shared_by_all_documents_is_deduplicated_across_buckets(
    spark, small_parts
):
    passage = make_random_text(0, 14)
    assert_matches_brute_force(
        spark,
        [
            (
                n,
                f"{make_random_text(n + 1, 3, 12)} {passage} {make_random_text(-n, 3, 9)}",
            )
            for n in range(3000)
        ],
        50,
    )


@pytest.mark.parametrize("width", [8, 17, 33])
def test_handles_overlapping_matches_in_binary_alphabet(spark, small_parts, width):
    rng = random.Random(width)
    assert_matches_brute_force(
        spark,
        [
            (n, "".join(rng.choices("ab", (6, 1), k=rng.randrange(200))))
            for n in range(300)
        ],
        width,
    )


def test_matches_respect_minimum_length_and_document_boundaries(spark):
    text = make_random_text(1, 40)
    rows = [
        (1, text[:30]),
        (2, text[30:60]),
        (3, text),
        (4, f"@{text[:49]}@"),
        (5, f"#{text[:50]}#"),
    ]
    result = remove_repeated_spans(create_documents_df(spark, rows))
    assert collect_sorted_rows(result.selectExpr("doc_id", "inline(spans)")) == [
        (5, 1, 50)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []


def test_multikey_quicksort_sorts_each_group():
    data = np.random.default_rng(0).choice(
        np.array([0, 200], np.uint8), 3000, p=(0.9, 0.1)
    )
    starts = np.arange(2900)
    group_sizes = np.array([1000, 0, 1, 1899])
    strings = [data[start : start + 21].tobytes() for start in starts]
    order, is_run_start = multikey_quicksort(data, starts, 21, group_sizes)
    keys = list(zip(np.repeat(range(4), group_sizes), strings))
    sorted_keys = [keys[i] for i in order]
    assert sorted_keys == sorted(keys) and sorted(order) == list(starts)
    assert list(is_run_start) == [
        True,
        *(a != b for a, b in zip(sorted_keys, sorted_keys[1:])),
    ]
