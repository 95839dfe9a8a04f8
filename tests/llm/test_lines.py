"""Tests for line deduplication and quality rules against pure Python reference implementations."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.llm.jobs import quality_verdicts, repeated_line_report
from riskloom.llm.line_dedup import LineIndex, drop_repeated_lines
from riskloom.llm.perfect_hash import build_perfect_hash, find_slots
from riskloom.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm.support import (
    create_documents_df,
    lower,
    edge_case_documents,
    make_random_text,
    sample_documents,
    split_words,
)
from tests.support import data_dir, collect_sorted_rows

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
STATISTICS_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_deduplicate_lines(rows):
    def normalize(line):
        return lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[normalize(line)]) < 3
            or max(doc_ids_by_line[normalize(line)]) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def reference_text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * repeated_word_count > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_repeated_line_report_matches_reference(spark):
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_deduplicate_lines(sample_documents())
    ]
    assert (
        collect_sorted_rows(repeated_line_report(spark, data_dir("sf0.001")))
        == expected
    )


def test_line_dedup_matches_reference_on_edge_cases(spark, small_parts):
    rows = edge_case_documents() + [
        (2000 + n, f"{'é' * 19}\n{'é' * 20}\n{'é' * 20}") for n in range(400)
    ]
    result = drop_repeated_lines(create_documents_df(spark, rows))
    assert Counter(
        collect_sorted_rows(result, "doc_id", "n_lines", "n_dropped", "text")
    ) == Counter(reference_deduplicate_lines(rows))


def test_saved_index_drops_only_indexed_lines(spark, tmp_path):
    LineIndex.build(
        create_documents_df(
            spark, [(n, make_random_text(n // 3, 9)) for n in range(900)]
        ),
        out_dir=str(tmp_path),
    )
    new_docs_df = create_documents_df(
        spark, [(5000 + n, make_random_text(n, 9)) for n in range(600)]
    )
    modified_df = (
        LineIndex.load(spark, str(tmp_path))
        .drop_repeated_lines(new_docs_df)
        .filter("n_dropped > 0")
    )
    assert collect_sorted_rows(modified_df, "doc_id") == [
        (5000 + n,) for n in range(300)
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_hash_function_is_minimal_and_perfect(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    perfect_hash = build_perfect_hash(keys)
    assert np.array_equal(np.sort(find_slots(perfect_hash, keys)), np.arange(size))
    assert sum(array.nbytes for array in perfect_hash.values()) <= size + 200


def test_quality_verdict_statistics_match_reference(spark):
    verdicts_df = quality_verdicts(spark, data_dir("sf0.001")).selectExpr(
        "doc_id", *STATISTICS_COLUMNS, "kept AND base_failed"
    )
    assert collect_sorted_rows(verdicts_df) == [
        (doc_id, *reference_text_statistics(text), False)
        for doc_id, text in sample_documents()
    ]


def test_statistics_match_reference_on_edge_cases(spark, small_parts):
    rows = [
        (doc_id, text, (None, "a", "b")[i % 3])
        for i, (doc_id, text) in enumerate(edge_case_documents())
    ]
    result = apply_quality_rules(
        create_documents_df(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA)
    )
    expected = [
        (doc_id, "mine", *reference_text_statistics(text)) for doc_id, text, _ in rows
    ]
    assert Counter(
        collect_sorted_rows(result, "doc_id", "_identity", *STATISTICS_COLUMNS)
    ) == Counter(expected)


def test_removes_boilerplate_only_from_hosts_that_repeat_it(spark):
    def make_boilerplate(page_number):
        return f"Page {page_number}  {make_random_text(0, 200).upper() if page_number % 2 else make_random_text(0, 200)}"

    rows = [
        (n, f"{make_random_text(n + 1, 300)}\n\n{make_boilerplate(n)}", None)
        for n in range(4)
    ]
    rows += [(4, f"{make_boilerplate(4)}\n{make_random_text(5, 30)}", None)] * 2
    rows += [
        (10 + n, f"{make_random_text(n + 10, 30)}\n{make_boilerplate(n)}", "quiet")
        for n in range(4)
    ]
    rows += [(20 + n, make_random_text(20, 300), "copier") for n in range(50)]
    verdicts_df = apply_quality_rules(
        create_documents_df(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA)
    )
    result = collect_sorted_rows(
        verdicts_df, "doc_id", "text", "n_boilerplate_lines", "kept"
    )
    assert result[:4] == [
        (n, f"{make_random_text(n + 1, 300)}\n", 1, True) for n in range(4)
    ]
    assert result[4:6] == [(4, make_random_text(5, 30), 1, False)] * 2
    assert result[6:] == [(doc_id, text, 0, True) for doc_id, text, _ in rows[6:]]


def test_boilerplate_must_exceed_host_frequency_threshold(spark, small_parts):
    rows = [
        (
            n,
            f"{make_random_text(n, 60)}\n{'rare footer' if n < 9 else 'common footer'}",
            "big",
        )
        for n in range(900)
    ]
    result = apply_quality_rules(
        create_documents_df(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA),
        limits=QualityThresholds(max_line_share=0.01),
    )
    assert collect_sorted_rows(result.filter("n_boilerplate_lines = 0"), "doc_id") == [
        (n,) for n in range(9)
    ]


def test_template_is_boilerplate_regardless_of_host_size(spark):
    # Synthetic data: each page has a unique word, and each template appears in under 0.1% of the pages.
    unique_word_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    template_expr = f"CASE WHEN id < 101 THEN '{make_random_text(1, 80)}' WHEN id < 201 THEN '{make_random_text(2, 80)}' END"
    text_expr = f"concat_ws('\\n', {unique_word_expr}, {template_expr}) AS text"
    verdicts_df = apply_quality_rules(
        spark.range(120_000).selectExpr("id AS doc_id", text_expr, "'hot' AS source")
    )
    result = collect_sorted_rows(
        verdicts_df.filter("n_boilerplate_lines > 0 OR kept"),
        "doc_id",
        "n_boilerplate_lines",
        "kept",
    )
    assert result == [(n, 1, False) for n in range(101)] + [
        (n, 0, True) for n in range(101, 201)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []
    assert (
        apply_quality_rules(
            create_documents_df(spark, [], DOCUMENTS_WITH_SOURCE_SCHEMA)
        ).collect()
        == []
    )
