"""Tests for chunking and sequence packing against the tokenizers library and the minimum sequence count."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.bin_packing import (
    choose_configurations,
    pack_lengths,
    round_up_lengths,
)
from riskloom.llm.jobs import packed_pieces
from riskloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.support import (
    create_documents_df,
    load_reference_tokenizer,
    edge_case_documents,
    sample_documents,
)
from tests.support import data_dir, collect_sorted_rows


def tokenize_and_chunk(rows, capacity):
    tokenizer = load_reference_tokenizer()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, piece_index, start, len(
                chunk := token_ids[start : start + capacity]
            ), chunk.tobytes()


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_job_packs_all_pieces_near_optimally(spark):
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in tokenize_and_chunk(sample_documents(), 4096)
    ]
    packed_df = packed_pieces(spark, data_dir("sf0.001"))
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        validate_and_count_sequences(packed_df, 4096)
        <= math.ceil(sum(piece[3] for piece in expected) / 4096) + 1
    )


def test_edge_cases_round_trip_through_packed_sequences(spark, small_parts):
    rows = [*edge_case_documents(), (2000, "a " * 127), (2001, "a " * 128)]
    packed_df = pack_pieces(
        split_into_pieces(create_documents_df(spark, rows), 128), 128
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert validate_and_count_sequences(packed_df, 128) == len(sequences)
    unpacked_pieces = [
        (
            *piece,
            length,
            bytes(sequences[sequence_id][4 * offset : 4 * (offset + length)]),
        )
        for *piece, length, sequence_id, offset in collect_sorted_rows(
            packed_df.drop("ids")
        )
    ]
    assert Counter(unpacked_pieces) == Counter(tokenize_and_chunk(rows, 128))


def test_invalid_lengths_get_null_offsets(spark):
    pieces_df = create_documents_df(
        spark, [(length,) for length in (None, -1, 0, 5, 5, 11)], "length int"
    )
    packed_rows = collect_sorted_rows(
        pack_pieces(pieces_df, 10), "length", "offset", "_row"
    )
    assert packed_rows == [
        (*row, "mine")
        for row in [(-1, None), (0, 10), (5, 0), (5, 5), (11, None), (None, None)]
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        assemble_sequences(
            pack_pieces(split_into_pieces(create_documents_df(spark, [])))
        ).collect()
        == []
    )


def test_lengths_are_rounded_up_within_groups_of_equal_cardinality():
    sizes, demands = round_up_lengths(np.array([90, 80, 70, 60, 50, 40, 30, 20]), 3)
    assert (sizes.tolist(), demands.tolist()) == ([30, 60, 90], [2, 3, 3])


def test_configurations_beat_best_fit_decreasing_on_its_worst_case():
    sizes = np.array([230, 260, 270, 510])
    demands = np.array([1200, 600, 600, 600])
    configurations, bin_counts = choose_configurations(sizes, demands, 1000)
    assert (
        np.array_equal(bin_counts @ configurations, demands)
        and (configurations @ sizes <= 1000).all()
    )
    # Best-fit decreasing needs 1,100 bins for this input.
    assert (
        pack_lengths(np.repeat(sizes, demands)[::-1], 1000, 5, 1 / 8).max() + 1 == 900
    )


@pytest.mark.parametrize(("median", "waste"), [(60, 0.002), (800, 0.002), (1500, 0.02)])
def test_unused_capacity_is_bounded(median, waste):
    samples = (
        np.random.default_rng(0).lognormal(math.log(median), 0.9, 20_000).astype(int)
        % 4096
        + 1
    )
    lengths = np.sort(samples)[::-1]
    loads = np.bincount(pack_lengths(lengths, 4096, 64, 1 / 8), lengths)
    assert (
        0 < loads.min()
        and loads.max() <= 4096
        and len(loads) <= lengths.sum() / 4096 * (1 + waste) + 1
    )
