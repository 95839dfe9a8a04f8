"""Exact substring deduplication with a distributed, sparse suffix array.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* (minimizer) is the substring,
about half as long, with the smallest hash. Equal windows have equal anchors, so only the suffixes that start at
anchors need sorting, about one in fourteen (Grabowski and Raniszewski, "Sampled suffix array with minimizers", 2017).
Each suffix record also stores the preceding bytes that its windows cover.

1. Filter out suffixes whose anchor occurs in only one document before the shuffle, since they cannot match.
2. Range-partition the rest by their leading bytes, using sampled splitters. The document id breaks ties, which
   avoids skew by spreading a very common passage over many buckets.
3. Sort each bucket with multikey quicksort, and compare the windows of adjacent suffixes with equal anchors.
4. Compare windows across bucket boundaries, since a bucket's first or last anchor may also occur in its neighbour.

Hashes only select which suffixes are sorted. Every removal is verified by an exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.blocks import Block, Blocks, read_counts
from riskloom.llm.multikey import multikey_quicksort
from riskloom.llm.parcels import (
    MESSAGE_SCHEMA,
    RecordLayout,
    apply_per_target,
    choose_partition_count,
)
from riskloom.llm.ragged import (
    as_blobs,
    as_lists,
    as_struct,
    list_sums,
    parent_indices,
    concat_ranges,
    run_start_mask,
    run_lengths,
)
from riskloom.llm.texts import Texts, sliding_uint64, mix64, text_or_empty
from riskloom.settings import Setting

# Maximum average number of suffixes per bucket, and the batch size in suffixes for window comparison.
BUCKET_SUFFIXES = Setting("spark.riskloom.llm.bucketSuffixes", 500_000)
SLICE_SUFFIXES = 1 << 15
SEND_SUFFIXES = 1 << 17
SCAN_BYTES = 1 << 15
SAMPLES_PER_BUCKET = 32
MAX_SAMPLES = 500_000
NO_DOC_ID = np.iinfo(np.int64).max

REMOVALS_LAYOUT = RecordLayout(np.dtype([("position", "<u4"), ("length", "<u2")]))
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans`, and the `kept` bytes, which are
    binary because a span may split a character. Matches are found in the original input and never span documents.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and null ids sort
    last. Other columns are ignored, and empty input gives empty output. Each text must fit in a task's memory.
    """
    if not 8 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must be between 8 and 10,000.")
    spark = docs.sparkSession
    blocks = Blocks.of(docs)
    processor = _SuffixProcessor(min_bytes)
    num_buckets = choose_partition_count(
        spark, blocks.byte_ct / processor.spacing, BUCKET_SUFFIXES.get(spark)
    )
    sample = _sample_passages(
        docs,
        blocks.byte_ct,
        min(num_buckets * SAMPLES_PER_BUCKET, MAX_SAMPLES),
        2 * min_bytes,
    )
    splitters = processor.splitters(sample, num_buckets)

    anchor_counts = blocks.count_documents(processor.tally_anchors, processor.spacing)
    suffixes = blocks.receive(
        anchor_counts,
        lambda block, counts: processor.deal(block, counts, splitters),
        MESSAGE_SCHEMA,
    )
    bucket_results = apply_per_target(
        suffixes,
        num_buckets,
        lambda _, parcels: processor.compare(parcels, num_buckets),
        _SuffixProcessor.FINDINGS,
    )
    removals = apply_per_target(
        bucket_results,
        num_buckets,
        lambda _, results: processor.compare_boundaries(results),
        MESSAGE_SCHEMA,
    )
    return blocks.receive(removals, _remove_spans, RESULT_SCHEMA)


class _Anchors(NamedTuple):
    """Anchor positions in a block, with each anchor's run of windows and row index."""

    positions: np.ndarray
    first_windows: np.ndarray
    window_cts: np.ndarray
    rows: np.ndarray


class _SuffixProcessor:
    """Task-level deduplication steps for a fixed window width."""

    # Schema for messages holding either confirmed removals or boundary windows pending comparison.
    FINDINGS = f"{MESSAGE_SCHEMA}, is_settled boolean"

    def __init__(self, width: int) -> None:
        self.width = width
        self.anchor_bytes = 8 * max(1, width // 16)
        self.reach = width - self.anchor_bytes
        self.spacing = self.reach / 2 + 1
        content_fields = [
            ("suffix", "u1", (width,)),
            ("before", "u1", (self.reach,)),
            ("lead", ">u2"),
            ("window_ct", ">u2"),
        ]
        source_fields = [("doc_id", ">i8"), ("position", ">u4")]
        self.content_bytes = np.dtype(content_fields).itemsize
        self.layout = RecordLayout(
            np.dtype(content_fields + source_fields), holds_text=True
        )
        self.window_layout = RecordLayout(
            np.dtype([("window", "u1", (width,)), *source_fields, ("block", ">u4")]),
            holds_text=True,
        )

    def splitters(self, sample: Block, num_buckets: int) -> np.ndarray:
        """Return range partition boundaries that split the sample's suffixes into equal-sized buckets."""
        anchors = self._anchors(sample.texts)
        records = self.layout.join(
            list(self._records(sample, anchors, np.arange(len(anchors.rows))))
        )
        keys = np.sort(self._keys(records))
        return (
            keys[np.arange(1, num_buckets) * len(keys) // num_buckets]
            if len(keys)
            else keys
        )

    def tally_anchors(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's distinct anchor hashes and the number of rows containing each."""
        anchors = self._anchors(block.texts)
        num_rows = len(block.doc_ids)
        hashes, codes = self._anchor_hashes(block.texts, anchors)
        pairs = np.sort(codes * num_rows + anchors.rows)
        return hashes, np.bincount(pairs[run_start_mask(pairs)] // num_rows)

    def deal(
        self, block: Block, anchor_counts: pa.Table, splitters: np.ndarray
    ) -> pa.Table:
        """Range-partition the suffixes whose anchor occurs in more than one document."""
        anchors = self._anchors(block.texts)
        shared_indices = np.flatnonzero(
            read_counts(anchor_counts)[self._anchor_hashes(block.texts, anchors)[1]] > 1
        )
        return pa.concat_tables(
            self.layout.pack(
                records, np.searchsorted(splitters, self._keys(records)), block.number
            )
            for records in self._records(block, anchors, shared_indices)
        )

    def compare(self, parcels: pa.Table, num_targets: int) -> pa.Table:
        """Sort a bucket and return removals for its duplicates, plus the boundary windows pending comparison."""
        records, block_ids = self.layout.unpack(parcels)
        order, is_duplicate = _sort_records(records, self.content_bytes)
        # If a suffix record's entire content matches one from an earlier document, all its windows are duplicates.
        duplicates = order[is_duplicate]
        remaining = order[~is_duplicate]
        lengths = records["window_ct"][duplicates] + self.width - 1
        removals = [
            REMOVALS_LAYOUT.records(
                position=records["position"][duplicates], length=lengths
            )
        ]
        targets = [block_ids[duplicates]]
        boundary_messages = []
        for start in range(0, len(remaining), SLICE_SUFFIXES):
            batch = remaining[start : start + SLICE_SUFFIXES]
            positions, source_block_ids, boundary_windows = self._compare_windows(
                records[batch], block_ids[batch]
            )
            removals.append(
                REMOVALS_LAYOUT.records(position=positions, length=self.width)
            )
            targets.append(source_block_ids)
            window_starts = np.arange(len(boundary_windows)) * boundary_windows.itemsize
            hashes = _hash_strings(
                boundary_windows.view(np.uint8), window_starts, self.width
            )
            boundary_messages.append(
                _with_settled_flag(
                    self.window_layout.pack(boundary_windows, hashes % num_targets),
                    is_settled=False,
                )
            )
        removal_messages = REMOVALS_LAYOUT.pack(
            REMOVALS_LAYOUT.join(removals), np.concatenate(targets)
        )
        return pa.concat_tables(
            [*boundary_messages, _with_settled_flag(removal_messages, is_settled=True)]
        )

    def compare_boundaries(self, bucket_results: pa.Table) -> pa.Table:
        """Deduplicate boundary windows. Hash partitioning co-locates the earliest document's copy from each batch."""
        is_settled = bucket_results["is_settled"].to_numpy()
        messages = bucket_results.drop_columns("is_settled")
        windows, _ = self.window_layout.unpack(messages.filter(~is_settled))
        order, is_duplicate = _sort_records(windows, self.width)
        duplicates = windows[order[is_duplicate]]
        removals = REMOVALS_LAYOUT.records(
            position=duplicates["position"], length=self.width
        )
        return pa.concat_tables(
            [
                messages.filter(is_settled),
                REMOVALS_LAYOUT.pack(removals, duplicates["block"]),
            ]
        )

    def _compare_windows(
        self, records: np.ndarray, block_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Given sorted suffixes, return the positions and block ids of duplicate windows, and the boundary windows."""
        group_sizes = run_lengths(
            run_start_mask(records["suffix"][:, : self.anchor_bytes])
        )
        group_ids = parent_indices(group_sizes)
        at_boundary = (group_ids == 0) | (group_ids == group_ids[-1])
        window_counts = np.where(
            at_boundary | (group_sizes[group_ids] > 1), records["window_ct"], 0
        ).astype(np.int64)
        suffix_indices = parent_indices(window_counts)
        window_offsets = concat_ranges(0, window_counts)

        text = np.hstack([records["before"], records["suffix"]]).ravel()
        starts = (
            suffix_indices * (self.reach + self.width)
            + self.reach
            - records["lead"][suffix_indices]
            + window_offsets
        )
        doc_ids = records["doc_id"][suffix_indices]
        positions = records["position"][suffix_indices] + window_offsets
        order, is_run_start = multikey_quicksort(
            text, starts, self.width, list_sums(window_counts, group_sizes)
        )
        is_duplicate = _has_earlier_copy(doc_ids[order], is_run_start)
        duplicates = order[is_duplicate]
        boundary_indices = order[~is_duplicate & at_boundary[suffix_indices[order]]]
        boundary_windows = self.window_layout.records(
            window=sliding_window_view(text, self.width)[starts[boundary_indices]],
            doc_id=doc_ids[boundary_indices],
            position=positions[boundary_indices],
            block=block_ids[suffix_indices[boundary_indices]],
        )
        return (
            positions[duplicates],
            block_ids[suffix_indices[duplicates]],
            boundary_windows,
        )

    def _anchors(self, texts: Texts) -> _Anchors:
        tail_lengths = np.minimum(texts.lengths, self.width - 1)
        crosses_doc_end = np.zeros(len(texts.data), bool)
        crosses_doc_end[
            concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)
        ] = True
        uint64_view = sliding_uint64(texts.data)
        num_windows = len(texts.data) - self.width + 1
        anchor_runs = [np.empty((3, 0), np.int64)]
        for start in range(0, num_windows, SCAN_BYTES):
            stop = min(start + SCAN_BYTES, num_windows)
            anchor_offsets = self._pick_anchors(
                uint64_view[start : stop + self.width - 8].copy()
            )
            anchor_offsets[crosses_doc_end[start:stop]] = -1
            is_run_start = run_start_mask(anchor_offsets)
            run_starts = np.flatnonzero(is_run_start)
            runs = np.stack(
                [
                    start + anchor_offsets[run_starts],
                    start + run_starts,
                    run_lengths(is_run_start),
                ]
            )
            anchor_runs.append(runs[:, anchor_offsets[run_starts] >= 0])
        positions, first_windows, window_counts = np.hstack(anchor_runs)
        return _Anchors(
            positions,
            first_windows,
            window_counts,
            np.searchsorted(texts.offsets, positions, "right") - 1,
        )

    def _pick_anchors(self, uint64_values: np.ndarray) -> np.ndarray:
        """Return the offset in a text chunk of each window's anchor: its leftmost substring with the smallest hash."""
        keys = np.zeros(len(uint64_values) - self.anchor_bytes + 8, np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            keys += uint64_values[offset : offset + len(keys)]
            keys *= np.uint64(0x9E3779B97F4A7C15)
        keys = keys >> 32 << 32 | np.arange(len(keys), dtype=np.uint64)
        covered = 1
        while covered <= self.reach:
            step = min(covered, self.reach + 1 - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered += step
        return keys.view(np.int64) & 0xFFFFFFFF

    def _anchor_hashes(
        self, texts: Texts, anchors: _Anchors
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            _hash_strings(texts.data, anchors.positions, self.anchor_bytes),
            return_inverse=True,
        )

    def _records(
        self, block: Block, anchors: _Anchors, anchor_indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of suffix records for the selected anchors, zeroing the bytes outside their windows."""
        contexts = sliding_window_view(
            np.pad(block.texts.data, (self.reach, self.width)), self.reach + self.width
        )
        doc_ids = block.doc_ids.fill_null(NO_DOC_ID).to_numpy()
        relative_offsets = np.arange(-self.reach, self.width, dtype=np.int16)
        for batch in np.array_split(
            anchor_indices, len(anchor_indices) // SEND_SUFFIXES + 1
        ):
            positions, first_windows, window_counts, rows = (
                values[batch] for values in anchors
            )
            prefix_lengths = (positions - first_windows).astype(np.int16)
            ends = (window_counts - prefix_lengths + self.width - 1).astype(np.int16)
            text = contexts[positions] * (
                (relative_offsets >= -prefix_lengths[:, None])
                & (relative_offsets < ends[:, None])
            )
            yield self.layout.records(
                suffix=text[:, self.reach :],
                before=text[:, : self.reach],
                lead=prefix_lengths,
                window_ct=window_counts,
                doc_id=doc_ids[rows],
                position=first_windows,
            )

    @staticmethod
    def _keys(records: np.ndarray) -> np.ndarray:
        return records.view(f"S{records.itemsize}")


def _sample_passages(
    docs: DataFrame, total_bytes: int, num_samples: int, passage_bytes: int
) -> Block:
    """Sample about `num_samples` passages, with start positions uniformly distributed over the corpus bytes."""
    stride = max(passage_bytes, total_bytes // num_samples)
    text = text_or_empty().cast("binary")
    first_start = (
        F.pmod(
            F.xxhash64("doc_id", text, F.monotonically_increasing_id()), F.lit(stride)
        )
        + 1
    )
    df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        first_start.alias("first"),
    )
    starts = F.when(
        F.col("first") <= F.length("text"),
        F.sequence("first", F.length("text"), F.lit(stride)),
    )
    passages = F.transform(
        starts, lambda start: F.substring("text", start.cast("int"), passage_bytes)
    )
    sample = df.select("doc_id", F.explode(passages).alias("text")).toArrow()
    return Block(0, sample["doc_id"].combine_chunks(), Texts.of(sample["text"]))


def _hash_strings(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    uint64_view = sliding_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, width, 8):
        hashes = mix64(hashes + uint64_view[starts + min(offset, width - 8)])
    return hashes


def _sort_records(records: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by the first `width` bytes, and a mask, in that order, of matches to earlier documents."""
    order, is_run_start = multikey_quicksort(
        records.view(np.uint8), np.arange(len(records)) * records.itemsize, width
    )
    return order, _has_earlier_copy(records["doc_id"][order], is_run_start)


def _has_earlier_copy(doc_ids: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    doc_ids = doc_ids.astype(np.int64)
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start)),
        run_lengths(is_run_start),
    )


def _with_settled_flag(parcels: pa.Table, is_settled: bool) -> pa.Table:
    return parcels.append_column(
        "is_settled", pa.array(np.full(len(parcels), is_settled))
    )


def _remove_spans(block: Block, parcels: pa.Table) -> pa.Table:
    removals = REMOVALS_LAYOUT.unpack(parcels)[0]
    texts = block.texts
    ends = np.zeros(len(texts.data), np.uint32)
    np.maximum.at(ends, removals["position"], removals["position"] + removals["length"])
    is_removed = np.maximum.accumulate(ends, out=ends) > np.arange(
        len(ends), dtype=np.uint32
    )
    spans = texts.runs(is_removed)
    starts = spans.starts - np.repeat(texts.offsets[:-1], spans.counts)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": texts.lengths,
            "spans": as_lists(
                as_struct(start=starts, length=spans.lengths), spans.counts
            ),
            "kept": as_blobs(
                texts.data[~is_removed],
                texts.lengths - list_sums(spans.lengths, spans.counts),
            ),
        }
    )
