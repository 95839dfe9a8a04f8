"""Vectorised byte-level text processing in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.ragged import as_blobs, list_sums, concat_ranges, slices_by_weight

# The characters that separate words.
WHITESPACE = " \t\n\v\f\r"
CHUNK_BYTES = 2 << 20
BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class Spans(NamedTuple):
    """Ordered byte ranges, with the number of ranges per text."""

    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


class Texts(NamedTuple):
    """A batch of texts stored as a contiguous byte buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a batch from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes with values from `first` to `last`, inclusive."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def in_words(self) -> np.ndarray:
        """Return a mask of the non-whitespace bytes."""
        return ~self.between("\t", "\r") & (self.data != ord(" "))

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data + self.between("A", "Z") * np.uint8(32), self.offsets)

    def tally(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return list_sums(mask, self.lengths)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `mask` within each text."""
        is_boundary = np.zeros(len(mask) + 1, bool)
        is_boundary[1:-1] = mask[1:] != mask[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(mask & is_boundary[:-1])
        inclusive_ends = np.flatnonzero(mask & is_boundary[1:])
        return Spans(
            starts,
            inclusive_ends + 1 - starts,
            np.diff(np.searchsorted(starts, self.offsets)),
        )

    def words(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return all words in order and the word count of each text."""
        mask = self.in_words()
        spans = self.runs(mask)
        return as_blobs(self.data[mask], spans.lengths), spans.counts

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all word hashes in order and the word count of each text."""
        spans = self.runs(self.in_words())
        return self.hashes(spans.starts, spans.lengths), spans.counts

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over the full contents of each byte range."""
        uint64_view = sliding_uint64(self.data)
        hashes = mix64(
            uint64_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_counts)
        tail_offsets = 8 * concat_ranges(1, tail_counts)
        tails = (
            uint64_view[starts[span_indices] + tail_offsets]
            & BYTE_MASKS[np.minimum(lengths[span_indices] - tail_offsets, 8)]
        )
        hashes[long_spans] += list_sums(
            mix64(mix64(tails) + tail_offsets.view(np.uint64)), tail_counts
        )
        return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the uint64 starting at each byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Texts]:
    """Yield a partition's `text` column in chunks, without splitting any text."""
    for batch in batches:
        for rows in chunk_rows(batch["text"], chunk_bytes):
            yield Texts.of(batch["text"][rows])


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to row chunks of up to `chunk_size` bytes or list elements.

    Chunks are sized by the first argument, so memory use depends on the longest row rather than Spark's batch size.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = chunk_rows(columns[0], chunk_size)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in chunks]
        )

    return F.arrow_udf(apply, return_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same name."""
    temp_col = unique_column_name(df, "fields")
    # Wrapping the struct in a generator ensures it is evaluated once, regardless of downstream filters and projections.
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct)))
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    name, existing_names = f"_{base_name}", {name.lower() for name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def corpus_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


def chunk_rows(column: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Return row slices of up to `chunk_size` bytes or list elements. An oversized row gets its own slice."""
    sizes = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return slices_by_weight(sizes.fill_null(0).to_numpy(), chunk_size)
