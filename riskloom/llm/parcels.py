"""Bulk shuffling of small fixed-size records.

A corpus has an n-gram for every few bytes, so one Spark row per n-gram would be many times larger than the text.
Instead, each task emits one row per target, a *message*, whose `parcel` column holds that target's compressed records.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import core_count
from riskloom.llm.ragged import iter_group_indices

MESSAGE_SCHEMA = "target long, source long, parcel binary"
MAX_PARTITIONS = 200_000


@dataclass(frozen=True)
class RecordLayout:
    """A fixed-size record format. Numeric records are byte-transposed for better compression; text is left as is."""

    dtype: np.dtype
    holds_text: bool = False

    def records(self, **fields: np.ndarray | int) -> np.ndarray:
        """Build a structured array from field values. The first field must be an array."""
        records = np.empty(len(next(iter(fields.values()))), self.dtype)
        for name in self.dtype.names:
            records[name] = fields[name]
        return records

    def pack(
        self, records: np.ndarray, targets: np.ndarray, source: int = 0
    ) -> pa.Table:
        """Compress records into one message per target, preserving their order."""
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = {}
        record_bytes = records.view(np.uint8).reshape(-1, self.dtype.itemsize)
        for target, indices in iter_group_indices(targets):
            rows = record_bytes.take(indices, axis=0)
            # Copy the compressor's result, which would otherwise retain a buffer of the uncompressed size.
            payloads[target] = bytearray(
                compress((rows if self.holds_text else rows.T).tobytes())
            )
        return pa.table(
            {
                "target": pa.array(list(payloads), pa.int64()),
                "source": np.full(len(payloads), source, np.int64),
                "parcel": pa.array(list(payloads.values()), pa.binary()),
            }
        )

    def each(self, messages: pa.Table) -> Iterator[np.ndarray]:
        """Yield the decompressed records of each message."""
        decompress = zstandard.ZstdDecompressor().decompress
        record_size = self.dtype.itemsize
        for payload in messages["parcel"]:
            data = np.frombuffer(decompress(payload.as_buffer()), np.uint8)
            yield (
                data if self.holds_text else data.reshape(record_size, -1).T.ravel()
            ).view(self.dtype)

    def in_bulk(
        self, tables: Iterable[pa.Table], batch_size: int
    ) -> Iterator[np.ndarray]:
        """Decode a message stream into batches of about `batch_size` records. Always yields at least one batch."""
        pending, pending_count = [], 0
        for records in (
            records for messages in tables for records in self.each(messages)
        ):
            if pending_count >= batch_size:
                batch = self.join(pending)
                pending = []
                pending_count = 0
                yield batch
            pending.append(records)
            pending_count += len(records)
        batch, pending = self.join(pending), []
        yield batch

    def unpack(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return all records ordered by source, along with the source of each record."""
        messages = messages.sort_by("source")
        arrays = list(self.each(messages))
        return self.join(arrays), np.repeat(
            messages["source"].to_numpy(), [len(array) for array in arrays]
        )

    def join(self, arrays: list[np.ndarray]) -> np.ndarray:
        """Concatenate zero or more record arrays."""
        return np.concatenate(
            [np.empty(0, np.uint8), *(array.view(np.uint8) for array in arrays)]
        ).view(self.dtype)


def choose_partition_count(
    spark: SparkSession, total_size: float, partition_size: int
) -> int:
    """Return a partition count that keeps the average size within `partition_size`, with at least one per core."""
    return max(core_count(spark), math.ceil(total_size / partition_size))


def apply_per_target(
    df: DataFrame,
    num_targets: int,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `func(target, rows)` for each `target` in `range(num_targets)`, including targets with no rows."""
    return apply_per_target_iter(
        df,
        num_targets,
        lambda target, tables: [func(target, pa.concat_tables(tables))],
        schema,
    )


def apply_per_target_iter(
    df: DataFrame,
    num_targets: int,
    func: Callable[[int, Iterator[pa.Table]], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Like `apply_per_target`, but `func` consumes and yields batches, so a target's rows need not fit in memory."""

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for result in func(
            key[0].as_py(), (pa.table(batch).drop_null() for batch in batches)
        ):
            yield from result.to_batches()

    targets_df = df.sparkSession.range(num_targets, numPartitions=1).toDF("target")
    partitioned_df = df.unionByName(targets_df, allowMissingColumns=True).repartition(
        min(num_targets, MAX_PARTITIONS), "target"
    )
    return partitioned_df.groupBy("target").applyInArrow(process_group, schema)
