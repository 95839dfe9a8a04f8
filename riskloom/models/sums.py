"""Distributed summation of fixed-size NumPy arrays computed from a DataFrame's record batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.operators.limits import TooLargeError

MAX_TOTAL_CELLS = 32 << 20
CELLS_PER_CHUNK = 4096
CHUNK_SCHEMA = "piece int, data binary"


def sum_batches(
    df: DataFrame,
    aggregate: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `aggregate(batch)`, an array of the given shape, over all record batches of the DataFrame.

    Each task sums its own batches and splits the result into chunks, which are shuffled and summed across tasks.
    The driver therefore collects a single copy of the result regardless of the number of tasks.
    """
    size = math.prod(shape)
    if size > MAX_TOTAL_CELLS:
        raise TooLargeError(f"Sums of shape {shape} are too large to gather.")

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += aggregate(batch).ravel()
        chunks = {
            offset: total[offset : offset + CELLS_PER_CHUNK]
            for offset in range(0, size, CELLS_PER_CHUNK)
        }
        chunks = {
            offset: values.tobytes()
            for offset, values in chunks.items()
            if values.any()
        }
        if chunks:
            yield pa.record_batch(
                {"piece": pa.array(chunks, pa.int32()), "data": list(chunks.values())}
            )

    def sum_chunk(partials: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(data) for data in partials["data"].to_pylist())
        return pa.table({"piece": partials["piece"][:1], "data": [total.tobytes()]})

    task_ct = 4 * df.sparkSession.sparkContext.defaultParallelism
    partial_sums = df.coalesce(task_ct).mapInArrow(sum_partition, CHUNK_SCHEMA)
    total = np.zeros(size)
    for offset, data in (
        partial_sums.groupBy("piece").applyInArrow(sum_chunk, CHUNK_SCHEMA).collect()
    ):
        total[offset : offset + CELLS_PER_CHUNK] = np.frombuffer(data)
    return total.reshape(shape)
