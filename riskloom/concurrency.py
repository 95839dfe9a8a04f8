"""Helpers that improve cluster utilization when individual jobs or inputs are small."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Approximate row capacity of a Parquet row group, which is read by a single task.
ROW_GROUP_ROWS = 1 << 20
MIN_TASK_ROWS = 500
# Well below the object count of a new worker's imported modules, and well above that of a task.
GC_FREEZE_THRESHOLD = 20_000
# Just under the cap on malloc's dynamic mmap threshold, below which freed memory is reused.
MALLOC_WARMUP_BYTES = 31 << 20


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], parallelism: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return results in order. A failure cancels pending actions."""
    pool = ThreadPoolExecutor(parallelism)
    try:
        # Wrap each action separately so it gets its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def tune_worker_memory() -> None:
    """Reduce Python worker overhead for iterative jobs with many short tasks. Call from inside a task.

    Workers run garbage collection after every task, so freezing avoids rescanning module objects each time. Freeing
    one large buffer stops malloc from returning temporary arrays' memory to the OS, avoiding repeated page faults.
    """
    if len(gc.get_objects()) > GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
        np.empty(MALLOC_WARMUP_BYTES, np.uint8)


def repartition_for_parallelism(df: DataFrame, num_rows: int) -> DataFrame:
    """Repartition across cores before expensive per-row work. Large scans are already parallel and skip the shuffle."""
    num_cores = core_count(df.sparkSession)
    num_tasks = min(num_cores, num_rows // MIN_TASK_ROWS)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and num_rows < num_cores * ROW_GROUP_ROWS
        else df
    )
