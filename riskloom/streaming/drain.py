"""Helpers for running streaming queries with the available-now trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskloom.sources.sinks import read_snapshot, write_snapshot


def run_available_now(writer: DataStreamWriter, output_dir: str) -> None:
    """Process all available data, then stop. The next call resumes from the checkpoint under `output_dir`."""
    writer.option("checkpointLocation", f"{output_dir}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()


def write_aggregate_snapshots(
    agg_df: DataFrame, output_dir: str, finalize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a streaming aggregation, snapshot `finalize(result)` after each micro-batch, and return the latest snapshot.

    Aggregates are held in Spark's state store, which commits together with the source offsets, so no row is
    counted twice.
    """
    path = f"{output_dir}/snapshots"

    def write_batch(batch_df: DataFrame, _: int) -> None:
        write_snapshot(finalize(batch_df), path)

    run_available_now(
        agg_df.writeStream.outputMode("complete").foreachBatch(write_batch), output_dir
    )
    return read_snapshot(agg_df.sparkSession, path)
