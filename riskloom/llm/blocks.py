"""Partition a corpus into document blocks that send messages and receive responses."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.parcels import (
    MAX_PARTITIONS,
    MESSAGE_SCHEMA,
    RecordLayout,
    apply_per_target,
    choose_partition_count,
)
from riskloom.llm.texts import Texts, corpus_bytes, text_or_empty
from riskloom.settings import Setting

# Target sizes: bytes of text per block, and hashes aggregated per task.
BLOCK_BYTES = Setting("spark.riskloom.llm.blockBytes", 4 << 20)
HASHES_PER_COUNT_SHARD = Setting("spark.riskloom.llm.tallyHashes", 2_000_000)
BLOCKS_PER_TASK = 4

PARTIAL_COUNTS_LAYOUT = RecordLayout(
    np.dtype([("fingerprint", "<u4"), ("doc_ct", "<u4")])
)
TOTAL_COUNTS_LAYOUT = RecordLayout(np.dtype([("doc_ct", "<u4")]))


class Block(NamedTuple):
    """The documents in one block, in no particular order."""

    number: int
    doc_ids: pa.Array
    texts: Texts

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        # Responses refer to positions in the block, so row order must be deterministic across passes and retries.
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            table["block"][0].as_py(),
            table["doc_id"].combine_chunks(),
            Texts.of(table["text"]),
        )


@dataclass(frozen=True)
class Blocks:
    """Documents hash-partitioned by ID. All passes of a query reuse one exchange, so the text is shuffled once."""

    rows: DataFrame
    byte_ct: int
    block_ct: int
    task_ct: int

    @classmethod
    def of(cls, docs: DataFrame) -> Blocks:
        spark = docs.sparkSession
        num_bytes = corpus_bytes(docs)
        num_blocks = choose_partition_count(spark, num_bytes, BLOCK_BYTES.get(spark))
        num_tasks = min(
            choose_partition_count(spark, num_blocks, BLOCKS_PER_TASK), MAX_PARTITIONS
        )
        df = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text_or_empty().cast("binary").alias("text"),
        )
        block_id = F.pmod(
            F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(num_blocks)
        )
        return cls(
            df.withColumn("block", block_id).repartition(num_tasks, "block"),
            num_bytes,
            num_blocks,
            num_tasks,
        )

    def send(self, func: Callable[[Block], pa.Table]) -> DataFrame:
        """Apply `func` to each block and return the messages it produces."""
        return self.rows.groupBy("block").applyInArrow(
            lambda table: func(Block.of(table)), MESSAGE_SCHEMA
        )

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and the messages addressed to it."""
        grouped_messages = messages.repartition(self.task_ct, "target").groupBy(
            "target"
        )
        cogrouped = self.rows.groupBy(F.col("block")).cogroup(grouped_messages)
        return cogrouped.applyInArrow(
            lambda table, block_messages: func(Block.of(table), block_messages), schema
        )

    def count_documents(
        self,
        count_func: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        bytes_apart: float,
    ) -> DataFrame:
        """Compute the corpus-wide document frequency of each block's hashes. Decode the responses with `read_counts`.

        `count_func` returns a block's distinct hashes in ascending order (about one per `bytes_apart` bytes of text)
        and their document counts within the block. Each hash is sent once per block, regardless of frequency. Hashes
        are truncated to their leading bits, so collisions inflate about one count in 2,000. Counts are never
        underestimated and are consistent across blocks.
        """
        spark = self.rows.sparkSession
        shard_bits = max(
            1,
            math.ceil(
                math.log2(
                    choose_partition_count(
                        spark,
                        self.byte_ct / bytes_apart,
                        HASHES_PER_COUNT_SHARD.get(spark),
                    )
                )
            ),
        )

        def emit_partial_counts(block: Block) -> pa.Table:
            hashes, doc_counts = count_func(block)
            records = PARTIAL_COUNTS_LAYOUT.records(
                fingerprint=(hashes >> (32 - shard_bits)).astype(np.uint32),
                doc_ct=doc_counts,
            )
            return PARTIAL_COUNTS_LAYOUT.pack(
                records, hashes >> (64 - shard_bits), block.number
            )

        def aggregate_counts(target: int, messages: pa.Table) -> pa.Table:
            records, block_ids = PARTIAL_COUNTS_LAYOUT.unpack(messages)
            group_ids = np.unique(records["fingerprint"], return_inverse=True)[1]
            totals = np.minimum(
                np.bincount(group_ids, records["doc_ct"]), np.iinfo(np.uint32).max
            )
            return TOTAL_COUNTS_LAYOUT.pack(
                TOTAL_COUNTS_LAYOUT.records(doc_ct=totals[group_ids]), block_ids, target
            )

        return apply_per_target(
            self.send(emit_partial_counts),
            1 << shard_bits,
            aggregate_counts,
            MESSAGE_SCHEMA,
        )


def read_counts(messages: pa.Table) -> np.ndarray:
    """Decode a block's response from `Blocks.count_documents` into one count per hash, in ascending hash order."""
    return TOTAL_COUNTS_LAYOUT.unpack(messages)[0]["doc_ct"].astype(np.int64)
