"""Pack tokenised documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.bin_packing import pack_lengths
from riskloom.llm.bpe import BpeTokenizer, SparkTokenizer
from riskloom.llm.parcels import apply_per_target
from riskloom.llm.ragged import (
    as_blobs,
    as_lists,
    as_struct,
    lengths_to_offsets,
    concat_ranges,
)
from riskloom.llm.texts import unique_column_name, text_or_empty
from riskloom.settings import Setting
from riskloom.workspace import materialize_as_parquet

# Target number of pieces per packing shard. Each shard leaves about one sequence partially filled.
SHARD_PIECES = Setting("spark.riskloom.llm.shardPieces", 50_000)
PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def split_into_pieces(
    docs: DataFrame,
    capacity: int = 4096,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split the result into pieces of `capacity` tokens plus any remainder.

    Returns `doc_id`, `piece` (zero-based), `start`, `length`, and `ids` as little-endian uint32 values. A null or empty
    text produces one piece containing only `end_id`. Rows are split independently, so `doc_id` may be null or duplicated.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive.")

    def split_tokens(_: BpeTokenizer, ids: pa.ListArray) -> pa.Array:
        token_cts = ids.value_lengths().to_numpy().astype(np.int64)
        tokens = np.insert(
            ids.flatten().to_numpy().astype("<u4"), np.cumsum(token_cts), end_id
        )
        piece_cts = token_cts // capacity + 1
        piece_idx = concat_ranges(0, piece_cts)
        lengths = np.minimum(
            capacity, np.repeat(token_cts + 1, piece_cts) - piece_idx * capacity
        )
        fields = {
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
        }
        return as_lists(as_struct(**fields, ids=as_blobs(tokens, lengths)), piece_cts)

    tokenizer = SparkTokenizer(docs.sparkSession, tokenizer_path)
    return docs.select(
        "doc_id",
        F.inline(tokenizer.from_ids(text_or_empty(), split_tokens, PIECES_SCHEMA)),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    group_ct: int = 64,
    small_share: float = 1 / 8,
) -> DataFrame:
    """Assign each row a `sequence_id` and a contiguous `offset`, keeping each sequence's length within `capacity`.

    Rows are hash-partitioned by a generated row id, so each shard reflects the corpus's length distribution. Each shard
    is bin-packed by linear grouping: pieces longer than `small_share` of the capacity are rounded up within `group_ct`
    groups. Packing tasks receive only lengths, not tokens. Placement of equal-length pieces depends on input order.

    Duplicate rows are packed separately. Rows whose length is null, negative or above the capacity get a null
    `sequence_id` and `offset`. Empty input produces empty output.
    """
    if capacity < 1 or group_ct < 1 or not 0 < small_share < 1:
        raise ValueError(
            "Need a positive capacity and group count, and a small_share between 0 and 1."
        )
    row_id_col = unique_column_name(pieces, "row")
    assignment_col = unique_column_name(pieces, "place")
    indexed_pieces = materialize_as_parquet(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id()), "pieces"
    )
    shard_ct = max(
        1, math.ceil(indexed_pieces.count() / SHARD_PIECES.get(pieces.sparkSession))
    )

    def pack_shard(shard: int, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("row", "ascending")])
        lengths = rows["length"].to_numpy()
        bins = pack_lengths(lengths, capacity, group_ct, small_share)
        order = np.argsort(bins, kind="stable")
        bins = bins[order]
        offsets = lengths_to_offsets(lengths[order])[:-1]
        shard_assignments = as_struct(
            sequence_id=bins * shard_ct + shard,
            offset=offsets - offsets[np.searchsorted(bins, bins)],
        )
        return pa.table({"row": rows["row"].take(order), "place": shard_assignments})

    target = F.pmod(F.xxhash64(row_id_col), F.lit(shard_ct)).alias("target")
    valid_pieces = indexed_pieces.filter(F.col("length").between(0, capacity))
    lengths = valid_pieces.select(
        target,
        F.col(row_id_col).alias("row"),
        F.col("length").cast("long").alias("length"),
    )
    assignments = apply_per_target(
        lengths,
        shard_ct,
        pack_shard,
        "row long, place struct<sequence_id: long, offset: long>",
    )
    joined = indexed_pieces.join(
        assignments.toDF(row_id_col, assignment_col), row_id_col, "left"
    )
    return joined.withColumns(
        {name: F.col(assignment_col)[name] for name in ("sequence_id", "offset")}
    ).drop(row_id_col, assignment_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one training-ready row per sequence, with its concatenated `ids` and its pieces' `doc_ids` and `offsets`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    ).alias("ids")
    return sequences.select(
        "sequence_id",
        ids,
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
