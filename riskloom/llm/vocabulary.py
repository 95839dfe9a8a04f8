"""Corpus vocabulary with token counts and dense ids, stored as sharded arrays that tasks memory-map."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.array_files import ArrayStore
from riskloom.llm.ngram_trie import NO_WORD
from riskloom.llm.parcels import (
    MESSAGE_SCHEMA,
    RecordLayout,
    apply_per_target,
    apply_per_target_iter,
    choose_partition_count,
)
from riskloom.llm.ragged import (
    iter_group_indices,
    list_sums,
    row_keys,
    run_start_mask,
    run_lengths,
)
from riskloom.llm.texts import Texts, text_chunks
from riskloom.workspace import materialize_as_parquet

SHARD_WORDS = 2_000_000
COUNTING_BYTES = 48 << 20
CHUNK_BYTES = 8 << 20
BULK_RECORDS = 1_500_000
# Hash of the end-of-text token. In an n-gram context, it marks the start of a text.
BOUNDARY_HASH = 0

KEYED_COUNTS_LAYOUT = RecordLayout(np.dtype([("key", "<u8"), ("count", "<i8")]))


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of whitespace-delimited, ASCII-lowercased words, with an end token appended to each text.

    Tokens are identified by a 64-bit hash. An id encodes a token's shard and its frequency rank within that shard,
    so frequent tokens have small ids, which compress well.
    """

    files: ArrayStore
    shard_ct: int
    token_ct: int
    distinct_ct: int

    @classmethod
    def build(cls, docs: DataFrame, total_bytes: int, store: ArrayStore) -> Vocabulary:
        """Build a vocabulary by counting the tokens in the `text` column, whose size is `total_bytes`."""
        num_partitions = choose_partition_count(
            docs.sparkSession, total_bytes, COUNTING_BYTES
        )

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches, CHUNK_BYTES):
                hashes, counts = np.unique(_token_hashes(chunk)[0], return_counts=True)
                records = KEYED_COUNTS_LAYOUT.records(key=hashes, count=counts)
                yield from KEYED_COUNTS_LAYOUT.pack(
                    records, hashes % num_partitions
                ).to_batches()

        def merge_counts(_: int, messages: Iterator[pa.Table]) -> list[pa.Table]:
            words = sum_messages_by_key(KEYED_COUNTS_LAYOUT, messages)
            return [
                pa.table(
                    {
                        "hash": words["key"].astype(np.int64),
                        "count": words["count"].copy(),
                    }
                )
            ]

        def write_shard(shard: int, words: pa.Table) -> pa.Table:
            hashes, counts = (
                values.to_numpy()
                for values in words.select(["hash", "count"]).sort_by("hash").columns
            )
            frequency_order = np.argsort(-counts, kind="stable")
            ranks = np.argsort(frequency_order).astype(np.uint32)
            store.write(
                f"words-{shard}",
                {"hashes": hashes, "ranks": ranks, "counts": counts[frequency_order]},
            )
            return pa.table({"shard": [shard]})

        partial_counts = docs.mapInArrow(count_tokens, MESSAGE_SCHEMA)
        words = materialize_as_parquet(
            apply_per_target_iter(
                partial_counts, num_partitions, merge_counts, "hash long, count long"
            ),
            "words",
        )
        num_tokens, vocab_size = words.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        num_shards = choose_partition_count(docs.sparkSession, vocab_size, SHARD_WORDS)
        apply_per_target(
            words.withColumn("target", F.pmod("hash", num_shards)),
            num_shards,
            write_shard,
            "shard long",
        ).count()
        return cls(store, num_shards, num_tokens, vocab_size)

    def tokens(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids in order and the token count of each text."""
        hashes, token_counts = _token_hashes(texts)
        unique_hashes, codes = np.unique(hashes.view(np.int64), return_inverse=True)
        ids = np.full(len(unique_hashes), NO_WORD)
        for shard, rows in iter_group_indices(unique_hashes % self.shard_ct):
            shard_data = self.files.read(f"words-{shard}")
            if len(shard_data["hashes"]):
                positions = np.minimum(
                    np.searchsorted(shard_data["hashes"], unique_hashes[rows]),
                    len(shard_data["hashes"]) - 1,
                )
                candidate_ids = (
                    shard_data["ranks"][positions].astype(np.int64) * self.shard_ct
                    + shard
                    + 1
                )
                ids[rows] = np.where(
                    shard_data["hashes"][positions] == unique_hashes[rows],
                    candidate_ids,
                    NO_WORD,
                )
        return ids[codes], token_counts

    def locate(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and shard of each in-vocabulary token."""
        return np.divmod(ids - 1, self.shard_ct)

    def gather(
        self, ids: np.ndarray, read_shard: Callable[[int, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Look up an integer per token with `read_shard(shard, ranks)`, using 0 for out-of-vocabulary tokens."""
        values = np.zeros(len(ids), np.int64)
        known_indices = np.flatnonzero(ids != NO_WORD)
        ranks, shards = self.locate(ids[known_indices])
        for shard, rows in iter_group_indices(shards):
            values[known_indices[rows]] = read_shard(shard, ranks[rows])
        return values

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of each token in the corpus."""
        return self.gather(
            ids, lambda shard, ranks: self.files.read(f"words-{shard}")["counts"][ranks]
        )

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-one smoothing, treating all out-of-vocabulary tokens as one token."""
        return (self.counts(ids) + 1) / (self.token_ct + self.distinct_ct + 1)


def sum_by_key(records: np.ndarray) -> np.ndarray:
    """Group records by `key` and sum the other fields. The result is sorted by key."""
    keys = (
        row_keys(*records["key"].T)
        if records["key"].ndim > 1
        else records["key"].copy()
    )
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    totals = records.take(order[is_run_start])
    for name in records.dtype.names[1:]:
        totals[name] = list_sums(records[name][order], run_lengths(is_run_start))
    return totals


def sum_messages_by_key(
    layout: RecordLayout, messages: Iterable[pa.Table]
) -> np.ndarray:
    """Apply `sum_by_key` incrementally as messages arrive, so that a hot key does not exhaust memory."""
    batches = layout.in_bulk(messages, BULK_RECORDS)
    totals = sum_by_key(next(batches))
    for batch in batches:
        totals = sum_by_key(layout.join([totals, batch]))
    return totals


def _token_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    hashes, word_counts = texts.lower().word_hashes()
    return np.insert(hashes, np.cumsum(word_counts), BOUNDARY_HASH), word_counts + 1
