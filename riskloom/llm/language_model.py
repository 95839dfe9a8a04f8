"""A word n-gram language model trained on a full corpus and stored as sharded, memory-mapped Elias-Fano tries.

Smoothing uses interpolated absolute discounting: P(w | h) = share(h w) + backoff(h) P(w | shorter h), where `share` is
the discounted probability and the base case is an add-one smoothed unigram model. There is no pruning or sampling.

An n-gram's *path* is its trie key: the last two words, followed by the earlier words in reverse order. Sharding on
those two words spreads even the most frequent word across all shards, and all n-grams ending at a token lie on one
path. A higher-order n-gram stores its discounted probability divided by the backoff weights of its history. A token's
log probability then decomposes into two terms, one from the previous token's path and one from its own, so a text's
score is a sum over paths.

Scoring therefore shuffles paths to their shards, and each task memory-maps only its own part of the model, regardless
of the total model size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.array_files import ArrayStore, Arrays
from riskloom.llm.bits import EliasFano
from riskloom.llm.ngram_trie import (
    NO_WORD,
    encode_level,
    encode_values,
    read_values,
    walk,
)
from riskloom.llm.parcels import (
    MESSAGE_SCHEMA,
    RecordLayout,
    apply_per_target_iter,
    choose_partition_count,
)
from riskloom.llm.ragged import (
    as_struct,
    iter_group_indices,
    list_sums,
    concat_ranges,
    row_keys,
    run_start_mask,
    run_lengths,
)
from riskloom.llm.texts import (
    Texts,
    chunk_rows,
    chunked_udf,
    corpus_bytes,
    mix64,
    text_chunks,
    text_or_empty,
    with_struct_fields,
)
from riskloom.llm.vocabulary import (
    KEYED_COUNTS_LAYOUT,
    Vocabulary,
    sum_by_key,
    sum_messages_by_key,
)
from riskloom.settings import Setting
from riskloom.workspace import qualify_path, eager_shuffle_cleanup

# Bytes of training text per trie shard. Building a shard takes about 30 times as much memory.
TRIE_SHARD_BYTES = Setting("spark.riskloom.llm.trieShardBytes", 6 << 20)
CHUNK_BYTES = 4 << 20
LOOKUP_PATHS = 1 << 19
WALK_PATHS = 1 << 15
# Fixed-point unit: terms are summed as integer multiples of this, so scores do not depend on summation order.
TERM_UNIT = 2.0**-24

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model. Probabilities are quantised to integer steps on a log scale."""

    vocabulary: Vocabulary
    order: int
    shard_ct: int
    steps_per_decade: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        """Load a model from a directory written by `fit_ngram_model`."""
        store = ArrayStore(qualify_path(spark, path))
        metadata = store.read("model")
        return cls(
            Vocabulary(store, *metadata["vocabulary"].tolist()),
            *metadata["tries"].tolist(),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per `doc_id` with the log10 probability of its full text.

        Output columns are `n_tokens`, `n_known` (tokens seen in training), `base_score` (unigram model), `score` (full
        model) and `perplexity`. A null or empty text consists of just the end token. Rows with the same id are summed
        as one document, and rows with a null id are dropped. Other input columns are ignored.
        """
        texts = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        ).dropna()
        unigram_udf = chunked_udf(
            self._score_words,
            "n_tokens long, n_known long, base_score double",
            CHUNK_BYTES,
        )
        unigram_scores = with_struct_fields(texts, unigram_udf("text")).drop("text")

        # A shard's paths need not be in one task, so Spark can split a skewed shard, e.g. one with a third of all paths.
        paths = texts.mapInArrow(self._send_paths, MESSAGE_SCHEMA).hint(
            "rebalance", self.shard_ct, "target"
        )
        terms = paths.sortWithinPartitions("target").mapInArrow(
            self._sum_terms, MESSAGE_SCHEMA
        )
        scores = apply_per_target_iter(
            terms, self.shard_ct, _sum_document_scores, "doc_id long, score double"
        )

        combined = unigram_scores.unionByName(scores, allowMissingColumns=True)
        totals = combined.groupBy("doc_id").agg(
            *[F.sum(name).alias(name) for name in combined.columns[1:]]
        )
        return totals.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )

    def layout(self, *fields: str) -> RecordLayout:
        """Return a record layout with a path as `key` and the given int64 fields."""
        word_dtype = (
            "<i4" if 2 * self.vocabulary.distinct_ct < np.iinfo(np.int32).max else "<i8"
        )
        return RecordLayout(
            np.dtype(
                [
                    ("key", word_dtype, (self.order,)),
                    *((name, "<i8") for name in fields),
                ]
            )
        )

    def shards(self, paths: np.ndarray) -> np.ndarray:
        """Assign each path to a shard by hashing its first two words."""
        return (
            mix64(mix64(paths[:, 0].astype(np.uint64)) + paths[:, 1].astype(np.uint64))
            % self.shard_ct
        )

    def quantise(self, values: np.ndarray) -> np.ndarray:
        """Round values to the nearest integer step on the log scale."""
        return np.rint(np.log10(values) * self.steps_per_decade).astype(np.int64)

    def _dequantise(self, steps: np.ndarray) -> np.ndarray:
        return np.exp(steps * (np.log(10) / self.steps_per_decade))

    def _score_words(self, texts: pa.Array) -> pa.Array:
        ids, token_cts = self.vocabulary.tokens(Texts.of(texts))
        base_scores = list_sums(np.log10(self.vocabulary.probabilities(ids)), token_cts)
        return as_struct(
            n_tokens=token_cts,
            n_known=list_sums(ids != NO_WORD, token_cts),
            base_score=base_scores,
        )

    def _send_paths(self, batches: Batches) -> Batches:
        layout = self.layout("doc_id")
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunk_rows(batch["text"], CHUNK_BYTES)
        ):
            ids, token_cts = self.vocabulary.tokens(Texts.of(chunk["text"]))
            paths = _build_ngram_paths(ids, token_cts, self.order)
            records = layout.records(
                key=paths, doc_id=chunk["doc_id"].to_numpy().repeat(token_cts)
            )
            yield from layout.pack(records, self.shards(paths)).to_batches()

    def _sum_terms(self, batches: Batches) -> Batches:
        store = self.vocabulary.files
        for batch in batches:
            for shard, rows in iter_group_indices(batch["target"].to_numpy()):
                trie = {**store.read(f"pairs-{shard}"), **store.read(f"longer-{shard}")}
                for records in self.layout("doc_id").in_bulk(
                    [batch.take(rows)], LOOKUP_PATHS
                ):
                    records = records.take(np.argsort(row_keys(*records["key"].T[:2])))
                    chunks = np.array_split(
                        records["key"], len(records) // WALK_PATHS + 1
                    )
                    terms = np.rint(
                        np.concatenate([self._terms(trie, paths) for paths in chunks])
                        / TERM_UNIT
                    )
                    sums = sum_by_key(
                        KEYED_COUNTS_LAYOUT.records(
                            key=records["doc_id"].astype(np.uint64), count=terms
                        )
                    )
                    yield from KEYED_COUNTS_LAYOUT.pack(
                        sums, mix64(sums["key"] >> 8) % self.shard_ct
                    ).to_batches()

    def _terms(self, trie: Arrays, paths: np.ndarray) -> np.ndarray:
        """Return each path's contribution to the log10 probabilities of its last token and the next token."""
        vocab = self.vocabulary
        read = self.vocabulary.files.read
        backoffs = vocab.gather(
            paths[:, 0],
            lambda shard, indices: read_values(
                read(f"backoffs-{shard}"), "words", indices
            ),
        )
        probs = self._dequantise(backoffs) * vocab.probabilities(paths[:, 1])
        next_log_backoffs = np.zeros(len(paths))
        for level, (rows, nodes) in enumerate(walk(trie, paths)):
            if level > 0:
                probs[rows] += self._dequantise(
                    read_values(trie, f"{level}.shares", nodes)
                )
            if 0 < level < self.order - 1:
                next_log_backoffs[rows] += read_values(trie, f"{level}.backoffs", nodes)
        return np.log10(probs) + next_log_backoffs / self.steps_per_decade


def fit_ngram_model(
    docs: DataFrame,
    order: int = 3,
    discount: float = 0.75,
    steps_per_decade: int = 64,
    out_dir: str | None = None,
) -> NgramModel:
    """Count every n-gram in the corpus and write the model to `out_dir` or a new shared directory.

    Only `text` is read. Nulls are treated as empty strings, and duplicate rows are each counted. A model fitted on
    empty input has an empty vocabulary and scores every text as 0.
    """
    if order < 2 or not 0 < discount < 1 or not 1 <= steps_per_decade <= 10**9:
        raise ValueError(
            "Need an order of 2 or more, a discount between 0 and 1, and 1 to 10**9 steps per decade."
        )
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    store = ArrayStore.create(spark, "ngram-model", out_dir)
    byte_ct = corpus_bytes(texts)
    with eager_shuffle_cleanup(spark):
        vocab = Vocabulary.build(texts, byte_ct, store)
        model = NgramModel(
            vocab,
            order,
            choose_partition_count(spark, byte_ct, TRIE_SHARD_BYTES.get(spark)),
            steps_per_decade,
        )
        ngram_counts = texts.mapInArrow(
            partial(_count_continuations, model), MESSAGE_SCHEMA
        )
        higher_order = apply_per_target_iter(
            ngram_counts,
            model.shard_ct,
            partial(_write_lower_order_levels, model, discount),
            MESSAGE_SCHEMA,
        )
        bigram_cts = apply_per_target_iter(
            higher_order,
            model.shard_ct,
            partial(_write_higher_order_levels, model),
            MESSAGE_SCHEMA,
        )
        write_backoffs = partial(_write_word_backoffs, model, discount)
        apply_per_target_iter(
            bigram_cts, vocab.shard_ct, write_backoffs, "shard long"
        ).count()
    metadata = [vocab.shard_ct, vocab.token_ct, vocab.distinct_ct], [
        order,
        model.shard_ct,
        steps_per_decade,
    ]
    store.write("model", dict(zip(("vocabulary", "tries"), map(np.array, metadata))))
    return model


def _build_ngram_paths(
    ids: np.ndarray, token_cts: np.ndarray, length: int
) -> np.ndarray:
    """Build the path of the n-gram ending at each token. The previous text's end token doubles as the start token."""
    positions = concat_ranges(0, token_cts)
    lagged_ids = [
        np.where(positions >= lag - 1, np.roll(ids, lag), NO_WORD)
        for lag in range(2, length)
    ]
    return np.stack([np.roll(ids, 1), ids, *lagged_ids], axis=1)


def _continuation_layout(model: NgramModel) -> RecordLayout:
    """Return the layout for counts keyed by a history path (at least two words) and the next word."""
    return replace(model, order=max(model.order, 3)).layout("count")


def _count_continuations(model: NgramModel, batches: Batches) -> Batches:
    layout = _continuation_layout(model)
    for chunk in text_chunks(batches, CHUNK_BYTES):
        ids, token_cts = model.vocabulary.tokens(chunk)
        next_ids = np.roll(ids, -1)
        next_ids[np.cumsum(token_cts) - 1] = NO_WORD
        keys = np.column_stack(
            [
                _build_ngram_paths(ids, token_cts, model.order - 1),
                next_ids * (model.order > 2),
            ]
        )
        records = sum_by_key(layout.records(key=keys, count=1))
        yield from layout.pack(records, model.shards(records["key"])).to_batches()


def _write_lower_order_levels(
    model: NgramModel, discount: float, shard: int, parcels: Iterator[pa.Table]
) -> Iterator[pa.Table]:
    """Write a shard's first two levels and route higher-order n-gram values from their history's shard to their own."""
    records = sum_messages_by_key(_continuation_layout(model), parcels)
    layout = model.layout("share", "backoff")
    is_new_bigram = run_start_mask(row_keys(*records["key"].T[:2]))
    has_next_word = records["key"][:, -1] != NO_WORD
    (first_words, second_words), rows_per_bigram = records["key"][
        is_new_bigram, :2
    ].T, run_lengths(is_new_bigram)

    def pack_messages(paths: np.ndarray, **values: np.ndarray | int) -> pa.Table:
        padded = np.pad(paths, [(0, 0), (0, model.order - paths.shape[1])])
        return layout.pack(layout.records(key=padded, **values), model.shards(paths))

    bigram_backoffs = np.ones(len(first_words))
    for histories, backoffs, ngrams, discounted_probs in _smooth_counts(
        records[has_next_word], model.order, discount
    ):
        yield pack_messages(ngrams, share=model.quantise(discounted_probs), backoff=0)
        if histories.shape[1] > 2:
            yield pack_messages(histories, share=0, backoff=model.quantise(backoffs))
        else:
            bigram_backoffs[list_sums(has_next_word, rows_per_bigram) > 0] = backoffs

    is_new_word = run_start_mask(first_words)
    word_counts = model.vocabulary.counts(first_words[is_new_word]).repeat(
        run_lengths(is_new_word)
    )
    levels = {
        **encode_level(
            0, np.zeros(is_new_word.sum(), np.int64), first_words[is_new_word], 1
        ),
        **encode_level(1, np.cumsum(is_new_word) - 1, second_words, is_new_word.sum()),
        **encode_values(
            "1.shares",
            model.quantise(
                (list_sums(records["count"], rows_per_bigram) - discount) / word_counts
            ),
        ),
        **encode_values("1.backoffs", model.quantise(bigram_backoffs)),
    }
    model.vocabulary.files.write(
        f"pairs-{shard}",
        {**levels, "node_cts": np.array([is_new_word.sum(), len(first_words)])},
    )


def _smooth_counts(
    records: np.ndarray, order: int, discount: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (history paths, backoff weights, n-gram paths, discounted probabilities) for each history length >= 2.

    Each discounted probability is divided by the cumulative backoff weight of its history.
    """
    keys, counts, cum_backoffs = records["key"], records["count"], np.ones(len(records))
    for length in range(2, order):
        is_long_enough = keys[:, length - 1] != NO_WORD
        keys, counts, cum_backoffs = (
            values.compress(is_long_enough, axis=0)
            for values in (keys, counts, cum_backoffs)
        )
        is_new_history = run_start_mask(row_keys(*keys.T[:length]))
        history_ids = np.cumsum(is_new_history) - 1
        _, ngram_rows, ngram_ids = np.unique(
            row_keys(history_ids, keys[:, -1]), return_index=True, return_inverse=True
        )
        totals = np.bincount(history_ids, counts)
        backoffs = discount * np.bincount(history_ids[ngram_rows]) / totals
        cum_backoffs *= backoffs[history_ids]
        discounted_probs = (
            (np.bincount(ngram_ids, counts) - discount)
            / totals[history_ids[ngram_rows]]
            / cum_backoffs[ngram_rows]
        )
        yield keys[is_new_history, :length], backoffs, keys[ngram_rows][
            :, [1, -1, 0, *range(2, length)]
        ], discounted_probs


def _write_higher_order_levels(
    model: NgramModel, shard: int, parcels: Iterator[pa.Table]
) -> list[pa.Table]:
    """Write a shard's remaining levels and emit each word's local distinct successor count to its vocabulary shard."""
    store = model.vocabulary.files
    records = sum_messages_by_key(model.layout("share", "backoff"), parcels)
    lower_levels, levels, lengths = (
        store.read(f"pairs-{shard}"),
        {},
        np.count_nonzero(records["key"], axis=1),
    )
    first_word_ct, parent_ct = lower_levels["node_cts"].tolist()
    for level in range(2, model.order):
        nodes = records[lengths == level + 1]
        chunks = np.array_split(nodes["key"][:, :level], len(nodes) // WALK_PATHS + 1)
        parents = np.concatenate(
            [list(walk({**lower_levels, **levels}, paths))[-1][1] for paths in chunks]
        )
        levels |= encode_level(level, parents, nodes["key"][:, level], parent_ct)
        levels |= encode_values(f"{level}.shares", nodes["share"])
        levels |= encode_values(f"{level}.backoffs", nodes["backoff"])
        parent_ct = len(nodes)
    store.write(f"longer-{shard}", levels)

    first_words, pointers = (
        EliasFano(lower_levels, name)[np.arange(first_word_ct + 1)]
        for name in ("0.words", "1.pointers")
    )
    ranks, word_shards = model.vocabulary.locate(first_words[1:])
    return [
        KEYED_COUNTS_LAYOUT.pack(
            KEYED_COUNTS_LAYOUT.records(key=ranks, count=np.diff(pointers)), word_shards
        )
    ]


def _write_word_backoffs(
    model: NgramModel, discount: float, shard: int, parcels: Iterator[pa.Table]
) -> list[pa.Table]:
    store = model.vocabulary.files
    successor_cts = sum_messages_by_key(KEYED_COUNTS_LAYOUT, parcels)["count"]
    backoffs = discount * successor_cts / store.read(f"words-{shard}")["counts"]
    store.write(f"backoffs-{shard}", encode_values("words", model.quantise(backoffs)))
    return [pa.table({"shard": [shard]})]


def _sum_document_scores(_: int, parcels: Iterator[pa.Table]) -> list[pa.Table]:
    sums = sum_messages_by_key(KEYED_COUNTS_LAYOUT, parcels)
    return [
        pa.table(
            {"doc_id": sums["key"].astype(np.int64), "score": sums["count"] * TERM_UNIT}
        )
    ]
