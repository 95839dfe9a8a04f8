"""Line-level deduplication across documents, without shuffling or joining any text.

Only 128-bit line hashes are shuffled. Each shard of distinct hashes gets a minimal perfect hash function that indexes
three arrays: the fingerprint, the document count, and the id of the document that retains the line. Together they take
about 14 bytes per line. Tasks memory-map these arrays from the shared directory and probe them for each document.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.array_files import ArrayStore
from riskloom.llm.parcels import apply_per_target, choose_partition_count
from riskloom.llm.perfect_hash import build_perfect_hash, find_slots
from riskloom.llm.ragged import (
    as_lists,
    as_struct,
    iter_group_indices,
    list_sums,
    parent_indices,
)
from riskloom.llm.texts import (
    WHITESPACE,
    chunked_udf,
    text_or_empty,
    with_struct_fields,
)
from riskloom.settings import Setting
from riskloom.workspace import qualify_path, materialize

# Target number of distinct lines per index shard.
SHARD_LINES = Setting("spark.riskloom.llm.shardLines", 1_000_000)
PROBE_CHUNK_BYTES = 8 << 20
MAX_COUNT = np.iinfo(np.uint8).max


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Deduplicate lines found in at least `min_documents` documents, keeping them only in the one with the largest id.

    Text is split on line feeds. Lines are compared after trimming whitespace and lowercasing ASCII letters, and those
    shorter than `min_chars` code points are always kept. Replaces `text` and adds `n_lines` and `n_dropped`.

    Every row is preserved, regardless of length. A null text becomes an empty string with one line. Rows with the same
    id count as one document. Rows with a null id are not counted and never retain a repeated line. Empty input
    produces empty output.
    """
    return LineIndex.build(docs, min_chars).drop_repeated_lines(docs, min_documents)


@dataclass(frozen=True)
class LineIndex:
    """An index of each line's document frequency in a corpus. It can be persisted and applied to other documents."""

    files: ArrayStore
    shard_ct: int
    min_chars: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_chars: int = 20, out_dir: str | None = None
    ) -> LineIndex:
        """Build the line index and write it to `out_dir` or a new shared directory."""
        spark = docs.sparkSession
        store = ArrayStore.create(spark, "line-index", out_dir)

        def hash_lines(texts: pa.Array) -> pa.Array:
            lines = _Lines.of(texts, min_chars)
            high, low = lines.hashes.view(np.int64).T
            return as_lists(
                as_struct(high=high, low=low), list_sums(lines.is_long, lines.counts)
            )

        def write_shard(shard: int, lines: pa.Table) -> pa.Table:
            hashes = np.stack(
                [lines["high"].to_numpy(), lines["low"].to_numpy()], axis=1
            ).view(np.uint64)
            perfect_hash = build_perfect_hash(hashes)
            order = np.argsort(find_slots(perfect_hash, hashes))
            arrays = {
                "fingerprints": _fingerprints(hashes)[order],
                "doc_cts": np.minimum(lines["doc_ct"].to_numpy(), MAX_COUNT).astype(
                    np.uint8
                )[order],
                "keepers": lines["keeper"].to_numpy()[order],
            }
            store.write(f"lines-{shard}", {**perfect_hash, **arrays})
            return pa.table({"shard": [shard]})

        line_hashes = chunked_udf(hash_lines, "array<struct<high: long, low: long>>")(
            text_or_empty()
        )
        occurrences = docs.filter(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("long"), F.inline(line_hashes)
        )
        agg_exprs = [
            F.count_distinct("doc_id").alias("doc_ct"),
            F.max("doc_id").alias("keeper"),
        ]
        line_stats = materialize(occurrences.groupBy("high", "low").agg(*agg_exprs))
        shard_ct = choose_partition_count(
            spark, line_stats.count(), SHARD_LINES.get(spark)
        )
        apply_per_target(
            line_stats.withColumn("target", F.pmod("low", shard_ct)),
            shard_ct,
            write_shard,
            "shard long",
        ).count()
        store.write("index", {"sizes": np.array([shard_ct, min_chars])})
        return cls(store, shard_ct, min_chars)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index from a directory written by `build`."""
        store = ArrayStore(qualify_path(spark, path))
        return cls(store, *store.read("index")["sizes"].tolist())

    def drop_repeated_lines(self, docs: DataFrame, min_documents: int = 3) -> DataFrame:
        """Deduplicate lines against this index. See the module-level `drop_repeated_lines` for details.

        Lines that were not indexed have a false positive rate of 1 in 2 ** 32.
        """
        if not 1 <= min_documents <= MAX_COUNT:
            raise ValueError(f"min_documents must be between 1 and {MAX_COUNT}.")

        def deduplicate_lines(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
            lines = _Lines.of(texts, self.min_chars)
            doc_cts, max_doc_ids = self.probe(lines.hashes)
            is_canonical_doc = pc.equal(
                doc_ids.take(parent_indices(lines.counts)[lines.is_long]), max_doc_ids
            ).fill_null(False)
            keep_mask = ~lines.is_long
            keep_mask[lines.is_long] = (
                doc_cts < min_documents
            ) | is_canonical_doc.to_numpy(zero_copy_only=False)
            retained_cts = list_sums(keep_mask, lines.counts)
            deduped_texts = pc.binary_join(
                as_lists(lines.values.filter(keep_mask), retained_cts), "\n"
            )
            return as_struct(
                text=deduped_texts,
                n_lines=lines.counts,
                n_dropped=lines.counts - retained_cts,
            )

        dedup_udf = chunked_udf(
            deduplicate_lines,
            "text string, n_lines long, n_dropped long",
            PROBE_CHUNK_BYTES,
        )
        return with_struct_fields(
            docs, dedup_udf(text_or_empty(), F.col("doc_id").cast("long"))
        )

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the document count (0 to `MAX_COUNT`) and the largest document id for each line hash."""
        doc_cts = np.zeros(len(hashes), np.int64)
        max_doc_ids = np.zeros(len(hashes), np.int64)
        for shard, rows in iter_group_indices(
            hashes[:, 1].view(np.int64) % self.shard_ct
        ):
            arrays = self.files.read(f"lines-{shard}")
            slots = find_slots(arrays, hashes[rows])
            is_known = slots >= 0
            is_known[is_known] = arrays["fingerprints"][
                slots[is_known]
            ] == _fingerprints(hashes[rows[is_known]])
            rows, slots = rows[is_known], slots[is_known]
            doc_cts[rows], max_doc_ids[rows] = (
                arrays["doc_cts"][slots],
                arrays["keepers"][slots],
            )
        return doc_cts, max_doc_ids


class _Lines(NamedTuple):
    """Texts split into lines, with per-text line counts, a minimum-length mask, and hashes of the lines that pass it."""

    values: pa.Array
    counts: np.ndarray
    is_long: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> _Lines:
        lines = pc.split_pattern(texts.cast(pa.string()), "\n")
        keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITESPACE))
        is_long = pc.utf8_length(keys).to_numpy() >= min_chars
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                keys.cast(pa.binary()).filter(is_long).to_pylist(),
            )
        )
        counts = lines.value_lengths().to_numpy().astype(np.int64)
        return cls(
            lines.flatten(),
            counts,
            is_long,
            np.frombuffer(digests, "<u8").reshape(-1, 2),
        )


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return hashes[:, 0].astype(np.uint32)
