"""Corpus processing jobs. Each applies one operator to a full table in a data directory and returns per-row results."""

from __future__ import annotations

import hashlib
import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import BpeTokenizer, SparkTokenizer
from riskloom.llm.cotraining import CoTrainingConfig, fit_cotrained
from riskloom.llm.jaccard_join import near_duplicate_groups
from riskloom.llm.language_model import fit_ngram_model
from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.llm.packing import split_into_pieces, pack_pieces
from riskloom.llm.pii import pseudonymise
from riskloom.llm.quality_rules import apply_quality_rules
from riskloom.llm.ragged import as_blobs, as_struct
from riskloom.llm.suffix_dedup import remove_repeated_spans
from riskloom.llm.texts import text_or_empty, with_struct_fields
from riskloom.llm.vector_search import VectorIndex, quantise

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
}
PSEUDONYM_KEY_CONFIG = "spark.riskloom.llm.pseudonymSecret"
# This key is public, so anyone can reverse its pseudonyms. It exists only to try the jobs without configuration.
DEMO_KEY = "riskloom trial key"

logger = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymisation key from the session config, falling back to `DEMO_KEY` with a warning."""
    key = spark.conf.get(PSEUDONYM_KEY_CONFIG, None)
    if not key:
        logger.warning(
            "%s is not set. Pseudonyms use a public key and protect nothing.",
            PSEUDONYM_KEY_CONFIG,
        )
    return key or DEMO_KEY


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms."""
    return pseudonymise(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_pseudonym_key(spark),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Score each document with an n-gram model trained on 6/7 of the corpus. The rest is flagged as `held_out`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = fit_ngram_model(docs.filter(~held_out), order, out_dir=out_dir)
    train_tokens = F.lit(model.vocabulary.token_ct).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of both results for comparing tokenisations."""

    def hash_each(values: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(value.as_buffer()).hexdigest() for value in values],
            pa.string(),
        )

    def summarise(tokenizer: BpeTokenizer, ids: pa.ListArray) -> pa.Array:
        lengths = ids.value_lengths().cast(pa.int64())
        encoded = as_blobs(ids.flatten().to_numpy().astype("<u4"), lengths.to_numpy())
        return as_struct(
            n_tokens=lengths,
            ids_sha256=hash_each(encoded),
            decoded_sha256=hash_each(tokenizer.decode(ids)),
        )

    return_type = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    summary = SparkTokenizer(spark, tokenizer_path).from_ids(
        text_or_empty(), summarise, return_type
    )
    return with_struct_fields(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        summary,
    ).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules after removing per-source boilerplate, and return each result with its counts."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return apply_quality_rules(docs, host="source").drop("text", "source")


def repeated_span_report(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the remaining text."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top `k` other vectors by integer inner product for each `vec_id` that is a multiple of `query_step`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return VectorIndex.build(vectors).top_k(
        vectors.filter(F.col("vec_id") % query_step == 0), k
    )


def repeated_line_report(
    spark: SparkSession, data_dir: str, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Report how many lines cross-document deduplication drops per document, with a digest of the remaining text."""
    cleaned = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), min_documents, min_chars
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_labelled_rows: int = 20_000
) -> DataFrame:
    """Predict quality and toxicity probabilities per document. `kept` is true if quality >= 0.5 and toxicity <= 0.5."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    classifier = fit_cotrained(
        docs, labels, ("quality", "toxic"), bounds=CoTrainingConfig(max_labelled_rows)
    )
    scored = classifier.score(docs).withColumn(
        "kept", F.expr("quality_score >= 0.5 AND toxic_score <= 0.5")
    )
    return scored.drop(*docs.columns[1:])


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 4096,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Bin-pack documents into as few training sequences as possible, splitting long ones, and return the positions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = split_into_pieces(docs, capacity, end_id=1, tokenizer_path=tokenizer_path)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, threshold
    )
