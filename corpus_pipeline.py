"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its output is materialized as
Parquet in the session's shared directory, so losing an executor recomputes at most part of one stage.

The first stage filters out null and short texts, and the third removes duplicate rows. Columns outside the
`documents` schema are dropped, and a stage with empty input returns empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.jobs import get_pseudonym_key, read_corpus_table
from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.llm.packing import split_into_pieces, pack_pieces
from riskloom.llm.pii import pseudonymise
from riskloom.llm.quality_rules import apply_quality_rules
from riskloom.workspace import materialize_as_parquet


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop documents that are too short, too repetitive or lose too much text."""
    return _to_document_schema(apply_quality_rules(docs, host="source").filter("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, and drop any documents that become blank."""
    deduped_df = drop_repeated_lines(docs, min_documents=3, min_chars=20)
    return _to_document_schema(
        deduped_df.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return _to_document_schema(
        drop_near_duplicates(docs, shingle_words=5, threshold=0.8)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms using the session's key. No rows are dropped."""
    return _to_document_schema(pseudonymise(docs, get_pseudonym_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token `ids` into 4,096-token sequences, splitting long documents into pieces."""
    pieces_df = split_into_pieces(docs, capacity=4096, end_id=1)
    packed_df = pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")), capacity=4096
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _to_document_schema(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.length("text").cast("long").alias("n_chars"),
    )
