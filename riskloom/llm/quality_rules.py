"""Rule-based cleaning: remove boilerplate lines repeated across a host's documents, and flag low-quality documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import column, evaluate_once
from riskloom.llm.ragged import (
    as_struct,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_keys,
)
from riskloom.llm.texts import (
    Texts,
    chunked_udf,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from riskloom.operators.joins import balanced_join
from riskloom.workspace import materialize, materialize_as_parquet

SYMBOLS = "#*$%&|<>"
SPACE = r"\x20\x09-\x0D"
STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents."""

    # A line is boilerplate if its document frequency within a host exceeds both limits.
    max_line_documents: int = 4
    max_line_share: float = 0.001
    # Caps the document count allowed by `max_line_share`, regardless of host size.
    max_share_documents: int = 100
    # A document with lines removed is flagged as `depleted` if the remaining text falls below either limit.
    min_kept_chars: int = 100
    min_kept_share: float = 0.3
    # These apply to the original text, before boilerplate removal.
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from `text` and run quality checks. Return all rows, flagging those that pass in `kept`.

    Lines are compared after lowercasing and normalising runs of digits and whitespace; blank lines are always kept.
    Exact duplicates within a host count as one document, so duplication alone never turns an article into boilerplate.

    Adds the `text_statistics` columns, `base_failed` (too short or too repetitive), `n_boilerplate_lines`, `depleted`,
    and `kept` (neither failed nor depleted). Results do not depend on ids, which may be null or duplicated. Null text
    becomes empty and fails, documents with a null host are grouped as one host, and empty input gives empty output.
    Texts are processed in full regardless of length.
    """
    identity = F.struct(
        "doc_id", F.xxhash64(column(host), text_or_empty()).alias("content")
    )
    keyed_df = docs.select(
        identity.alias("identity"),
        F.xxhash64(column(host)).alias("host"),
        text_or_empty().alias("text"),
    )
    join_key = unique_column_name(docs, "identity")
    boilerplate_col = unique_column_name(docs, "boilerplate")
    stats_df = with_struct_fields(
        docs.withColumn(join_key, identity), text_statistics(text_or_empty())
    )
    joined_df = stats_df.join(
        _boilerplate(keyed_df, limits).toDF(join_key, boilerplate_col), join_key, "left"
    )
    boilerplate = F.col(boilerplate_col)

    word_count = F.col("n_words")
    repeat_count = F.col("n_repeat_words")
    base_failed = (word_count < limits.min_words) | (
        100 * repeat_count > limits.max_repeat_percent * word_count
    )
    min_chars = F.greatest(
        F.lit(limits.min_kept_chars), limits.min_kept_share * boilerplate["char_ct"]
    )
    depleted = F.coalesce(boilerplate["kept_char_ct"] < min_chars, F.lit(False))
    output_columns = {
        "text": F.when(boilerplate.isNull(), text_or_empty()).otherwise(
            _remove_lines(text_or_empty(), boilerplate["numbers"])
        ),
        "base_failed": base_failed,
        "n_boilerplate_lines": F.coalesce(
            F.array_size(boilerplate["numbers"]), F.lit(0)
        ).cast("long"),
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    return joined_df.withColumns(output_columns).drop(join_key, boilerplate_col)


def text_statistics(text: Column) -> Column:
    """Return a struct of exact counts for non-null text.

    `n_words` and `word_chars` count whitespace-delimited words and their code points. `n_symbols` counts characters
    found in `SYMBOLS`. `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    words covered by a word trigram that occurs more than once.
    """
    return chunked_udf(_compute_statistics, STATISTICS_SCHEMA)(text)


def _boilerplate(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return each affected document's boilerplate line numbers and its character counts before and after removal."""
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("number", "line")
    normalised_line = F.trim(
        F.regexp_replace(F.lower("line"), f"[{SPACE}]{{2,}}|[\\x09-\\x0D]", " ")
    )
    line_columns = {
        "line": F.xxhash64(F.regexp_replace(normalised_line, "[0-9]+", "0")),
        "length": F.length("line") + 1,
    }
    lines_df = docs.withColumn("char_ct", F.length("text")).select(
        "identity", "host", "char_ct", numbered_lines
    )
    lines_df = materialize_as_parquet(
        lines_df.filter(F.col("line").rlike(f"[^{SPACE}]")).withColumns(line_columns),
        "hashed-lines",
    )

    # Spark first shuffles a distinct count on the counted value too, which avoids skew from large hosts and common lines.
    doc_count = F.count_distinct("identity.content")
    line_counts_df = lines_df.groupBy("host", "line").agg(doc_count.alias("doc_ct"))
    repeated_df = materialize(
        line_counts_df.filter(F.col("doc_ct") > limits.max_line_documents)
    )
    candidates_df = balanced_join(
        repeated_df,
        lines_df.groupBy("host").agg(doc_count.alias("host_doc_ct")),
        ["host"],
        "left",
    )
    max_doc_count = F.least(
        limits.max_line_share * F.col("host_doc_ct"), F.lit(limits.max_share_documents)
    )
    frequent_df = candidates_df.filter(F.col("doc_ct") > max_doc_count).select(
        "host", "line"
    )

    boilerplate_df = balanced_join(lines_df, frequent_df, ["host", "line"], "left_semi")
    per_doc_df = boilerplate_df.groupBy("identity", "char_ct").agg(
        F.collect_set(F.struct("number", "length")).alias("lines")
    )
    kept_char_count = F.aggregate(
        "lines.length", "char_ct", lambda acc, length: acc - length
    ).alias("kept_char_ct")
    return per_doc_df.select(
        "identity",
        F.struct(F.col("lines.number").alias("numbers"), "char_ct", kept_char_count),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return evaluate_once(F.split(text, "\n"), join_remaining_lines)


def _compute_statistics(values: pa.Array) -> pa.Array:
    texts = Texts.of(values)
    words, word_counts = texts.words()
    word_bytes = list_sums(
        pc.binary_length(words).to_numpy().astype(np.int64), word_counts
    )
    return as_struct(
        n_words=word_counts,
        word_chars=word_bytes - texts.tally(texts.between("\x80", "\xbf")),
        n_symbols=texts.tally(
            np.logical_or.reduce([texts.data == ord(symbol) for symbol in SYMBOLS])
        ),
        n_dup_lines=_count_duplicate_lines(values),
        n_repeat_words=_count_repeated_words(
            words.dictionary_encode().indices.to_numpy(), word_counts
        ),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.cast(pa.binary()), "\n")
    has_word = pc.match_substring_regex(lines.flatten(), f"[^{SPACE}]").to_numpy(
        zero_copy_only=False
    )
    row_indices = parent_indices(lines.value_lengths().to_numpy())[has_word]
    codes = lines.flatten().dictionary_encode().indices.to_numpy()[has_word]
    first_indices = np.unique(row_keys(row_indices, codes), return_index=True)[1]
    return np.bincount(np.delete(row_indices, first_indices), minlength=len(texts))


def _count_repeated_words(codes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    trigram_counts = np.maximum(word_counts - 2, 0)
    starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], trigram_counts)
    keys = row_keys(
        parent_indices(trigram_counts),
        codes[starts],
        codes[starts + 1],
        codes[starts + 2],
    )
    _, trigram_ids, frequencies = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts[frequencies[trigram_ids] > 1, None] + np.arange(3)] = True
    return list_sums(is_covered, word_counts)
