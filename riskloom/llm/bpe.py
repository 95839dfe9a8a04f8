"""Corpus-level encoding and decoding with a byte-pair encoding (BPE) tokenizer that uses an end-of-word suffix.

Each batch of texts is split into words and deduplicated. The distinct words are encoded through a trie, so each shared
prefix is encoded once, and their token ids are gathered per text. There is no shuffle; only the tokenizer is broadcast.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.merges import SYMBOL_CT, WORD_END, MergeTable, WordTrie
from riskloom.llm.ragged import as_lists, lengths_to_offsets, slices_by_weight
from riskloom.llm.texts import CHUNK_BYTES, Texts, chunk_rows, text_or_empty

DEFAULT_FILE = "word_bpe_49k.json"
TRIE_BYTES = 1 << 19
# The normalisation steps that a supported tokenizer file must declare.
NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points starting at U+0100.
PRINTABLE_BYTES = [
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
]
# Below this code point, text is already in NFC, and all Unicode versions agree on letter classes and case mapping.
FIRST_COMBINING_MARK = chr(0x300)


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `ids`, the token ids of the untruncated `text`, matching the `tokenizers` library exactly.

    Special tokens are not added, but are recognised if they appear in the text. Rows are encoded independently,
    regardless of id or length. Null or empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD.
    """
    return docs.withColumn(
        "ids", SparkTokenizer(docs.sparkSession, tokenizer_path).encode(text_or_empty())
    )


def decode_ids(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `decoded`, the space-separated tokens for `ids`. Unknown and null ids are skipped."""
    return docs.withColumn(
        "decoded",
        SparkTokenizer(docs.sparkSession, tokenizer_path).decode(F.col("ids")),
    )


class SparkTokenizer:
    """Column functions for a tokenizer file. The driver reads and broadcasts it, so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        """Load the tokenizer from `path`, defaulting to `DEFAULT_FILE` in the `$TOKENIZER_DIR` directory."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR.")
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text("utf-8")
        BpeTokenizer(definition).check_merge_order()
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, text: Column) -> Column:
        """Encode a text column into token ids."""
        return self.from_ids(text, lambda _, ids: ids, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode a column of token ids into text."""

        def decode_batch(
            tokenizer: BpeTokenizer, id_lists: pa.Array
        ) -> Iterator[pa.Array]:
            return (
                tokenizer.decode(id_lists[chunk])
                for chunk in chunk_rows(id_lists, CHUNK_BYTES)
            )

        return self._udf(decode_batch, "string")(ids)

    def from_ids(
        self,
        text: Column,
        func: Callable[[BpeTokenizer, pa.Array], pa.Array],
        return_type: str,
    ) -> Column:
        """Encode `text` and apply `func(tokenizer, ids)` in the same UDF, without returning the ids to Spark."""

        def encode_batch(
            tokenizer: BpeTokenizer, texts: pa.Array
        ) -> Iterator[pa.Array]:
            return (func(tokenizer, ids) for ids in tokenizer.encode(texts))

        return self._udf(encode_batch, return_type)(F.make_valid_utf8(text))

    def _udf(
        self,
        func: Callable[[BpeTokenizer, pa.Array], Iterator[pa.Array]],
        return_type: str,
    ) -> Callable[..., Column]:
        definition = self._definition

        def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = None
            for batch in batches:
                tokenizer = tokenizer or BpeTokenizer(definition.value)
                yield from func(tokenizer, batch)

        return F.arrow_udf(process_batches, return_type)


class BpeTokenizer:
    """Lowercasing byte-level BPE with an end-of-word suffix. Any other `tokenizers` definition is rejected."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _validate_tokenizer_type(config)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        self._byte_of_letter = {byte: byte for byte in PRINTABLE_BYTES} | dict(
            enumerate(non_printable, 256)
        )
        self._base_tokens = {
            byte + offset: vocabulary[chr(code_point) + token_suffix]
            for code_point, byte in self._byte_of_letter.items()
            for offset, token_suffix in ((0, ""), (WORD_END, suffix))
            if chr(code_point) + token_suffix in vocabulary
        }
        if len(self._base_tokens) < SYMBOL_CT:
            raise ValueError(
                "The vocabulary must hold every byte, both inside a word and at its end."
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._specials).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        self._preparation = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )

    def check_merge_order(self) -> None:
        """Reject merges that create a duplicate token or use one before it exists. BPE training produces neither."""
        known_ids = set(self._base_tokens.values())
        for left, right, merged_id in self._merges:
            if (
                left not in known_ids
                or right not in known_ids
                or merged_id in known_ids
            ):
                raise ValueError("Each merge must make a new token from earlier ones.")
            known_ids.add(merged_id)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, one chunk of rows at a time."""
        # A field is a whitespace-delimited substring. No preprocessing step crosses a field boundary.
        field_chunks, field_counts = [], []
        for chunk in chunk_rows(texts, CHUNK_BYTES):
            fields, counts = Texts.of(texts[chunk]).words()
            field_chunks.append(fields.dictionary_encode())
            field_counts.append(counts)
        field_chunks = pa.chunked_array(field_chunks).unify_dictionaries().chunks
        field_ids = self._encode_fields(field_chunks[0].dictionary.cast(pa.string()))
        for fields, counts in zip(field_chunks, field_counts):
            yield _concat_lists(field_ids.take(fields.indices), counts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to space-separated tokens, as `tokenizers` does when no decoder is configured."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._names.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._names)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        return pc.binary_join(as_lists(tokens, np.diff(offsets)), " ")

    def _encode_fields(self, fields: pa.Array) -> pa.ListArray:
        splits = [
            self._split(fields[chunk].to_pylist())
            for chunk in chunk_rows(fields, TRIE_BYTES)
        ]
        words = pa.concat_arrays([words for words, _ in splits]).dictionary_encode()
        return _concat_lists(
            self._encode_words(words.dictionary).take(words.indices),
            np.concatenate([n for _, n in splits]),
        )

    def _split(self, fields: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the normalised words and the word count per field. Special tokens are marked by a leading space."""
        words, counts = [], np.ones(len(fields), np.int64)
        find_words = regex.compile(WORD_PATTERN).findall
        find_special = self._special_pattern.search
        for index, field in enumerate(fields):
            is_simple = field.isascii() or max(field) < FIRST_COMBINING_MARK
            lowered = field.lower()
            if is_simple and lowered.isalpha():
                words.append(lowered)
                continue
            field_words = (
                find_words(lowered)
                if is_simple and not find_special(field)
                else self._split_in_full(field)
            )
            words += field_words
            counts[index] = len(field_words)
        return pa.array(words, pa.string()), counts

    def _split_in_full(self, field: str) -> list[str]:
        """Normalise and pre-tokenize a field with `tokenizers`, whose Unicode tables are the source of truth."""
        words, tokenizer = [], self._library
        for part in self._special_pattern.split(field):
            if part in self._specials:
                words.append(f" {part}")
                continue
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(part)
            ):
                words.append(
                    pre_token.translate(self._byte_of_letter).encode("latin-1").decode()
                )
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_special = pc.starts_with(words, " ").to_numpy(zero_copy_only=False)
        order = pc.array_sort_indices(words).to_numpy().astype(np.int64)
        special_indices = order[is_special[order]]
        regular_indices = order[~is_special[order]]
        special_ids = [
            [self._specials[word[1:]]]
            for word in words.take(special_indices).to_pylist()
        ]
        encoded = [pa.array(special_ids, pa.list_(pa.int32()))]
        sorted_words = words.take(regular_indices)
        for chunk in slices_by_weight(Texts.of(sorted_words).lengths, TRIE_BYTES):
            encoded.append(
                as_lists(*self._encode_trie(WordTrie.of(Texts.of(sorted_words[chunk]))))
            )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([special_indices, regular_indices]))
        )

    @cached_property
    def _encode_trie(self) -> Callable[[WordTrie], tuple[np.ndarray, np.ndarray]]:
        return MergeTable(self._base_tokens, self._merges, len(self._names)).encoder()

    @cached_property
    def _special_pattern(self) -> regex.Pattern:
        longest_first = sorted(self._specials, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._preparation)


def _concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by `counts`."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(counts)), lists.values
    )


def _validate_tokenizer_type(config: dict) -> None:
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    expected_split = {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    is_supported = (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (config["normalizer"] or {}).get("normalizers") == NORMALISERS
        and len(pre_tokenizers) == 2
        and pre_tokenizers[0] == expected_split
        and pre_tokenizers[1].items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}.items()
        and config["decoder"] is None
        and not any(
            token["normalized"]
            or token["single_word"]
            or regex.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only lower-casing, byte-level BPE tokenizers that mark the ends of words are supported."
        )
