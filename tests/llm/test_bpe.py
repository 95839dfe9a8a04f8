"""Tests for byte-pair encoding, using the tokenizers library as the reference implementation."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm.bpe import BpeTokenizer, decode_ids, encode_texts
from riskloom.llm.jobs import token_digests
from riskloom.llm.merges import WORD_END, WordTrie
from riskloom.llm.texts import Texts
from tests.llm.support import (
    create_documents_df,
    load_reference_tokenizer,
    edge_case_documents,
    sample_documents,
    get_tokenizer_path,
)
from tests.support import data_dir, create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer()


def assert_encoding_matches_reference(reference, texts):
    chunks = BpeTokenizer(get_tokenizer_path().read_text()).encode(pa.array(texts))
    expected = reference.encode_batch(texts, add_special_tokens=False)
    actual = pa.concat_arrays(chunks).to_pylist()
    assert [
        text
        for text, ids, encoding in zip(texts, actual, expected, strict=True)
        if ids != encoding.ids
    ] == []


def test_token_digests_match_reference(spark, library):
    expected = []
    for doc_id, text in sample_documents():
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(token_digests(spark, data_dir("sf0.001"))) == expected


def test_edge_case_encoding_and_decoding_match_reference(spark, library):
    result = decode_ids(
        encode_texts(create_documents_df(spark, edge_case_documents()))
    ).collect()
    assert len(result) == len(edge_case_documents())
    for row in result:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)


def test_unicode_preprocessing_matches_reference(library):
    code_points = [
        *range(0x2100),
        *range(0x2100, 0xD800, 29),
        *range(0xE000, 0x110000, 997),
    ]
    assert_encoding_matches_reference(
        library,
        [f"{char} a{char}B {char}'s .{char}{char}1" for char in map(chr, code_points)],
    )


def test_vocabulary_encoding_matches_reference(library):
    assert_encoding_matches_reference(
        library, [token.removesuffix("</w>") for token in library.get_vocab()]
    )


def test_merge_priority_matches_reference(library):
    rng = random.Random(0)
    alphabets = ("a", "ab", "aho", "etins", "!.-", "é🙂l")
    assert_encoding_matches_reference(
        library,
        ["".join(rng.choices(rng.choice(alphabets), k=n % 40)) for n in range(20_000)],
    )


def test_text_longer_than_chunk_is_fully_encoded(library):
    assert_encoding_matches_reference(
        library, ["before", "lorem ipsum " * 200_000 + "x" * 20_000, "after"]
    )


def test_trie_stores_shared_prefix_once():
    trie = WordTrie.of(Texts.of(pa.array(["tea", "team", "ten", "to"])))
    node_labels = [
        chr(symbol % WORD_END) + "." * (symbol >= WORD_END)
        for symbol in trie.symbols.tolist()
    ]
    assert node_labels == ["t", "e", "a.", "a", "m.", "n.", "o."]
    assert trie.depths.tolist() == [1, 2, 3, 3, 4, 3, 2] and trie.leaves.tolist() == [
        2,
        4,
        5,
        6,
    ]


def test_handles_unknown_ids_invalid_utf8_and_empty_input(spark, library):
    ids_df = create_df(
        spark, "n int, ids array<int>", [(1, [320, None, -1, 10**6, 321]), (2, None)]
    )
    assert collect_sorted_rows(decode_ids(ids_df), "n", "decoded") == [
        (1, "a</w> b</w>"),
        (2, ""),
    ]
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert (
        encode_texts(invalid_utf8_df).select("ids").first().ids
        == library.encode("a�b").ids
    )
    assert decode_ids(encode_texts(create_documents_df(spark, []))).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="supported"):
        encode_texts(
            create_documents_df(spark, []), str(get_tokenizer_path("byte_bpe_50k.json"))
        )
