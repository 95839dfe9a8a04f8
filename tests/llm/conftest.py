"""Size overrides that split a small corpus into many blocks, buckets and shards."""

from __future__ import annotations

import pytest

from riskloom.llm import (
    blocks,
    language_model,
    line_dedup,
    packing,
    suffix_dedup,
    vector_search,
)
from riskloom.settings import SHARD_ROWS
from tests.support import settings

SMALL_SIZE_OVERRIDES = {
    blocks.BLOCK_BYTES: 30_000,
    blocks.HASHES_PER_COUNT_SHARD: 5000,
    suffix_dedup.BUCKET_SUFFIXES: 1500,
    language_model.TRIE_SHARD_BYTES: 30_000,
    line_dedup.SHARD_LINES: 40,
    packing.SHARD_PIECES: 500,
    vector_search.TREE_VECTORS: 60,
    vector_search.BLOCK_QUERIES: 10,
    SHARD_ROWS: 100,
}


@pytest.fixture
def small_parts(spark):
    with settings(spark, SMALL_SIZE_OVERRIDES):
        yield
