"""Small corpora for the tests."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.bpe import DEFAULT_FILE
from tests.support import create_df, load_test_table

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "_fields",
    "_identity",
    "_boilerplate",
    "_first_id",
    "_row",
    "_place",
    "block",
    "target",
    "line",
    "number",
    "high",
    "size",
    "tokens",
    "views",
    "KEPT",
    "n_words",
    "n_lines",
    "n_pseudonyms",
    "score",
    "ids",
    "quality_score",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "one",
    "One\ttwo",
    "\x00 nul \x00\x00 bytes\x00",
    "no\xa0break and em space \x1c\x85 are not white space",
    "ÉCOLE école İstanbul ΟΔΟΣ é ǅ ß 日本語のテキスト 🙂🙂",
    " padded line that is long enough to count \r\n\vPADDED LINE THAT IS LONG ENOUGH TO COUNT\f",
    "a" * 3000,
    "ab " * 700,
    "it's <|endoftext|>we'll<|startoftext|> <|ENDOFTEXT|> 1234 ''ll !?'s",
)


def lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: int, num_words: int, vocabulary_size: int = 5000) -> str:
    """Generate text by randomly sampling words from a synthetic vocabulary."""
    word_ids = random.Random(seed).choices(range(vocabulary_size), k=num_words)
    return " ".join(
        str(word_id).translate(str.maketrans(string.digits, "etaoinshrd"))
        for word_id in word_ids
    )


def sample_documents() -> list[Document]:
    """Load the smallest test corpus."""
    table = load_test_table("sf0.001", "documents")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def edge_case_documents() -> list[Document]:
    """Return sample documents plus three copies of each edge case, a very long text, and duplicate and null ids."""
    docs = sample_documents()[:80]
    long_text = "\n".join(text for _, text in docs) * 2
    edge_cases = list(enumerate([*EDGE_CASE_TEXTS * 3, long_text], 1000))
    return [
        *docs,
        *edge_cases,
        docs[3],
        (5, docs[9][1]),
        (None, docs[4][1]),
        (None, None),
        (-7, "a" * 90),
    ]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from `rows`, with extra columns whose names collide with the operators' internal columns."""
    return create_df(spark, schema, rows).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def get_tokenizer_path(name: str = DEFAULT_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path()))
