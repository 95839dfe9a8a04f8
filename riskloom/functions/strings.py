"""Text cleaning, parsing and tokenization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import column, evaluate_once

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# Placeholder token for null text, so missingness can be used as a feature.
MISSING_TEXT_TOKEN = "specialtextmissingvalue"


def clean_text(text: str | Column) -> Column:
    """Trim Unicode whitespace, then remove commas. A plain `trim` would leave tabs and non-breaking spaces."""
    return F.replace(F.btrim(column(text), F.lit(WHITESPACE)), F.lit(","))


def is_malformed_number(text: str | Column) -> Column:
    """Return true for non-null, non-empty text that is not a plain decimal."""
    return F.coalesce(~column(text).rlike(rf"{DECIMAL_PATTERN}|\A\z"), F.lit(False))


def to_number(text: str | Column, strict: bool = False) -> Column:
    """Parse a plain decimal. Empty text becomes null; malformed text becomes null, or fails the job if `strict`."""
    text = column(text)
    parsed = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    if strict:
        return parsed.when(
            is_malformed_number(text),
            F.raise_error(F.concat(F.lit("Not a number: "), text)),
        )
    return parsed


def tokenize(text: str | Column, stop_words: Sequence[str] = ()) -> Column:
    """Extract lowercase tokens of two or more letters a-z. Digits are removed first, so 'A1b' becomes 'ab'."""
    normalized = F.lower(
        F.regexp_replace(
            F.coalesce(column(text), F.lit(MISSING_TEXT_TOKEN)), "[0-9]+", ""
        )
    )
    tokens = F.regexp_extract_all(normalized, F.lit("[a-z]{2,}"), 0)
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else tokens
    )


def unigrams_and_bigrams(tokens: Column) -> Column:
    """Return the tokens followed by their space-joined bigrams."""

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            F.slice(words, 2, F.size(words)),
            lambda word, i: F.concat_ws(" ", words[i], word),
        )
        return F.concat(words, bigrams)

    return evaluate_once(tokens, append_bigrams)
