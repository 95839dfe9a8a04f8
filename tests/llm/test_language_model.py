"""Tests for the n-gram model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.llm.bits import EliasFano
from riskloom.llm.jobs import language_model_scores
from riskloom.llm.language_model import NgramModel, fit_ngram_model
from tests.llm.support import (
    create_documents_df,
    lower,
    edge_case_documents,
    sample_documents,
    split_words,
)
from tests.support import data_dir, collect_sorted_rows

BOUNDARY_TOKEN = ""


class ReferenceLanguageModel:
    """Uncompressed n-gram model with interpolated absolute discounting."""

    def __init__(self, texts, order, discount=0.75):
        self.order = order
        self.discount = discount
        self.words = Counter()
        self.grams = Counter()
        for tokens in map(self.tokens, texts):
            self.words.update(tokens[1:])
            for length in range(2, order + 1):
                self.grams.update(zip(*(tokens[offset:] for offset in range(length))))
        self.totals, self.followers = Counter(), Counter(
            ngram[:-1] for ngram in self.grams
        )
        for ngram, count in self.grams.items():
            self.totals[ngram[:-1]] += count
        self.token_ct = self.words.total()

    @staticmethod
    def tokens(text):
        return (BOUNDARY_TOKEN, *split_words(lower(text or "")), BOUNDARY_TOKEN)

    def score(self, text):
        tokens = self.tokens(text)
        unigram_score = 0
        score = 0
        for end in range(1, len(tokens)):
            probability = (self.words[tokens[end]] + 1) / (
                self.token_ct + len(self.words) + 1
            )
            unigram_score += math.log10(probability)
            for start in range(end - 1, max(-1, end - self.order), -1):
                if total := self.totals[context := tokens[start:end]]:
                    discounted_count = max(
                        self.grams[tokens[start : end + 1]] - self.discount, 0
                    )
                    probability = (
                        discounted_count
                        + self.discount * self.followers[context] * probability
                    ) / total
            score += math.log10(probability)
        return (
            len(tokens) - 1,
            sum(token in self.words for token in tokens[1:]),
            unigram_score,
            score,
        )


def test_job_fits_on_training_split_and_scores_all_documents(spark):
    rows = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 7 == 2, text)
        for doc_id, text in sample_documents()
    ]
    reference = ReferenceLanguageModel(
        [text for _, held_out, text in rows if not held_out], 3
    )
    scored = collect_sorted_rows(language_model_scores(spark, data_dir("sf0.001")))
    for (doc_id, held_out, text), row in zip(rows, scored, strict=True):
        token_count, known_count, unigram_score, score = reference.score(text)
        assert row[:6] == (
            doc_id,
            held_out,
            token_count,
            known_count,
            reference.token_ct,
            pytest.approx(unigram_score, rel=1e-12),
        )
        assert row[6] == pytest.approx(score, abs=token_count / 64)


@pytest.mark.parametrize("order", [2, 3, 5])
def test_fine_quantization_matches_reference_scores(spark, small_parts, order):
    rows = edge_case_documents()
    reference = ReferenceLanguageModel([text for _, text in rows[::2]], order)
    model = fit_ngram_model(
        create_documents_df(spark, rows[::2]), order, steps_per_decade=10**8
    )
    expected = defaultdict(int)
    for doc_id, text in rows:
        expected[doc_id] += np.array(reference.score(text))
    scored = collect_sorted_rows(model.score(create_documents_df(spark, rows)))
    assert [row[0] for row in scored] == sorted(expected.keys() - {None})
    for doc_id, *values, _ in scored:
        assert values == pytest.approx(expected[doc_id], rel=1e-5)


def test_scores_depend_on_word_order_and_match_after_reload(spark, tmp_path):
    train_df = create_documents_df(
        spark, [(n, "the cat sat on the mat") for n in range(20)]
    )
    test_df = create_documents_df(
        spark, [(1, "the cat sat on the mat"), (2, "mat the on sat cat the")]
    )
    scored_df = fit_ngram_model(train_df, out_dir=f"{tmp_path}/a model").score(test_df)
    original, shuffled = sorted(scored_df.collect())
    assert original.score > original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score
    assert collect_sorted_rows(
        NgramModel.load(spark, f"{tmp_path}/a model").score(test_df)
    ) == [original, shuffled]
    with pytest.raises(FileExistsError):
        fit_ngram_model(train_df, out_dir=f"{tmp_path}/a model")


def test_model_fit_on_empty_input_scores_zero(spark):
    model = fit_ngram_model(create_documents_df(spark, []))
    assert collect_sorted_rows(
        model.score(create_documents_df(spark, [(1, "two words")])),
        "n_tokens",
        "n_known",
        "score",
    ) == [(3, 0, 0)]
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("size", "top"), [(1, 1), (1, 10**12), (500, 40), (500, 10**6), (3000, 10**15)]
)
def test_elias_fano_random_access_and_successor_search(size, top):
    rng = np.random.default_rng(size)
    values = np.sort((rng.random(size) ** 6 * top).astype(np.int64))
    sequence = EliasFano(EliasFano.encode("values", values), "values")
    assert np.array_equal(sequence[np.arange(size)], values)
    queries = np.concatenate([values, values + 1, rng.integers(0, 2 * top, 500)])
    indices, is_equal = sequence.successor(queries)
    assert np.array_equal(indices, np.searchsorted(values, queries)) and np.array_equal(
        is_equal, np.isin(queries, values)
    )


def test_elias_fano_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 100_000))
    assert (
        8
        * sum(array.nbytes for array in EliasFano.encode("values", values).values())
        / len(values)
        < 15.1
    )
