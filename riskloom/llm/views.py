"""Two feature views for document classification, and the logistic regression model fitted to each.

The *content* view uses only the text's terms and character distribution. The *metadata* view uses only the page's
metadata fields, such as source and language, and its size and layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.arrays import sigmoid, to_lists, to_matrix
from riskloom.functions.columns import column
from riskloom.llm.ragged import (
    as_blobs,
    as_struct,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    slices_by_weight,
)
from riskloom.llm.texts import Texts, chunked_udf, text_or_empty

VIEWS = ("content", "metadata")
TERM_HASH_BUCKETS = 1 << 22
NUMERIC_FEATURE_CT = 8
VIEW_SCHEMA = "struct<terms: binary, measures: array<float>>"
PUNCTUATION = ".,;:?'\"()-"
# Select a term only if its chi-square against the label exceeds what is expected by chance among millions of terms.
MIN_CHI_SQUARE = 25
MIN_TERM_ROWS = 5
L2_PENALTY = 0.1
NEWTON_STEPS = 50
CHUNK_TERMS = 1 << 20


def document_views(metadata_cols: Sequence[str]) -> Column:
    """Build a struct of both views from `text` and the given metadata columns. Null is treated as its own category."""
    metadata_hashes = [
        F.pmod(
            F.xxhash64(F.lit(name), column(name).cast("string")),
            F.lit(TERM_HASH_BUCKETS),
        )
        for name in metadata_cols
    ]
    extract_views_udf = chunked_udf(
        _extract_views, ", ".join(f"{name} {VIEW_SCHEMA}" for name in VIEWS)
    )
    return extract_views_udf(
        text_or_empty(), F.array(*metadata_hashes).cast("array<int>")
    )


class View(NamedTuple):
    """One view of a batch of documents: each document's distinct hashed terms and numeric features."""

    terms: np.ndarray
    term_cts: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, views: pa.StructArray | pa.ChunkedArray) -> View:
        if isinstance(views, pa.ChunkedArray):
            views = views.combine_chunks()
        terms = Texts.of(views.field("terms"))
        return cls(
            terms.data.view("<i4"),
            terms.lengths // 4,
            to_matrix(views.field("measures"), NUMERIC_FEATURE_CT),
        )


@dataclass(frozen=True)
class ViewModel:
    """Logistic regression on a view's standardised numeric features and indicators for its most predictive terms."""

    terms: np.ndarray
    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, view: View, labels: np.ndarray, max_terms: int) -> ViewModel:
        num_rows = max(1, len(labels))
        means = view.measures.sum(axis=0, dtype=float) / num_rows
        stddevs = np.maximum(
            np.sqrt(np.square(view.measures - means).sum(axis=0) / num_rows), 1e-3
        )
        unfitted = cls(
            _select_terms_by_chi_square(view, labels, max_terms),
            means,
            stddevs,
            np.empty(0),
        )
        return replace(unfitted, weights=fit_logistic(unfitted._features(view), labels))

    def margins(self, view: View) -> np.ndarray:
        """Return the log-odds for each document."""
        return self.weights[0] + self._features(view) @ self.weights[1:]

    def calibrated(self, view: View, labels: np.ndarray) -> ViewModel:
        """Return a copy of the model calibrated on held-out rows with Platt scaling (Platt, 1999)."""
        shift, scale = fit_logistic(
            self.margins(view)[:, None], labels, prior=np.array([0.0, 1.0])
        )
        return replace(
            self,
            weights=np.concatenate(
                [[shift + scale * self.weights[0]], scale * self.weights[1:]]
            ),
        )

    def _features(self, view: View) -> np.ndarray:
        features = np.zeros((len(view.term_cts), NUMERIC_FEATURE_CT + len(self.terms)))
        features[:, :NUMERIC_FEATURE_CT] = (
            view.measures - self.means
        ) / self.deviations
        is_selected = np.zeros(TERM_HASH_BUCKETS, bool)
        is_selected[self.terms] = True
        term_indices = np.flatnonzero(is_selected[view.terms])
        rows = (
            np.searchsorted(lengths_to_offsets(view.term_cts), term_indices, "right")
            - 1
        )
        features[
            rows,
            NUMERIC_FEATURE_CT + np.searchsorted(self.terms, view.terms[term_indices]),
        ] = 1
        return features


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray | None = None
) -> np.ndarray:
    """Fit the intercept and weights with Newton's method.

    L2 regularisation towards `prior` (zero by default) keeps the solution well defined for any training set.
    """
    design = np.column_stack([np.ones(len(labels)), features])
    weights = prior = np.zeros(design.shape[1]) if prior is None else prior

    def compute_loss(candidate_weights: np.ndarray) -> float:
        log_losses = np.logaddexp(
            0, np.where(labels, -1, 1) * (design @ candidate_weights)
        )
        return (
            log_losses.sum() + L2_PENALTY * np.square(candidate_weights - prior).sum()
        )

    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - labels) + 2 * L2_PENALTY * (weights - prior)
        hessian = (design.T * (probs * (1 - probs))) @ design + 2 * L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        if gradient @ step < 1e-8:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _select_terms_by_chi_square(
    view: View, labels: np.ndarray, max_terms: int
) -> np.ndarray:
    """Return the terms with the highest chi-square against the label, in ascending hash order."""
    counts = np.zeros((2, TERM_HASH_BUCKETS), np.int32)
    offsets = lengths_to_offsets(view.term_cts)
    for rows in slices_by_weight(view.term_cts, CHUNK_TERMS):
        classes = np.repeat(labels[rows], view.term_cts[rows])
        cells = view.terms[offsets[rows.start] :][
            : len(classes)
        ] + TERM_HASH_BUCKETS * classes.astype(np.int32)
        cells, cell_counts = np.unique(cells, return_counts=True)
        counts.ravel()[cells] += cell_counts
    terms = np.flatnonzero(counts[0] + counts[1] >= MIN_TERM_ROWS)
    num_rows = max(1, len(labels))
    doc_freqs = counts[:, terms].sum(axis=0)
    positive_rate = labels.sum() / num_rows
    # Yates's continuity correction avoids overstating the significance of rare terms.
    residuals = np.maximum(
        np.abs(counts[1, terms] - doc_freqs * positive_rate) - 0.5, 0
    )
    chi_squares = residuals**2 / np.maximum(
        doc_freqs * (1 - doc_freqs / num_rows) * positive_rate * (1 - positive_rate),
        1e-9,
    )
    top_indices = np.argsort(-chi_squares, kind="stable")[:max_terms]
    return np.sort(terms[top_indices[chi_squares[top_indices] >= MIN_CHI_SQUARE]])


def _extract_views(values: pa.Array, declared: pa.Array) -> pa.Array:
    texts = Texts.of(values)
    metadata_terms = as_blobs(
        declared.flatten().to_numpy().astype("<i4"), declared.value_lengths().to_numpy()
    )
    return as_struct(
        content=_extract_content_view(texts),
        metadata=as_struct(
            terms=metadata_terms, measures=_extract_layout_features(texts)
        ),
    )


def _extract_content_view(texts: Texts) -> pa.Array:
    lowercased = texts.lower()
    is_letter = lowercased.between("a", "z") | (texts.data >= 0x80)
    is_digit = texts.between("0", "9")
    is_punctuation = np.logical_or.reduce(
        [texts.data == ord(char) for char in PUNCTUATION]
    )
    is_symbol = texts.in_words() & ~(is_letter | is_digit | is_punctuation)
    words = lowercased.runs(is_letter)
    word_hashes = (
        lowercased.hashes(words.starts, words.lengths) % TERM_HASH_BUCKETS
    ).astype(np.int64)
    pairs = np.sort(parent_indices(words.counts) * TERM_HASH_BUCKETS + word_hashes)
    rows, terms = np.divmod(pairs[run_start_mask(pairs)], TERM_HASH_BUCKETS)
    term_counts = np.bincount(rows, minlength=len(words.counts))
    word_counts = np.maximum(words.counts, 1)
    ratios = [
        *(
            texts.tally(mask) / np.maximum(texts.lengths, 1)
            for mask in (is_digit, is_punctuation, is_symbol)
        ),
        texts.tally(texts.between("A", "Z")) / np.maximum(texts.lengths, 1),
        term_counts / word_counts,
        list_sums(
            ~(
                run_start_mask(word_hashes)
                | run_start_mask(parent_indices(words.counts))
            ),
            words.counts,
        )
        / word_counts,
        list_sums(words.lengths <= 3, words.counts) / word_counts,
        list_sums(words.lengths > 15, words.counts) / word_counts,
    ]
    return as_struct(
        terms=as_blobs(terms.astype("<i4"), term_counts),
        measures=_stack_features(np.sqrt(ratios)),
    )


def _extract_layout_features(texts: Texts) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    byte_counts = np.maximum(texts.lengths, 1)
    compressed_sizes = np.array(
        [
            len(compress(texts.data[start:end]))
            for start, end in zip(texts.offsets, texts.offsets[1:])
        ]
    )
    lines = texts.runs(texts.data != ord("\n"))
    max_line_lengths = np.zeros(len(byte_counts))
    np.maximum.at(max_line_lengths, parent_indices(lines.counts), lines.lengths)
    line_counts = np.maximum(lines.counts, 1)
    log_size = np.log(byte_counts)
    return _stack_features(
        [
            log_size,
            np.square(log_size),
            np.log(line_counts),
            max_line_lengths / byte_counts,
            list_sums(lines.lengths < 40, lines.counts) / line_counts,
            texts.tally(~texts.in_words()) / byte_counts,
            np.minimum(compressed_sizes / byte_counts, 1),
            np.log(compressed_sizes / byte_counts),
        ]
    )


def _stack_features(columns: Sequence[np.ndarray]) -> pa.Array:
    return to_lists(np.column_stack(columns).astype(np.float32))
