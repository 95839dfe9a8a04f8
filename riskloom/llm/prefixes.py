"""Shingle sets and prefix filtering with k-wise signatures (after Wang et al., "Local similarity search", 2016).

Each set orders its shingles, or *tokens*, by ascending document frequency. Two similar sets must share a token in
their prefixes. A rare token is a signature by itself. A frequent token would generate too many candidate pairs, so
frequent tokens are hashed into groups, and only combinations of k tokens from the same group are signatures. The first
k - 1 tokens of a group cannot complete a signature, so the prefix is extended by that many tokens.

Larger sets use more groups, which keeps the signature count proportional to set size. Both sets in a pair must use the
same grouping, determined by the *scale* (floor of log2 of the size) of the smaller set.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.blocks import Block, read_counts
from riskloom.llm.ragged import (
    as_blobs,
    as_lists,
    as_struct,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_keys,
    run_start_mask,
    run_lengths,
)
from riskloom.llm.texts import mix64

BITMAP_WORDS = 8
SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, digest struct<high: long, low: long>, tokens binary, bitmap array<long>, "
    "signatures array<struct<signature: long, reach: long>>"
)


class ShingleSets(NamedTuple):
    """A block's shingle sets: distinct document ids, sorted distinct tokens, and each set as indices into `tokens`."""

    doc_ids: np.ndarray
    tokens: np.ndarray
    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, block: Block, shingle_words: int) -> ShingleSets:
        hashes, word_counts = block.texts.lower().word_hashes()
        has_id = block.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(word_counts)
        doc_ids, doc_indices = np.unique(
            block.doc_ids.drop_null().to_numpy(), return_inverse=True
        )
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)[
            has_id
        ]
        starts = concat_ranges(offsets[:-1][has_id], shingle_counts)
        ends = np.repeat(offsets[1:][has_id], shingle_counts)
        hashes = np.pad(hashes, (0, shingle_words))
        shingles = np.zeros(len(starts), np.uint64)
        for i in range(shingle_words):
            shingles = mix64(shingles + hashes[starts + i] * (starts + i < ends))
        tokens, codes = np.unique(shingles, return_inverse=True)
        pairs = np.sort(np.repeat(doc_indices, shingle_counts) * len(tokens) + codes)
        set_indices, members = np.divmod(
            pairs[run_start_mask(pairs)], max(1, len(tokens))
        )
        return cls(
            doc_ids, tokens, members, np.bincount(set_indices, minlength=len(doc_ids))
        )


@dataclass(frozen=True)
class PrefixScheme:
    """Shingling and indexing settings. Tokens more frequent than the k-th class limit use (k + 1)-token signatures."""

    shingle_words: int
    threshold: Fraction
    class_limits: tuple[int, ...]

    def tally(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's distinct tokens and their document frequencies within the block."""
        sets = ShingleSets.of(block, self.shingle_words)
        return sets.tokens, np.bincount(sets.members)

    def index(self, block: Block, token_counts: pa.Table) -> pa.Table:
        """Build one `SHINGLE_SET_SCHEMA` row per document.

        `tokens` holds the tokens that may also occur in other documents, in ascending order. A set with too few of
        them cannot match any other set, and gets no tokens or signatures. Each token flips one bit of its set's `bitmap`.
        """
        sets = ShingleSets.of(block, self.shingle_words)
        tokens = sets.tokens[sets.members]
        frequencies = read_counts(token_counts)[sets.members]
        high, low = (
            list_sums(values, sets.sizes).view(np.int64)
            for values in (tokens, mix64(tokens))
        )
        set_indices = parent_indices(sets.sizes)
        shared_counts = list_sums(frequencies > 1, sets.sizes)
        shared_counts[shared_counts < self._least_overlap(sets.sizes)] = 0
        shared = np.flatnonzero((frequencies > 1) & (shared_counts > 0)[set_indices])
        rarest_first = shared[
            np.argsort(
                row_keys(set_indices[shared], frequencies[shared]), kind="stable"
            )
        ]
        return pa.table(
            {
                "doc_id": sets.doc_ids,
                "size": sets.sizes,
                "digest": as_struct(high=high, low=low),
                "tokens": as_blobs(tokens[shared], shared_counts),
                "bitmap": _build_bitmaps(tokens, set_indices, shared_counts > 0),
                "signatures": self._signatures(
                    tokens[rarest_first],
                    frequencies[rarest_first],
                    shared_counts,
                    sets.sizes,
                ),
            }
        )

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def _signatures(
        self,
        tokens: np.ndarray,
        frequencies: np.ndarray,
        shared_counts: np.ndarray,
        sizes: np.ndarray,
    ) -> pa.Array:
        """Return each set's signatures with their `reach`: the maximum size of a set that can first match on each.

        `tokens` holds `shared_counts` shared tokens per set, rarest first. A set's unshared tokens rank before these.
        """
        # Each set has one prefix per scale, from the scale of its smallest possible match up to its own.
        min_scales = _floor_log2(self._least_overlap(sizes))
        own_scales = _floor_log2(sizes)
        prefix_counts = (own_scales - min_scales + 1) * (shared_counts > 0)
        lengths = shared_counts.repeat(prefix_counts)
        starts = lengths_to_offsets(shared_counts)[:-1].repeat(prefix_counts)
        # From here on, each array has one element per token of each prefix.
        token_indices = concat_ranges(starts, lengths)
        set_indices = parent_indices(prefix_counts).repeat(lengths)
        scale = concat_ranges(min_scales, prefix_counts).repeat(lengths)
        tokens = mix64(tokens[token_indices] + scale.astype(np.uint64))
        arities, group_ids = self._groups(
            tokens, frequencies[token_indices], 1 << scale
        )
        groups = _TokenGroups.of(row_keys(parent_indices(lengths), arities, group_ids))

        # If no earlier signature is shared, each earlier token that completed one lowers the maximum overlap by one.
        completes_signature = groups.ranks >= arities - 1
        completed_counts = lengths_to_offsets(completes_signature)
        max_overlap = (
            shared_counts[set_indices]
            - completed_counts[:-1]
            + completed_counts[lengths_to_offsets(lengths)[:-1]].repeat(lengths)
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        reach = (
            max_overlap * (numerator + denominator) // numerator - sizes[set_indices]
        )
        reach = np.where(
            scale < own_scales[set_indices], np.minimum(reach, (2 << scale) - 1), reach
        )
        in_prefix = (max_overlap >= self._least_overlap(sizes)[set_indices]) & (
            reach >= 1 << scale
        )

        last_indices, signatures = groups.combinations(
            np.flatnonzero(completes_signature & in_prefix), tokens, arities
        )
        fields = as_struct(
            signature=signatures.view(np.int64), reach=reach[last_indices]
        )
        return as_lists(
            fields, np.bincount(set_indices[last_indices], minlength=len(sizes))
        )

    def _groups(
        self, tokens: np.ndarray, frequencies: np.ndarray, min_sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each token's arity (tokens per signature in its frequency class) and its group within that class."""
        min_overlaps = self._least_overlap(min_sizes)
        group_counts = np.maximum((min_sizes - min_overlaps) // 2, 1)
        # Two sets can share k - 1 tokens in every group of every class without sharing a signature. That total must
        # stay below the minimum overlap, which caps k for tiny sets and low thresholds.
        undetected_per_group = np.cumsum(np.arange(len(self.class_limits) + 1))
        max_arity = np.searchsorted(
            undetected_per_group, (min_overlaps - 1) // group_counts, "right"
        )
        arities = np.minimum(
            1 + np.searchsorted(self.class_limits, frequencies), max_arity
        )
        return arities, (tokens >> 1).astype(np.int64) % group_counts


class _TokenGroups(NamedTuple):
    """Tokens sorted by group: the sort order, each token's sorted position, and its rank within its group."""

    order: np.ndarray
    places: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> _TokenGroups:
        order = np.argsort(keys, kind="stable")
        positions = np.argsort(order)
        return cls(
            order,
            positions,
            concat_ranges(0, run_lengths(run_start_mask(keys[order])))[positions],
        )

    def combinations(
        self, last_indices: np.ndarray, tokens: np.ndarray, arities: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token index and the token sum of every combination that ends at one of `last_indices`."""
        sums = tokens[last_indices]
        first_indices = last_indices
        for num_selected in range(1, int(arities.max(initial=1))):
            is_incomplete = arities[last_indices] > num_selected
            choice_counts = np.where(is_incomplete, self.ranks[first_indices], 1)
            parents = parent_indices(choice_counts)
            steps_back = concat_ranges(is_incomplete.astype(np.int64), choice_counts)
            last_indices = last_indices[parents]
            first_indices = self.order[self.places[first_indices[parents]] - steps_back]
            sums = sums[parents] + tokens[first_indices] * is_incomplete[parents]
        return last_indices, sums


def _build_bitmaps(
    tokens: np.ndarray, set_indices: np.ndarray, needs_bitmap: np.ndarray
) -> pa.Array:
    tokens = tokens[needs_bitmap[set_indices]]
    set_indices = set_indices[needs_bitmap[set_indices]]
    words = np.zeros((len(needs_bitmap), BITMAP_WORDS), np.uint64)
    np.bitwise_xor.at(
        words,
        (set_indices, (tokens >> 6) % BITMAP_WORDS),
        np.uint64(1) << (tokens & 63),
    )
    return as_lists(
        words[needs_bitmap].view(np.int64).ravel(), needs_bitmap * BITMAP_WORDS
    )


def _floor_log2(sizes: np.ndarray) -> np.ndarray:
    """Return floor(log2(size)) for each size."""
    return np.frexp(sizes)[1].astype(np.int64) - 1
