"""Byte-pair encoding (BPE) of a batch of words in a single trie traversal.

A token sequence is the canonical BPE encoding if and only if no merge applies across any boundary between adjacent
tokens (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Every prefix therefore has exactly one valid
last token: the one that ends there and is compatible with the last token of the remaining prefix. This state is
computed once per trie node from its ancestors' states, and a word's encoding is recovered by backtracking from its leaf.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from typing import Any, NamedTuple

import numpy as np

from riskloom.llm.ragged import lengths_to_offsets, concat_ranges
from riskloom.llm.texts import Texts

# A symbol is a byte value, offset by WORD_END for the last byte of a word.
WORD_END = 256
SYMBOL_CT = 512
MAX_CACHE_ENTRIES = 500_000


class WordTrie(NamedTuple):
    """Trie nodes in depth-first order, plus the leaf node of each word."""

    depths: np.ndarray
    symbols: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, words: Texts) -> WordTrie:
        """Build a trie from sorted, non-empty words. Each adds nodes below its common prefix with the previous word."""
        starts = words.offsets[:-1]
        lengths = words.lengths
        symbols = words.data.astype(np.int16)
        symbols[starts + lengths - 1] += WORD_END
        prefix_lens = np.minimum(lengths, np.roll(lengths, 1)) - 1
        prefix_lens[:1] = 0
        positions = concat_ranges(starts, prefix_lens)
        mismatches = positions[
            symbols[positions]
            != symbols[concat_ranges(np.roll(starts, 1), prefix_lens)]
        ]
        prefix_lens = np.minimum(
            prefix_lens,
            np.append(mismatches, len(symbols))[np.searchsorted(mismatches, starts)]
            - starts,
        )
        suffix_lens = lengths - prefix_lens
        return cls(
            concat_ranges(prefix_lens + 1, suffix_lens),
            symbols[concat_ranges(starts + prefix_lens, suffix_lens)],
            np.cumsum(suffix_lens) - 1,
        )


class MergeTable:
    """A tokenizer's merge rules, indexed for finding the last token of a prefix."""

    def __init__(
        self,
        base_tokens: Mapping[int, int],
        merges: Iterable[tuple[int, int, int]],
        vocab_size: int,
    ) -> None:
        """Build the table from a symbol-to-token mapping and (left, right, merged) token triples in rank order."""
        self._start = vocab_size
        self._stride = vocab_size + 1
        self._merge_ranks: dict[int, int] = {}
        self._ranks, self._lefts, self._rights = ([-1] * vocab_size for _ in range(3))
        token_texts = {token: chr(symbol) for symbol, token in base_tokens.items()}
        for rank, (left, right, token) in enumerate(merges):
            # Skip merges that are always preempted by an earlier merge, since their tokens are unreachable.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
                self._merge_ranks[left * self._stride + right] = rank
                self._ranks[token], self._lefts[token], self._rights[token] = (
                    rank,
                    left,
                    right,
                )
        self._tokens = {text: token for token, text in token_texts.items()}
        self._prefixes = {
            text[:length] for text in self._tokens for length in range(len(text))
        }

    def encoder(self) -> Callable[[WordTrie], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes a trie's words into a flat token array and per-word token counts."""
        transitions = _BoundedCache(self._step)
        is_compatible = _BoundedCache(self._may_follow)

        def encode(trie: WordTrie) -> tuple[np.ndarray, np.ndarray]:
            # For each depth on the path to the current node, track the node, its extendable suffix and its last token.
            height = int(trie.depths.max(initial=0)) + 1
            stride = self._stride
            path = [-1] * height
            suffixes = [""] * height
            last_tokens = [self._start * stride] * height
            tokens, backpointers = [], []
            symbols = trie.symbols.astype("<u2").tobytes().decode("utf-16-le")
            for node, (depth, symbol) in enumerate(zip(trie.depths.tolist(), symbols)):
                suffixes[depth], candidates = transitions[suffixes[depth - 1] + symbol]
                for token, length in candidates:
                    if is_compatible[last_tokens[depth - length] + token]:
                        break
                path[depth], last_tokens[depth] = node, token * stride
                tokens.append(token)
                backpointers.append(path[depth - length])
            return _backtrack_tokens(
                trie.leaves,
                np.array(tokens, np.int32),
                np.array(backpointers, np.int64),
            )

        return encode

    def _step(self, text: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Return the longest suffix that is a proper token prefix, and the tokens that are suffixes, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = tuple(
            (self._tokens[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._tokens
        )
        return (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )

    def _may_follow(self, pair_key: int) -> bool:
        left, right = divmod(pair_key, self._stride)
        return left == self._start or self._stay_apart(left, right)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no cross-boundary merge takes priority, by undoing both tokens' merges in reverse rank order."""
        ranks, rank_limit = self._ranks, math.inf
        while (
            self._merge_ranks.get(left * self._stride + right, math.inf) >= rank_limit
        ):
            if ranks[left] > ranks[right]:
                rank_limit, left = ranks[left], self._rights[left]
            elif ranks[right] >= 0:
                # Rank ties go to the leftmost merge, which here is the cross-boundary one.
                rank_limit = ranks[right] + 1
                right = self._lefts[right]
            else:
                return True
        return False


class _BoundedCache(dict):
    """A memoization cache that is cleared when it would exceed `MAX_CACHE_ENTRIES`."""

    def __init__(self, function: Callable[[Any], Any]) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, key: Any) -> Any:
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = result = self._function(key)
        return result


def _backtrack_tokens(
    leaves: np.ndarray, tokens: np.ndarray, backpointers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(len(leaves), np.int64)
    active_words = np.arange(len(leaves))
    nodes = leaves
    while len(active_words):
        counts[active_words] += 1
        nodes = backpointers[nodes]
        active_words = active_words[nodes >= 0]
        nodes = nodes[nodes >= 0]
    encodings = np.empty(counts.sum(), np.int32)
    positions = lengths_to_offsets(counts)[1:] - 1
    nodes = leaves
    while len(positions):
        encodings[positions] = tokens[nodes]
        nodes = backpointers[nodes]
        positions = positions[nodes >= 0] - 1
        nodes = nodes[nodes >= 0]
    return encodings, counts
