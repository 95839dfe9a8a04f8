"""Encoding and lookup of Elias-Fano trie levels (Pibiri and Venturini, 2017) and their quantised node values.

Nodes in a level are sorted by parent and word. `pointers` holds the offset of each parent's first child. `words` holds
each child's word id plus a base, the last value before its sibling range, so the whole level is one increasing sequence.
Looking up a word in a context is then a single successor search relative to that context's base.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from riskloom.llm.array_files import Arrays
from riskloom.llm.bits import EliasFano, PackedInts
from riskloom.llm.ragged import lengths_to_offsets, run_start_mask, run_lengths

# Sentinel id for out-of-vocabulary words and path padding. Never assigned to a node.
NO_WORD = 0


def encode_level(
    level: int, parents: np.ndarray, words: np.ndarray, parent_ct: int
) -> Arrays:
    """Encode one trie level from its sorted, distinct nodes. All level 0 nodes have parent 0."""
    gaps = np.where(run_start_mask(parents), words, np.diff(words, prepend=0))
    pointers = lengths_to_offsets(np.bincount(parents, minlength=parent_ct))
    return {
        **EliasFano.encode(f"{level}.pointers", pointers),
        **EliasFano.encode(f"{level}.words", lengths_to_offsets(gaps)),
    }


def walk(arrays: Arrays, paths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the matching row indices of `paths` and their nodes at each level. Fastest when paths are sorted."""
    rows = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for level in range(paths.shape[1]):
        pointers = EliasFano(arrays, f"{level}.pointers")
        words = EliasFano(arrays, f"{level}.words")
        query_words = paths[:, level].take(rows)
        is_new_context = run_start_mask(nodes)
        is_new_query = is_new_context | run_start_mask(query_words)
        context_ids = np.cumsum(is_new_context.compress(is_new_query)) - 1
        # Each level has a leading zero, so node i is at position i + 1 and a range's base is at its first node's index.
        starts, ends = pointers.neighbours(nodes.compress(is_new_context))
        positions, is_found = words.successor(
            words[starts][context_ids] + query_words.compress(is_new_query)
        )
        is_found &= (positions > starts[context_ids]) & (positions <= ends[context_ids])
        nodes = (positions * is_found - 1).repeat(run_lengths(is_new_query))
        rows = rows.compress(nodes >= 0)
        nodes = nodes.compress(nodes >= 0)
        yield rows, nodes


def encode_values(name: str, codes: np.ndarray) -> Arrays:
    """Bit-pack one integer per node, using the minimum bit width for the value range."""
    min_code = int(codes.min(initial=0))
    bit_width = (int(codes.max(initial=0)) - min_code).bit_length()
    return {
        **PackedInts.encode(name, codes - min_code, bit_width),
        f"{name}.least": np.array([min_code]),
    }


def read_values(arrays: Arrays, name: str, nodes: np.ndarray) -> np.ndarray:
    """Read the values stored by `encode_values` for the given nodes."""
    return PackedInts(arrays, name)[nodes] + arrays[f"{name}.least"]
