"""A minimal perfect hash function for 128-bit keys (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array with two bits per key. Keys without a collision set their bit, and colliding keys are
rehashed into the next, smaller level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from __future__ import annotations

import numpy as np

from riskloom.llm.array_files import Arrays
from riskloom.llm.bits import BitVector
from riskloom.llm.texts import mix64

BITS_PER_KEY = 2
MAX_LEVELS = 200


def build_perfect_hash(keys: np.ndarray) -> Arrays:
    """Build the lookup arrays that map n distinct keys (rows of two unsigned integers) onto slots 0 to n - 1."""
    levels = []
    while len(keys):
        if len(levels) == MAX_LEVELS:
            raise ValueError("The keys of a perfect hash must be distinct.")
        size = BITS_PER_KEY * len(keys)
        positions = _hash_to_position(keys, len(levels), size)
        levels.append(np.bincount(positions, minlength=size) == 1)
        keys = keys[~levels[-1][positions]]
    occupied = BitVector.encode("taken", np.concatenate([np.zeros(0, bool), *levels]))
    return {
        **occupied,
        "level_sizes": np.array([len(level) for level in levels], np.int64),
    }


def find_slots(arrays: Arrays, keys: np.ndarray) -> np.ndarray:
    """Return the slot of each key. Keys outside the original key set get an arbitrary slot or -1."""
    occupied, offset = BitVector(arrays, "taken"), 0
    slots = np.full(len(keys), -1)
    unresolved = np.arange(len(keys))
    for level, size in enumerate(arrays["level_sizes"].tolist()):
        if not len(unresolved):
            break
        ranks, is_set = occupied.rank(
            offset + _hash_to_position(keys[unresolved], level, size)
        )
        slots[unresolved[is_set]] = ranks[is_set]
        unresolved = unresolved[~is_set]
        offset = offset + size
    return slots


def _hash_to_position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + np.uint64(level)) + keys[:, 1]) % size).astype(
        np.int64
    )
