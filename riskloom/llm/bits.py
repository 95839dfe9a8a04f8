"""Succinct integer sequences that support vectorized queries without decompression.

Each class has an `encode` method that returns plain arrays for storage, and a zero-copy constructor that wraps them.
"""

from __future__ import annotations

import numpy as np

from riskloom.llm.array_files import Arrays
from riskloom.llm.ragged import lengths_to_offsets

# Lookup table: entry 8 * byte + n is the position of that byte's n-th set bit.
NTH_BIT_OF_BYTE = (
    np.argsort(~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable")
    .astype(np.uint8)
    .ravel()
)


class PackedInts:
    """Bit-packed non-negative integers with a fixed width of up to 56 bits."""

    def __init__(self, arrays: Arrays, name: str) -> None:
        data = arrays[f"{name}.bits"]
        self.width = int(arrays[f"{name}.width"][0])
        self._octets = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))

    @staticmethod
    def encode(name: str, values: np.ndarray, width: int) -> Arrays:
        """Pack the lowest `width` bits of each value."""
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.packbits(
            np.unpackbits(value_bytes, axis=1, count=width, bitorder="little"),
            bitorder="little",
        )
        return {
            f"{name}.bits": np.pad(bits, (0, 8)),
            f"{name}.width": np.array([width]),
        }

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            self._octets[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1
        )


class BitVector:
    """A vector of fewer than 2**32 bits, with cumulative per-word counts for rank and select queries."""

    def __init__(self, arrays: Arrays, name: str) -> None:
        self._words, self._ones, self._zeros = (
            arrays[f"{name}.{part}"] for part in ("words", "ones", "zeros")
        )

    @staticmethod
    def encode(name: str, flags: np.ndarray) -> Arrays:
        words = np.packbits(
            np.pad(flags, (0, 64 - len(flags) % 64)), bitorder="little"
        ).view("<u8")
        ones, zeros = (
            lengths_to_offsets(np.bitwise_count(bits)).astype(np.uint32)
            for bits in (words, ~words)
        )
        return {f"{name}.words": words, f"{name}.ones": ones, f"{name}.zeros": zeros}

    def rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of set bits before each position, and whether the bit at that position is set."""
        words = self._words[positions >> 6]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return (
            self._ones[positions >> 6].astype(np.int64)
            + np.bitwise_count(words & (mask - 1)),
            words & mask > 0,
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` for each zero-based rank n."""
        prefix_counts = self._ones if bit else self._zeros
        word_idx = np.searchsorted(prefix_counts, ranks.astype(np.uint32), "right") - 1
        words = self._words[word_idx] if bit else ~self._words[word_idx]
        local_ranks = (ranks - prefix_counts[word_idx]).astype(np.uint8)
        bit_offsets = np.zeros(len(word_idx), np.uint8)
        for half_width in (32, 16, 8):
            lower_counts = np.bitwise_count(words & np.uint64((1 << half_width) - 1))
            in_upper_half = (local_ranks >= lower_counts).view(np.uint8)
            local_ranks -= lower_counts * in_upper_half
            shift = in_upper_half * np.uint8(half_width)
            words >>= shift
            bit_offsets += shift
        return 64 * word_idx + (
            bit_offsets
            + NTH_BIT_OF_BYTE[8 * (words.view(np.int64) & 255) + local_ranks]
        )

    def select_two(self, bit: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return `select` for `ranks` and `ranks + 1`. Both bits are usually in the same word, saving a search."""
        first = self.select(bit, ranks)
        words = self._words[first >> 6] if bit else ~self._words[first >> 6]
        upper_bits = words >> (first & 63).view(np.uint64) >> 1
        second = first + np.bitwise_count(upper_bits ^ (upper_bits - 1))
        fallback_idx = np.flatnonzero(upper_bits == 0)
        second[fallback_idx] = self.select(bit, ranks[fallback_idx] + 1)
        return first, second


class EliasFano:
    """Elias-Fano encoding of a non-empty, non-decreasing sequence of n integers up to u.

    Each value takes about log2(u / n) + 5 bits. The low bits are bit-packed. The high bits are unary-coded: each
    bucket starts with a zero, followed by a one for every value in that bucket.
    """

    def __init__(self, arrays: Arrays, name: str) -> None:
        self._low = PackedInts(arrays, f"{name}.low")
        self._high = BitVector(arrays, f"{name}.high")
        self._last = int(arrays[f"{name}.last"][0])

    @staticmethod
    def encode(name: str, values: np.ndarray) -> Arrays:
        width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        high = np.zeros((int(values[-1]) >> width) + len(values) + 3, bool)
        high[(values >> width) + np.arange(1, len(values) + 1)] = True
        low = PackedInts.encode(f"{name}.low", values, width)
        return {
            **low,
            **BitVector.encode(f"{name}.high", high),
            f"{name}.last": values[-1:].copy(),
        }

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._high.select(1, indices) - indices - 1
        ) << self._low.width | self._low[indices]

    def neighbours(self, indices: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the elements at `indices` and `indices + 1`."""
        positions = self._high.select_two(1, indices)
        return tuple(
            (p - i - 1) << self._low.width | self._low[i]
            for p, i in zip(positions, (indices, indices + 1))
        )

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        values = np.minimum(values, self._last + 1)
        buckets = values >> self._low.width
        low_bits = values & (1 << self._low.width) - 1
        start_positions, end_positions = self._high.select_two(0, buckets)
        indices = start_positions - buckets
        ends = end_positions - buckets - 1
        # Binary search the buckets with multiple elements until each query has one candidate left.
        active_idx = np.flatnonzero(ends - indices > 1)
        sizes = (ends - indices)[active_idx]
        while len(active_idx):
            half_sizes = sizes >> 1
            starts = indices[active_idx]
            indices[active_idx] = starts + half_sizes * (
                self._low[starts + half_sizes - 1] < low_bits[active_idx]
            )
            sizes -= half_sizes
            active_idx = active_idx.compress(sizes > 1)
            sizes = sizes.compress(sizes > 1)
        candidates = self._low[indices]
        is_nonempty = indices < ends
        return indices + (is_nonempty & (candidates < low_bits)), is_nonempty & (
            candidates == low_bits
        )
