"""Compressed integer sequences that support vectorised lookups without decompression.

Each sequence is a flat array of 64-bit words, so it can be stored as a section of a memory-mapped file.
"""

import numpy as np

# Lookup table for the position of the n-th set bit in each byte value.
_SELECT_IN_BYTE = np.argsort(
    np.unpackbits(~np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    axis=1,
    kind="stable",
).ravel()


class PackedInts:
    """Bit-packed non-negative integers below 2**57, stored at the bit width of the largest value."""

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        width = int(values.max(initial=0)).bit_length() if width is None else width
        words = np.zeros(len(values) * width // 64 + 3, np.uint64)
        words[0] = width
        bit_offsets = np.arange(len(values)) * width
        word_idx = (bit_offsets >> 6) + 1
        shifts = (bit_offsets & 63).view(np.uint64)
        unsigned = values.astype(np.uint64)
        np.add.at(words, word_idx, unsigned << shifts)
        np.add.at(words, word_idx + 1, unsigned >> 1 >> (63 - shifts))
        return words

    def __init__(self, words: np.ndarray):
        self.width = int(words[0])
        self._from_byte = np.ndarray(
            8 * len(words) - 15, "<i8", words, offset=8, strides=1
        )

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self.width
        return (self._from_byte[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )


class EliasFano:
    """Elias-Fano encoding of a non-decreasing sequence of n values up to u, using about log2(u / n) + 4 bits per value.

    The low bits of each value are bit-packed. The high bits are unary-coded in a bit vector, with a one for each value
    and a zero for each increment. A rank directory stores the number of ones and zeros before each word, to support
    select queries on either (Vigna, WSDM 2013).
    """

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = (max_value // max(count, 1)).bit_length()
        bits = np.zeros(((max_value >> low_width) + count + 2) // 64 * 64 + 64, bool)
        bits[(values >> low_width) + np.arange(count)] = True
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        ones_before = np.cumsum(
            np.bitwise_count(high), dtype=np.int64
        ) - np.bitwise_count(high)
        directory = np.concatenate(
            [ones_before, 64 * np.arange(len(high)) - ones_before]
        ).astype(np.uint32)
        low = PackedInts.encode(values & ((1 << low_width) - 1), low_width)
        return np.concatenate(
            [
                np.array([count, max_value, len(high)], np.uint64),
                high,
                directory.view(np.uint64),
                low,
            ]
        )

    def __init__(self, words: np.ndarray):
        self._count, self._largest, size = words[:3].tolist()
        self._high = words[3 : 3 + size]
        self._low = PackedInts(words[3 + 2 * size :])
        self._ones_before, self._zeros_before = (
            words[3 + size : 3 + 2 * size].view(np.uint32).reshape(2, size)
        )

    def __len__(self) -> int:
        return self._count

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the bit position of the one (or zero, if ``ones`` is false) with each zero-based rank."""
        directory = self._ones_before if ones else self._zeros_before
        ranks = ranks.astype(np.uint32)
        word_idx = np.searchsorted(directory, ranks, side="right") - 1
        words = self._high.take(word_idx) if ones else ~self._high.take(word_idx)
        remaining = (ranks - directory.take(word_idx)).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_width, dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
            lower_popcount = np.bitwise_count(words.astype(dtype))
            in_upper_half = (remaining >= lower_popcount).view(np.uint8)
            words = (words >> (in_upper_half * half_width)).astype(dtype)
            remaining -= lower_popcount * in_upper_half
            bit_offsets += in_upper_half * half_width
        return (
            64 * word_idx
            + bit_offsets
            + _SELECT_IN_BYTE.take(words.astype(np.intp) << 3 | remaining)
        )

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return (
            self._select(indexes, ones=True) - indexes
        ) << self._low.width | self._low[indexes]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (the length if there is none) and an exact-match mask."""
        targets = np.minimum(targets, self._largest + 1)
        high_bits = targets >> self._low.width
        low_bits = targets & ((1 << self._low.width) - 1)
        # Values that share the target's high bits lie between two zeros, so binary search their sorted low bits.
        ends = self._select(high_bits, ones=False) - high_bits
        starts = (
            self._select(np.maximum(high_bits, 1) - 1, ones=False) - high_bits + 1
        ) * (high_bits > 0)
        active = np.flatnonzero(starts < ends)
        start, end, target_low = starts[active], ends[active], low_bits[active]
        while len(active):
            mid = (start + end) >> 1
            is_below = self._low[mid] < target_low
            start, end = np.where(is_below, mid + 1, start), np.where(
                is_below, end, mid
            )
            starts[active] = start
            unresolved = np.flatnonzero(start < end)
            active, start, end, target_low = (
                column.take(unresolved) for column in (active, start, end, target_low)
            )
        return starts, (starts < ends) & (self._low[starts] == low_bits)
