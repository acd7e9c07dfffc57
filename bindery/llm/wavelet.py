"""Wavelet matrix for storing and querying a shard's tokens.

Plane 0 holds the most significant bit of every symbol. For each subsequent plane, the symbols are
stably partitioned by the previous bit, zeros first. A position therefore maps to the next plane by
counting bits (rank), and back by finding the n-th bit (select).
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from bindery.llm.batches import sizes_to_offsets

_ONE = np.uint64(1)


def _popcount_below(words: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words & ((_ONE << bit_offsets.astype(np.uint64)) - _ONE))


class BitPlane:
    """A bit vector of ``size`` bits packed into 64-bit words. All queries are vectorized."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size

    @cached_property
    def _ones_before_word(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))

    @property
    def zeros(self) -> int:
        """The number of 0 bits."""
        return self.size - int(self._ones_before_word[-1])

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        packed = self.words.view(np.uint8)
        return np.unpackbits(packed, count=self.size, bitorder="little").view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions`` as a boolean array."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & _ONE == _ONE

    def rank(self, bit: bool | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        word_idx = positions >> 6
        ones = self._ones_before_word[word_idx] + _popcount_below(
            self.words[word_idx], positions & 63
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        word_ranks = self._ones_before_word
        if not bit:
            word_ranks = 64 * np.arange(len(word_ranks)) - word_ranks
        word_idx = np.searchsorted(word_ranks, ranks, side="right") - 1
        words = self.words[word_idx] if bit else ~self.words[word_idx]
        bit_offsets = np.zeros_like(word_idx)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offsets += step * (
                _popcount_below(words, bit_offsets + step)
                <= ranks - word_ranks[word_idx]
            )
        return 64 * word_idx + bit_offsets


class WaveletMatrix:
    """A sequence of ``size`` token ids, stored as bit planes of their indices in ``alphabet``."""

    def __init__(self, alphabet: np.ndarray, planes: bytes | memoryview, size: int):
        self.alphabet = alphabet
        self.planes = planes
        self.size = size
        plane_words = np.frombuffer(planes, "<u8").reshape(-1, size // 64 + 1)
        self._levels = [BitPlane(words, size) for words in plane_words]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        """Build a matrix with frequent ids first in the alphabet, for sparse, compressible upper planes."""
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols = token_to_symbol[tokens]

        depth = max(1, (len(alphabet) - 1).bit_length())
        planes = np.zeros((depth, 8 * (len(tokens) // 64 + 1)), np.uint8)
        for plane, shift in zip(planes, reversed(range(depth))):
            bits = symbols & (1 << shift) != 0
            plane[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(alphabet.astype(np.int32), planes.tobytes(), len(tokens))

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's stable partition."""
        symbols = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self._levels)):
            bits, partitioned = plane.unpack(), symbols.copy()
            symbols[np.flatnonzero(~bits)] = partitioned[: plane.zeros]
            symbols[np.flatnonzero(bits)] = partitioned[plane.zeros :] | (1 << shift)
        return self.alphabet[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``."""
        symbols = np.zeros_like(positions)
        for plane in self._levels:
            bits = plane.bits_at(positions)
            symbols = 2 * symbols + bits
            positions = plane.rank(bits, positions) + bits * plane.zeros
        return self.alphabet[symbols]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        path = self._path(token)
        bounds = np.append(0, positions)
        for plane, bit in path:
            bounds = plane.rank(bit, bounds) + bit * plane.zeros
        return bounds[1:] - bounds[0] if path else np.zeros_like(positions)

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        path = self._path(token)
        bounds = np.array([0, self.size if path else 0])
        for plane, bit in path:
            bounds = plane.rank(bit, bounds) + bit * plane.zeros
        positions = np.arange(*bounds)
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, bool]]:
        """Return the token's ``(plane, bit)`` pairs, or an empty list if it does not occur."""
        return [
            (plane, bool(symbol >> shift & 1))
            for symbol in np.flatnonzero(self.alphabet == token)
            for plane, shift in zip(self._levels, reversed(range(len(self._levels))))
        ]
