"""Wavelet matrix: a sequence of ids stored as bit-planes that support access, rank and select.

Plane 0 holds the most significant bit of every id. Each subsequent plane holds the next bit, after
a stable partition of the ids by the previous bit, zeros first. See Claude, Navarro and Ordonez,
"The wavelet matrix", 2015.
"""

from collections.abc import Iterator

import numpy as np

from shoptrail.llm.batches import sizes_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Sized so that a chunk's index array fits in the CPU cache.
_CHUNK_SIZE = 2**16


def _popcount_low_bits(words: np.ndarray, n_bits: np.ndarray) -> np.ndarray:
    """Count the set bits among the lowest ``n_bits`` (0 to 64) of each word."""
    return np.bitwise_count(
        words & ((np.uint64(1) << n_bits.astype(np.uint64)) - np.uint64(1))
    )


def _stable_partition_positions(bits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the positions of all zeros, then all ones, as (chunk start, indices within chunk)."""
    for mask in (~bits, bits):
        for start in range(0, len(bits) + 1, _CHUNK_SIZE):
            yield start, np.flatnonzero(mask[start : start + _CHUNK_SIZE])


class _BitPlane:
    """Bit vector supporting rank and select through a cumulative popcount per 512-bit block."""

    def __init__(self, words: np.ndarray, length: int):
        self.words = words
        self._blocks = words.reshape(-1, _BLOCK_WORDS)
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))
        self.zeros = length - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.words.view(np.uint8)[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        n_bits = np.clip(bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ones = _popcount_low_bits(self._blocks[block_indices], n_bits).sum(
            axis=1, dtype=np.int64
        )
        return self._ones_before[block_indices] + ones

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        positions = _BLOCK_BITS * (np.searchsorted(block_ranks, ranks, "right") - 1)
        step = _BLOCK_BITS
        while step := step // 2:
            ones = self.rank(positions + step)
            positions += step * ((ones if bit else positions + step - ones) <= ranks)
        return positions

    def follow(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, into its zero or one partition according to ``bits``."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    def __init__(self, data: bytes | memoryview, length: int):
        """Load a matrix of ``length`` ids from the output of ``serialise``."""
        self.length = length
        plane_words = np.frombuffer(data, "<u8").reshape(
            -1, self._plane_bytes(length) // 8
        )
        self._planes = [_BitPlane(words, length) for words in plane_words]

    @staticmethod
    def _plane_bytes(length: int) -> int:
        return (length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8

    @classmethod
    def serialise(cls, ids: np.ndarray) -> bytes:
        """Serialise non-negative ids as bit-planes, one per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = np.zeros((max_id.bit_length(), cls._plane_bytes(len(ids))), np.uint8)
        for shift, plane in zip(reversed(range(len(planes))), planes):
            bits = ids & (1 << shift) != 0
            plane[: (len(ids) + 7) // 8] = np.packbits(bits, bitorder="little")
            ids = np.concatenate(
                [
                    ids[start:].take(indices)
                    for start, indices in _stable_partition_positions(bits)
                ]
            )
        return planes.tobytes()

    def ids(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable partitions, last plane first."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self._planes) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = np.unpackbits(
                plane.words.view(np.uint8), count=self.length, bitorder="little"
            )
            partitioned, ids = ids, np.empty_like(ids)
            partitioned[plane.zeros :] |= 1 << shift
            for start, indices in _stable_partition_positions(bits.view(bool)):
                ids[start:][indices], partitioned = (
                    partitioned[: len(indices)],
                    partitioned[len(indices) :],
                )
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.at(positions)
            ids = ids << 1 | bits
            positions = plane.follow(bits, positions)
        return ids

    def count(self, ids: np.ndarray, before: int | None = None) -> np.ndarray:
        """Count the occurrences of each id, optionally only those before a position."""
        stop = self.length if before is None else before
        in_range = ids >> len(self._planes) == 0
        return (self._descend(ids, stop) - self._descend(ids, 0)) * in_range

    def occurrences(self, token_id: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``token_id`` with the given zero-based ranks."""
        positions = self._descend(np.array([token_id]), 0) + ranks
        for shift, plane in enumerate(reversed(self._planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, ids: np.ndarray, position: int) -> np.ndarray:
        positions = np.full(len(ids), position)
        for shift, plane in zip(reversed(range(len(self._planes))), self._planes):
            positions = plane.follow(ids >> shift & 1, positions)
        return positions
