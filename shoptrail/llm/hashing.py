"""Vectorized 64-bit hashing of words and sliding word windows over batches of texts."""

from collections.abc import Sequence

import numpy as np

from shoptrail.llm.batches import sizes_to_offsets, segment_positions

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_range_index(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each hash to one of ``n_ranges`` equal-width ranges, preserving sort order."""
    return ((hashes >> 32) * np.uint64(n_ranges) >> 32).view(np.int64)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the word hashes and each text's offset into them."""
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, stops = boundaries[0::2], boundaries[1::2]

    # Read each word in 8-byte chunks, shifting out any bytes past the end of the word.
    chunk_counts = (stops - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * segment_positions(chunk_counts)
    remaining_bytes = (np.repeat(stops, chunk_counts) - chunk_starts).view(np.uint64)
    chunks = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))[chunk_starts]
    chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    prefix_sums = np.cumsum(mix64(mix64(chunks) + remaining_bytes))[
        sizes_to_offsets(chunk_counts)[1:] - 1
    ]

    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    return np.diff(prefix_sums, prepend=np.uint64(0)), np.searchsorted(
        starts, text_starts
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        hashes = mix64(
            hashes[:-step] * _GAMMA + hashes[step:] + np.uint64(current_width)
        )
    return hashes
