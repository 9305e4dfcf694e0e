"""A byte-level BPE codec: pre-tokenisation, byte-pair merging and decoding."""

import base64
import heapq
import os
import re
from collections.abc import Sequence
from functools import cache, cached_property, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from shoptrail.llm.batches import to_list_array, flatten_lists, sizes_to_offsets

# GPT-2 style pre-tokenisation: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pattern has no lookbehind and reads fewer than this many characters past a pre-token's end.
LOOKAHEAD = 4

_UNICODE_PLANES = 17
_NO_MERGE = 2**31 - 1
# Longer pre-tokens are merged one at a time with a heap, which avoids quadratic work.
_MAX_VECTORIZED_BYTES = 48


def read_vocabulary_file(filename: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver needs the file, since its contents are serialised with the tasks.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()


def pre_tokens(text: str) -> list[str]:
    """Split text losslessly into pre-tokens, which are encoded independently."""
    is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
    return _compile_split_pattern(1 if is_bmp_only else _UNICODE_PLANES).findall(text)


def pre_token_at(text: str, position: int) -> str:
    return _compile_split_pattern(_UNICODE_PLANES).match(text, position).group()


@cache
def _compile_split_pattern(num_planes: int) -> re.Pattern:
    """Compile the split pattern with explicit ranges for the first ``num_planes`` Unicode planes.

    Each Unicode version adds letters, so the character classes are derived from tiktoken. Ranges in
    the Basic Multilingual Plane compile to lookup tables, while higher ones are tried one by one.
    """
    characters = (
        np.arange(num_planes << 16, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    letter, number, space = (
        _char_class_ranges(name, characters) for name in (r"\p{L}", r"\p{N}", r"\s")
    )
    expansions = {
        r"[^\s\p{L}\p{N}]": f"[^{space}{letter}{number}]",
        r"\p{L}": f"[{letter}]",
        r"\p{N}": f"[{number}]",
        r"\s": f"[{space}]",
        r"\S": f"[^{space}]",
    }
    class_pattern = "|".join(map(re.escape, expansions))
    return re.compile(
        re.sub(class_pattern, lambda match: expansions[match.group()], SPLIT_PATTERN)
    )


def _char_class_ranges(char_class: str, characters: str) -> str:
    """Return tiktoken's matches for a class in sorted ``characters``, as ranges like ``A-Za-z``."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # An encoding skips any text that its pattern doesn't match.
    encoding = tiktoken.Encoding(
        char_class, pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.fromiter(
        map(ord, bytes(encoding.encode_ordinary(characters)).decode()), np.int64
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


class BytePairCodec:
    """BPE encoder and decoder built from a rank file with one base64 token and rank per line."""

    def __init__(self, rank_file: bytes):
        self._rank_file = rank_file

    def __reduce__(self):
        return _get_cached_codec, (self._rank_file,)

    def encode(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and offsets per pre-token. Duplicates are encoded once."""
        dict_array = pa.array(pieces, pa.string()).cast(pa.binary()).dictionary_encode()
        return flatten_lists(
            self._merge_all(dict_array.dictionary).take(dict_array.indices)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to raw bytes. Out-of-vocabulary ids raise an error."""
        ids, offsets = flatten_lists(id_lists)
        return pc.binary_join(to_list_array(self._tokens.take(ids), offsets), b"")

    def _merge_all(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Apply vectorised BPE merges, batching pre-tokens by their remaining token count."""
        piece_bytes = pieces.to_pylist()
        sizes = pc.binary_length(pieces).to_numpy().copy()
        offsets = sizes_to_offsets(sizes)
        byte_ids = self._byte_ids[np.frombuffer(b"".join(piece_bytes), np.uint8)]
        # Each pre-token's ids are written at the start of its byte range.
        merged = np.full(offsets[-1], -1, np.int32)
        merged[offsets[:-1]] = (
            pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        )
        sizes[merged[offsets[:-1]] >= 0] = 0
        for long_index in np.flatnonzero(sizes > _MAX_VECTORIZED_BYTES):
            piece_ids = self._merge_one(piece_bytes[long_index])
            merged[offsets[long_index] : offsets[long_index] + len(piece_ids)] = (
                piece_ids
            )

        starts = np.empty((0, 1), np.int64)
        ids = np.empty((0, _MAX_VECTORIZED_BYTES), np.int64)
        for size in range(_MAX_VECTORIZED_BYTES, 1, -1):
            columns = np.arange(size)
            new_starts = offsets[:-1][sizes == size, None]
            starts = np.vstack([starts, new_starts])
            ids = np.vstack([ids, byte_ids[new_starts + columns]])
            ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
            merge_pos = ranks.argmin(axis=1, keepdims=True)
            min_rank = np.take_along_axis(ranks, merge_pos, axis=1)
            done = min_rank[:, 0] == _NO_MERGE
            merged[starts[done] + columns] = ids[done]
            ids = np.where(columns[:-1] < merge_pos, ids[:, :-1], ids[:, 1:])
            np.put_along_axis(ids, merge_pos, min_rank, axis=1)
            starts, ids = starts[~done], ids[~done]
        merged[starts] = ids
        return to_list_array(
            merged[merged >= 0], sizes_to_offsets(merged >= 0)[offsets]
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self._pairs
        return ranks[pairs.get_indexer((left << 32 | right).ravel())].reshape(
            left.shape
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = map(bytes.split, self._rank_file.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self._ranks[bytes([byte])] for byte in range(256)])

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """Mergeable token pairs and their ranks. The last rank is a sentinel for lookup misses."""
        ranks = self._ranks
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return pd.Index(list(pairs), np.int64), np.array([*pairs.values(), _NO_MERGE])

    def _merge_one(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no merges remain."""
        size, ranks, heap = len(piece), self._ranks, []
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))

        def push_candidate(start: int) -> None:
            stop = next_start[next_start[start]]
            if stop <= size and (rank := ranks.get(piece[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, stop))

        for start in range(size - 1):
            push_candidate(start)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = next_start[start]
            if middle and next_start[middle] == stop:
                next_start[start], next_start[middle], prev_start[stop] = stop, 0, start
                push_candidate(start)
                if start:
                    push_candidate(prev_start[start])
        return [
            ranks[piece[start:stop]]
            for start, stop in enumerate(next_start[:size])
            if stop
        ]


@lru_cache(maxsize=2)
def _get_cached_codec(rank_file: bytes) -> BytePairCodec:
    """Return a cached codec, so lookup tables are built once per Python worker, not per task."""
    return BytePairCodec(rank_file)
