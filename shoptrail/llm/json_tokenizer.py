"""Fast batch encoding with a tokenizer from the ``tokenizers`` library."""

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoptrail.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    sizes_to_offsets,
)

_PIECES_PER_CALL = 1024
# Maximum total size of the distinct pieces whose token ids a worker caches.
_CACHE_BYTES = 12 * 2**20


def _guaranteed_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where byte-level pre-tokenization must start a new piece.

    The mask has one entry per byte, plus one for the end. A boundary is a space or line feed after
    a non-whitespace character, or a comma or period after a letter. Only characters that can be
    classified unambiguously from one or two bytes are considered.
    """
    previous, current = data[:-1], data[1:]
    after_visible = (previous > 0x20) & (previous < 0x7F)
    after_letter = (previous | 0x20 >= ord("a")) & (previous | 0x20 <= ord("z"))
    # U+00C0 to U+07FF contain no whitespace, and U+00C0 to U+00FF only letters and two math symbols.
    after_visible[1:] |= (previous[:-1] >= 0xC3) & (previous[:-1] <= 0xDF)
    after_letter[1:] |= (previous[:-1] == 0xC3) & (previous[1:] | 0x20 != 0xB7)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary[1:-1] |= after_letter & ((current == ord(",")) | (current == ord(".")))
    return is_boundary


class JsonTokenizer:
    """Wraps a ``tokenizer.json``, encoding without truncation, padding or adding special tokens.

    As in the library, a special token's string inside a text is encoded as that token, unless
    ``specials_are_text`` is set. For plain byte-level BPE, only uncached words go to the library.
    """

    def __init__(self, definition: bytes, specials_are_text: bool = False):
        self._arguments = definition, specials_are_text
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = specials_are_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def __reduce__(self):
        return _get_cached_tokenizer, self._arguments

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning the concatenated token ids and each text's offset."""
        if self._token_bytes is None:
            ids_per_text = [self._ids(text.decode(), False) for text in texts]
            return np.fromiter(chain(*ids_per_text), np.int32), sizes_to_offsets(
                list(map(len, ids_per_text))
            )

        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = sizes_to_offsets(list(map(len, texts)))
        is_boundary = _guaranteed_boundaries(data)
        is_boundary[text_starts] = True
        piece_starts = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, piece_starts).dictionary_encode()
        ids, offsets = flatten_lists(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return ids, offsets[np.searchsorted(piece_starts, text_starts)]

    def _recall(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of distinct pieces, encoding only cache misses.

        Entries are never evicted, since the pieces seen first tend to be the most frequent.
        """
        piece_indices = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        ids = pa.concat_arrays([self._known_ids, self._encode_new(misses)])
        if self._known.nbytes + misses.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        return ids.take(cache_indices)

    def _encode_new(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode pieces in batches, using token byte lengths to find where each piece's ids start."""
        words = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            words[i : i + _PIECES_PER_CALL]
            for i in range(0, len(words), _PIECES_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(self._ids(batch, True) for batch in batches), np.int32
        )
        piece_starts = sizes_to_offsets(pc.binary_length(pieces).to_numpy())
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), piece_starts)
        )

    def _ids(self, text: str | list[str], is_pretokenized: bool) -> list[int]:
        encode = self._tokenizer.encode_batch_fast
        return encode(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )[0].ids


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length, or None if splitting at ``_guaranteed_boundaries`` is unsafe."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain_byte_level = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
    contents = {
        token["id"]: np.frombuffer(token["content"].encode(), np.uint8)
        for token in added_tokens
    }
    if not is_plain_byte_level or any(
        _guaranteed_boundaries(content).any() for content in contents.values()
    ):
        return None
    # A byte-level vocabulary represents each byte as one character.
    sizes = {
        token_id: len(token) for token, token_id in definition["model"]["vocab"].items()
    }
    sizes |= {token_id: len(content) for token_id, content in contents.items()}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


@lru_cache(maxsize=2)
def _get_cached_tokenizer(definition: bytes, specials_are_text: bool) -> JsonTokenizer:
    """Return this Python worker's tokenizer, single-threaded as Spark already keeps the cores busy."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return JsonTokenizer(definition, specials_are_text)
