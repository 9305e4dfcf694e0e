"""Byte-level BPE encoding of documents in overlapping chunks, and decoding.

The chunks of a long text are pre-tokenised independently by different tasks. A scan that starts in
the middle of a pre-token quickly resynchronises with a full-text scan, so adjacent chunks are
merged at the first boundary they share in their overlap, and the pre-tokens are then encoded.
A text that fits in one chunk needs no merging and isn't shuffled.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName
from shoptrail.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    map_batches,
    sizes_to_offsets,
)
from shoptrail.llm.byte_pairs import LOOKAHEAD, BytePairCodec, pre_tokens
from shoptrail.llm.expressions import to_valid_utf8

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_CHUNK_SCHEMA = "doc_id long, variant long, start long, text string"


def encode(
    documents: DataFrame,
    codec: BytePairCodec,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
    with_decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, identical to encoding without chunking.

    Null and empty texts produce no tokens, special-token strings are treated as ordinary text, and
    malformed UTF-8 is read as U+FFFD. Null ids and duplicate rows are preserved; other columns are
    dropped. ``with_decoded`` adds a ``decoded`` bytes column without the second Python worker that
    a separate ``decode`` call needs.
    """
    if chunk_chars < 1 or overlap_chars < LOOKAHEAD:
        raise ValueError(
            f"Chunks need a character, and an overlap of at least {LOOKAHEAD}."
        )

    def build_output(doc_ids: pa.Array, token_ids: pa.ListArray) -> dict:
        decoded = {"decoded": codec.decode(token_ids)} if with_decoded else {}
        return {"doc_id": doc_ids, "token_ids": token_ids, **decoded}

    def encode_pre_tokens(pieces_per_doc: Iterable[list[str]]) -> pa.ListArray:
        pieces, doc_offsets = [], [0]
        for doc_pieces in pieces_per_doc:
            pieces += doc_pieces
            doc_offsets.append(len(pieces))
        token_ids, offsets = codec.encode(pieces)
        return to_list_array(token_ids, offsets[doc_offsets])

    def encode_unchunked(batch: pa.RecordBatch) -> dict:
        return build_output(
            batch["doc_id"],
            encode_pre_tokens(map(pre_tokens, batch["text"].to_pylist())),
        )

    def split_into_chunks(batch: pa.RecordBatch) -> dict:
        chunks = [
            (row_index, start, text[start : start + chunk_chars + overlap_chars])
            for row_index, text in enumerate(batch["text"].to_pylist())
            for start in range(0, len(text) - overlap_chars, chunk_chars)
        ]
        row_index, start, text = map(pa.array, zip(*chunks))
        keys = {name: batch[name].take(row_index) for name in ("doc_id", "variant")}
        return keys | {"start": start, "text": text}

    def add_pre_token_sizes(batch: pa.RecordBatch) -> dict:
        sizes = [_pre_token_lengths(text) for text in batch["text"].to_pylist()]
        columns = dict(zip(batch.column_names, batch.columns))
        return columns | {"sizes": pa.array(sizes, pa.list_(pa.int32()))}

    def encode_chunked(batch: pa.RecordBatch) -> dict:
        token_ids = encode_pre_tokens(
            _merge_chunk_pre_tokens(chunks.values) for chunks in batch["chunks"]
        )
        row_indices = np.repeat(np.arange(len(token_ids)), batch["copies"].to_numpy())
        return build_output(
            batch["doc_id"].take(row_indices), token_ids.take(row_indices)
        )

    texts = documents.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    is_long = F.length("text") > chunk_chars + overlap_chars
    long_texts = texts.filter(is_long).withColumn("variant", F.xxhash64("text"))
    chunks = map_batches(long_texts, split_into_chunks, _CHUNK_SCHEMA).repartition(
        "doc_id", "variant", "start"
    )
    chunks_by_doc = (
        map_batches(chunks, add_pre_token_sizes, f"{_CHUNK_SCHEMA}, sizes array<int>")
        .groupBy("doc_id", "variant")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "text", "sizes"))).alias(
                "chunks"
            ),
            F.count_if(F.col("start") == 0).alias("copies"),
        )
    )
    schema = f"{_ENCODED_SCHEMA}, decoded binary" if with_decoded else _ENCODED_SCHEMA
    encoded_short_texts = map_batches(texts.filter(~is_long), encode_unchunked, schema)
    return encoded_short_texts.union(map_batches(chunks_by_doc, encode_chunked, schema))


def _pre_token_lengths(text: str) -> np.ndarray:
    return np.fromiter(map(len, pre_tokens(text)), np.int32)


def _merge_chunk_pre_tokens(chunks: pa.StructArray) -> list[str]:
    """Merge the pre-tokens of ordered, overlapping chunks into those of the full text."""
    starts = chunks.field("start").to_pylist()
    texts = chunks.field("text").to_pylist()
    chunk_bounds = [
        start + sizes_to_offsets(sizes.values.to_numpy())
        for start, sizes in zip(starts, chunks.field("sizes"))
    ]
    trimmed_texts = (
        text[: stop - start] for text, (start, stop) in zip(texts, pairwise(starts))
    )
    full_text = "".join(trimmed_texts) + texts[-1]
    stops = [start + len(text) for start, text in zip(starts, texts)]

    merged_bounds = []
    current_bounds = chunk_bounds[0]
    for (stop, next_stop), next_bounds in zip(pairwise(stops), chunk_bounds[1:]):
        stable_bounds = current_bounds[current_bounds <= stop - LOOKAHEAD]
        shared_bounds = np.intersect1d(stable_bounds, next_bounds, assume_unique=True)
        if len(shared_bounds):
            merge_point = shared_bounds[0]
        else:
            # One pre-token spans the overlap, so rescan the next chunk from that pre-token's start.
            merge_point = stable_bounds[-1]
            next_bounds = merge_point + sizes_to_offsets(
                _pre_token_lengths(full_text[merge_point:next_stop])
            )
        merged_bounds.append(current_bounds[current_bounds < merge_point])
        current_bounds = next_bounds[next_bounds >= merge_point]
    boundaries = np.concatenate([*merged_bounds, current_bounds]).tolist()
    return [full_text[start:stop] for start, stop in pairwise(boundaries)]


def decode(token_ids: ColumnOrName, codec: BytePairCodec) -> Column:
    """Decode token ids to their concatenated raw bytes. A null array produces empty bytes.

    A token may hold part of a character, so only a whole document is guaranteed to be valid UTF-8.
    """

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return decode_ids(token_ids)


def to_little_endian_bytes(token_ids: ColumnOrName) -> Column:
    """Pack token ids as little-endian uint32 values. A null array produces empty bytes."""

    @F.arrow_udf("binary")
    def pack_ids(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        return to_binary_array(ids.astype("<u4"), offsets * 4)

    return pack_ids(token_ids)
