"""Score documents by cross-entropy difference between a target and a background language model.

Implements Moore and Lewis, "Intelligent selection of language model training data", 2010. The two
n-gram models share the same vocabulary, order and smoothing. Background counts are scaled to the
target size, so the corpus does not need to be sampled.

N-gram counts stay distributed. Each block of documents pre-aggregates its counts and shuffles them
to hash buckets, which sum them and return the global totals. A frequent n-gram therefore costs one
record per block, regardless of how many documents contain it.

The vocabulary is also distributed. The most frequent words are broadcast and assigned compact ids
to keep shuffles small. Each block looks up its remaining words in the hash-partitioned vocabulary.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import or_zero
from shoptrail.llm.batches import (
    to_binary_array,
    map_batches,
    sizes_to_offsets,
    pack_records,
    unpack_records,
)
from shoptrail.llm.expressions import to_utf8_bytes
from shoptrail.llm.frames import StagingArea, keep
from shoptrail.llm.hashing import mix64, hash_range_index, word_hashes

_ID_BITS = 21
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
# Minimum number of occurrences in the target for a word to be included in the vocabulary.
_MIN_COUNT = 2
# Maximum number of words that get a compact id. Affects performance only, not the scores.
_BROADCAST_WORDS = 2**20
# Flags a key as hashed. Three bit-packed compact ids leave this bit unused.
_HASHED_FLAG = np.uint64(1 << 63)
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_ID, _WORD = np.dtype("<u4"), np.dtype("<i8")
_COUNTS_DTYPE = np.dtype([("gram", "<u8"), ("background", "<u4"), ("target", "<u4")])
_TOTALS_DTYPE = np.dtype([("background", "<u8"), ("target", "<u8")])
_MESSAGE_SCHEMA = "block long, bucket long, data binary"


def cross_entropy_difference(
    documents: DataFrame,
    in_target: Column,
    order: int = 2,
    prior_weight: float = 1000.0,
    block_tokens: int = 500_000,
) -> DataFrame:
    """Return ``doc_id, in_target, n_tokens, target_loss, background_loss, score`` for each row.

    The target model is trained on rows where ``in_target`` is true, and the background model on all
    rows. Losses are in bits per token and ``score`` is their difference; lower means more similar
    to the target. Scoring is leave-one-out: a row's own counts are excluded, but those of its
    duplicates are not.

    Tokens are the lowercased words plus an end-of-document token, so null or empty text has one
    token. Words occurring fewer than twice in the target map to a single unknown token, regardless
    of the target size. Each order is smoothed towards the next lower order with ``prior_weight``
    pseudo-counts. All scores are 0 if the target is empty. Null ids and duplicate rows are
    preserved; other columns are dropped.
    """
    if not 1 <= order <= 64 // _ID_BITS or prior_weight <= 0:
        raise ValueError("The order must be 1, 2 or 3 and the prior weight positive.")
    input_df = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(in_target, F.lit(False)).alias("in_target"),
        to_utf8_bytes("text").alias("text"),
    )
    with StagingArea(documents.sparkSession) as staging:
        vocabulary = _build_vocabulary(input_df.filter("in_target"), staging)
        n_words, total_count = vocabulary.agg(
            F.count("*"), or_zero(F.sum("count"))
        ).first()
        frequent_words = vocabulary.filter(
            F.col("count") >= total_count / _BROADCAST_WORDS
        )
        encoded_df = staging.stage(_encode(input_df, frequent_words), "word-ids")
        token_count = F.expr("octet_length(tokens) div 4")
        background_size, target_size = encoded_df.agg(
            or_zero(F.sum(token_count)),
            or_zero(F.sum(F.when(F.col("in_target"), token_count))),
        ).first()
        n_blocks = math.ceil(background_size / block_tokens) or 1
        n_ids = _FIRST_WORD - 1 + n_words
        models = _ModelParams(
            order, prior_weight, n_ids, background_size, target_size, n_blocks
        )

        block_id = F.pmod(F.xxhash64("doc_id", "tokens", "rare"), F.lit(n_blocks))
        encoded_df = encoded_df.withColumn("block", block_id)
        known_words = staging.stage(
            _look_up_rare_words(encoded_df, vocabulary, n_blocks), "known-words"
        )
        by_block = encoded_df.groupBy("block")
        totals = (
            by_block.cogroup(known_words.groupBy("block"))
            .applyInArrow(
                lambda docs, words: models.count(docs, words), _MESSAGE_SCHEMA
            )
            .groupBy("bucket")
            .applyInArrow(_sum_ngram_counts, _MESSAGE_SCHEMA)
        )
        responses_df = staging.stage(totals, "totals").unionByName(
            known_words, allowMissingColumns=True
        )
        losses = by_block.cogroup(responses_df.groupBy("block")).applyInArrow(
            lambda docs, responses: models.score(docs, responses),
            "doc_id long, in_target boolean, n_tokens long, target_loss double, "
            "background_loss double",
        )
        score = F.col("target_loss") - F.col("background_loss")
        return keep(losses.withColumn("score", score), "cross-entropies")


def _hash_batch_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = [text.translate(_NORMALIZATION_TABLE) for text in batch["text"].to_pylist()]
    hashes, offsets = word_hashes(texts)
    return hashes.view(np.int64), offsets


def _build_vocabulary(target_df: DataFrame, staging: StagingArea) -> DataFrame:
    """Build the shared vocabulary: each hashed ``word`` and its ``count`` in the target."""

    def count_words(batch: pa.RecordBatch) -> dict:
        return dict(
            zip(
                ("word", "count"),
                np.unique(_hash_batch_words(batch)[0], return_counts=True),
            )
        )

    counts = map_batches(target_df, count_words, "word long, count long").groupBy(
        "word"
    )
    counts = counts.agg(F.sum("count").alias("count"))
    return staging.stage(counts.filter(F.col("count") >= _MIN_COUNT), "vocabulary")


def _encode(df: DataFrame, frequent_words: DataFrame) -> DataFrame:
    """Encode words as ids in ``tokens``. Infrequent words map to unknown, with hashes in ``rare``."""
    by_count = frequent_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    broadcast_index = df.sparkSession.sparkContext.broadcast(
        pd.Index(by_count["word"].to_numpy())
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        words, offsets = _hash_batch_words(batch)
        indices = broadcast_index.value.get_indexer(words)
        is_rare = indices < 0
        ids = np.where(is_rare, _UNKNOWN, indices + _FIRST_WORD).astype(_ID)
        ids = np.insert(ids, offsets[1:], _BOUNDARY)
        return {
            "doc_id": batch["doc_id"],
            "in_target": batch["in_target"],
            "tokens": pack_records(ids, np.diff(offsets) + 1),
            "rare": to_binary_array(
                words[is_rare], _WORD.itemsize * sizes_to_offsets(is_rare)[offsets]
            ),
        }

    return map_batches(
        df, encode_batch, "doc_id long, in_target boolean, tokens binary, rare binary"
    )


def _rare_words(documents: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(documents["rare"].to_pylist()), _WORD)


def _look_up_rare_words(
    encoded_df: DataFrame, vocabulary: DataFrame, n_buckets: int
) -> DataFrame:
    """Return the in-vocabulary rare words (``known``) of each ``block``, possibly in several rows."""

    def build_requests(documents: pa.Table) -> pa.Table:
        words = pd.unique(_rare_words(documents))
        words = words[np.argsort(words % n_buckets)]
        bucket_ids, sizes = np.unique(words % n_buckets, return_counts=True)
        block_ids = np.full(len(bucket_ids), documents["block"][0].as_py())
        return pa.table(
            {
                "block": block_ids,
                "bucket": bucket_ids,
                "data": pack_records(words, sizes),
            }
        )

    def filter_known_words(requests: pa.Table, bucket_vocabulary: pa.Table) -> pa.Table:
        words, sizes = unpack_records(requests["data"], _WORD)
        is_known = pd.Index(words).isin(bucket_vocabulary["word"].to_numpy())
        sizes = np.diff(sizes_to_offsets(is_known)[sizes_to_offsets(sizes)])
        responses = pa.table(
            {"block": requests["block"], "known": pack_records(words[is_known], sizes)}
        )
        return responses.filter(sizes > 0)

    rare_df = encoded_df.filter(F.octet_length("rare") > 0).select("block", "rare")
    requests = (
        rare_df.groupBy("block")
        .applyInArrow(build_requests, _MESSAGE_SCHEMA)
        .groupBy("bucket")
    )
    words = vocabulary.select("word", F.pmod("word", F.lit(n_buckets)).alias("bucket"))
    by_bucket = requests.cogroup(words.groupBy("bucket"))
    return by_bucket.applyInArrow(filter_known_words, "block long, known binary")


def _word_keys(
    ids: np.ndarray, rare_hashes: np.ndarray, responses: pa.Table
) -> np.ndarray:
    """Return each token's compact id, or its flagged hash if it is an in-vocabulary rare word."""
    keys = ids.astype(np.uint64)
    is_known = pd.Index(rare_hashes).isin(
        unpack_records(responses["known"].drop_null(), _WORD)[0]
    )
    keys[keys == _UNKNOWN] = np.where(
        is_known, rare_hashes.view(np.uint64) | _HASHED_FLAG, _UNKNOWN
    )
    return keys


def _extend_ngram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend n-gram keys by one word, bit-packing compact ids or falling back to a flagged hash."""
    keys = contexts << _ID_BITS | words
    hashed_idx = np.flatnonzero((contexts | words) >= _HASHED_FLAG)
    keys[hashed_idx] = (
        mix64(mix64(contexts[hashed_idx]) + words[hashed_idx]) | _HASHED_FLAG
    )
    return keys


def _sum_ngram_counts(bucket: pa.Table) -> pa.Table:
    """Replace each block's partial n-gram counts with the global totals, preserving order."""
    counts, sizes = unpack_records(bucket["data"], _COUNTS_DTYPE)
    ngram_indices, _ = pd.factorize(counts["gram"])
    totals = np.empty(len(counts), _TOTALS_DTYPE)
    for model in _TOTALS_DTYPE.names:
        totals[model] = np.bincount(ngram_indices, counts[model])[ngram_indices]
    return bucket.drop_columns("data").append_column(
        "data", pack_records(totals, sizes)
    )


class _NgramBlock:
    """N-gram index for one block of documents.

    ``grams`` holds the distinct n-grams of all orders, sorted by ``buckets``. ``places[n - 1]``
    maps each token to the index in ``grams`` of the n-gram ending at that token.
    """

    def __init__(
        self, documents: pa.Table, responses: pa.Table, order: int, n_buckets: int
    ):
        ids, self.sizes = unpack_records(documents["tokens"], _ID)
        self.offsets = sizes_to_offsets(self.sizes)
        self.in_target = np.repeat(documents["in_target"].to_numpy(), self.sizes)
        ngrams = [_word_keys(ids, _rare_words(documents), responses)]
        start_key = 0
        for _ in range(1, order):
            start_key = start_key << _ID_BITS | _BOUNDARY
            ngrams.append(
                _extend_ngram_keys(self.previous(ngrams[-1], start_key), ngrams[0])
            )
        ngram_indices, unique_ngrams = pd.factorize(np.concatenate(ngrams), sort=True)
        bucket_ids = hash_range_index(mix64(unique_ngrams), n_buckets)
        sort_order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable"
        )
        self.grams = unique_ngrams[sort_order]
        self.buckets = bucket_ids[sort_order]
        inverse_order = np.empty_like(sort_order)
        inverse_order[sort_order] = np.arange(len(inverse_order))
        self.places = inverse_order[ngram_indices].reshape(order, -1)

    def previous(self, values: np.ndarray, fill_value: np.ndarray | int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def own_counts(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of each token's n-gram within its own document."""
        doc_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)
        pair_ids, _ = pd.factorize(doc_indices << 32 | ngram_indices)
        return np.bincount(pair_ids)[pair_ids]


@dataclass(frozen=True)
class _ModelParams:
    """Parameters of the target and background models, excluding their n-gram counts."""

    order: int
    prior_weight: float
    vocabulary_size: int
    background_size: int
    target_size: int
    buckets: int

    def count(self, documents: pa.Table, responses: pa.Table) -> pa.Table:
        block = _NgramBlock(documents, responses, self.order, self.buckets)
        counts = np.empty(len(block.grams), _COUNTS_DTYPE)
        counts["gram"] = block.grams
        counts["background"] = np.bincount(block.places.ravel())
        target_indices = block.places[:, block.in_target].ravel()
        counts["target"] = np.bincount(target_indices, minlength=len(counts))
        bucket_ids, sizes = np.unique(block.buckets, return_counts=True)
        block_ids = np.full(len(bucket_ids), documents["block"][0].as_py())
        return pa.table(
            {
                "block": block_ids,
                "bucket": bucket_ids,
                "data": pack_records(counts, sizes),
            }
        )

    def score(self, documents: pa.Table, responses: pa.Table) -> pa.Table:
        block = _NgramBlock(documents, responses, self.order, self.buckets)
        totals, _ = unpack_records(
            responses.sort_by("bucket")["data"].drop_null(), _TOTALS_DTYPE
        )
        doc_counts_by_order = [
            block.own_counts(ngram_indices) for ngram_indices in block.places
        ]

        def compute_loss(
            counts: np.ndarray, corpus_size: int, in_corpus: np.ndarray | bool
        ) -> np.ndarray:
            scale = self.target_size / max(corpus_size, 1)
            counts = counts.astype(np.float64)
            probability = 1 / self.vocabulary_size
            context_counts = corpus_size - in_corpus * np.repeat(
                block.sizes, block.sizes
            )
            start_counts = None
            for ngram_indices, doc_counts in zip(block.places, doc_counts_by_order):
                leave_one_out_counts = counts[ngram_indices] - in_corpus * doc_counts
                probability = (
                    scale * leave_one_out_counts + self.prior_weight * probability
                )
                probability /= scale * context_counts + self.prior_weight
                if start_counts is None:
                    # The number of document starts equals the number of end-of-document tokens.
                    start_counts = leave_one_out_counts[block.offsets[1:] - 1]
                context_counts = block.previous(leave_one_out_counts, start_counts)
            return (
                np.add.reduceat(-np.log2(probability), block.offsets[:-1]) / block.sizes
            )

        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "in_target": documents["in_target"],
                "n_tokens": block.sizes,
                "target_loss": compute_loss(
                    totals["target"], self.target_size, block.in_target
                ),
                "background_loss": compute_loss(
                    totals["background"], self.background_size, True
                ),
            }
        )
