"""Store token ids as one wavelet matrix per shard, so they can be queried without decoding.

Each shard is a Zstandard-compressed Parquet file with a single record holding its bit-planes,
document metadata and offset. Spark's own writer commits the files, so executor failures leave no
partial or duplicate shards on any file system that Spark can write to.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.batches import to_binary_array, sizes_to_offsets, prepare_workers
from shoptrail.llm.expressions import to_valid_utf8
from shoptrail.llm.json_tokenizer import JsonTokenizer
from shoptrail.llm.wavelet import WaveletMatrix

# ``run`` is the writer's partition id; ``run_offset`` counts the tokens in its earlier shards.
_SHARD_SCHEMA = (
    "run long, run_offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "planes binary"
)
_OCCURRENCES_PER_BATCH = 50_000


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer: JsonTokenizer,
    end_id: int = 0,
    shard_text_bytes: int = 8 * 2**20,
) -> "TokenShards":
    """Tokenize texts, append ``end_id`` to each and write them to a new directory by ascending id.

    Documents are never split across shards, and a shard is flushed once it has ``shard_text_bytes``
    of text. Null or empty text encodes to just ``end_id``, and malformed UTF-8 becomes U+FFFD. Null
    ids sort last, ties are broken by a hash of the text, and duplicate rows are preserved. Other
    columns are dropped.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_offset = 0
        for doc_ids, texts in _split_into_shards(batches, shard_text_bytes):
            token_ids, offsets = tokenizer.encode(texts)
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "run": [TaskContext.get().partitionId()],
                    "run_offset": [run_offset],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "doc_tokens": [np.diff(offsets) + 1],
                    "planes": pa.array(
                        [WaveletMatrix.serialise(token_ids)], pa.binary()
                    ),
                }
            )
            run_offset += len(token_ids)

    prepare_workers(documents.sparkSession)
    text = to_valid_utf8("text").cast("binary").alias("text")
    (
        documents.select(F.col("doc_id").cast("long"), text)
        .orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        .mapInArrow(encode_partition, _SHARD_SCHEMA)
        .write.options(compression="zstd", maxRecordsPerFile=1)
        .parquet(path)
    )
    return TokenShards(documents.sparkSession, path)


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[list, list[bytes]]]:
    """Yield the document ids and texts of each shard."""
    doc_ids, texts, shard_bytes = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            doc_ids.append(doc_id)
            texts.append(text)
            shard_bytes += len(text) + 1
            if shard_bytes >= target_bytes:
                yield doc_ids, texts
                doc_ids, texts, shard_bytes = [], [], 0
    if texts:
        yield doc_ids, texts


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix


class TokenShards:
    """Reader for a shard directory. Positions are zero-based global token offsets, counting end ids."""

    def __init__(self, spark: SparkSession, path: str):
        prepare_workers(spark)
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        # Collects only one row per writer task, and column pruning skips the bit-planes.
        tokens_per_run = dict(
            sorted(self._shards.groupBy("run").sum("n_tokens").collect())
        )
        self._run_starts = dict(
            zip(tokens_per_run, accumulate(tokens_per_run.values(), initial=0))
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens`` and ``ids`` (little-endian uint32) for each document."""

        def read_shard(shard: _Shard) -> Iterator[dict]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_offsets[:-1],
                "n_tokens": np.diff(shard.doc_offsets),
                "ids": to_binary_array(
                    shard.matrix.ids().astype("<u4"), 4 * shard.doc_offsets
                ),
            }

        return self._ask(
            read_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each in-range ``position``, reading only the runs needed."""
        requested = np.unique(np.array(positions, np.int64))
        run_boundaries = np.searchsorted(requested, list(self._run_starts.values()))
        runs = list(
            compress(self._run_starts, np.diff(run_boundaries, append=len(requested)))
        )

        def read_shard(shard: _Shard) -> Iterator[dict]:
            shard_positions = requested[
                (requested >= shard.start)
                & (requested < shard.start + shard.matrix.length)
            ]
            yield {
                "position": shard_positions,
                "token_id": shard.matrix.access(shard_positions - shard.start),
            }

        return self._ask(
            read_shard, "position long, token_id long", F.col("run").isin(runs)
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return each ``token_id`` with its number of ``occurrences``, which may be 0."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def read_shard(shard: _Shard) -> Iterator[dict]:
            yield {
                "token_id": unique_ids,
                "occurrences": shard.matrix.count(unique_ids),
            }

        shard_counts = self._ask(read_shard, "token_id long, occurrences long")
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def read_shard(shard: _Shard) -> Iterator[dict]:
            ranks = np.arange(shard.matrix.count(np.array([token_id]))[0])
            for batch_start in ranks[::_OCCURRENCES_PER_BATCH]:
                positions = shard.matrix.occurrences(
                    token_id, ranks[batch_start:][:_OCCURRENCES_PER_BATCH]
                )
                doc_indices = np.searchsorted(shard.doc_offsets, positions, "right") - 1
                yield {
                    "position": shard.start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": positions - shard.doc_offsets[doc_indices],
                }

        return self._ask(read_shard, "position long, doc_id long, offset long")

    def _ask(
        self,
        read_shard: Callable[[_Shard], Iterator[dict]],
        schema: str,
        predicate: Column | str = "true",
    ) -> DataFrame:
        run_starts = self._run_starts

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    shard = _Shard(
                        run_starts[row["run"].as_py()] + row["run_offset"].as_py(),
                        row["doc_ids"].values,
                        sizes_to_offsets(row["doc_tokens"].values.to_numpy()),
                        WaveletMatrix(row["planes"].as_py(), row["n_tokens"].as_py()),
                    )
                    yield from map(pa.record_batch, read_shard(shard))

        return self._shards.filter(predicate).mapInArrow(read_partition, schema)
