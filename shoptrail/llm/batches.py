"""Helpers to process Arrow batches with NumPy and pack small records into blobs for shuffling."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import add_package_to_worker_path

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on workers, and lower the Arrow batch size unless already set.

    Text expands about 30x as NumPy arrays, so Spark's default batch size uses too much memory.
    """
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "3m")


def map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each non-empty Arrow batch (a few MB) to a dict of output columns using ``batch_fn``."""
    prepare_workers(df.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(batch_fn(batch)) for batch in batches if batch.num_rows)

    return df.mapInArrow(map_partition, schema)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(
    data: np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.BinaryArray:
    """Build a zero-copy binary array from a byte buffer and its offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of numeric lists. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def pack_records(records: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack consecutive segments of fixed-width records into one blob per segment.

    A blob is byte-transposed: it stores the first byte of every record, then the second, and so on.
    Shuffle compression then nearly eliminates low-entropy bytes, such as the high bytes of an id.
    """
    width = records.dtype.itemsize
    offsets = sizes_to_offsets(sizes) * width
    data = np.empty(offsets[-1], np.uint8)
    indices = np.repeat(offsets[:-1], sizes) + segment_positions(sizes)
    stride = np.repeat(sizes, sizes)
    for byte_plane in np.ascontiguousarray(records).view(np.uint8).reshape(-1, width).T:
        data[indices] = byte_plane
        indices += stride
    return to_binary_array(data, offsets)


def unpack_records(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack blobs from ``pack_records``, returning the records and the record count per blob."""
    blobs, width = blobs.to_pylist(), dtype.itemsize
    data = np.frombuffer(b"".join(blobs), np.uint8)
    sizes = np.fromiter(map(len, blobs), np.int64) // width
    records = np.empty(sizes.sum(), dtype)
    indices = np.repeat(
        sizes_to_offsets(sizes)[:-1] * width, sizes
    ) + segment_positions(sizes)
    stride = np.repeat(sizes, sizes)
    for byte_plane in records.view(np.uint8).reshape(-1, width).T:
        byte_plane[:] = data.take(indices)
        indices += stride
    return records, sizes
