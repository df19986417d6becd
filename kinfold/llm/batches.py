"""Utilities for processing Arrow batches inside a Spark task."""

from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 8 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to `MAX_BATCH_BYTES`, unless the session already sets a limit.

    Splitting a batch into words uses many times the batch size in memory that Spark does not manage.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(MAX_BATCH_BYTES))


def slice_batches(batches: Iterable[pa.Array], slice_bytes: int) -> Iterator[pa.Array]:
    """Split binary arrays into slices of about `slice_bytes`. Individual values are never split."""
    for values in batches:
        slice_ids = np.cumsum(pc.binary_length(values).to_numpy()) // slice_bytes
        bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
        yield from (values[start:end] for start, end in pairwise(bounds))


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Otherwise a worker stays at its peak memory usage, even when idle."""
    pa.default_memory_pool().release_unused()


def flatten_binary(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated binary values and their start offsets. The last offset is the total length."""
    if not len(values):
        return b"", np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, values.offset + len(values) + 1)[
        values.offset :
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_binary(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split `data` into a binary array at non-decreasing `offsets`. This is the inverse of `flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def compute_offsets(sequences: Sequence[Sequence]) -> np.ndarray:
    """Return the start offset of each sequence in their concatenation, followed by the total length."""
    return np.cumsum([0, *map(len, sequences)], dtype=np.int64)


def to_id_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    """Convert lists of token ids to an Arrow array, packing them one at a time to avoid materializing them all."""
    ids, offsets = array("i"), array("i", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


def slice_id_ranges(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Return a list array containing `ids[start:end]` for each (start, end) pair."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    positions = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids[positions])


def concat_list_runs(
    lists: pa.ListArray, run_offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate each run of consecutive lists. `run_offsets` holds each run's start index, then `len(lists)`."""
    return pa.ListArray.from_arrays(lists.offsets.take(run_offsets), lists.values)


def to_numpy_id_arrays(id_lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each list of token ids to a NumPy array. Null lists become empty arrays, and null ids become -1."""
    ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    return np.split(id_lists.flatten().fill_null(-1).to_numpy(), ends)[:-1]
