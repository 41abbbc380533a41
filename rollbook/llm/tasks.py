"""Helpers for running vectorized Python in Spark tasks, on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from rollbook.workspace import FreshFolder, get_shared_root

# Intermediate arrays are tens of times larger than the text, and processing is fastest when they fit in CPU cache.
CHUNK_BYTES = 1 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors. If it was loaded from an archive, it is already available."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if context not in _shipped_contexts and package_dir.is_dir():
            context.addPyFile(_write_package_archive(spark, package_dir))
            _shipped_contexts.add(context)


def _write_package_archive(spark: SparkSession, package_dir: Path) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = FreshFolder(spark, f"{get_shared_root(spark).rstrip('/')}/code")
    folder.remove_on_exit()
    folder.create("rollbook-tasks.zip", buffer.getvalue())
    return f"{folder.location}/rollbook-tasks.zip"


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors, then apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts. A slice exceeds `chunk_bytes` by at most the size of its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    for start, end in pairwise(
        run_bounds((np.cumsum(sizes) - sizes) // chunk_bytes).tolist()
    ):
        yield slice(start, end)


def map_chunks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to record batches that each hold about `chunk_bytes` bytes of `text`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], chunk_bytes):
                yield func(batch[chunk_slice])

    return map_batches(docs, process_partition, schema)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the exclusive end of the last run."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array whose row i holds the bytes of `values[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.view("u1"))],
    )


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and row offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
