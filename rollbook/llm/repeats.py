"""Find occurrences of duplicate keys in a corpus, at a scale of nearly one occurrence per word.

Occurrences are shuffled as packed records, one binary block per chunk and bucket, which is much cheaper than one
row each. Keys are deduplicated map-side and again as each bucket is streamed in, so even a hot key that accounts
for a third of all occurrences sends only one record per chunk to its bucket, where it is stored only once.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.tasks import (
    binary_array,
    flat_bytes,
    list_array,
    map_batches,
    map_chunks,
    concat_ranges,
    run_bounds,
)
from rollbook.llm.words import mix64

# `key` and `route` together identify an occurrence's content. `route` only selects the bucket and is not shuffled.
# The bucket count scales with the corpus, so the collision probability per occurrence stays constant.
OCCURRENCE_DTYPE = np.dtype(
    [("key", "<u8"), ("route", "<u4"), ("position", "<i4"), ("doc_id", "<i8")]
)

# Each bucket holds the occurrences from about this many bytes of text.
BUCKET_TEXT_BYTES = 4 << 20

_BLOCK_SCHEMA = "bucket long, settled boolean, places binary"
_MAX_BUFFERED_OCCURRENCES = 500_000
_EMPTY_OCCURRENCES = np.empty(0, OCCURRENCE_DTYPE)


def find_repeated_spans(
    docs: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], np.ndarray],
    buckets: int,
    spare_earliest: bool,
    before: int,
    after: int,
) -> DataFrame:
    """Return each `doc_id` that has duplicate occurrences, with the sorted, disjoint `spans` that cover them.

    `extract_fn` returns the `OCCURRENCE_DTYPE` records for a chunk of documents. An occurrence at position p covers
    `[p - before, p + after)`. If `spare_earliest` is set, each key's first occurrence, ordered by id and position,
    is not counted as a duplicate.
    """

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _EMPTY_OCCURRENCES
        output_buffer = _EMPTY_OCCURRENCES
        for blocks, is_last_in_bucket in _rebatch_by_bucket(batches):
            is_resolved = blocks["settled"].to_numpy(zero_copy_only=False)
            earliest, duplicates = _deduplicate_occurrences(
                np.concatenate([seen, _unpack_blocks(blocks.filter(~is_resolved))]),
                spare_earliest,
            )
            seen = _EMPTY_OCCURRENCES if is_last_in_bucket else earliest
            output_buffer = np.concatenate(
                [output_buffer, duplicates, _unpack_blocks(blocks.filter(is_resolved))]
            )
            if len(output_buffer) > _MAX_BUFFERED_OCCURRENCES:
                yield _pack_duplicate_blocks(output_buffer, buckets)
                output_buffer = _EMPTY_OCCURRENCES
        yield _pack_duplicate_blocks(output_buffer, buckets)

    def aggregate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for blocks, is_last_in_bucket in _rebatch_by_bucket(batches):
            buffer.append(_unpack_blocks(blocks))
            if is_last_in_bucket:
                yield _build_spans(np.concatenate(buffer), before, after)
                buffer = []

    shuffle_blocks = build_shuffle_blocks(docs, extract_fn, buckets, spare_earliest)
    duplicate_blocks = map_batches(
        _partition_by_bucket(shuffle_blocks), find_duplicates, _BLOCK_SCHEMA
    )
    return map_batches(
        _partition_by_bucket(duplicate_blocks),
        aggregate_spans,
        "doc_id long, spans array<struct<start: int, end: int>>",
    )


def build_shuffle_blocks(
    docs: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], np.ndarray],
    buckets: int,
    spare_earliest: bool,
) -> DataFrame:
    """Pack all occurrences into binary blocks, bucketed by key.

    Duplicates found within a chunk are marked `settled` and bucketed by `doc_id` instead.
    """

    def pack_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        earliest, duplicates = _deduplicate_occurrences(
            extract_fn(chunk), spare_earliest
        )
        unresolved_blocks = _pack_blocks(
            earliest, earliest["route"] % buckets, settled=False
        )
        return pa.concat_batches(
            [unresolved_blocks, _pack_duplicate_blocks(duplicates, buckets)]
        )

    # Sort so that chunking is deterministic. A retried task may receive its rows in a different order after some
    # buckets have read its first output. With different chunks, an occurrence could move to one of those and be lost.
    return map_chunks(
        docs.sortWithinPartitions("doc_id"),
        pack_chunk,
        _BLOCK_SCHEMA,
        BUCKET_TEXT_BYTES,
    )


def _partition_by_bucket(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("bucket").sortWithinPartitions("bucket")


def _iter_byte_planes(bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each byte offset within a record, with that byte's indices across consecutive packed blocks.

    A block stores the first byte of every record, then the second, and so on, so low-entropy bytes compress well.
    """
    sizes = np.diff(bounds)
    base_indices = concat_ranges(bounds[:-1] * OCCURRENCE_DTYPE.itemsize, sizes)
    strides = np.repeat(sizes, sizes)
    return (
        (byte, base_indices + byte * strides)
        for byte in range(OCCURRENCE_DTYPE.itemsize)
    )


def _pack_blocks(
    occurrences: np.ndarray, buckets: np.ndarray, settled: bool
) -> pa.RecordBatch:
    # A stable sort preserves text order within each block, so the doc ids compress well.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    occurrences = occurrences.take(order)
    bounds = run_bounds(buckets[order])
    occurrences["route"] = 0
    packed = np.empty_like(occurrences)
    for byte, indices in _iter_byte_planes(bounds):
        packed.view(np.uint8)[indices] = occurrences.view(np.uint8)[
            byte :: OCCURRENCE_DTYPE.itemsize
        ]
    columns = {
        "bucket": buckets[order[bounds[:-1]]].astype(np.int64),
        "settled": np.full(len(bounds) - 1, settled),
        "places": binary_array(packed, bounds),
    }
    return pa.record_batch(columns)


def _pack_duplicate_blocks(occurrences: np.ndarray, buckets: int) -> pa.RecordBatch:
    occurrences["key"] = 0
    return _pack_blocks(
        occurrences,
        mix64(occurrences["doc_id"].astype(np.uint64)) % buckets,
        settled=True,
    )


def _unpack_blocks(blocks: pa.RecordBatch) -> np.ndarray:
    packed, offsets = flat_bytes(blocks["places"])
    records = np.empty_like(packed)
    for byte, indices in _iter_byte_planes(offsets // OCCURRENCE_DTYPE.itemsize):
        records[byte :: OCCURRENCE_DTYPE.itemsize] = packed[indices]
    return records.view(OCCURRENCE_DTYPE)


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Regroup sorted blocks into single-bucket batches of bounded size, yielding `(batch, is_last_in_bucket)`."""
    buffer, n_bytes, current_bucket = [], 0, None
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        bounds = run_bounds(buckets)
        for start, end in zip(bounds, bounds[1:]):
            if buffer and (
                buckets[start] != current_bucket
                or n_bytes > _MAX_BUFFERED_OCCURRENCES * OCCURRENCE_DTYPE.itemsize
            ):
                yield pa.concat_batches(buffer), buckets[start] != current_bucket
                buffer, n_bytes = [], 0
            buffer.append(batch[start:end])
            n_bytes = n_bytes + buffer[-1].nbytes
            current_bucket = buckets[start]
    if buffer:
        yield pa.concat_batches(buffer), True


def _deduplicate_occurrences(
    occurrences: np.ndarray, spare_earliest: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest occurrence of each key, and the occurrences now known to be duplicates."""
    keys = np.ascontiguousarray(occurrences["key"])
    order = np.argsort(keys)
    counts = np.diff(run_bounds(keys[order]))
    rows = order[np.repeat(counts > 1, counts)]
    candidates = occurrences.take(rows)
    order = np.lexsort(
        [candidates[name] for name in ("position", "doc_id", "route", "key")]
    )
    rows = rows[order]
    bounds = run_bounds(candidates["key"][order], candidates["route"][order])

    is_later = np.zeros(len(occurrences), bool)
    is_later[rows] = True
    is_later[rows[bounds[:-1]]] = False
    is_duplicate = is_later.copy()
    if not spare_earliest:
        is_duplicate[rows[bounds[:-1][np.diff(bounds) > 1]]] = True
    return occurrences.compress(~is_later), occurrences.compress(is_duplicate)


def _build_spans(occurrences: np.ndarray, before: int, after: int) -> pa.RecordBatch:
    order = np.lexsort([occurrences["position"], occurrences["doc_id"]])
    doc_ids = occurrences["doc_id"][order]
    positions = occurrences["position"][order]
    group_ids = np.cumsum(np.diff(positions, prepend=0) > before + after)
    bounds = run_bounds(doc_ids, group_ids)
    first_rows = bounds[:-1]
    last_rows = bounds[1:] - 1
    spans = pa.StructArray.from_arrays(
        [positions[first_rows] - before, positions[last_rows] + after], ["start", "end"]
    )
    doc_bounds = run_bounds(doc_ids[first_rows])
    return pa.record_batch(
        {
            "doc_id": doc_ids[first_rows[doc_bounds[:-1]]],
            "spans": list_array(spans, doc_bounds),
        }
    )
