"""Vectorized decoder for Avro frame bodies, reading one field at a time across an Arrow batch.

Spark's `from_avro` requires a connector jar and accepts only one writer schema per call, whereas a
topic mixes several. This is the only decoding step that runs outside the JVM.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_BYTES = 5
MAX_VARINT_BYTES = 10


class WriterField(NamedTuple):
    name: str
    is_text: bool
    optional: bool


class _FrameCursors:
    """Tracks a read offset per frame. Malformed frames are set to false in `ok` and skipped by later reads."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.at, self.ends = data, starts, ends
        self.ok = np.ones(len(starts), dtype=bool)

    def read_long(self, mask: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(self.at), dtype=np.uint64)
        rows = np.flatnonzero(mask & self.ok)
        for byte_index in range(MAX_VARINT_BYTES):
            in_bounds = self.at[rows] < self.ends[rows]
            self.ok[rows[~in_bounds]] = False
            rows = rows[in_bounds]
            byte = self.data[self.at[rows]]
            self.at[rows] += 1
            zigzag[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * byte_index)
            rows = rows[byte > 0x7F]
            if not rows.size:
                break
        self.ok[rows] = False
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def read_presence(self, field: WriterField) -> np.ndarray:
        if not field.optional:
            return self.ok.copy()
        union_index = self.read_long(self.ok)
        self.ok &= (union_index == 0) | (union_index == 1)
        return self.ok & (union_index == 1)

    def read_span(self, mask: np.ndarray) -> np.ndarray:
        length = self.read_long(mask)
        self.ok &= (length >= 0) & (length <= self.ends - self.at)
        start = self.at
        self.at = start + np.where(self.ok, length, 0)
        return np.column_stack([start, self.at])


def _build_text_column(
    data: pa.Buffer, spans: np.ndarray, present: np.ndarray
) -> pa.Array:
    """Build a string array by slicing the buffer at span boundaries and skipping the gaps between spans."""
    offsets = pa.py_buffer(spans.ravel())
    slices = pa.Array.from_buffers(
        pa.large_binary(), spans.size - 1, [None, offsets, data]
    )
    return _decode_utf8(
        slices.take(pa.array(np.arange(0, spans.size, 2), mask=~present))
    )


def _decode_utf8(values: pa.Array) -> pa.Array:
    """Decode UTF-8, replacing invalid bytes with U+FFFD. Bisect to find invalid rows so the rest decode in bulk."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        if len(values) == 1:
            return pa.array([values[0].as_py().decode(errors="replace")])
        return pa.concat_arrays(
            [
                _decode_utf8(values[: len(values) // 2]),
                _decode_utf8(values[len(values) // 2 :]),
            ]
        )


def decode_bodies(
    frames: pa.Array,
    schema_ids: pa.Array,
    writer_schemas: dict[int, list[WriterField]],
    reader_fields: dict[str, bool],
) -> pa.StructArray:
    """Decode frames into structs, or null if undecodable. `reader_fields` maps each name to whether it is a string."""
    num_rows = len(frames)
    if not num_rows:
        return pa.array(
            [],
            pa.struct(
                {
                    name: pa.string() if is_text else pa.int64()
                    for name, is_text in reader_fields.items()
                }
            ),
        )
    frames = frames.cast(pa.large_binary())
    _, offsets, data = frames.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[
        frames.offset : frames.offset + num_rows + 1
    ]
    ids = schema_ids.fill_null(-1).to_numpy()

    is_valid = np.zeros(num_rows, dtype=bool)
    present = {name: np.zeros(num_rows, dtype=bool) for name in reader_fields}
    values = {
        name: (
            np.column_stack([bounds[:-1], bounds[:-1]])
            if is_text
            else np.zeros(num_rows, dtype=np.int64)
        )
        for name, is_text in reader_fields.items()
    }
    for schema_id in writer_schemas.keys() & np.unique(ids).tolist():
        rows = np.flatnonzero(ids == schema_id)
        cursors = _FrameCursors(
            np.frombuffer(data, dtype=np.uint8),
            bounds[rows] + HEADER_BYTES,
            bounds[rows + 1],
        )
        for field in writer_schemas[schema_id]:
            not_null = cursors.read_presence(field)
            value = (
                cursors.read_span(not_null)
                if field.is_text
                else cursors.read_long(not_null)
            )
            if field.name in reader_fields:
                present[field.name][rows] = not_null
                values[field.name][rows] = value
        is_valid[rows] = cursors.ok

    columns = []
    for name, is_text in reader_fields.items():
        not_null = present[name] & is_valid
        columns.append(
            _build_text_column(data, values[name], not_null)
            if is_text
            else pa.array(values[name], mask=~not_null)
        )
    return pa.StructArray.from_arrays(
        columns, names=list(reader_fields), mask=pa.array(~is_valid)
    )
