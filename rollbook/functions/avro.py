"""Framed Avro as column expressions.

A frame is byte 0, a four-byte big-endian schema id, and one record in Avro's binary encoding under
that schema. Headers are read and whole frames are written by built-in functions.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import StringType, StructType

from rollbook.functions.avro_body import (
    HEADER_BYTES,
    MAX_VARINT_BYTES,
    WriterField,
    decode_bodies,
)


def frame_schema_id(column: str) -> Column:
    """The schema id in a frame's header, or null if the bytes do not start like a frame."""
    return expr(
        f"IF(length({column}) >= {HEADER_BYTES} AND substring({column}, 1, 1) = X'00',"
        f" bigint(conv(hex(substring({column}, 2, 4)), 16, 10)), NULL)"
    )


def from_frame(
    column: str, writers: dict[int, list[WriterField]], reader: StructType
) -> Column:
    """The record in a frame, or null unless the frame names one of `writers` and its body is whole.

    Fields match `reader` by name: those the writer lacks are null and its extra ones are dropped.
    """
    wanted = {field.name: field.dataType == StringType() for field in reader}

    @arrow_udf(reader.toNullable())
    def read_avro(frames: pa.Array, schema_ids: pa.Array) -> pa.Array:
        return decode_bodies(frames, schema_ids, writers, wanted)

    return read_avro(column, frame_schema_id(column))


def to_frame(schema_id: int, fields: Sequence[WriterField]) -> Column:
    """The columns named like `fields` as one frame, or null if a required one is null."""
    parts = [f"X'00{schema_id:08X}'"]
    for field in fields:
        column = f"`{field.name}`"
        value = (
            f"{_length_prefix(column)}, binary({column})"
            if field.is_text
            else _varint(_zigzag(column))
        )
        parts.append(
            f"IF({column} IS NULL, X'00', concat(X'02', {value}))"
            if field.optional
            else value
        )
    return expr(f"concat({', '.join(parts)})")


def frame_size(fields: Sequence[WriterField]) -> Column:
    """The length of `to_frame`, worked out without encoding anything."""
    sizes = [f"{HEADER_BYTES}L"]
    for field in fields:
        column = f"`{field.name}`"
        length = f"bigint(octet_length({column}))"
        size = (
            f"{_varint_size(f'2 * {length}')} + {length}"
            if field.is_text
            else _varint_size(_zigzag(column))
        )
        sizes.append(f"coalesce(1 + {size}, 1)" if field.optional else size)
    return expr(" + ".join(sizes))


def _varint_size(unsigned: str) -> str:
    return f"IF({unsigned} & -128 = 0, 1, (length(bin({unsigned})) + 6) DIV 7)"


def _zigzag(number: str) -> str:
    return f"(shiftleft({number}, 1) ^ shiftright({number}, 63))"


def _varint(unsigned: str) -> str:
    """Seven bits per byte, lowest first. `chr` of a negative number is empty, which ends the number."""
    digits = []
    for place in range(MAX_VARINT_BYTES):
        rest = f"shiftrightunsigned({unsigned}, {7 * place})"
        ended = f"WHEN {rest} = 0 THEN -1" if place else ""
        digits.append(
            f"chr(CASE WHEN {rest} & -128 != 0 THEN {rest} & 127 | 128 {ended} ELSE {rest} END)"
        )
    return f"encode(concat({', '.join(digits)}), 'ISO-8859-1')"


def _length_prefix(text: str) -> str:
    """One byte for nearly all text. Longer text takes a loop: unrolled for every field, the
    generated method would be too big for the JVM to compile, and encoding several times slower.
    """
    doubled = f"shiftleft(bigint(octet_length({text})), 1)"
    digit = f"chr(shiftright({doubled}, bits) & 127 | IF(shiftright({doubled}, bits) > 127, 128, 0))"
    digits = f"array_join(transform(sequence(0, length(bin({doubled})) - 1, 7), bits -> {digit}), '')"
    return (
        f"IF({doubled} < 128, binary(chr({doubled})), encode({digits}, 'ISO-8859-1'))"
    )
