"""Tests for encoding and decoding framed Avro. The corrupted frames are synthetic."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.functions.avro_body import decode_bodies
from rollbook.model import STUDENT
from rollbook.sinks.topics import encode_frame, message_size
from rollbook.sources.messages import dead_letters, decode, readable
from rollbook.sources.registry import (
    Registry,
    StoredRegistry,
    WriterSchema,
    build_initial_registry,
    read_registry,
)
from rollbook.sources.tables import RAW_LOG_SCHEMA, read_table, read_topic
from tests.made_up import REGISTRY, make_frame, make_message, student, encode_varint
from tests.support import assert_tables_equal, records

FRAME_HEADER = b"\0\0\0\0\1"
READER_FIELDS = {name: name != "updated_at" for name in STUDENT.fields}
WRITER_FIELDS_BY_ID = {
    schema.schema_id: schema.fields for schema in REGISTRY.versions("students-value")
}

# Written by hand from the Avro specification to catch bugs shared by the encoder and decoder.
KNOWN_BODIES = {
    "04 5331 00 02 41 02 42 00 00 02 C801": student(
        "S1", 100, first_name="A", last_name="B"
    ),
    "04 5332 00 04 C3A9 00 00 02 02 4B 02 01": student(
        "S2", -1, first_name="é", last_name="", grade_level="K"
    ),
}

students = st.builds(
    student,
    st.text(),
    st.none() | st.integers(-(2**63), 2**63 - 1),
    first_name=st.text(max_size=200),
    grade_level=st.none() | st.text(),
)


def decode_students(spark, values: list[bytes | None]):
    messages_df = spark.createDataFrame(
        [make_message(n, value) for n, value in enumerate(values)], RAW_LOG_SCHEMA
    )
    return decode(messages_df, REGISTRY, STUDENT).orderBy("log_offset")


def test_decodes_and_encodes_known_bytes(spark):
    frames = [FRAME_HEADER + bytes.fromhex(body) for body in KNOWN_BODIES]
    assert records(decode_students(spark, frames).select("record.*")) == list(
        KNOWN_BODIES.values()
    )
    df = spark.createDataFrame(KNOWN_BODIES.values(), STUDENT.schema)
    assert [row[0] for row in df.select(encode_frame(REGISTRY[1])).collect()] == frames


def test_corrupt_frames_are_dead_lettered_with_reason(spark):
    valid_frame = make_frame(1, student("S1"))
    corrupt_cases = [
        (None, "null_value"),
        (b"", "bad_header"),
        (b"\0\0\0\0", "bad_header"),
        (b"\1" + valid_frame[1:], "bad_header"),
        (json.dumps(student("S1")).encode(), "bad_header"),
        (b"\0\xff\xff\xff\xff" + valid_frame[5:], "unknown_schema"),
        (make_frame(4, student("S1")), "wrong_subject"),
        (FRAME_HEADER + encode_varint(-1) + valid_frame[6:], "bad_body"),
        (FRAME_HEADER + encode_varint(2**62) + valid_frame[6:], "bad_body"),
        (valid_frame[:8] + encode_varint(2) + valid_frame[9:], "bad_body"),
        (valid_frame[:-1] + b"\x80" * 10 + b"\0", "bad_body"),
        *((valid_frame[:length], "bad_body") for length in range(5, len(valid_frame))),
    ]
    decoded_df = decode_students(
        spark, [value for value, _ in corrupt_cases] + [valid_frame]
    )
    assert [
        (row.msg_value, row.reason) for row in dead_letters(decoded_df).collect()
    ] == corrupt_cases
    assert readable(decoded_df).count() == 1


def test_decode_tolerates_schema_evolution_trailing_bytes_and_invalid_utf8(spark):
    evolved_frame = make_frame(
        70_000, student("S1", 7, grade_level="3") | {"nickname": "Addie"}
    )
    invalid_utf8_frame = make_frame(1, student("S2", first_name="A?a")).replace(
        b"?", b"\xff"
    )
    result = records(
        decode_students(
            spark, [evolved_frame + b"\xff\xff", invalid_utf8_frame]
        ).select("record.*")
    )
    assert result == [student("S1", 7), student("S2", first_name="A�a")]


def test_encoding_and_message_size_at_varint_boundaries(spark):
    numbers = [
        sign * 2**bits + delta
        for bits in range(63)
        for sign in (1, -1)
        for delta in (-1, 0)
    ]
    rows = [student("S", number) for number in [*numbers, 2**63 - 1, -(2**63), None]]
    rows += [
        student("x" * length) for length in (0, 63, 64, 8191, 8192, 2**20 - 1, 2**20)
    ] + [student("é" * 32)]
    encoded_df = spark.createDataFrame(rows, STUDENT.schema).select(
        encode_frame(REGISTRY[1]), message_size("student_id", REGISTRY[1])
    )
    assert encoded_df.collect() == [
        (make_frame(1, row), len(row["student_id"].encode() + make_frame(1, row)))
        for row in rows
    ]


@settings(deadline=None, database=None)
@given(st.lists(students), st.integers(0, 2))
def test_records_round_trip_in_sliced_batches(batch, offset):
    frames = pa.array([make_frame(1, record) for record in batch], pa.binary())[offset:]
    schema_ids = pa.array([1] * len(frames), pa.int64())
    assert (
        decode_bodies(
            frames, schema_ids, WRITER_FIELDS_BY_ID, READER_FIELDS
        ).to_pylist()
        == batch[offset:]
    )


@settings(deadline=None, database=None)
@given(st.binary(max_size=60), students)
def test_random_bytes_do_not_raise_or_corrupt_adjacent_records(random_bytes, record):
    frames = pa.array(
        [
            make_frame(1, record),
            FRAME_HEADER + random_bytes,
            None,
            make_frame(1, record),
        ]
    )
    first, _, missing, last = decode_bodies(
        frames, pa.array([1, 1, None, 1]), WRITER_FIELDS_BY_ID, READER_FIELDS
    ).to_pylist()
    assert (first, missing, last) == (record, None, record)


def test_initial_schemas_match_stored_registry(spark, supplied_dir):
    stored_registry = read_registry(spark, supplied_dir)
    for schema_id, schema in build_initial_registry().schemas.items():
        assert (schema.subject, schema.fields) == (
            stored_registry[schema_id].subject,
            stored_registry[schema_id].fields,
        )


def test_registry_raises_on_missing_subject_or_unsupported_type():
    with pytest.raises(ValueError, match="no schema for subject"):
        Registry([]).versions("students-value")
    with pytest.raises(ValueError, match="unsupported type"):
        assert WriterSchema(
            9, "students-value", 1, '{"fields": [{"name": "height", "type": "double"}]}'
        ).fields


def test_unrelated_schemas_are_not_collected_and_do_not_affect_decoding(
    spark, awkward_dir
):
    schemas_df = read_table(spark, awkward_dir, "writer_schemas")
    unrelated_df = spark.range(100_000, 160_000).selectExpr(
        "id", "concat('app-', id)", "1", "'not even JSON'"
    )
    small = StoredRegistry(lambda: schemas_df)
    large = StoredRegistry(
        lambda: unrelated_df.toDF(*schemas_df.columns).union(schemas_df)
    )
    assert large.schemas == small.schemas
    assert_tables_equal(
        *(
            decode(read_topic(spark, awkward_dir, STUDENT), registry, STUDENT)
            for registry in (large, small)
        )
    )
