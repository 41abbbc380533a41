"""Small synthetic input tables for the tests, including corrupted bytes and text. All people are fictional."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.model import (
    ENROLLMENT,
    PLACEHOLDER_STUDENT,
    PROFILE,
    SERVING_FIELDS,
    STUDENT,
)
from rollbook.sources.registry import Registry, WriterSchema
from rollbook.sources.tables import SCHEMAS

START_TIME = datetime(2024, 7, 1, tzinfo=UTC)
HOT_STUDENT_ID = "busy"
HOT_ENROLLMENT_ID = "E-busy"

# Later schema versions drop, reorder and add fields.
SCHEMA_LAYOUTS = {
    1: ("students-value", STUDENT.fields),
    2: ("student-enrollments-value", ENROLLMENT.fields),
    3: ("student-profiles-value", PROFILE.fields),
    4: ("students-key", ["student_id"]),
    5: ("student-enrollments-key", ["enrollment_id"]),
    6: ("student-profiles-key", ["student_id"]),
    70_000: (
        "students-value",
        ["updated_at", "last_name", "nickname", "first_name", "student_id"],
    ),
    2**31
    + 5: (
        "student-enrollments-value",
        ["exported_at", *reversed(ENROLLMENT.required), "updated_at", "note"],
    ),
}


def _avro_type(name: str) -> str | list[str]:
    base_type = "long" if name.endswith("_at") else "string"
    return base_type if name in PROFILE.required else ["null", base_type]


REGISTRY = Registry(
    WriterSchema(
        schema_id,
        subject,
        1 if schema_id <= 6 else 2,
        json.dumps(
            {
                "type": "record",
                "name": "R",
                "fields": [{"name": n, "type": _avro_type(n)} for n in names],
            }
        ),
    )
    for schema_id, (subject, names) in SCHEMA_LAYOUTS.items()
)


def encode_varint(number: int) -> bytes:
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = []
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, remaining])


def make_frame(schema_id: int, record: dict) -> bytes:
    parts = [b"\0", schema_id.to_bytes(4, "big")]
    for name in SCHEMA_LAYOUTS[schema_id][1]:
        value = record.get(name)
        if name not in PROFILE.required:
            parts.append(encode_varint(value is not None))
        if isinstance(value, str):
            parts += [encode_varint(len(value.encode())), value.encode()]
        elif value is not None:
            parts.append(encode_varint(value))
    return b"".join(parts)


def student(student_id: str, updated_at: int | None = 1, **fields) -> dict:
    values = {
        "student_id": student_id,
        "first_name": "Ada",
        "last_name": "Quill",
        "updated_at": updated_at,
        **fields,
    }
    return {name: values.get(name) for name in STUDENT.fields}


def enrollment(
    enrollment_id: str, student_id: str, updated_at: int | None = 1, **fields
) -> dict:
    values = {
        "school_id": "S1",
        "district_id": "D1",
        "school_year": "2024-2025",
        **fields,
    }
    values |= {
        "enrollment_id": enrollment_id,
        "student_id": student_id,
        "updated_at": updated_at,
    }
    return {name: values.get(name) for name in ENROLLMENT.fields}


def profile(student_row: dict, enrollment_row: dict) -> dict:
    timestamps = {
        "student_updated_at": student_row["updated_at"],
        "enrollment_updated_at": enrollment_row["updated_at"],
    }
    return {
        name: (student_row | enrollment_row | timestamps)[name]
        for name in PROFILE.fields
    }


def make_message(offset: int, value, key=None, partition: int = 0, **columns) -> dict:
    arrived_at = START_TIME + timedelta(seconds=offset)
    metadata = {
        "log_offset": offset,
        "partition_no": partition,
        "arrived_at": arrived_at,
        "msg_ts": arrived_at,
    }
    return {**metadata, "msg_key": key, "msg_value": value, **columns}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "binary": pa.binary(),
    }
    arrow_types["timestamp"] = pa.timestamp("us", "UTC")
    tables["writer_schemas"] = [vars(schema) for schema in REGISTRY.schemas.values()]
    folder.mkdir(parents=True, exist_ok=True)
    for table, ddl in SCHEMAS.items():
        schema = pa.schema(
            (name, arrow_types[dtype])
            for name, dtype in map(str.split, ddl.split(", "))
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(table, []), schema),
            folder / f"{table}.parquet",
        )
    return str(folder)


def write_history(folder: Path, history: list[dict], **tables: list[dict]) -> str:
    """Write student and enrollment records, given in arrival order, to both the change log and topic tables."""
    for seq, record in enumerate(history):
        entity = ENROLLMENT if "enrollment_id" in record else STUDENT
        message = make_message(seq, make_frame(entity.value_schema_id, record))
        tables.setdefault(f"{entity.name}_topic", []).append(message)
        tables.setdefault(f"{entity.name}_changes", []).append(
            {"seq": seq, **message, **record}
        )
    return write_tables(folder, **tables)


class EdgeCaseData:
    """Generate skewed tables where nearly every row is an edge case and a few hot keys each hold a third of the rows."""

    STUDENT_IDS = [
        "",
        " ",
        "s1",
        " S1",
        "S1 ",
        "é",
        "é",
        "￿",
        "😀",
        *(f"S{n}" for n in range(70)),
    ]
    FIRST_NAMES = [
        "Ann",
        " ann ",
        "ANNE",
        "Anna",
        "An",
        "nna",
        "Añn",
        "A😀n",
        "",
        "  ",
        "\tAnn",
        "ΟΔΟΣ",
        "οδος",
        "İl",
    ]
    LAST_NAMES = ["Lee", "LEE ", "Lée", "", 'O"Neil\nsee \\ note', "x" * 200]
    BIRTH_DATES = [
        None,
        "",
        "2012-02-29",
        "2012-02-29",
        "2012-02-29",
        "2013-02-29",
        "0000-01-01",
        "2012-02-29\n",
    ]
    DAYS = [
        None,
        "",
        "2025-2-3",
        "2025-02-30",
        "0001-01-01",
        "9999-12-31",
        "2025-06-30",
        "2025-07-01",
        "٢٠٢٥-٠١-٠١",
    ]
    YEARS = (
        ["2024-2025"] * 5
        + ["2025-2026"] * 5
        + ["2026-2027", "2024-2026", "2024/25", "", "0001-0002", "9998-9999"]
    )
    DISTRICTS = [
        "D1",
        "D1",
        "D1",
        "d1",
        "D1 ",
        "",
        "n/a",
        "%2F",
        "__HIVE_DEFAULT_PARTITION__",
        "Ü" * 300,
    ]
    CLOCKS = [None, 0, -1, -(2**63), 2**53, *range(1, 12), 1_750_000_000_000]
    NOT_OBJECTS = [
        "",
        "null",
        "[{}]",
        "7",
        "{",
        '{"student_id": "S1"} x',
        "{'student_id': 'S1'}",
        "{},{}",
        '"{}"',
    ]

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, folder: Path) -> str:
        return write_tables(
            folder,
            student_changes=self.changes(self.student, 450),
            enrollment_changes=self.changes(self.enrollment, 700),
            student_topic=self.log(
                450, lambda: self.input_message(STUDENT, self.student(), 70_000)
            ),
            enrollment_topic=self.log(
                600,
                lambda: self.input_message(ENROLLMENT, self.enrollment(), 2**31 + 5),
            ),
            profile_topic=self.log(450, self.profile_message),
            student_json_topic=self.desk_log(["student_id", "first_name", "last_name"]),
            enrollment_json_topic=self.desk_log(
                ["enrollment_id", "student_id", "enrollment_status"]
            ),
            serving_profiles=[
                self.serving_row(key)
                for key in [*self.STUDENT_IDS[::2], HOT_STUDENT_ID, "unlogged"]
            ],
            store_requests=[self.request(request_id) for request_id in range(1200)],
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def day(self) -> datetime:
        """Return a random timestamp, biased toward the first or last microsecond of a month."""
        month = self.random.randrange(6, 29)
        month_start = datetime(2024 + month // 12, month % 12 + 1, 1, tzinfo=UTC)
        offset = timedelta(hours=self.random.randrange(600))
        return month_start + self.pick(
            [timedelta(0), timedelta(microseconds=-1), offset]
        )

    def student(self) -> dict:
        return student(
            (
                HOT_STUDENT_ID
                if self.chance(0.35)
                else self.pick([*self.STUDENT_IDS[:-8], PLACEHOLDER_STUDENT])
            ),
            self.pick(self.CLOCKS),
            state_student_id=(
                f"ST{self.random.randrange(25)}"
                if self.chance(0.4)
                else self.pick([None, "", " "])
            ),
            first_name=self.pick(
                [*self.FIRST_NAMES, "n" * 1200, "n" * 1201, "n" * 600 + "ñ" + "n" * 599]
            ),
            last_name=self.pick(
                self.LAST_NAMES[:2] if self.chance(0.6) else self.LAST_NAMES
            ),
            date_of_birth=self.pick(self.BIRTH_DATES),
            grade_level=self.pick([None, "", "K", "k", "1", "01", "12", "13"]),
        )

    def enrollment(self) -> dict:
        def make_date_string() -> str | None:
            return (
                self.pick(self.DAYS)
                if self.chance(0.3)
                else self.day().date().isoformat()
            )

        is_hot_key = self.chance(0.35)
        default_student_id = HOT_STUDENT_ID if is_hot_key else PLACEHOLDER_STUDENT
        return enrollment(
            (
                HOT_ENROLLMENT_ID
                if is_hot_key
                else self.pick(["", "😀", "￿", *(f"E{n}" for n in range(260))])
            ),
            (
                default_student_id
                if self.chance(0.55)
                else self.pick([*self.STUDENT_IDS[::3], HOT_STUDENT_ID, " s4 ", "É"])
            ),
            self.pick(self.CLOCKS),
            school_id=self.pick(["A", "A", "B", "a", ""]),
            district_id=self.pick(self.DISTRICTS),
            school_year=self.pick(self.YEARS),
            entry_date=make_date_string(),
            exit_date=make_date_string() if self.chance(0.5) else None,
            enrollment_status=self.pick(
                [None, "UNSET", "active", "ACTIVE", "ACTIVE", "INACTIVE", "COMPLETED"]
            ),
        )

    def changes(self, record_factory, count: int) -> list[dict]:
        """Generate a change log with one heavily duplicated row. Both tables share a `seq` range to produce ties."""
        rows = [
            {"seq": seq, "arrived_at": self.day(), **record_factory()}
            for seq in self.random.sample(range(1500), count)
        ]
        rows += self.random.choices(rows, k=30) + [rows[0]] * 150
        return self.random.sample(rows, len(rows))

    def log(self, count: int, payload_factory) -> list[dict]:
        offsets = self.random.sample(
            [*range(2 * count), *range(2**32, 2**32 + 50)], count
        )
        return [
            make_message(
                offset,
                *payload_factory(),
                partition=self.pick([0, 0, 1, 7]),
                arrived_at=self.day(),
            )
            for offset in offsets
        ]

    def spoiled(self, frame: bytes, record: dict) -> bytes | None:
        mutated = record | {
            self.pick(list(record)): self.pick([None, 5, 1.5, "5", True, [], 2**63])
        }
        return self.pick(
            [
                *(
                    None,
                    b"",
                    b"\0\0\0\0",
                    b"\xff\xfe",
                    b"\1" + frame[1:],
                    b"\0\0\0\0\x63" + frame[5:],
                ),
                *(frame[:5], frame[:-1], frame[:5] + b"\1", frame[:5] + b"\x80" * 11),
                make_frame(6, {"student_id": "S1"}),
                *(
                    json.dumps(payload).encode()
                    for payload in (record, record | {"extra": {}}, mutated, mutated)
                ),
                self.pick(self.NOT_OBJECTS).encode(),
            ]
        )

    def input_message(self, entity, record: dict, evolved_schema_id: int) -> tuple:
        value_frame = make_frame(
            self.pick([entity.value_schema_id, evolved_schema_id]), record
        ) + self.pick([b"", b"", b"\xfftail"])
        key_frame = make_frame(entity.key_schema_id, record)
        key_record = {entity.key: record[entity.key]}
        key = self.pick(
            [
                key_frame,
                key_frame,
                record[entity.key].encode(),
                self.spoiled(key_frame, key_record),
            ]
        )
        return (
            self.spoiled(value_frame, record) if self.chance(0.2) else value_frame
        ), key

    def profile_message(self) -> tuple:
        record = profile(self.student(), self.enrollment())
        if self.chance(0.4):
            record = profile(student("S3"), enrollment(record["enrollment_id"], "S3"))
        value = self.pick(
            [make_frame(3, record)] * 5
            + [None, self.spoiled(make_frame(3, record), record)]
        )
        return value, (
            self.pick([None, b"\xff"])
            if self.chance(0.1)
            else record["enrollment_id"].encode()
        )

    def desk_log(self, field_names: list[str]) -> list[dict]:
        """Generate JSON messages timestamped within a microsecond of whole minutes, to exercise window boundaries."""
        rows = []
        for offset in range(350):
            sent_at = START_TIME + timedelta(
                minutes=self.random.randrange(900),
                microseconds=self.pick([0, 0, 1, -1]),
            )
            body = {
                name: self.pick(["x", " é\n", "", None, 7, True])
                for name in field_names
                if self.chance(0.9)
            }
            value = json.dumps({"origin": {"student_id": "n/a"}, **body})
            key = (
                PLACEHOLDER_STUDENT
                if self.chance(0.35)
                else self.pick([None, "", "s1", "S1", "S2", "end of input"])
            )
            arrived_at = sent_at + timedelta(
                minutes=self.pick([0, 0, 0, 1, 4, 5, 6, 90])
            )
            value = self.pick([None, *self.NOT_OBJECTS]) if self.chance(0.15) else value
            rows.append(
                make_message(
                    offset,
                    value,
                    key,
                    self.pick([0, 0, 3]),
                    msg_ts=sent_at,
                    arrived_at=arrived_at,
                )
            )
        return rows

    def serving_row(self, key: str) -> dict:
        row = profile(self.student(), self.enrollment())
        return {
            name: None if self.chance(0.1) else row[name] for name in SERVING_FIELDS
        } | {"student_id": key}

    def request(self, request_id: int) -> dict:
        verb, store = self.pick(
            [("get", "students"), ("get", "enrollments"), ("range", "students")]
        )
        if request_id % 80 == 0:
            verb, store = self.pick(
                [("delete", "serving")] * 3
                + [("range", "enrollments"), ("delete", "students")]
            )
        keys = [
            None,
            "unknown",
            *(
                ["", "E1", "E15", "E2"]
                if store == "enrollments"
                else self.STUDENT_IDS[::3]
            ),
        ]
        hot_key = HOT_ENROLLMENT_ID if store == "enrollments" else HOT_STUDENT_ID
        return {
            "request_id": request_id,
            "requested_at": self.day(),
            "verb": verb,
            "store_name": store,
            "first_key": hot_key if self.chance(0.35) else self.pick(keys),
            "last_key": self.pick([*keys, "😀"]) if verb == "range" else None,
        }
