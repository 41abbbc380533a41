"""Rollbook's entity definitions: their schemas, topics and views."""

from dataclasses import dataclass

from pyspark.sql.types import LongType, StringType, StructField, StructType

# Unassigned enrollments share this id, so it represents many students.
PLACEHOLDER_STUDENT = "STU000000000000"

GRADES = ("K", *(str(grade) for grade in range(1, 13)))
STATUSES = ("ACTIVE", "INACTIVE", "ON_LEAVE", "COMPLETED")

# Sentinel values for consumers that do not support nulls.
UNSET_TEXT = "UNSET"
UNSET_NUMBER = -1


@dataclass(frozen=True)
class Entity:
    """A record type. Fields that are non-nullable in `schema` are required."""

    name: str
    key: str
    schema: StructType
    topic: str
    dead_letter_topic: str
    view: str
    value_schema_id: int
    key_schema_id: int

    @property
    def fields(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    @property
    def link_fields(self) -> list[str]:
        """The ids and update timestamp: the only fields needed to pick the current version and to join."""
        return [
            name
            for name in self.fields
            if name in ("enrollment_id", "student_id", "updated_at")
        ]


def _required_field(name: str) -> StructField:
    return StructField(name, StringType(), nullable=False)


def _optional_field(name: str) -> StructField:
    return StructField(name, StringType())


def _epoch_millis_field(name: str) -> StructField:
    return StructField(name, LongType())


_STUDENT_STRING_FIELDS = [
    _required_field("student_id"),
    _optional_field("state_student_id"),
    _required_field("first_name"),
    _required_field("last_name"),
    _optional_field("date_of_birth"),
    _optional_field("grade_level"),
]
_PLACEMENT_STRING_FIELDS = [
    _required_field("school_id"),
    _required_field("district_id"),
    _required_field("school_year"),
    _optional_field("entry_date"),
    _optional_field("exit_date"),
    _optional_field("enrollment_status"),
]

STUDENT = Entity(
    name="student",
    key="student_id",
    schema=StructType([*_STUDENT_STRING_FIELDS, _epoch_millis_field("updated_at")]),
    topic="students",
    dead_letter_topic="students-dlq",
    view="students",
    value_schema_id=1,
    key_schema_id=4,
)
ENROLLMENT = Entity(
    name="enrollment",
    key="enrollment_id",
    schema=StructType(
        [
            _required_field("enrollment_id"),
            _required_field("student_id"),
            *_PLACEMENT_STRING_FIELDS,
            _epoch_millis_field("updated_at"),
        ]
    ),
    topic="student-enrollments",
    dead_letter_topic="enrollments-dlq",
    view="student_enrollments",
    value_schema_id=2,
    key_schema_id=5,
)
PROFILE = Entity(
    name="profile",
    key="enrollment_id",
    schema=StructType(
        [
            *_STUDENT_STRING_FIELDS,
            _required_field("enrollment_id"),
            *_PLACEMENT_STRING_FIELDS,
            _epoch_millis_field("student_updated_at"),
            _epoch_millis_field("enrollment_updated_at"),
        ]
    ),
    topic="student-profiles",
    dead_letter_topic="profiles-dlq",
    view="student_profiles",
    value_schema_id=3,
    key_schema_id=6,
)

# The two input feeds. Records that arrive at the same time are processed in this order.
INPUT_ENTITIES = (STUDENT, ENROLLMENT)

# The student's descriptive fields, excluding the id and update timestamp.
STUDENT_ATTRIBUTES = [field.name for field in _STUDENT_STRING_FIELDS[1:]]

# The serving table has the profile's fields, with `student_updated_at` moved next to the student attributes.
SERVING_FIELDS = [
    "student_id",
    *STUDENT_ATTRIBUTES,
    "student_updated_at",
    "enrollment_id",
    *(field.name for field in _PLACEMENT_STRING_FIELDS),
    "enrollment_updated_at",
]
