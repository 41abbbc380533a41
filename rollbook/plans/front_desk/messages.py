"""Front-desk message schemas and the join window that defines a visit."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, unix_millis

from rollbook.functions.columns import pushdown_barrier
from rollbook.functions.json_text import parse_json_object, to_json_object
from rollbook.sources.tables import ENROLLMENTS_JSON_TOPIC, STUDENTS_JSON_TOPIC
from rollbook.streaming.windows import JoinWindow

VISIT_WINDOW = JoinWindow(
    key="msg_key",
    left_time="student_ts",
    right_time="enrollment_ts",
    within=timedelta(minutes=5),
    grace=timedelta(minutes=1),
)

TOPICS = {"student": STUDENTS_JSON_TOPIC, "enrollment": ENROLLMENTS_JSON_TOPIC}
PAYLOAD_FIELDS = [
    "student_id",
    "first_name",
    "last_name",
    "enrollment_id",
    "enrollment_status",
]
POSITION_COLUMNS = [
    "student_partition",
    "student_offset",
    "enrollment_partition",
    "enrollment_offset",
]

# Maps each published profile field to its source: (join side, payload field).
PROFILE_FIELD_MAPPING = {
    "studentId": ("student", "student_id"),
    "firstName": ("student", "first_name"),
    "lastName": ("student", "last_name"),
    "enrollmentId": ("enrollment", "enrollment_id"),
    "enrollmentStatus": ("enrollment", "enrollment_status"),
}


def with_payload(messages: DataFrame) -> DataFrame:
    """Add `payload`, a struct of the known fields, or null if the value is not a JSON object."""
    return messages.withColumn(
        "payload", pushdown_barrier(parse_json_object(col("msg_value"), PAYLOAD_FIELDS))
    )


def prepare_join_inputs(messages: DataFrame, value_column: str) -> list[DataFrame]:
    """Split messages into student and enrollment join inputs, with columns named by side.

    Messages with a null key or `value_column` are dropped.
    """
    valid_messages = messages.filter(
        f"msg_key IS NOT NULL AND {value_column} IS NOT NULL"
    )
    return [
        valid_messages.filter(col("topic") == topic).selectExpr(
            "msg_key",
            f"partition_no AS {side}_partition",
            f"log_offset AS {side}_offset",
            f"msg_ts AS {side}_ts",
            f"{value_column} AS {side}",
        )
        for side, topic in TOPICS.items()
    ]


def build_profile_messages(pairs: DataFrame, timestamp: Column) -> DataFrame:
    """Serialize pairs of parsed messages as JSON profiles, including `timestamp` in epoch milliseconds."""
    fields = (
        col(f"{side}.{source_field}").alias(name)
        for name, (side, source_field) in PROFILE_FIELD_MAPPING.items()
    )
    value = to_json_object(*fields, unix_millis(timestamp).alias("timestamp"))
    return pairs.select(*POSITION_COLUMNS, "msg_key", value.alias("msg_value"))


def parse_profile_messages(messages: DataFrame) -> DataFrame:
    """Parse the output of `build_profile_messages`, restoring the source field names."""
    schema = ", ".join(
        [*(f"{name} string" for name in PROFILE_FIELD_MAPPING), "timestamp bigint"]
    )
    return messages.withColumn("profile", from_json("msg_value", schema)).selectExpr(
        *POSITION_COLUMNS,
        "msg_key",
        *(
            f"profile.{name} AS {source_field}"
            for name, (_, source_field) in PROFILE_FIELD_MAPPING.items()
        ),
        "profile.timestamp AS processed_ms",
    )
