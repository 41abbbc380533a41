"""Batch jobs over the full history of the front-desk topics. Late messages are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from rollbook.functions.dates import microseconds
from rollbook.operators.joins import window_join
from rollbook.operators.logs import table_from_log
from rollbook.operators.timeline import max_before, scan
from rollbook.plans.front_desk.messages import (
    POSITION_COLUMNS,
    VISIT_WINDOW,
    prepare_join_inputs,
    build_profile_messages,
    with_payload,
)
from rollbook.sources.tables import STUDENTS_JSON_TOPIC, read_json_topics, read_table


def json_topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both topics into typed rows, marking each as null_value, not_object, missing_field or ok."""
    messages = with_payload(read_json_topics(spark, data_dir)).withColumn(
        "is_student", col("topic") == STUDENTS_JSON_TOPIC
    )
    return messages.selectExpr(
        "topic",
        "partition_no",
        "log_offset",
        """CASE WHEN msg_value IS NULL THEN 'null_value'
                WHEN payload IS NULL THEN 'not_object'
                WHEN payload.student_id IS NULL
                  OR is_student AND (payload.first_name IS NULL OR payload.last_name IS NULL)
                  OR NOT is_student AND payload.enrollment_id IS NULL THEN 'missing_field'
                ELSE 'ok' END AS outcome""",
        "payload.student_id",
        *(
            f"IF(is_student, payload.{name}, NULL) AS {name}"
            for name in ("first_name", "last_name")
        ),
        *(
            f"IF(is_student, NULL, payload.{name}) AS {name}"
            for name in ("enrollment_id", "enrollment_status")
        ),
    )


def window_join_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join student and enrollment messages on key within a five-minute window. Values are not parsed."""
    return _join_visits(read_json_topics(spark, data_dir), "msg_value").selectExpr(
        *POSITION_COLUMNS,
        "msg_key",
        "unix_micros(enrollment_ts) - unix_micros(student_ts) AS gap_us",
        "greatest(student_ts, enrollment_ts) AS joined_at",
    )


def json_profile_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the JSON profile of every visit, including those that the streaming join dropped as late.

    Each profile uses the timestamp of its later message, so the output is deterministic across runs.
    """
    pairs = _join_visits(with_payload(read_json_topics(spark, data_dir)), "payload")
    return build_profile_messages(
        pairs, greatest(VISIT_WINDOW.left_time, VISIT_WINDOW.right_time)
    )


def json_student_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the student topic as a table of the latest message per key, treating null values as tombstones."""
    table = table_from_log(read_table(spark, data_dir, "student_json_topic"))
    return table.select("msg_key", "msg_value", "partition_no", "log_offset")


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message lateness per partition to check whether the join window and grace period are long enough."""
    event_times = read_json_topics(spark, data_dir).selectExpr(
        "topic", "partition_no", "log_offset", "unix_micros(msg_ts) AS ts"
    )
    lateness = greatest(col("newest") - col("ts"), lit(0))
    return (
        scan(
            event_times,
            ["topic", "partition_no"],
            "log_offset",
            newest=max_before(col("ts")),
        )
        .groupBy("topic", "partition_no")
        .agg(
            count("*").alias("messages"),
            count_if(lateness > 0).alias("out_of_order"),
            count_if(lateness >= microseconds(VISIT_WINDOW.grace)).alias("past_grace"),
            count_if(
                lateness >= microseconds(VISIT_WINDOW.within + VISIT_WINDOW.grace)
            ).alias("past_window_and_grace"),
            F.max(lateness).alias("max_lateness_us"),
        )
    )


def _join_visits(messages: DataFrame, value_column: str) -> DataFrame:
    return window_join(
        *prepare_join_inputs(messages, value_column),
        VISIT_WINDOW.key,
        VISIT_WINDOW.left_time,
        VISIT_WINDOW.right_time,
        VISIT_WINDOW.within,
    )
