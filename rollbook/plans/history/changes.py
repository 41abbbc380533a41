"""Version histories and audit trails built from the exported changes. All jobs count duplicate rows once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
)

from rollbook.functions.dates import utc_day
from rollbook.model import ENROLLMENT, STUDENT, STUDENT_ATTRIBUTES, UNSET_TEXT, Entity
from rollbook.operators.joins import as_of_join
from rollbook.operators.tables import (
    SOURCE_TIME_SQL,
    VERSION_SQL,
    latest,
    table_changelog,
)
from rollbook.operators.timeline import Timeline, count_before, next_row, previous_row
from rollbook.sources.tables import union_inputs, read_changes, read_table


def student_table_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version after each incoming student record. Stale records re-emit the existing version."""
    return _build_winner_changelog(read_changes(spark, data_dir, STUDENT), STUDENT)


def enrollment_table_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version after each incoming enrollment record. Stale records re-emit the existing version."""
    return _build_winner_changelog(
        read_changes(spark, data_dir, ENROLLMENT), ENROLLMENT
    )


def _build_winner_changelog(changes: DataFrame, entity: Entity) -> DataFrame:
    fields = (f"after.{name}" for name in entity.fields)
    return table_changelog(changes, entity.key).selectExpr(
        "arrival.seq", "after.arrival.seq AS winner_seq", *fields
    )


def student_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each student's SCD Type 2 history, ordering all records, including late arrivals, by source time.

    Versions with unchanged attributes extend the previous validity interval. `valid_to` is exclusive,
    and null for the current version.
    """
    changes = read_table(spark, data_dir, "student_changes").selectExpr(
        STUDENT.key, *STUDENT_ATTRIBUTES, f"{SOURCE_TIME_SQL} AS valid_from", "seq"
    )
    timeline = Timeline(changes, STUDENT.key, "valid_from")
    versions = timeline.scan(
        latest(changes, [STUDENT.key, "valid_from"], "seq"),
        before=previous_row(*STUDENT_ATTRIBUTES),
    )
    interval_starts = versions.filter(
        ~col("before").eqNullSafe(struct(*STUDENT_ATTRIBUTES))
    ).drop("before", "seq")
    return timeline.scan(
        interval_starts, earlier=count_before(), next=next_row("valid_from")
    ).selectExpr(
        STUDENT.key,
        "earlier + 1 AS version_no",
        *STUDENT_ATTRIBUTES,
        "valid_from",
        "next.valid_from AS valid_to",
    )


def enrollment_student_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each enrollment version to the student's attributes, such as grade level, as of its source timestamp."""
    source_time_sql = f"{SOURCE_TIME_SQL} AS at"
    enrollments = read_table(spark, data_dir, "enrollment_changes").selectExpr(
        "seq", ENROLLMENT.key, STUDENT.key, source_time_sql
    )
    students = read_changes(spark, data_dir, STUDENT).selectExpr(
        STUDENT.key,
        source_time_sql,
        f"{VERSION_SQL} AS version",
        "first_name",
        "last_name",
        "grade_level",
        "updated_at",
    )
    return as_of_join(
        enrollments, students, STUDENT.key, "at", "version", "seq"
    ).selectExpr(
        "seq",
        ENROLLMENT.key,
        STUDENT.key,
        "match.version.arrival.seq AS student_seq",
        "match.first_name",
        "match.last_name",
        "match.grade_level",
        "match.updated_at AS student_updated_at",
    )


def update_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first, newer, tied and stale records per day to detect sources that send out of order."""

    def get_update_outcomes(entity: Entity) -> DataFrame:
        timestamps = read_changes(spark, data_dir, entity).select(
            entity.key, "updated_at", "arrival"
        )
        return table_changelog(timestamps, entity.key).select(
            lit(entity.name).alias("entity"),
            utc_day("arrival.arrived_at").alias("arrival_day"),
            "outcome",
            "updated_at",
        )

    outcomes = ("first", "newer", "tied", "stale")
    outcome_counts = (
        count_if(col("outcome") == outcome).alias(f"{outcome}_rows")
        for outcome in outcomes
    )
    null_timestamp_count = count_if(isnull("updated_at")).alias("unstamped_rows")
    return (
        union_inputs(get_update_outcomes)
        .groupBy("entity", "arrival_day")
        .agg(*outcome_counts, null_timestamp_count)
    )


def student_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level audit trail of accepted student updates, with old and new values."""
    changelog = table_changelog(read_changes(spark, data_dir, STUDENT), STUDENT.key)
    stack_args = ", ".join(
        f"'{name}', before.{name}, after.{name}" for name in STUDENT_ATTRIBUTES
    )
    return (
        changelog.filter("outcome IN ('newer', 'tied')")
        .selectExpr(
            STUDENT.key,
            "arrival.seq",
            "arrival.arrived_at",
            f"stack({len(STUDENT_ATTRIBUTES)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )


def enrollment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollment status transitions from accepted updates per district. A null status is treated as UNSET."""
    changes = read_changes(spark, data_dir, ENROLLMENT).select(
        ENROLLMENT.key, "district_id", "enrollment_status", "updated_at", "arrival"
    )
    status_updates = table_changelog(
        changes.fillna({"enrollment_status": UNSET_TEXT}), ENROLLMENT.key
    ).selectExpr(
        ENROLLMENT.key,
        "after.district_id",
        "before.enrollment_status AS from_status",
        "after.enrollment_status AS to_status",
    )
    return (
        status_updates.filter("from_status != to_status")
        .groupBy("district_id", "from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct(ENROLLMENT.key).alias("enrollments"),
        )
    )
