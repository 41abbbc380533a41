"""Record-level history of the profile join and reports on unmatched records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    expr,
    row_number,
    unix_micros,
    zeroifnull,
)

from rollbook.functions.text import folded_id
from rollbook.model import ENROLLMENT, INPUT_ENTITIES, PROFILE, STUDENT
from rollbook.operators.foreign_key import ForeignKeyJoin
from rollbook.operators.skew import salted_join
from rollbook.operators.tables import get_latest_records
from rollbook.profiles import feed_label, profile_changelog, profile_join
from rollbook.sources.tables import read_change_logs, read_changes


def _links(spark: SparkSession, data_dir: str) -> ForeignKeyJoin:
    """Build the profile join using only the key, timestamp and arrival columns."""
    logs = (
        read_changes(spark, data_dir, entity).select(*entity.link_fields, "arrival")
        for entity in INPUT_ENTITIES
    )
    return profile_join(*logs)


def profile_join_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every update emitted by the profile join, with the change that triggered it.

    Includes enrollment changes, the fan-out of student changes, student records that arrive after their
    enrollments, and retractions. Replaying the rows in order yields the current profiles.
    """
    changelog = profile_changelog(*read_change_logs(spark, data_dir))
    return changelog.select(
        feed_label("arrival").alias("cause"), "arrival.seq", "op", *PROFILE.fields
    )


def enrollment_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reassignment of an enrollment to another student, with its effect on the profile."""
    effect_sql = """CASE WHEN was_joined AND is_joined THEN 'moved'
                     WHEN was_joined THEN 'retracted'
                     WHEN is_joined THEN 'joined'
                     ELSE 'waiting' END AS effect"""
    reassignments = _links(spark, data_dir).moves()
    return reassignments.selectExpr(
        "arrival.seq",
        ENROLLMENT.key,
        "old_parent AS from_student_id",
        "student_id AS to_student_id",
        effect_sql,
    )


def join_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each enrollment's first arrival to its first profile, or null if it never joined."""
    is_joined_sql = "known_since IS NOT NULL AND (until IS NULL OR known_since < until)"
    join_arrival_sql = f"IF({is_joined_sql}, greatest(arrival, known_since), NULL)"
    first_arrivals = (
        _links(spark, data_dir)
        .child_steps()
        .groupBy(ENROLLMENT.key)
        .agg(
            F.min("arrival").alias("seen"),
            F.min(expr(join_arrival_sql)).alias("joined"),
        )
    )
    return first_arrivals.select(
        ENROLLMENT.key,
        col("seen.arrived_at").alias("first_seen_at"),
        feed_label("joined").alias("joined_by"),
        col("joined.arrived_at").alias("first_joined_at"),
        (unix_micros("joined.arrived_at") - unix_micros("seen.arrived_at")).alias(
            "wait_us"
        ),
    )


def join_fanout_top(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the `top` students ranked by the number of profile upserts triggered by their student updates."""
    fanout_stats = (
        _links(spark, data_dir)
        .fan_out()
        .groupBy(STUDENT.key)
        .agg(
            count("*").alias("student_rows"),
            F.sum("fan_out").alias("upserts"),
            F.max("fan_out").alias("largest_fanout"),
        )
    )
    sort_order = [desc("upserts"), asc(STUDENT.key)]
    top_students = fanout_stats.orderBy(*sort_order).limit(top)
    return top_students.select(
        row_number().over(Window.orderBy(*sort_order)).alias("rank_no"), "*"
    )


def orphan_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current enrollments with no matching student, suggesting an id if one differs only in case or padding."""
    students, enrollments = read_change_logs(spark, data_dir)
    student_ids = students.select(STUDENT.key).distinct()
    orphans = salted_join(
        get_latest_records(enrollments, ENROLLMENT.key),
        student_ids,
        STUDENT.key,
        "left_anti",
        like=enrollments,
    )

    normalized_id = folded_id(STUDENT.key).alias("folded_id")
    suggestions = student_ids.groupBy(normalized_id).agg(
        F.min(STUDENT.key).alias("likely_student_id")
    )
    orphans = orphans.select("*", normalized_id)
    enriched_orphans = salted_join(
        orphans,
        suggestions,
        "folded_id",
        "left",
        like=enrollments.select(normalized_id),
    )
    return enriched_orphans.select(*ENROLLMENT.fields, "likely_student_id")


def students_without_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current students with no current enrollment and count the enrollments that previously referenced them."""
    students, enrollments = read_change_logs(spark, data_dir)
    enrollment_links = enrollments.select(*ENROLLMENT.link_fields, "arrival")
    enrolled_student_ids = (
        get_latest_records(enrollment_links, ENROLLMENT.key)
        .select(STUDENT.key)
        .distinct()
    )
    enrollment_counts = enrollment_links.groupBy(STUDENT.key).agg(
        count_distinct(ENROLLMENT.key).alias("former_enrollments")
    )
    return (
        get_latest_records(students, STUDENT.key)
        .join(enrolled_student_ids, STUDENT.key, "left_anti")
        .join(enrollment_counts, STUDENT.key, "left")
        .select(
            *STUDENT.fields,
            zeroifnull("former_enrollments").alias("former_enrollments"),
        )
    )
