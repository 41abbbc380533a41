"""Headcount, transfer and retention reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
)

from rollbook.functions.dates import school_year_start, parse_date
from rollbook.model import ENROLLMENT, PLACEHOLDER_STUDENT
from rollbook.operators.skew import salted_join
from rollbook.operators.timeline import Timeline, previous_row
from rollbook.sources.tables import read_change_logs, read_changes, read_current_records
from rollbook.workspace import stage

_IS_NOT_PLACEHOLDER_STUDENT = f"student_id != '{PLACEHOLDER_STUDENT}'"


def enrollment_headcount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles, active profiles and distinct students per school, district and school year, and in total."""
    levels = ["school_year", "district_id", "school_id"]
    student_log, enrollment_log = read_change_logs(spark, data_dir)
    enrollments = read_current_records(
        spark, data_dir, ENROLLMENT, [*levels, "student_id", "enrollment_status"]
    )
    student_ids = student_log.select("student_id").distinct()
    profiles = salted_join(
        enrollments, student_ids, "student_id", "left_semi", like=enrollment_log
    )
    # A rollup over empty input has no grand total row. Add an all-null row to force one without affecting the counts.
    padded = profiles.unionByName(
        spark.range(0, 1, numPartitions=1).drop("id"), allowMissingColumns=True
    )
    counts = padded.rollup(*levels).agg(
        get(
            lit(["school", "district", "year", "total"]), bit_count(grouping_id())
        ).alias("rollup_level"),
        count("student_id").alias("profiles"),
        count_if(col("enrollment_status") == "ACTIVE").alias("active_profiles"),
        count_distinct("student_id").alias("students"),
    )
    return counts.filter("profiles > 0 OR rollup_level = 'total'").select(
        "rollup_level", *levels, "profiles", "active_profiles", "students"
    )


def school_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between schools within a school year, ordering each student's enrollments by entry date."""
    enrollments = read_current_records(
        spark,
        data_dir,
        ENROLLMENT,
        ["student_id", "school_year", "entry_date", "school_id", "district_id"],
    )
    valid_enrollments = enrollments.filter(_IS_NOT_PLACEHOLDER_STUDENT).filter(
        parse_date("entry_date").isNotNull()
    )
    timeline = Timeline(
        read_changes(spark, data_dir, ENROLLMENT).filter(_IS_NOT_PLACEHOLDER_STUDENT),
        key=["student_id", "school_year"],
        order=["entry_date", "enrollment_id"],
    )
    return (
        timeline.scan(
            valid_enrollments, before=previous_row("school_id", "district_id")
        )
        .filter("before.school_id != school_id")
        .withColumns(
            {
                "from_school_id": col("before.school_id"),
                "to_school_id": col("school_id"),
            }
        )
        .groupBy("school_year", "from_school_id", "to_school_id")
        .agg(
            count("*").alias("transfers"),
            count_distinct("student_id").alias("students"),
            count_if(col("before.district_id") != col("district_id")).alias(
                "cross_district"
            ),
        )
    )


def school_year_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students per district and school year who stayed, changed district or left the following year.

    The last year in the data is excluded because there is no following year to compare it with.
    """
    enrollments = read_current_records(
        spark, data_dir, ENROLLMENT, ["student_id", "school_year", "district_id"]
    )
    with_year = enrollments.filter(_IS_NOT_PLACEHOLDER_STUDENT).withColumn(
        "year", school_year_start("school_year")
    )
    memberships = stage(
        with_year.filter("year IS NOT NULL").drop("enrollment_id").distinct()
    )
    next_year = memberships.selectExpr("student_id", "year - 1 AS year", "district_id")

    # Valid years have four digits, which bounds the broadcast size.
    cohorts = memberships.join(
        broadcast(next_year.select("year").distinct()), "year", "left_semi"
    )
    cohorts = cohorts.join(
        next_year.withColumn("here", lit(True)),
        ["student_id", "year", "district_id"],
        "left",
    )
    returning_students = next_year.select(
        "student_id", "year", lit(True).alias("anywhere")
    ).distinct()
    return (
        salted_join(
            cohorts,
            returning_students,
            ["student_id", "year"],
            "left",
            like=memberships,
        )
        .groupBy("school_year", "district_id")
        .agg(
            count("*").alias("students"),
            count("here").alias("stayed"),
            (count("anywhere") - count("here")).alias("moved"),
            (count("*") - count("anywhere")).alias("gone"),
            (count("here") / count("*")).alias("retention_rate"),
        )
    )
