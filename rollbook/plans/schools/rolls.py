"""Enrollment interval reports: daily membership, overlaps and continuous enrollment spells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from rollbook.functions.dates import school_year_start, parse_date
from rollbook.model import ENROLLMENT
from rollbook.operators.intervals import (
    daily_counts,
    overlap_counts,
    find_gaps_and_islands,
)
from rollbook.operators.skew import salted_join
from rollbook.sources.tables import read_current_records
from rollbook.workspace import stage


def _read_enrollment_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current enrollments as non-empty intervals with integer `year`, `first_day` and `last_day`.

    Each interval runs from entry through exit, clipped to the school year (1 July to 30 June).
    Enrollments are dropped if the school year, the entry date or a non-null exit date is invalid.
    """
    enrollments = read_current_records(
        spark,
        data_dir,
        ENROLLMENT,
        ["student_id", "school_id", "school_year", "entry_date", "exit_date"],
    )
    parsed = enrollments.withColumns(
        {
            "year": school_year_start("school_year"),
            "entered": parse_date("entry_date"),
            "left": parse_date("exit_date"),
        }
    )
    return (
        parsed.filter(
            "year IS NOT NULL AND entered IS NOT NULL AND (exit_date IS NULL OR left IS NOT NULL)"
        )
        .selectExpr(
            "enrollment_id",
            "student_id",
            "school_id",
            "year",
            "unix_date(greatest(entered, make_date(year, 7, 1))) AS first_day",
            "unix_date(least(left, make_date(year + 1, 6, 30))) AS last_day",
        )
        .filter("first_day <= last_day")
    )


def school_daily_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments and distinct enrolled students per school and calendar day."""
    return daily_counts(
        _read_enrollment_intervals(spark, data_dir), ["school_id", "year"], "student_id"
    ).selectExpr(
        "school_id",
        "date_from_unix_date(day) AS roll_day",
        "spans AS enrollments",
        "members AS students",
    )


def overlapping_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrollments that overlap others for the same student, a sign of double counting.

    Each row includes the number of overlapping enrollments and how many of them are at another school.
    """
    intervals = stage(_read_enrollment_intervals(spark, data_dir))
    group_keys = ["student_id", "year"]
    interval_bounds = ["first_day", "last_day"]
    all_overlaps = (
        overlap_counts(intervals, group_keys)
        .filter("overlaps > 0")
        .withColumnRenamed("overlaps", "overlap_count")
    )
    same_school_overlaps = overlap_counts(intervals, [*group_keys, "school_id"]).filter(
        "overlaps > 0"
    )
    overlapping = salted_join(intervals, all_overlaps, [*group_keys, *interval_bounds])
    return salted_join(
        overlapping,
        same_school_overlaps,
        [*group_keys, "school_id", *interval_bounds],
        "left",
        like=intervals,
    ).selectExpr(
        "enrollment_id",
        "student_id",
        "school_id",
        "overlap_count",
        "overlap_count - coalesce(overlaps, 0) AS other_school_count",
    )


def enrollment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each student's enrollments into continuous periods (spells) and measure the gaps between them."""
    intervals = stage(
        _read_enrollment_intervals(spark, data_dir).drop("enrollment_id", "year")
    )
    spells = (
        salted_join(
            intervals,
            find_gaps_and_islands(intervals, ["student_id"]),
            ["student_id", "first_day"],
        )
        .groupBy("student_id", "run_start", "gap")
        .agg(
            F.max("last_day").alias("run_end"),
            count("*").alias("enrollments"),
            count_distinct("school_id").alias("schools"),
        )
    )
    return spells.selectExpr(
        "student_id",
        "date_from_unix_date(run_start) AS spell_start",
        "date_from_unix_date(run_end) AS spell_end",
        "enrollments",
        "schools",
        "gap AS gap_days",
    )
