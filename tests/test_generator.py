"""Tests for the synthetic student and enrollment generator."""

from collections import Counter
from datetime import date

import pytest

from rollbook.model import GRADES
from rollbook.sources.generator import FIRST_NAMES, RecordGenerator
from tests.support import assert_tables_equal

TODAY = date(2026, 6, 1)
DATA_GENERATOR = RecordGenerator(TODAY)


def numbers(spark, partitions: int = 4):
    return spark.range(1, 5001, numPartitions=partitions).toDF("number")


def days_ago(iso_date: str) -> int:
    return (TODAY - date.fromisoformat(iso_date)).days


def test_students_depend_on_seed_but_not_on_partitioning(spark):
    students_df = DATA_GENERATOR.students(numbers(spark))
    assert_tables_equal(
        DATA_GENERATOR.students(numbers(spark, partitions=7)), students_df
    )
    assert (
        RecordGenerator(TODAY, seed=1)
        .students(numbers(spark))
        .intersect(students_df)
        .isEmpty()
    )

    rows = students_df.collect()
    assert (rows[0].student_id, rows[0].updated_at) == (
        "STU202601001",
        1_780_272_000_000,
    )
    assert {row.grade_level for row in rows} == set(GRADES) and {
        row.first_name for row in rows
    } == set(FIRST_NAMES)
    assert all(5 * 365 <= days_ago(row.date_of_birth) <= 19 * 365 for row in rows)


def test_enrollments_are_mostly_active_and_exit_date_follows_entry_date(spark):
    rows = DATA_GENERATOR.enrollments(
        numbers(spark).withColumn("student_id", DATA_GENERATOR.student_id())
    ).collect()
    status_counts = Counter(row.enrollment_status for row in rows)
    assert status_counts == pytest.approx(
        {"ACTIVE": 4000, "INACTIVE": 500, "ON_LEAVE": 500}, abs=90
    )
    assert (
        len({row.school_id for row in rows})
        == len({(row.school_id, row.district_id) for row in rows})
        == 15
    )
    for row in rows:
        assert 30 <= days_ago(row.entry_date) <= 730 and row.school_year == "2025-2026"
        assert (row.exit_date is None) == (row.enrollment_status == "ACTIVE")
        assert row.exit_date is None or 0 <= days_ago(row.exit_date) < days_ago(
            row.entry_date
        )
