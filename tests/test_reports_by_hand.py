"""Test reports on small synthetic datasets against manually computed results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from rollbook.model import PLACEHOLDER_STUDENT
from tests.made_up import (
    START_TIME,
    enrollment,
    make_message,
    student,
    write_history,
    write_tables,
)
from tests.support import JOBS, to_multiset


def timestamp_at(seq: int) -> datetime:
    return START_TIME.replace(tzinfo=None) + timedelta(seconds=seq)


# Record n has seq n and arrives n seconds after START_TIME.
UPDATE_RECORDS = [
    enrollment(
        "E1", "S1", 9
    ),  # 0: arrives before its student; updated_at is just before the student's first record
    student("S1", 10, grade_level="1"),
    student(
        "S1", 10, grade_level=None
    ),  # 2: wins the updated_at tie and sets the grade to null
    student(
        "S1", None, grade_level="K"
    ),  # 3: stale, since a null updated_at is treated as 0
    enrollment(
        "E1", "S1", 10, enrollment_status="ACTIVE"
    ),  # 4: same updated_at as the tied student versions
    enrollment("E1", "S1", 10, enrollment_status="ON_LEAVE", district_id="D2"),
    enrollment("E1", "nobody", -1, enrollment_status="INACTIVE"),  # 6: stale
    student("S1", 11, grade_level=None),  # 7: newer, but a no-op update
    enrollment(
        "E1", "nobody", 12, enrollment_status="ON_LEAVE"
    ),  # 8: unknown student, so the profile is deleted
    enrollment("E2", "nobody", None),
    student("S3", 1),
    student("S2", 1),
]
ADA = (None, "Ada", "Quill", None)
DAY = date(2024, 7, 1)
EXPECTED_UPDATE_OUTPUTS = {
    "student_table_changelog": [
        (1, 1, "S1", *ADA, "1", 10),
        (2, 2, "S1", *ADA, None, 10),
        (3, 2, "S1", *ADA, None, 10),
        (7, 7, "S1", *ADA, None, 11),
        (10, 10, "S3", *ADA, None, 1),
        (11, 11, "S2", *ADA, None, 1),
    ],
    "enrollment_table_changelog": [
        (seq, latest_seq, *UPDATE_RECORDS[latest_seq].values())
        for seq, latest_seq in ((0, 0), (4, 4), (5, 5), (6, 5), (8, 8), (9, 9))
    ],
    "student_version_history": [
        ("S1", 1, *ADA, "K", 0, 10),
        ("S1", 2, *ADA, None, 10, None),
        ("S2", 1, *ADA, None, 1, None),
        ("S3", 1, *ADA, None, 1, None),
    ],
    "enrollment_student_as_of": [
        (0, "E1", "S1", 3, "Ada", "Quill", "K", None),
        (4, "E1", "S1", 2, "Ada", "Quill", None, 10),
        (5, "E1", "S1", 2, "Ada", "Quill", None, 10),
        (6, "E1", "nobody", None, None, None, None, None),
        (8, "E1", "nobody", None, None, None, None, None),
        (9, "E2", "nobody", None, None, None, None, None),
    ],
    "update_outcomes_daily": [
        ("student", DAY, 3, 1, 1, 1, 1),
        ("enrollment", DAY, 2, 2, 1, 1, 1),
    ],
    "student_field_changes": [("S1", 2, timestamp_at(2), "grade_level", "1", None)],
    "enrollment_status_transitions": [
        ("D1", "UNSET", "ACTIVE", 1, 1),
        ("D2", "ACTIVE", "ON_LEAVE", 1, 1),
    ],
    "join_wait_times": [
        ("E1", timestamp_at(0), "student", timestamp_at(1), 1_000_000),
        ("E2", timestamp_at(9), None, None, None),
    ],
    "join_fanout_top": [(1, "S1", 4, 4, 1), (2, "S2", 1, 0, 0), (3, "S3", 1, 0, 0)],
    "flow_metrics": [
        ("students", 7, 6, 1, 3, 1, 4, 0),
        ("student-enrollments", 6, 6, 0, 2, 1, 3, 1),
    ],
}

SCHOOL_YEAR = "2024-2025"
ROSTER_RECORDS = [
    student("A"),
    # Three enrollments share an entry date, so ID breaks the tie. E3 has no exit date, so it ends with the school year.
    enrollment(
        "E1", "A", entry_date="2025-06-28", exit_date="2025-06-28", school_id="old"
    ),
    enrollment(
        "E1", "A", entry_date="2025-06-28", exit_date="2025-06-28", school_id="X"
    ),
    enrollment(
        "E2", "A", entry_date="2025-06-28", exit_date="2025-06-29", school_id="X"
    ),
    enrollment(
        "E3",
        "A",
        entry_date="2025-06-28",
        school_id="Y",
        district_id="D2",
        enrollment_status="ACTIVE",
    ),
    # E4's entry date is clamped to the start of its school year, making it adjacent to E3. E5 follows a one-day gap.
    enrollment(
        "E4",
        "A",
        entry_date="2025-06-01",
        exit_date="2025-07-01",
        school_id="X",
        school_year="2025-2026",
    ),
    enrollment(
        "E5",
        "A",
        entry_date="2025-07-03",
        exit_date="2025-07-03",
        school_id="X",
        school_year="2025-2026",
    ),
    enrollment("E6", "unknown", entry_date=None),
    enrollment("E7", PLACEHOLDER_STUDENT, entry_date="2025-02-29"),
]
EXPECTED_ROSTER_OUTPUTS = {
    "school_daily_membership": [
        ("X", date(2025, 6, 28), 2, 1),
        ("X", date(2025, 6, 29), 1, 1),
        ("X", date(2025, 7, 1), 1, 1),
        ("X", date(2025, 7, 3), 1, 1),
        *(("Y", date(2025, 6, day), 1, 1) for day in (28, 29, 30)),
    ],
    "overlapping_enrollments": [
        ("E1", "A", "X", 2, 1),
        ("E2", "A", "X", 2, 1),
        ("E3", "A", "Y", 2, 2),
    ],
    "enrollment_spells": [
        ("A", date(2025, 6, 28), date(2025, 7, 1), 4, 2, None),
        ("A", date(2025, 7, 3), date(2025, 7, 3), 1, 1, 1),
    ],
    "enrollment_headcount_rollup": [
        ("school", SCHOOL_YEAR, "D1", "X", 2, 0, 1),
        ("school", SCHOOL_YEAR, "D2", "Y", 1, 1, 1),
        ("school", "2025-2026", "D1", "X", 2, 0, 1),
        ("district", SCHOOL_YEAR, "D1", None, 2, 0, 1),
        ("district", SCHOOL_YEAR, "D2", None, 1, 1, 1),
        ("district", "2025-2026", "D1", None, 2, 0, 1),
        ("year", SCHOOL_YEAR, None, None, 3, 1, 1),
        ("year", "2025-2026", None, None, 2, 0, 1),
        ("total", None, None, None, 5, 1, 1),
    ],
    "school_transfer_flows": [(SCHOOL_YEAR, "X", "Y", 1, 1, 1)],
    "school_year_retention": [
        (SCHOOL_YEAR, "D1", 2, 1, 0, 1, 0.5),
        (SCHOOL_YEAR, "D2", 1, 0, 1, 0, 0.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_UPDATE_OUTPUTS)
def test_update_reports_match_expected_rows(spark, tmp_path, name):
    data_dir = write_history(
        tmp_path, UPDATE_RECORDS, student_topic=[make_message(99, None)]
    )
    assert to_multiset(JOBS[name](spark, data_dir)) == Counter(
        EXPECTED_UPDATE_OUTPUTS[name]
    )


@pytest.mark.parametrize("name", EXPECTED_ROSTER_OUTPUTS)
def test_roster_reports_match_expected_rows(spark, tmp_path, name):
    assert to_multiset(
        JOBS[name](spark, write_history(tmp_path, ROSTER_RECORDS))
    ) == Counter(EXPECTED_ROSTER_OUTPUTS[name])


def test_late_message_audit_threshold_boundaries(spark, tmp_path):
    minute = timedelta(minutes=1)
    microsecond = timedelta(microseconds=1)
    delays = [
        0 * microsecond,
        0 * microsecond,
        microsecond,
        minute - microsecond,
        minute,
        6 * minute - microsecond,
        6 * minute,
    ]
    messages = [
        make_message(offset, None, msg_ts=START_TIME - delay)
        for offset, delay in enumerate(delays)
    ]
    audit_df = JOBS["late_message_audit"](
        spark, write_tables(tmp_path, student_json_topic=messages)
    )
    assert to_multiset(audit_df) == {("students-json", 0, 7, 5, 3, 1, 360_000_000): 1}
