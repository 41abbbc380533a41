"""Verify that restarted streams process data that arrived while stopped, and that store updates are idempotent."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from rollbook.plans.front_desk import sql
from rollbook.plans.front_desk.streamed import stream_unmatched_students
from rollbook.plans.profiles.refresh import stream_latest_students
from rollbook.sinks.store import Store
from tests.made_up import (
    START_TIME,
    EdgeCaseData,
    make_message,
    student,
    write_history,
    write_tables,
)
from tests.support import (
    JOBS,
    assert_tables_equal,
    to_multiset,
    records,
    run_sql,
    get_reference_queries,
)

STREAMING_JOBS = [
    "profile_service_stream",
    "profile_service_restart",
    "stream_backfill_handover",
    "enrollment_table_ingest",
    "stream_dead_letter_rates",
    "stream_latest_students",
    "stream_profile_join",
    "stream_school_headcounts",
    "json_profile_stream",
    "stream_unmatched_students",
    "json_student_table_stream",
    "live_view_queries",
]
WINDOWED_JOBS = {
    "json_profile_stream": sql.VISIT_PROFILES,
    "stream_unmatched_students": sql.UNMATCHED_STUDENTS,
}
IDEMPOTENT_JOBS = [
    "source_loads_to_profiles",
    "dead_letter_redrive",
    "future_record_rollback",
    "view_storage_purge",
]


def write_input_events(folder: Path, count: int) -> str:
    """Write the change records, front-desk messages and lookup requests for the first `count` of 80 events."""
    generator = EdgeCaseData(seed=8)
    history = [
        generator.pick([generator.student, generator.enrollment])() for _ in range(79)
    ] + [student("last")]
    json_messages = [
        make_message(100 * i, "{}", generator.pick("ABC")) for i in range(80)
    ]
    request_fields = {
        "requested_at": START_TIME.replace(year=2030),
        "verb": "get",
        "store_name": "students",
        "first_key": "last",
    }
    return write_history(
        folder,
        history[:count],
        student_json_topic=json_messages[:count:2],
        enrollment_json_topic=json_messages[1:count:2],
        store_requests=[
            {"request_id": request_id, **request_fields}
            for request_id in range(0, count, 40)
        ],
    )


def check_resuming(spark, folder: Path, name: str) -> None:
    options = {"out_dir": str(folder / "out"), "batches": 1}
    if name == "stream_backfill_handover":
        options["handover"] = "2024-07-01 00:00:10"
    JOBS[name](spark, write_input_events(folder, 40), **options)
    data_dir = write_input_events(folder, 80)
    result_df = JOBS[name](spark, data_dir, **options)

    if name == "live_view_queries":
        assert to_multiset(result_df.select("request_id", "is_found")) == {
            (0, False): 1,
            (40, True): 1,
        }
    elif name in WINDOWED_JOBS:
        assert_tables_equal(
            result_df.drop("processed_ms"),
            run_sql(WINDOWED_JOBS[name], data_dir).drop_columns("is_optional"),
        )
    else:
        assert_tables_equal(
            result_df,
            run_sql(
                get_reference_queries()[name].replace(
                    "2026-01-01", "2024-07-01 00:00:10"
                ),
                data_dir,
            ),
        )

    files_before = {*folder.rglob("*.parquet"), *folder.rglob("_commits/*")}
    assert_tables_equal(JOBS[name](spark, data_dir, **options), result_df)
    assert {*folder.rglob("*.parquet"), *folder.rglob("_commits/*")} == files_before


def check_repeating(spark, data_dir: str, folder: Path, name: str) -> None:
    runs = []
    for _ in range(2):
        result_df, tables = (
            JOBS[name](spark, data_dir, str(folder)),
            Store(spark, str(folder)).snapshot().tables,
        )
        runs.append(
            (
                to_multiset(result_df),
                {table: metadata.parts for table, metadata in tables.items()},
            )
        )
    assert runs[0] == runs[1] and runs[0][0]


@pytest.fixture(scope="module")
def checks(request, spark, awkward_dir, tmp_path_factory):
    """Run the selected checks concurrently, since a single small job leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        name: (
            pool.submit(check_resuming, spark, tmp_path_factory.mktemp(name), name)
            if name in STREAMING_JOBS
            else pool.submit(
                check_repeating, spark, awkward_dir, tmp_path_factory.mktemp(name), name
            )
        )
        for name in (test.callspec.params["name"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_resumed_stream_is_exactly_once_and_writes_nothing_when_idle(checks, name):
    checks[name].result()


@pytest.mark.parametrize("name", IDEMPOTENT_JOBS)
def test_job_is_idempotent(checks, name):
    checks[name].result()


def test_resumed_stream_processes_backdated_rows(spark, tmp_path):
    rows = [
        {"seq": seq, **make_message(seq, None), **student(f"S{seq}")}
        for seq in range(4)
    ]
    for input_rows in ([rows[2]], rows):
        data_dir = write_tables(tmp_path, student_changes=input_rows)
        latest_df = stream_latest_students(spark, data_dir, str(tmp_path / "out"))
        assert sorted(row["seq"] for row in records(latest_df)) == [
            row["seq"] for row in input_rows
        ]


def test_open_join_window_matches_after_restart(spark, tmp_path):
    students = [make_message(0, "{}", "waits"), make_message(1, "{}", "alone")]
    for enrollments, expected_keys in (
        ([], {"waits", "alone"}),
        ([make_message(60, "{}", "waits")], {"alone"}),
    ):
        data_dir = write_tables(
            tmp_path, student_json_topic=students, enrollment_json_topic=enrollments
        )
        unmatched_df = stream_unmatched_students(
            spark, data_dir, str(tmp_path / "out"), batches=1
        )
        assert to_multiset(unmatched_df.select("msg_key")) == {
            (key,): 1 for key in expected_keys
        }
