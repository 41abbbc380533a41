"""Tests for exactly-once micro-batches, windowed joins, and querying views during updates."""

import json
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import isnotnull

from rollbook import settings
from rollbook.plans.front_desk import sql
from rollbook.plans.front_desk.messages import (
    VISIT_WINDOW,
    prepare_join_inputs,
    parse_profile_messages,
)
from rollbook.plans.front_desk.stored import json_profile_backfill
from rollbook.plans.front_desk.streamed import (
    JSON_PROFILES_TOPIC,
    NOT_OBJECTS,
    STUDENT_UPDATES_TOPIC,
    json_profile_stream,
    json_student_table_stream,
    stream_unmatched_students,
)
from rollbook.plans.lookups.requests import live_view_queries
from rollbook.session import create_streaming_session
from rollbook.sinks.store import Store, Table
from rollbook.sources.tables import read_json_topics, read_table
from rollbook.streaming.batches import start_stream
from rollbook.streaming.replay import Replay
from tests.made_up import make_message, write_tables
from tests.support import assert_tables_equal, to_multiset, records, run_sql


def assert_matches_with_optional_rows(actual, expected) -> None:
    """Assert that all required rows are present, with no unexpected rows or extra duplicates."""
    allowed_rows = records(expected)
    required_rows = [row for row in allowed_rows if not row.pop("is_optional")]
    assert required_rows and to_multiset(required_rows) <= to_multiset(
        actual
    ) <= to_multiset(allowed_rows)


def make_sequential_log(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "id % 2 AS key", "timestamp_seconds(id) AS arrived_at"
    )


def test_replay_sizes_batches_by_row_count_and_recovers_partial_delivery(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(settings.BATCH_ROWS.name, 20)
    store = Store(session, str(tmp_path))
    log_df = make_sequential_log(session, 130)
    batch_sizes = []
    log_df.limit(10).filter("key = 1").write.parquet(store.path("_inbox/broken"))

    def write_batch(batch_df, transaction):
        transaction.write("seen", batch_df)
        batch_sizes.append(batch_df.count())

    Replay(log_df, store, identity=["arrived_at"]).run(write_batch)
    assert_tables_equal(store.read("seen"), log_df)
    assert batch_sizes == pytest.approx([10] + [20] * 6, abs=1)


def test_new_hot_key_is_salted_and_still_joins_earlier_messages(large_spark, tmp_path):
    def make_messages(offsets):
        return [make_message(offset, "{}", "S7") for offset in offsets]

    store = Store(large_spark, str(tmp_path / "out"))
    data_dir = tmp_path / "in"
    write_tables(
        data_dir,
        student_json_topic=make_messages([0]),
        enrollment_json_topic=make_messages([1]),
    )
    json_profile_stream(large_spark, str(data_dir), store.folder.location, batches=1)
    assert "hot keys" not in store.snapshot().progress
    write_tables(
        data_dir,
        student_json_topic=make_messages(range(500)),
        enrollment_json_topic=make_messages([1, 400]),
    )
    pairs_df = json_profile_stream(
        large_spark, str(data_dir), store.folder.location, batches=1
    )
    expected = [
        (left_offset, right_offset)
        for left_offset in range(500)
        for right_offset in (1, 400)
        if abs(left_offset - right_offset) <= 300
    ]
    assert to_multiset(
        pairs_df.select("student_offset", "enrollment_offset")
    ) == Counter(expected)

    salted_window = replace(
        VISIT_WINDOW, hot_keys=tuple(store.snapshot().progress["hot keys"])
    )
    students_df, _ = prepare_join_inputs(
        read_json_topics(large_spark, str(data_dir)), "msg_value"
    )
    assert (
        salted_window._spread(students_df).select("_salt").distinct().count()
        == salted_window.hot_key_spread
    )


def test_batch_committed_before_crash_is_skipped_on_restart(spark, tmp_path):
    class CrashingStore(Store):
        def register_views(self, names=None):
            if self.snapshot().number == 2:
                raise SystemError("crash after the commit")

    def write_batch(counts_df, transaction):
        transaction.write(Table("counts", ("key",)), counts_df)

    def run_replay(store):
        replay = Replay(make_sequential_log(spark, 90), store, identity=["arrived_at"])
        replay.run(write_batch, replay.stream.groupBy("key").count(), "update")

    with pytest.raises(StreamingQueryException, match="crash after the commit"):
        run_replay(CrashingStore(spark, str(tmp_path)))
    store = Store(spark, str(tmp_path))
    run_replay(store)
    assert sorted(store.read("counts").collect()) == [(0, 45), (1, 45)]
    assert store.snapshot().number == 3


def test_streaming_join_drops_only_pairs_with_late_messages(inputs, tmp_path):
    spark, data_dir = inputs
    published_df = json_profile_stream(spark, data_dir, str(tmp_path), batches=4)
    assert_matches_with_optional_rows(
        published_df.drop("processed_ms"), run_sql(sql.VISIT_PROFILES, data_dir)
    )

    store = Store(spark, str(tmp_path))
    json_fields = {
        tuple(json.loads(msg.msg_value))
        for msg in store.read(JSON_PROFILES_TOPIC).collect()
    }
    assert json_fields == {
        (
            "studentId",
            "firstName",
            "lastName",
            "enrollmentId",
            "enrollmentStatus",
            "timestamp",
        )
    }
    outcomes = Counter(run_sql(sql.JSON_TOPIC_DECODE, data_dir)["outcome"].to_pylist())
    assert (
        store.read(NOT_OBJECTS).count()
        == outcomes["null_value"] + outcomes["not_object"]
    )


@pytest.mark.parametrize("join", [VISIT_WINDOW.pairs, VISIT_WINDOW.unmatched])
def test_join_state_is_evicted_after_window_and_grace_period(spark, tmp_path, join):
    events_df = spark.range(1000).selectExpr(
        "string(id % 7) AS msg_key", "timestamp_seconds(60 * id) AS arrived_at"
    )
    store = Store(spark, str(tmp_path))
    events_df.write.parquet(store.path("input"))
    stream_df = (
        create_streaming_session(spark)
        .readStream.schema(events_df.schema)
        .parquet(store.path("input"))
    )
    join_inputs = (
        stream_df.withColumnRenamed("arrived_at", time_col)
        for time_col in (VISIT_WINDOW.left_time, VISIT_WINDOW.right_time)
    )
    query = start_stream(
        join(*join_inputs),
        store,
        lambda batch_df, transaction: transaction.write("joined", batch_df),
    )
    query.awaitTermination()
    state_row_counts = [
        sum(state.numRowsTotal for state in progress.stateOperators)
        for progress in query.recentProgress
    ]
    assert state_row_counts[0] > 2000 and state_row_counts[-1] < 100


def test_backfill_returns_all_pairs(inputs):
    profiles_df = parse_profile_messages(json_profile_backfill(*inputs)).drop(
        "processed_ms"
    )
    assert_tables_equal(
        profiles_df, run_sql(sql.VISIT_PROFILES, inputs[1]).drop_columns("is_optional")
    )


def test_unmatched_students_are_emitted_through_end_of_input(inputs):
    unmatched_df = stream_unmatched_students(*inputs, batches=4)
    assert_matches_with_optional_rows(
        unmatched_df, run_sql(sql.UNMATCHED_STUDENTS, inputs[1])
    )


def test_student_table_stream_forwards_all_keyed_messages(spark, awkward_dir, tmp_path):
    json_student_table_stream(spark, awkward_dir, str(tmp_path))
    keyed_df = read_table(spark, awkward_dir, "student_json_topic").filter(
        isnotnull("msg_key")
    )
    assert_tables_equal(
        Store(spark, str(tmp_path)).read(STUDENT_UPDATES_TOPIC), keyed_df
    )


def test_live_queries_read_single_snapshot_no_older_than_request(spark, awkward_dir):
    responses = {}
    for row in records(
        live_view_queries(spark, awkward_dir, batches=2).orderBy("row_no")
    ):
        responses.setdefault(row["request_id"], []).append(row)
    read_requests = run_sql("FROM store_requests WHERE verb != 'delete'", awkward_dir)
    assert set(responses) == set(read_requests["request_id"].to_pylist())

    def build_expected_view(name: str, as_of) -> dict:
        changes = records(
            run_sql(
                f"FROM {name[:-1]}_changes ORDER BY coalesce(updated_at, 0), seq",
                awkward_dir,
            )
        )
        return {
            row[f"{name[:-1]}_id"]: row["seq"]
            for row in changes
            if row["arrived_at"] <= as_of
        }

    snapshot_times = sorted({rows[0]["view_as_of"] for rows in responses.values()})
    views = {
        (name, as_of): build_expected_view(name, as_of)
        for name in ("students", "enrollments")
        for as_of in snapshot_times
    }
    assert len(snapshot_times) == 2
    for rows in responses.values():
        request = rows[0]
        as_of = next(
            (ts for ts in snapshot_times if ts >= request["requested_at"]),
            snapshot_times[-1],
        )
        low, high = (
            request["first_key"],
            request["first_key" if request["verb"] == "get" else "last_key"],
        )
        view_entries = sorted(views[request["store_name"], as_of].items())
        matches = [
            (key, seq, True)
            for key, seq in view_entries
            if None not in (low, high) and low <= key <= high
        ]
        assert [(row["record_id"], row["seq"], row["is_found"]) for row in rows] == (
            matches or [(None, None, False)]
        )
        assert {row["view_as_of"] for row in rows} == {as_of}


@pytest.mark.parametrize(
    "job", [json_profile_stream, stream_unmatched_students, live_view_queries]
)
def test_empty_streams_return_empty_results(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()
