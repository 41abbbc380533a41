"""Test all profile service outputs against a record-at-a-time reference model."""

from collections import Counter

import pytest
from pyspark.sql.functions import count

from rollbook import settings
from rollbook.model import ENROLLMENT, PROFILE, STUDENT
from rollbook.operators.skew import KeyFilter
from rollbook.plans.profiles.snapshots import profile_fk_join
from rollbook.plans.service.bulk import profile_build_batch
from rollbook.plans.service.live import (
    profile_service_restart,
    stream_backfill_handover,
)
from rollbook.service import CHANGELOG_TABLE, OVERSIZE_TABLE, ProfileService
from rollbook.sinks import kafka
from rollbook.sinks.delivery import Destination, data_source_writer
from rollbook.sinks.store import Store
from rollbook.sources.tables import (
    read_change_logs,
    read_input_topics,
    stream_input_topics,
)
from rollbook.views import PROFILES, SERVING, refresh_views
from tests.made_up import (
    REGISTRY,
    EdgeCaseData,
    enrollment,
    make_frame,
    make_message,
    profile,
    student,
    write_history,
)
from tests.models import ReferenceService
from tests.support import to_multiset, records

# Synthetic malformed messages, spread across the time range of the event history.
MALFORMED_MESSAGES = [
    make_message(offset, value, b"key", partition=9)
    for offset, value in ((1, b"junk"), (150, None), (290, b""))
]

EVENT_HISTORY = [
    enrollment("E1", "S1", 10),
    student("S1", 100, first_name="First", grade_level="10"),
    student("S1", 50, first_name="Stale"),
    student("S1", 100, first_name="Tied"),
    student("S2", None, first_name="Unstamped"),
    student("S2", -5, first_name="Negative"),
    enrollment("E3", "S2", 200),
    enrollment("E2", "S2", 100),
    enrollment("E1", "unknown", 11),
]


@pytest.fixture(scope="module")
def history():
    generator = EdgeCaseData(seed=5)
    return EVENT_HISTORY + [
        generator.pick([generator.student, generator.enrollment])() for _ in range(300)
    ]


@pytest.fixture(scope="module")
def data_dir(history, tmp_path_factory):
    return write_history(
        tmp_path_factory.mktemp("history"),
        history,
        student_topic=[*MALFORMED_MESSAGES],
        enrollment_topic=[*MALFORMED_MESSAGES],
    )


@pytest.fixture
def story_dir(tmp_path):
    return write_history(tmp_path / "story", EVENT_HISTORY)


def assert_all_outputs_match(store: Store, history: list[dict]) -> None:
    model = ReferenceService(history)
    for table, fields, expected in (
        (STUDENT.view, STUDENT.fields, model.students),
        (ENROLLMENT.view, ENROLLMENT.fields, model.enrollments),
        (PROFILES, PROFILE.fields, model.profiles),
        (SERVING, PROFILE.fields, model.serving),
    ):
        assert to_multiset(store.read(table).select(*fields)) == to_multiset(
            list(expected.values())
        )

    changelog_df = store.read(CHANGELOG_TABLE).select(
        "arrival.log_offset", "enrollment_id", "op"
    )
    assert to_multiset(changelog_df) == Counter(
        (offset, key, "upsert" if value else "delete")
        for offset, key, value in model.changelog
    )

    messages = store.read(PROFILE.topic).orderBy("msg_key", "log_offset").collect()
    expected_updates = sorted(
        model.changelog, key=lambda update: (update[1].encode(), update[0])
    )
    assert [(msg.msg_key, msg.msg_value) for msg in messages] == [
        (key.encode(), value and make_frame(3, value))
        for _, key, value in expected_updates
    ]
    assert len({(msg.partition_no, msg.log_offset) for msg in messages}) == len(
        messages
    )
    assert len({(msg.msg_key, msg.partition_no) for msg in messages}) == len(
        {msg.msg_key for msg in messages}
    )

    for entity in (STUDENT, ENROLLMENT):
        dead_letters_df = store.read(entity.dead_letter_topic).select(
            "log_offset", "msg_key", "msg_value"
        )
        assert to_multiset(dead_letters_df) == Counter(
            (msg["log_offset"], b"key", msg["msg_value"]) for msg in MALFORMED_MESSAGES
        )


def test_reference_model_and_fk_join_produce_expected_profiles(spark, story_dir):
    model = ReferenceService(EVENT_HISTORY)
    assert [
        (offset, key, value and value["first_name"])
        for offset, key, value in model.changelog
    ] == [
        (1, "E1", "First"),
        (2, "E1", "First"),
        (3, "E1", "Tied"),
        (6, "E3", "Unstamped"),
        (7, "E2", "Unstamped"),
        (8, "E1", None),
    ]
    assert model.serving == {
        "S1": profile(EVENT_HISTORY[3], EVENT_HISTORY[0]),
        "S2": profile(EVENT_HISTORY[4], EVENT_HISTORY[7]),
    }
    assert to_multiset(profile_fk_join(spark, story_dir)) == to_multiset(
        [
            profile(EVENT_HISTORY[4], EVENT_HISTORY[6]),
            profile(EVENT_HISTORY[4], EVENT_HISTORY[7]),
        ]
    )


def test_bulk_load_matches_reference_and_is_idempotent(
    spark, data_dir, history, tmp_path
):
    store, runs = Store(spark, str(tmp_path)), []
    for _ in range(2):
        profile_build_batch(spark, data_dir, str(tmp_path))
        runs.append(
            {table: to_multiset(store.read(table)) for table in store.snapshot().tables}
        )
    assert runs[0] == runs[1]
    assert_all_outputs_match(store, history)


def test_restart_processes_records_exactly_once(spark, data_dir, history, tmp_path):
    store = Store(spark, str(tmp_path))
    profile_service_restart(spark, data_dir, str(tmp_path))
    assert any(
        f"{CHANGELOG_TABLE}/0000000002-" in folder
        for folder in store.unlisted_folders()
    )
    assert_all_outputs_match(store, history)

    files_before = set(tmp_path.rglob("*.parquet"))
    profile_service_restart(spark, data_dir, str(tmp_path))
    assert (
        store.snapshot().number == 3
        and set(tmp_path.rglob("*.parquet")) == files_before
    )


def test_micro_batches_after_backfill_match_reference(
    spark, data_dir, history, tmp_path
):
    session = spark.newSession()
    session.conf.set(settings.BUCKET_ROWS.name, 4)
    stream_backfill_handover(
        session, data_dir, str(tmp_path), handover="2024-07-01T00:04:30"
    )
    assert_all_outputs_match(Store(spark, str(tmp_path)), history)


def test_incremental_refresh_and_lookup_prune_files(spark, tmp_path):
    class FileTrackingStore(Store):
        opened = set()

        def scan(self, contents, keys=None):
            df = super().scan(contents, keys)
            self.opened.update(df.inputFiles())
            return df

    session = spark.newSession()
    session.conf.set(settings.BUCKET_ROWS.name, 20)
    history = [student(f"S{n}") for n in range(600)] + [
        enrollment(f"E{n}", f"S{n}") for n in range(600)
    ]
    history += [student("S5", 2, first_name="New"), enrollment("E9", "S7", 2)]
    change_logs = read_change_logs(session, write_history(tmp_path, history))
    store = FileTrackingStore(session, str(tmp_path / "out"))
    with store.transaction() as transaction:
        refresh_views(
            *(df.filter("arrival.seq < 1200") for df in change_logs), transaction
        )
    view_files = {
        path
        for entity in (STUDENT, ENROLLMENT)
        for path in store.read(entity.view).inputFiles()
    }

    store.opened.clear()
    with store.transaction() as transaction:
        refresh_views(
            *(df.filter("arrival.seq >= 1200") for df in change_logs), transaction
        )
        assert len(view_files) == 64 and len(store.opened) <= 6
    assert to_multiset(store.read(PROFILES)) == to_multiset(
        list(ReferenceService(history).profiles.values())
    )
    lookup_df = store.snapshot().read(
        STUDENT.view, KeyFilter(session.createDataFrame(["S5"], "string"), "value")
    )
    assert [row.first_name for row in lookup_df.collect()] == ["New"] and len(
        lookup_df.inputFiles()
    ) == 2


def test_profiles_and_dead_letters_are_routed_to_separate_kafka_topics(
    spark, data_dir, tmp_path, monkeypatch
):
    published = {}

    def make_recording_writer(servers, topic, options):
        return lambda messages_df: published.update(
            {topic: to_multiset(kafka.to_kafka_records(messages_df))}
        )

    monkeypatch.setattr(kafka, "kafka_writer", make_recording_writer)
    store = Store(spark, str(tmp_path))
    destinations = kafka.build_kafka_destinations("", {"students-dlq": "rejects"})
    ProfileService(store, REGISTRY, destinations=destinations).load(
        read_input_topics(spark, data_dir)
    )
    dead_letters = Counter((b"key", msg["msg_value"]) for msg in MALFORMED_MESSAGES)
    profiles = to_multiset(store.read(PROFILE.topic).select("msg_key", "msg_value"))
    assert published == {
        "student-profiles": profiles,
        "rejects": dead_letters,
        "enrollments-dlq": dead_letters,
    }


def test_stream_skips_already_backfilled_messages(spark, data_dir, history, tmp_path):
    service = ProfileService(Store(spark, str(tmp_path)), REGISTRY)
    service.load(read_input_topics(spark, data_dir), handover="2024-07-01T00:02:30")
    service.start(stream_input_topics(spark, data_dir)).awaitTermination()
    assert_all_outputs_match(service.store, history)


def test_bulk_load_and_stream_require_handover_to_share_store(
    spark, story_dir, tmp_path
):
    batch_service, stream_service = (
        ProfileService(Store(spark, str(tmp_path / name)), REGISTRY)
        for name in ("loaded", "streamed")
    )
    batch_service.load(read_input_topics(spark, story_dir))
    with pytest.raises(ValueError, match="without a handover time"):
        batch_service.start(stream_input_topics(spark, story_dir))

    stream_service.start(stream_input_topics(spark, story_dir)).awaitTermination()
    with pytest.raises(ValueError, match="load into a new store"):
        stream_service.load(read_input_topics(spark, story_dir))


def test_message_at_size_limit_is_published_and_oversized_is_only_stored(
    spark, tmp_path
):
    student_record = student("S1")
    at_limit = enrollment("E1", "S1", exit_date="")
    oversized = enrollment("E2", "S1", exit_date="x")
    limit = len(b"E1" + make_frame(3, profile(student_record, at_limit)))
    store = Store(spark, str(tmp_path / "out"))
    ProfileService(store, REGISTRY, max_bytes=limit).load(
        read_input_topics(
            spark, write_history(tmp_path, [student_record, at_limit, oversized])
        )
    )
    assert [msg.msg_key for msg in store.read(PROFILE.topic).collect()] == [b"E1"]
    assert to_multiset(
        store.read(OVERSIZE_TABLE).select("enrollment_id", "message_bytes")
    ) == {("E2", limit + 1): 1}
    assert store.read(PROFILES).count() == 2


def test_destination_failure_aborts_batch_unless_configured_to_continue(
    spark, story_dir, tmp_path
):
    def raise_connection_error(_):
        raise ConnectionError("no route")

    store = Store(spark, str(tmp_path / "out"))
    messages = read_input_topics(spark, story_dir)
    with pytest.raises(ConnectionError):
        ProfileService(
            store,
            REGISTRY,
            destinations={SERVING.name: Destination("db", raise_connection_error)},
        ).load(messages)
    assert not store.snapshot().tables

    mirror = Destination(
        "mirror", data_source_writer("parquet", {"path": str(tmp_path / "mirror")})
    )
    destinations = {
        SERVING.name: Destination("db", raise_connection_error, "continue"),
        PROFILE.topic: mirror,
    }
    ProfileService(store, REGISTRY, destinations=destinations).load(messages)
    failures_df = (
        store.read("db-failures")
        .groupBy("error")
        .agg(count("student_id").alias("rows"))
    )
    assert records(failures_df) == [{"error": "ConnectionError: no route", "rows": 2}]
    assert (
        spark.read.parquet(str(tmp_path / "mirror")).count()
        == store.read(CHANGELOG_TABLE).count()
        == 6
    )
