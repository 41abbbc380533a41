"""Tests for job side outputs, message partitioning and ordering, and rerun behavior."""

import json

from pyspark.sql.functions import col, desc

from rollbook.model import ENROLLMENT, INPUT_ENTITIES, PROFILE, STUDENT
from rollbook.plans.profiles.refresh import (
    entity_tables_merge,
    profile_incremental_refresh,
)
from rollbook.plans.profiles.snapshots import (
    EXPORT_TABLE,
    profile_fk_join,
    profile_view_export,
    profile_view_restore,
)
from rollbook.plans.service.bulk import profile_build_batch
from rollbook.plans.serving.repairs import serving_reconciliation, student_erasure
from rollbook.plans.serving.writes import serving_delete_by_key, serving_table_upsert
from rollbook.plans.topics import sql
from rollbook.plans.topics.publish import (
    profile_topic_publish,
    records_publish_avro,
    records_publish_json,
)
from rollbook.plans.topics.rewrite import (
    ARCHIVE_TABLE,
    compact_log,
    dead_letter_recovery,
    enrollment_avro_decode,
    topic_rekey,
    topic_schema_migration,
)
from rollbook.sinks.store import Store
from rollbook.sources.tables import read_topic
from tests.made_up import (
    enrollment,
    make_frame,
    make_message,
    student,
    write_history,
    write_tables,
)
from tests.support import assert_tables_equal, to_multiset, records, run_sql


def assert_partitioned_and_ordered_by_key(
    rows: list[dict], key_col: str, order_col: str, partition_col: str, offset_col: str
) -> None:
    assert len({(row[partition_col], row[offset_col]) for row in rows}) == len(rows)
    last_position_by_key = {}
    for row in sorted(rows, key=lambda row: row[order_col]):
        expected_partition, previous_offset = last_position_by_key.get(
            row[key_col], (row[partition_col], -1)
        )
        assert (
            row[partition_col] == expected_partition
            and row[offset_col] > previous_offset
        )
        last_position_by_key[row[key_col]] = row[partition_col], row[offset_col]


def test_avro_publish_preserves_bytes_and_order(inputs):
    published = records_publish_avro(*inputs)
    assert_tables_equal(
        published.drop("partition_no", "log_offset"),
        run_sql(sql.AVRO_RECORD_MESSAGES, inputs[1]),
    )
    for entity in INPUT_ENTITIES:
        messages = records(published.filter(col("topic") == entity.topic))
        assert_partitioned_and_ordered_by_key(
            messages, "key_hex", "seq", "partition_no", "log_offset"
        )


def test_avro_publish_supports_students_only(spark, awkward_dir):
    published = records_publish_avro(spark, awkward_dir, students_only=True)
    assert published.select("topic").distinct().collect() == [(STUDENT.topic,)]


def test_json_records_round_trip(inputs):
    published = records(records_publish_json(*inputs).orderBy(desc("topic"), "seq"))
    source_records = [
        (entity, row)
        for entity in INPUT_ENTITIES
        for row in records(
            run_sql(
                f"SELECT DISTINCT * FROM {entity.name}_changes ORDER BY seq", inputs[1]
            )
        )
    ]
    for message, (entity, row) in zip(published, source_records, strict=True):
        assert json.loads(message.pop("key_json")) == {entity.key: row[entity.key]}
        assert list(json.loads(message.pop("value_json")).items()) == [
            (name, row[name]) for name in entity.fields
        ]
        assert tuple(message.values()) == (
            entity.topic,
            row["seq"],
            row[entity.key],
            row["updated_at"],
        )


def test_rekey_colocates_versions_without_data_loss(inputs, tmp_path):
    spark, data_dir = inputs
    rekeyed = topic_rekey(spark, data_dir, str(tmp_path))
    assert_tables_equal(
        rekeyed.drop("new_partition", "new_offset"),
        run_sql(sql.REKEYED_MESSAGES, data_dir),
    )
    assert_partitioned_and_ordered_by_key(
        records(rekeyed), "new_key", "key_position", "new_partition", "new_offset"
    )
    dead_letters = Store(spark, str(tmp_path)).read(ENROLLMENT.dead_letter_topic)
    assert (
        rekeyed.count() + dead_letters.count()
        == read_topic(spark, data_dir, ENROLLMENT).count()
    )


def test_migration_keeps_or_quarantines_every_message(spark, awkward_dir, tmp_path):
    topic_schema_migration(spark, awkward_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    preserved_cols = ["partition_no", "log_offset", "arrived_at", "msg_key"]
    for entity in INPUT_ENTITIES:
        output_messages = (
            store.read(entity.topic)
            .select(preserved_cols)
            .union(store.read(f"{entity.topic}-quarantine").select(preserved_cols))
        )
        assert_tables_equal(
            output_messages,
            read_topic(spark, awkward_dir, entity).select(preserved_cols),
        )


def test_compaction_retains_tombstones_unless_drop_deletes_is_set(spark, tmp_path):
    log = [
        make_message(0, b"old", b"a"),
        make_message(1, None, b"a"),
        make_message(2, b"kept", b""),
        make_message(3, b"keyless"),
    ]
    data_dir = write_tables(tmp_path, student_topic=log)
    for drop_deletes, expected_offsets in ((False, {1, 2}), (True, {2})):
        assert {
            row.log_offset
            for row in compact_log(spark, data_dir, drop_deletes=drop_deletes).collect()
        } == expected_offsets


def test_recovery_resends_valid_messages_and_dead_letters_invalid_ones_unchanged(
    spark, tmp_path
):
    # The invalid message is synthetic test data.
    valid_payload, invalid_payload = (
        json.dumps(student("S1", timestamp)).encode() for timestamp in (5, "yesterday")
    )
    data_dir = write_tables(
        tmp_path,
        student_topic=[
            make_message(0, valid_payload, b"k0"),
            make_message(1, invalid_payload, b"k1"),
        ],
    )
    store = Store(spark, str(tmp_path / "out"))
    dead_letter_recovery(spark, data_dir, store.folder.location)
    expected_outputs = {
        "students-resend": (b"k0", make_frame(1, student("S1", 5))),
        "students-dlq": (b"k1", invalid_payload),
    }
    for table, expected in expected_outputs.items():
        assert store.read(table).select("msg_key", "msg_value").collect() == [expected]


def test_restore_dead_letters_skipped_messages_unchanged(spark, awkward_dir, tmp_path):
    profile_view_restore(spark, awkward_dir, str(tmp_path))
    dead_letters = (
        Store(spark, str(tmp_path)).read(PROFILE.dead_letter_topic).drop("reason")
    )
    topic = read_topic(spark, awkward_dir, PROFILE).drop("topic")
    assert (
        to_multiset(topic.filter("msg_key IS NULL"))
        < to_multiset(dead_letters)
        < to_multiset(topic)
    )


def test_profile_topic_publish_appends_only_new_changes(spark, tmp_path):
    history = [
        student("S1"),
        enrollment("E1", "S1"),
        student("S1", 2),
        enrollment("E1", "gone", 2),
    ]
    output_dir = tmp_path / "out"
    profile_topic_publish(
        spark, write_history(tmp_path / "early", history[:2]), str(output_dir)
    )
    full_history_dir = write_history(tmp_path / "whole", history)
    assert_tables_equal(
        profile_topic_publish(spark, full_history_dir, str(output_dir)),
        run_sql(sql.PROFILE_TOPIC_PUBLISH, full_history_dir),
    )
    topic = Store(spark, str(output_dir)).read(PROFILE.topic).select("*", "cause.seq")
    assert_partitioned_and_ordered_by_key(
        records(topic), "msg_key", "seq", "partition_no", "log_offset"
    )


def test_archiving_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = enrollment_avro_decode(spark, awkward_dir, str(tmp_path))
    assert (
        len(list(tmp_path.glob(f"{ARCHIVE_TABLE}/*/month=*")))
        == first_run.select("arrival_month").distinct().count()
    )
    assert_tables_equal(
        enrollment_avro_decode(spark, awkward_dir, str(tmp_path)), first_run
    )


def test_export_writes_one_directory_per_partition_without_case_collisions(
    spark, awkward_dir, tmp_path
):
    manifest = profile_view_export(spark, awkward_dir, str(tmp_path))
    assert (
        len(
            {
                str(partition_dir).lower()
                for partition_dir in tmp_path.glob(
                    f"{EXPORT_TABLE}/*/year=*/district=*"
                )
            }
        )
        == manifest.count()
    )
    assert_tables_equal(
        Store(spark, str(tmp_path)).read(EXPORT_TABLE),
        profile_fk_join(spark, awkward_dir),
    )


def test_merge_and_incremental_refresh_reruns_write_no_rows(
    spark, awkward_dir, tmp_path
):
    for job in (entity_tables_merge, profile_incremental_refresh):
        store = Store(spark, str(tmp_path / job.__name__))
        job(spark, awkward_dir, store.folder.location)
        tables_before = store.snapshot().tables
        job(spark, awkward_dir, store.folder.location)
        assert {
            name: table.parts for name, table in store.snapshot().tables.items()
        } == {name: table.parts for name, table in tables_before.items()}


def test_serving_writes_are_idempotent(spark, awkward_dir, tmp_path):
    for job in (serving_table_upsert, serving_delete_by_key):
        first_run, second_run = (
            job(spark, awkward_dir, str(tmp_path / job.__name__)).drop("outcome")
            for _ in range(2)
        )
        assert_tables_equal(second_run, first_run)


def test_reconciliation_rerun_reports_only_unlogged_rows(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        serving_reconciliation(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert first_run.select("finding").distinct().count() == 3
    assert_tables_equal(second_run, first_run.filter("finding = 'unlogged'"))


def test_replay_after_erasure_restores_remaining_profiles_unchanged(
    spark, supplied_dir, tmp_path
):
    erased = student_erasure(spark, supplied_dir, str(tmp_path / "out"))
    remaining_profiles = profile_fk_join(spark, supplied_dir).join(
        erased, "student_id", "left_anti"
    )
    assert_tables_equal(
        profile_fk_join(spark, str(tmp_path / "out")), remaining_profiles
    )


def test_published_and_migrated_topics_are_valid_service_inputs(spark, tmp_path):
    data_dir = write_history(
        tmp_path,
        [student("S1"), enrollment("E1", "S1"), student("S1", 2, first_name="New")],
    )
    published_dir = str(tmp_path / "published")
    migrated_dir = str(tmp_path / "migrated")
    records_publish_avro(spark, data_dir, published_dir)
    topic_schema_migration(spark, published_dir, migrated_dir)
    assert_tables_equal(
        profile_build_batch(spark, migrated_dir), profile_fk_join(spark, data_dir)
    )
