"""Streaming jobs for the front-desk topics, driven by a replay of the stored messages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnull, struct, unix_micros

from rollbook.functions.dates import microseconds
from rollbook.operators.logs import LOG_ORDER, last_messages
from rollbook.plans.front_desk.messages import (
    VISIT_WINDOW,
    prepare_join_inputs,
    build_profile_messages,
    parse_profile_messages,
    with_payload,
)
from rollbook.sinks.store import Store, Table, Transaction
from rollbook.sources.tables import read_json_topics, read_table
from rollbook.streaming.replay import DEFAULT_BATCHES, Replay
from rollbook.streaming.windows import JoinWindow
from rollbook.workspace import stage

JSON_PROFILES_TOPIC = "profiles-json"
NOT_OBJECTS = "json-dlq"
UNMATCHED_TOPIC = "unmatched-students"
UNMATCHED_AT_END_TOPIC = "unmatched-students-at-end"
STUDENT_TABLE = Table(
    "json_students", ("msg_key",), newest="struct(arrived_at, partition_no, log_offset)"
)
STUDENT_UPDATES_TOPIC = "json-student-updates"


def json_profile_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Join the student and enrollment streams and publish JSON profiles.

    The join uses a five-minute window with a one-minute grace period. Values that are not JSON objects go to
    the dead-letter queue. Returns the published profiles, parsed.
    """
    store = Store(spark, out_dir)
    messages = read_json_topics(spark, data_dir)
    replay = Replay(messages, store, batches)
    join_window = _build_visit_window(messages, replay, store)
    parsed = with_payload(replay.stream)
    profiles = build_profile_messages(
        join_window.pairs(*prepare_join_inputs(parsed, "payload")), current_timestamp()
    )
    rejected = parsed.filter("payload IS NULL").drop("payload")
    # Union both outputs into one query so that they are committed atomically.
    outputs = profiles.select(struct("*").alias("profile")).unionByName(
        rejected.select(struct("*").alias("rejected")), allowMissingColumns=True
    )

    def publish_batch(batch: DataFrame, transaction: Transaction) -> None:
        batch = stage(batch)
        transaction.write(
            JSON_PROFILES_TOPIC, batch.filter("profile IS NOT NULL").select("profile.*")
        )
        transaction.write(
            NOT_OBJECTS, batch.filter("rejected IS NOT NULL").select("rejected.*")
        )

    replay.run(publish_batch, outputs)
    return parse_profile_messages(store.read(JSON_PROFILES_TOPIC))


def stream_unmatched_students(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Report student messages that the five-minute streaming join drops because no enrollment arrived in time.

    Windows still open at the end of the input are finalized in batch and written to a separate table that each
    run overwrites. The stream retains their state, so a later run can still match them.
    """
    store = Store(spark, out_dir)
    messages = read_json_topics(spark, data_dir)
    replay = Replay(messages, store, batches)
    unmatched = _find_unmatched_students(
        _build_visit_window(messages, replay, store), replay.stream
    )
    replay.run(
        lambda batch, transaction: transaction.write(UNMATCHED_TOPIC, batch), unmatched
    )

    if store.snapshot().progress.get("closed in commit") != store.snapshot().number:
        sides = zip(
            prepare_join_inputs(messages, "msg_value"),
            (VISIT_WINDOW.left_time, VISIT_WINDOW.right_time),
            strict=True,
        )
        max_event_times = [
            side.select(F.max(unix_micros(time_column))).first()[0]
            for side, time_column in sides
        ]
        cutoff_us = (
            -(2**62)
            if None in max_event_times
            else min(max_event_times) - microseconds(VISIT_WINDOW.closing_delay)
        )
        event_time_us = unix_micros("msg_ts")
        unmatched_at_end = _find_unmatched_students(
            VISIT_WINDOW,
            messages.filter(
                event_time_us >= cutoff_us - microseconds(VISIT_WINDOW.within)
            ),
        ).filter(event_time_us >= cutoff_us)
        reported = store.read(UNMATCHED_TOPIC).filter(event_time_us >= cutoff_us)
        with store.transaction(afresh=True) as transaction:
            transaction.write(
                UNMATCHED_AT_END_TOPIC,
                unmatched_at_end.join(
                    reported, ["partition_no", "log_offset"], "left_anti"
                ),
            )
            transaction.progress["closed in commit"] = transaction.number
    return store.read(UNMATCHED_TOPIC).union(store.read(UNMATCHED_AT_END_TOPIC))


def _find_unmatched_students(join_window: JoinWindow, messages: DataFrame) -> DataFrame:
    students, enrollments = prepare_join_inputs(messages, "msg_value")
    return join_window.unmatched(students.drop("student"), enrollments).selectExpr(
        "student_partition AS partition_no",
        "student_offset AS log_offset",
        "msg_key",
        "student_ts AS msg_ts",
    )


def _build_visit_window(
    messages: DataFrame, replay: Replay, store: Store
) -> JoinWindow:
    """Build the visit join window, spreading every key that has had a burst across partitions.

    These hot keys are persisted because the streaming state depends on them.
    """
    saved_window = replace(
        VISIT_WINDOW,
        hot_keys=tuple(map(tuple, store.snapshot().progress.get("hot keys", ()))),
    )
    join_window = saved_window.with_bursts(
        prepare_join_inputs(messages, "msg_key")[0],
        prepare_join_inputs(replay.delivered, "msg_key")[1],
    )
    if join_window != saved_window:
        with store.transaction() as transaction:
            transaction.progress["hot keys"] = join_window.hot_keys
    return join_window


def json_student_table_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the student topic's latest message per key into a table, treating null values as tombstones.

    Every keyed message, including tombstones, is also forwarded to an output log. Values are not parsed.
    """

    def upsert_batch(messages: DataFrame, transaction: Transaction) -> None:
        transaction.write(
            STUDENT_TABLE, last_messages(messages), deleted=isnull("msg_value")
        )
        transaction.write(STUDENT_UPDATES_TOPIC, messages.filter("msg_key IS NOT NULL"))

    store = Store(spark, out_dir)
    Replay(
        read_table(spark, data_dir, "student_json_topic"), store, batches, LOG_ORDER
    ).run(upsert_batch)
    return store.read(STUDENT_TABLE).select(
        "msg_key", "msg_value", "partition_no", "log_offset"
    )
