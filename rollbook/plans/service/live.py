"""Streaming jobs for the service and its monitoring, driven by a replay of the stored topics."""

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest

from rollbook.functions.dates import timestamp_literal, utc_hour
from rollbook.model import ENROLLMENT, PROFILE
from rollbook.profiles import feed_label
from rollbook.service import CHANGELOG_TABLE, ProfileService, ingest
from rollbook.sinks.store import Store, Table, Transaction
from rollbook.sources.messages import decode
from rollbook.sources.registry import read_registry
from rollbook.sources.tables import union_inputs, read_input_topics, read_topic
from rollbook.streaming.replay import DEFAULT_BATCHES, Replay
from rollbook.views import SERVING, read_profiles_with_arrivals

DEAD_LETTER_RATES = Table("dead_letter_rates", ("topic", "hour_start"))


def profile_service_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Run the whole service as a stream over both topics and return the final serving table.

    Each student's row is the last profile written, and is retained if its enrollment is reassigned.
    The result does not depend on micro-batch boundaries.
    """
    service = ProfileService(Store(spark, out_dir), read_registry(spark, data_dir))
    Replay(
        service.not_loaded(read_input_topics(spark, data_dir)), service.store, batches
    ).run(service.apply)
    return service.store.read(SERVING)


class DrillStop(Exception):
    """Injected failure used to test crash recovery."""


@dataclass
class _FaultInjectingService(ProfileService):
    """Fails in one batch, after writing the entity views and the changelog but before the remaining outputs."""

    stop_in_batch: int = 0

    def update_entities(
        self, messages: DataFrame, transaction: Transaction
    ) -> DataFrame:
        changelog = super().update_entities(messages, transaction)
        if transaction.number == self.stop_in_batch:
            raise DrillStop(f"Stopped on purpose in batch {self.stop_in_batch}")
        return changelog


def profile_service_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    stop_in_batch: int = 2,
) -> DataFrame:
    """Simulate a crash partway through writing a batch, restart the service, and return its changelog.

    The restarted service recovers its state from the store alone. The changelog has one row per profile
    update with the message that caused it, and is identical to that of an uninterrupted run.
    """
    messages = read_input_topics(spark, data_dir)
    registry = read_registry(spark, data_dir)
    failing_service = _FaultInjectingService(
        Store(spark, out_dir), registry, stop_in_batch=stop_in_batch
    )
    try:
        Replay(messages, failing_service.store, batches).run(failing_service.apply)
    except StreamingQueryException as exc:
        if DrillStop.__name__ not in str(exc):
            raise

    restarted_service = ProfileService(
        Store(spark, failing_service.store.folder.location), registry
    )
    Replay(messages, restarted_service.store, batches).run(restarted_service.apply)
    return restarted_service.store.read(CHANGELOG_TABLE).select(
        feed_label("arrival", "topic").alias("topic"),
        "arrival.partition_no",
        "arrival.log_offset",
        "op",
        *PROFILE.fields,
    )


def stream_backfill_handover(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    handover: str = "2026-01-01",
    batches: int = 2,
) -> DataFrame:
    """Backfill the messages that arrived before `handover`, then stream the rest into the stored views.

    The handover time is committed with the backfill outputs and the stream starts from the stored
    value, so each message is processed exactly once. Returns the profiles, with `from_stream` true
    where the student's or the enrollment's current record came through the stream.
    """
    store = Store(spark, out_dir)
    messages = read_input_topics(spark, data_dir)
    service = ProfileService(store, read_registry(spark, data_dir))
    if not service.handover:
        service.load(messages, handover)
    Replay(service.not_loaded(messages), store, batches).run(service.apply)
    last_arrived_at = greatest(
        "student_arrival.arrived_at", "enrollment_arrival.arrived_at"
    )
    from_stream = (last_arrived_at >= timestamp_literal(service.handover)).alias(
        "from_stream"
    )
    return read_profiles_with_arrivals(store.snapshot()).select(
        *PROFILE.fields, from_stream
    )


def enrollment_table_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the raw enrollment topic into the current-enrollments view, dead-lettering undecodable messages.

    The view resolves each key to its latest version, so batches are stateless and there is no lateness limit.
    """
    store = Store(spark, out_dir)
    registry = read_registry(spark, data_dir)
    replay = Replay(read_topic(spark, data_dir, ENROLLMENT), store, batches)
    replay.run(
        lambda messages, transaction: ingest(
            messages, registry, [ENROLLMENT], transaction
        )
    )
    return store.read(ENROLLMENT.view).select(*ENROLLMENT.fields)


def stream_dead_letter_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain a table of hourly dead-letter rates per topic, to detect a broken producer.

    There is no watermark: two rows of state per hour are cheaper than losing a late message's count.
    """
    store = Store(spark, out_dir)
    registry = read_registry(spark, data_dir)
    replay = Replay(read_input_topics(spark, data_dir).drop("msg_key"), store, batches)
    decode_results = union_inputs(
        lambda entity: decode(
            replay.stream.filter(col("topic") == entity.topic), registry, entity
        ).select("topic", utc_hour("arrived_at").alias("hour_start"), "reason")
    )
    rates = decode_results.groupBy("topic", "hour_start").agg(
        count("*").alias("messages"),
        count("reason").alias("dead_letters"),
        count_if(col("reason") == "null_value").alias("null_values"),
        (count("reason") / count("*")).alias("dead_share"),
    )
    replay.run(
        lambda updates, transaction: transaction.write(DEAD_LETTER_RATES, updates),
        rates,
        "update",
    )
    return store.read(DEAD_LETTER_RATES)
