"""Operational scenarios for a long-running service: aborted loads, schema upgrades and dead-letter redrives."""

import time
from contextlib import suppress
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    timestamp_micros,
    when,
    zeroifnull,
)

from rollbook.functions.dates import epoch_micros, timestamp_literal
from rollbook.model import INPUT_ENTITIES, PROFILE, Entity
from rollbook.operators.tables import distinct_rows
from rollbook.service import ProfileService
from rollbook.sinks.kafka import build_kafka_destinations
from rollbook.sinks.store import Snapshot, Store, Transaction
from rollbook.sinks.topics import encode_change_messages, encode_frame
from rollbook.sources.messages import decode, with_json_record
from rollbook.sources.registry import StoredRegistry, read_registry
from rollbook.sources.tables import (
    ENVELOPE_COLUMNS,
    REGISTRY_TABLE,
    union_inputs,
    read_input_topics,
    read_table,
)
from rollbook.streaming.replay import DEFAULT_BATCHES, Replay
from rollbook.views import PROFILES, read_profiles_with_arrivals
from rollbook.workspace import row_bound, stage

_POSITION_COLUMNS = ["partition_no", "log_offset"]


class SimulatedLoadError(Exception):
    """Injected failure that aborts a load after all its messages are written."""


def source_loads_to_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_until: str = "2025-07-01",
) -> DataFrame:
    """Publish the exported changes in three loads, aborting the second, and run the service after each.

    The third load retries the second load's rows. The topics are in a separate store under `topics`, and the
    service reads only committed data. Returns a snapshot of the profile view after each `load_no`.
    """
    view_store = Store(spark, out_dir)
    topic_store = Store(spark, view_store.path("topics"))
    is_early = col("arrived_at") < timestamp_literal(first_load_until)
    results = []
    for load_no, (load_filter, aborts) in enumerate(
        [(is_early, False), (~is_early, True), (~is_early, False)], start=1
    ):
        if topic_store.snapshot().progress.get("last load", 0) < load_no:
            with suppress(SimulatedLoadError), topic_store.transaction() as transaction:
                _append_load(data_dir, load_filter, transaction)
                transaction.progress["last load"] = load_no
                if aborts:
                    transaction.finish()
                    raise SimulatedLoadError
        progress_key = f"views after load {load_no}"
        if progress_key not in topic_store.snapshot().progress:
            service = ProfileService(
                view_store, read_registry(spark, topic_store.folder.location)
            )
            Replay(
                read_input_topics(spark, topic_store.folder.location), view_store
            ).run(service.apply)
            with topic_store.transaction() as transaction:
                transaction.progress[progress_key] = view_store.snapshot().number
        profiles = view_store.as_of(topic_store.snapshot().progress[progress_key]).read(
            PROFILES
        )
        results.append(profiles.select(lit(load_no).alias("load_no"), "*"))
    return reduce(DataFrame.union, results)


def _append_load(data_dir: str, load_filter: Column, transaction: Transaction) -> None:
    """Append changes in `seq` order, with timestamps and offsets later than those of all previous loads."""
    spark = transaction.base.store.spark
    now = timestamp_micros(lit(time.time_ns() // 1000))
    if not transaction.base.has(REGISTRY_TABLE):
        transaction.write(REGISTRY_TABLE, read_table(spark, data_dir, REGISTRY_TABLE))
    for entity in INPUT_ENTITIES:
        changes = read_table(spark, data_dir, f"{entity.name}_changes").filter(
            load_filter
        )
        min_seq, max_seq = changes.select(
            zeroifnull(F.min("seq")), zeroifnull(F.max("seq"))
        ).first()
        offset = transaction.progress.get(f"end of {entity.topic}", 0)
        changes = distinct_rows(changes, "seq").withColumns(
            {"seq": col("seq") - min_seq + offset, "arrived_at": now}
        )
        transaction.write(
            entity.topic,
            encode_change_messages(changes, entity, read_registry(spark, data_dir)),
        )
        transaction.progress[f"end of {entity.topic}"] = offset + max_seq - min_seq + 1


def stream_schema_upgrade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    upgrade_at: str = "2025-07-01",
    first_versions: int = 2,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Run the service with schema versions up to `first_versions`, then register the rest at `upgrade_at`.

    The service checks the stored registry before every batch, so it needs no restart. Messages that arrived
    before their schema stay dead-lettered. Returns the profiles with their student and enrollment schema ids.
    """
    store = Store(spark, out_dir)
    schemas = read_table(spark, data_dir, REGISTRY_TABLE)
    registry_store = Store(spark, store.path("registry"))
    is_initial_version = col("version_no") <= first_versions
    if not registry_store.snapshot().has(REGISTRY_TABLE):
        registry_store.save(REGISTRY_TABLE, schemas.filter(is_initial_version))
    service = ProfileService(
        store, read_registry(spark, registry_store.folder.location)
    )

    def upgrade_and_apply(messages: DataFrame, transaction: Transaction) -> None:
        is_upgraded = "upgraded" in registry_store.snapshot().progress
        if (
            not is_upgraded
            and not messages.filter(
                col("arrived_at") >= timestamp_literal(upgrade_at)
            ).isEmpty()
        ):
            with registry_store.transaction() as registry_transaction:
                registry_transaction.write(
                    REGISTRY_TABLE, schemas.filter(~is_initial_version)
                )
                registry_transaction.progress["upgraded"] = upgrade_at
        service.apply(messages, transaction)

    Replay(
        read_input_topics(spark, data_dir),
        store,
        batches,
        breaks=[epoch_micros(upgrade_at)],
    ).run(upgrade_and_apply)
    schema_ids = (
        f"{entity.name}_arrival.schema_id AS {entity.name}_schema_id"
        for entity in INPUT_ENTITIES
    )
    return read_profiles_with_arrivals(store.snapshot()).selectExpr(
        *PROFILE.fields, *schema_ids
    )


def dead_letter_redrive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_versions: int = 2,
    kafka: str | None = None,
) -> DataFrame:
    """Redrive a store's recoverable dead letters through the service, and report the outcome of each.

    An empty store is first loaded using only schema versions up to `first_versions`. The `remedy` is `schema`
    if the current registry decodes the message, `json` if it is a well-typed JSON record, and `none` otherwise.
    Redriven messages are ordered after all others. Each dead letter is retried at most once. If `kafka` servers
    are given, profiles and dead letters are also published there.
    """
    store = Store(spark, out_dir)
    destinations = build_kafka_destinations(kafka) if kafka else {}
    if not store.snapshot().has(PROFILES):
        initial_schemas = read_table(spark, data_dir, REGISTRY_TABLE).filter(
            col("version_no") <= first_versions
        )
        outdated_registry = StoredRegistry(lambda: initial_schemas)
        ProfileService(store, outdated_registry, destinations=destinations).load(
            read_input_topics(spark, data_dir)
        )

    service = ProfileService(
        store, read_registry(spark, data_dir), destinations=destinations
    )
    attempts = stage(
        union_inputs(
            lambda entity: _try_repair_dead_letters(store.snapshot(), service, entity)
        )
    )
    if row_bound(attempts) or not store.snapshot().has(_redriven(INPUT_ENTITIES[0])):
        with store.transaction() as transaction:
            for entity in INPUT_ENTITIES:
                transaction.write(
                    _redriven(entity), attempts.filter(col("topic") == entity.topic)
                )
            service.apply(
                attempts.filter("remedy != 'none'").select("topic", *ENVELOPE_COLUMNS),
                transaction,
            )

    def build_report(entity: Entity) -> DataFrame:
        current = (
            store.read(entity.view)
            .select("arrival.*")
            .selectExpr(*_POSITION_COLUMNS, "true AS is_current")
        )
        outcomes = (
            store.read(_redriven(entity))
            .join(current, _POSITION_COLUMNS, "left")
            .fillna({"is_current": False})
        )
        topic = lit(entity.dead_letter_topic).alias("dlq_topic")
        return outcomes.select(
            topic, *_POSITION_COLUMNS, "remedy", "record_id", "is_current"
        )

    return union_inputs(build_report)


def _redriven(entity: Entity) -> str:
    return f"{entity.dead_letter_topic}-redriven"


def _try_repair_dead_letters(
    snapshot: Snapshot, service: ProfileService, entity: Entity
) -> DataFrame:
    """Return dead letters not yet retried, with their `remedy` and, if recoverable, `record_id` and a decodable value."""
    dead_letters = snapshot.read(entity.dead_letter_topic).select(*ENVELOPE_COLUMNS)
    if snapshot.has(_redriven(entity)):
        dead_letters = dead_letters.join(
            snapshot.read(_redriven(entity)), _POSITION_COLUMNS, "left_anti"
        )
    decoded = decode(dead_letters, service.registry, entity, [entity.key])
    decoded = decoded.select(
        *ENVELOPE_COLUMNS, col("record")[entity.key].alias("framed_id")
    )
    parsed = with_json_record(decoded, entity).select(*decoded.columns, "record.*")
    is_framed = isnotnull("framed_id")
    reframed = encode_frame(service.registry[entity.value_schema_id])
    return parsed.withColumn(
        "msg_value", when(is_framed, col("msg_value")).otherwise(reframed)
    ).select(
        lit(entity.topic).alias("topic"),
        *ENVELOPE_COLUMNS,
        when(is_framed, "schema")
        .when(isnotnull(entity.key), "json")
        .otherwise("none")
        .alias("remedy"),
        coalesce("framed_id", entity.key).alias("record_id"),
    )
