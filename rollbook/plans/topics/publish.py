"""Jobs that serialize typed rows and publish them to topics."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, isnull, lit

from rollbook.functions.columns import first_matching_name
from rollbook.model import INPUT_ENTITIES, PROFILE, STUDENT, Entity
from rollbook.profiles import (
    feed_label,
    profile_changelog,
    profile_columns,
    profile_join,
)
from rollbook.service import OVERSIZE_TABLE, publish_profiles, with_message_bytes
from rollbook.sinks.store import Store
from rollbook.sinks.topics import (
    DEFAULT_PARTITIONS,
    MAX_MESSAGE_BYTES,
    encode_change_messages,
    encode_frame,
)
from rollbook.sources.registry import Registry, read_registry
from rollbook.sources.tables import (
    REGISTRY_TABLE,
    union_inputs,
    read_change_logs,
    read_table,
)
from rollbook.workspace import stage

log = logging.getLogger(__name__)


def records_publish_avro(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    students_only: bool = False,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish the exported changes to the input topics as framed Avro, keyed by id, and return the messages.

    The registry is stored with them, so `out_dir` can be the `data_dir` of any job that reads the input topics.
    """
    entities = (STUDENT,) if students_only else INPUT_ENTITIES
    store = Store(spark, out_dir)
    _publish_changes(
        store, data_dir, entities, read_registry(spark, data_dir), partitions
    )
    return union_inputs(
        lambda entity: store.read(entity.topic).select(
            lit(entity.topic).alias("topic"),
            col("log_offset").alias("seq"),
            F.hex("msg_key").alias("key_hex"),
            F.hex("msg_value").alias("value_hex"),
            "partition_no",
            "log_offset",
        ),
        entities,
    )


def records_publish_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish the exported changes to the input topics as JSON, for use when no schema registry is available.

    Returns the messages, with each record's id and `updated_at` parsed from the message value.
    """
    store = Store(spark, out_dir)
    _publish_changes(store, data_dir, INPUT_ENTITIES, None, partitions)

    def read_published_messages(entity: Entity) -> DataFrame:
        value = col("msg_value").cast("string")
        messages = store.read(entity.topic).select(
            lit(entity.topic).alias("topic"),
            col("log_offset").alias("seq"),
            col("msg_key").cast("string").alias("key_json"),
            value.alias("value_json"),
            from_json(value, f"{entity.key} string, updated_at bigint").alias("parsed"),
        )
        return messages.selectExpr(
            "* EXCEPT (parsed)",
            f"parsed.{entity.key} AS record_id",
            "parsed.updated_at",
        )

    return union_inputs(read_published_messages)


def _publish_changes(
    store: Store,
    data_dir: str,
    entities: Sequence[Entity],
    registry: Registry | None,
    partitions: int,
) -> None:
    with store.transaction(afresh=True) as transaction:
        for entity in entities:
            changes = read_table(
                store.spark, data_dir, f"{entity.name}_changes"
            ).distinct()
            transaction.write(
                entity.topic,
                encode_change_messages(changes, entity, registry, partitions),
            )
        if registry:
            transaction.write(
                REGISTRY_TABLE, read_table(store.spark, data_dir, REGISTRY_TABLE)
            )
    for entity in entities:
        log.info(
            "Published %d messages to %s",
            store.snapshot().stored_rows(entity.topic),
            entity.topic,
        )


def profile_topic_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_bytes: int = MAX_MESSAGE_BYTES,
) -> DataFrame:
    """Append every profile update to the profile topic as framed Avro, with tombstones for retractions.

    Messages over `max_bytes` are counted and skipped. Reruns on the same store are incremental and append
    only updates caused by later changes. Returns the topic's messages with the change that caused each.
    """
    store = Store(spark, out_dir)
    registry = read_registry(spark, data_dir)
    updates = profile_changelog(*read_change_logs(spark, data_dir))
    with store.transaction() as transaction:
        snapshot = transaction.base
        if snapshot.has(PROFILE.topic):
            processed = (
                snapshot.read(PROFILE.topic)
                .select("cause")
                .union(snapshot.read(OVERSIZE_TABLE).select("arrival"))
            )
            high_water_mark = processed.select(F.max("cause")).scalar()
            updates = updates.filter(
                coalesce(col("arrival") > high_water_mark, lit(True))
            )
        publish_profiles(
            stage(with_message_bytes(updates, registry)),
            registry,
            transaction,
            max_bytes=max_bytes,
        )
    return store.read(PROFILE.topic).select(
        feed_label("cause").alias("cause"),
        "cause.seq",
        col("msg_key").cast("string").alias("enrollment_id"),
        F.hex("msg_value").alias("value_hex"),
    )


def oversize_profile_guard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_bytes: int = MAX_MESSAGE_BYTES,
) -> DataFrame:
    """Publish all current profiles to a new topic to bootstrap a consumer, and report those too large to send."""
    joined = profile_join(*read_change_logs(spark, data_dir)).result()
    profiles = joined.selectExpr(
        *profile_columns(), "greatest(child.arrival, parent.arrival) AS arrival"
    )
    store = Store(spark, out_dir)
    registry = read_registry(spark, data_dir)
    with store.transaction(afresh=True) as transaction:
        publish_profiles(
            stage(with_message_bytes(profiles, registry)),
            registry,
            transaction,
            max_bytes=max_bytes,
        )
    published = store.read(PROFILE.topic).selectExpr(
        "string(msg_key) AS enrollment_id",
        "student_id",
        "bigint(length(msg_key)) + length(msg_value) AS message_bytes",
        "true AS published",
    )
    return published.unionByName(
        store.read(OVERSIZE_TABLE).drop("arrival").withColumn("published", lit(False))
    )


def serving_avro_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the serving table as framed Avro keys and values.

    The table allows nulls in fields that the profile schema requires. Such rows are quarantined and reported
    with their first missing field.
    """
    store = Store(spark, out_dir)
    registry = read_registry(spark, data_dir)
    missing_field = first_matching_name(
        {name: isnull(name) for name in PROFILE.required}
    )
    rows = read_table(spark, data_dir, "serving_profiles").withColumn(
        "missing_field", missing_field
    )
    with store.transaction(afresh=True) as transaction:
        transaction.write(
            "serving-quarantine", rows.filter("missing_field IS NOT NULL")
        )
        messages = rows.filter("missing_field IS NULL").select(
            "student_id",
            encode_frame(registry[PROFILE.key_schema_id]).alias("msg_key"),
            encode_frame(registry[PROFILE.value_schema_id]).alias("msg_value"),
        )
        transaction.write("serving-export", messages)
    return (
        store.read("serving-export")
        .unionByName(store.read("serving-quarantine"), allowMissingColumns=True)
        .selectExpr(
            "student_id",
            "missing_field",
            "hex(msg_key) AS key_hex",
            "hex(msg_value) AS value_hex",
        )
    )
