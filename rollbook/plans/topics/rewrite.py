"""Jobs that archive, rekey, migrate, compact and repair topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from rollbook.functions.dates import utc_month
from rollbook.model import ENROLLMENT, INPUT_ENTITIES, PROFILE, Entity
from rollbook.operators.logs import LOG_ORDER, compact, drop_unchanged
from rollbook.operators.timeline import count_before, scan
from rollbook.sinks.store import Store
from rollbook.sinks.topics import (
    DEFAULT_PARTITIONS,
    encode_frame,
    with_partition_offsets,
)
from rollbook.sources.messages import dead_letters, decode, readable, with_json_record
from rollbook.sources.registry import Registry, read_registry
from rollbook.sources.tables import (
    ENVELOPE_COLUMNS,
    REGISTRY_TABLE,
    union_inputs,
    read_table,
    read_topic,
)
from rollbook.workspace import stage

ARCHIVE_TABLE = "enrollment-archive"


def enrollment_avro_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all readable enrollment messages as typed rows, partitioned by arrival month.

    Only the partitions for months present in the input are overwritten.
    """
    decoded = decode(
        read_topic(spark, data_dir, ENROLLMENT),
        read_registry(spark, data_dir),
        ENROLLMENT,
    )
    enrollments = readable(decoded).select(
        "partition_no",
        "log_offset",
        utc_month("arrived_at").alias("arrival_month"),
        "schema_id",
        "record.*",
    )
    store = Store(spark, out_dir)
    with store.transaction() as transaction:
        transaction.write_partitions(
            ARCHIVE_TABLE, enrollments, {"month": col("arrival_month").cast("string")}
        )
    return store.read(ARCHIVE_TABLE)


def topic_rekey(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Rekey the enrollment topic by payload id, so each enrollment's versions are ordered within one partition.

    Values are preserved byte for byte. Returns each message's old and new partition and offset,
    and its position within its key.
    """
    store = Store(spark, out_dir)
    rekeyed_topic = f"{ENROLLMENT.topic}-rekeyed"
    with store.transaction(afresh=True) as transaction:
        messages = read_topic(spark, data_dir, ENROLLMENT)
        decoded = stage(
            decode(
                messages, read_registry(spark, data_dir), ENROLLMENT, [ENROLLMENT.key]
            )
        )
        transaction.write(ENROLLMENT.dead_letter_topic, dead_letters(decoded))
        keyed = readable(decoded).select(
            "arrived_at",
            col("record.enrollment_id").cast("binary").alias("msg_key"),
            "msg_value",
            struct(*LOG_ORDER).alias("source"),
        )
        transaction.write(
            rekeyed_topic,
            with_partition_offsets(keyed, "msg_key", ["source"], partitions).select(
                *ENVELOPE_COLUMNS, "source"
            ),
        )
    return scan(
        store.read(rekeyed_topic), "msg_key", "log_offset", earlier=count_before()
    ).selectExpr(
        "source.partition_no",
        "source.log_offset",
        "string(msg_key) AS new_key",
        "hex(msg_value) AS value_hex",
        "earlier + 1 AS key_position",
        "partition_no AS new_partition",
        "log_offset AS new_offset",
    )


def topic_schema_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate each input topic to a single schema version, so the other versions can be retired.

    Keys, partitions, offsets, arrival times and tombstones are preserved. Unreadable values are quarantined.
    """
    store = Store(spark, out_dir)
    registry = read_registry(spark, data_dir)
    with store.transaction(afresh=True) as transaction:
        transaction.write(REGISTRY_TABLE, read_table(spark, data_dir, REGISTRY_TABLE))
        for entity in INPUT_ENTITIES:
            messages = read_topic(spark, data_dir, entity)
            valid_messages = decode(messages, registry, entity).filter(
                "record IS NOT NULL OR msg_value IS NULL"
            )
            migrated = valid_messages.select(
                *ENVELOPE_COLUMNS, "schema_id", "record.*"
            ).withColumn("msg_value", encode_frame(registry[entity.value_schema_id]))
            transaction.write(
                entity.topic,
                migrated.select(
                    *ENVELOPE_COLUMNS, col("schema_id").alias("old_schema_id")
                ),
            )
            decoded = decode(
                messages.filter("msg_value IS NOT NULL"), registry, entity, [entity.key]
            )
            transaction.write(f"{entity.topic}-quarantine", dead_letters(decoded))
    return union_inputs(
        lambda entity: store.read(entity.topic).select(
            lit(entity.topic).alias("topic"),
            "partition_no",
            "log_offset",
            F.hex("msg_key").alias("key_hex"),
            "old_schema_id",
            F.hex("msg_value").alias("value_hex"),
        )
    )


def compact_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_deletes: bool = False,
) -> DataFrame:
    """Compact both input topics to the latest message per key in each partition, preserving offsets.

    Unless `drop_deletes` is set, tombstones are retained so consumers still see the deletes.
    """
    store = Store(spark, out_dir)
    with store.transaction(afresh=True) as transaction:
        for entity in INPUT_ENTITIES:
            compacted = compact(
                read_topic(spark, data_dir, entity).select(*ENVELOPE_COLUMNS)
            )
            transaction.write(
                entity.topic,
                (
                    compacted.filter("msg_value IS NOT NULL")
                    if drop_deletes
                    else compacted
                ),
            )
    return union_inputs(
        lambda entity: store.read(entity.topic).select(
            lit(entity.topic).alias("topic"),
            "partition_no",
            "log_offset",
            "arrived_at",
            F.hex("msg_key").alias("key_hex"),
            F.hex("msg_value").alias("value_hex"),
        )
    )


def changelog_drop_unchanged(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop no-op updates from the profile topic. Replaying the result produces the same table."""
    changes = drop_unchanged(
        read_topic(spark, data_dir, PROFILE).select(*ENVELOPE_COLUMNS)
    )
    return (
        Store(spark, out_dir)
        .save(f"{PROFILE.topic}-thinned", changes)
        .selectExpr(
            "partition_no",
            "log_offset",
            "hex(msg_key) AS key_hex",
            "msg_value IS NULL AS is_delete",
        )
    )


def dead_letter_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover JSON-encoded dead letters by re-encoding them as framed Avro, ready to be resent.

    A value is recovered only if its fields already match the record's types; no type coercion is applied.
    The other dead letters are kept unchanged. Returns one row per dead letter.
    """
    store = Store(spark, out_dir)
    registry = read_registry(spark, data_dir)
    with store.transaction(afresh=True) as transaction:
        transaction.write(REGISTRY_TABLE, read_table(spark, data_dir, REGISTRY_TABLE))
        for entity in INPUT_ENTITIES:
            failed_messages = dead_letters(
                decode(
                    read_topic(spark, data_dir, entity), registry, entity, [entity.key]
                )
            )
            parsed = stage(with_json_record(failed_messages, entity))
            transaction.write(
                entity.dead_letter_topic, parsed.filter("record IS NULL").drop("record")
            )
            transaction.write(
                f"{entity.topic}-resend",
                _to_resend_messages(readable(parsed), registry, entity),
            )

    def read_recovery_results(entity: Entity) -> DataFrame:
        unrecovered = store.read(entity.dead_letter_topic).select(
            "partition_no", "log_offset"
        )
        results = store.read(f"{entity.topic}-resend").unionByName(
            unrecovered, allowMissingColumns=True
        )
        return results.select(
            lit(entity.topic).alias("topic"),
            "partition_no",
            "log_offset",
            isnotnull("record_id").alias("recovered"),
            "record_id",
            F.hex("msg_value").alias("value_hex"),
        )

    return union_inputs(read_recovery_results)


def _to_resend_messages(
    recovered: DataFrame, registry: Registry, entity: Entity
) -> DataFrame:
    messages = recovered.select(*ENVELOPE_COLUMNS, "record.*").withColumn(
        "msg_value", encode_frame(registry[entity.value_schema_id])
    )
    return messages.select(*ENVELOPE_COLUMNS, col(entity.key).alias("record_id"))
