"""Read-only reports on the raw input topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from rollbook.functions.columns import first_matching_name
from rollbook.functions.dates import utc_month
from rollbook.functions.json_text import is_json_type, parse_json_object
from rollbook.functions.text import try_decode_utf8
from rollbook.model import STUDENT, Entity
from rollbook.operators.logs import compact
from rollbook.operators.tables import get_latest_records, table_diff
from rollbook.sources.messages import to_change_log, decode, decode_frame, readable
from rollbook.sources.registry import read_registry
from rollbook.sources.tables import (
    union_inputs,
    read_input_topics,
    read_table,
    read_topic,
)
from rollbook.workspace import stage


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize offsets, volume and null counts per input partition, for sizing and validating a replay."""
    size = expr("coalesce(bigint(length(msg_key)), 0) + coalesce(length(msg_value), 0)")
    return (
        read_input_topics(spark, data_dir)
        .groupBy("topic", "partition_no")
        .agg(
            count("*").alias("messages"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            expr("max(log_offset) - min(log_offset) - count(*) + 1").alias(
                "skipped_offsets"
            ),
            count_if(isnull("msg_key")).alias("null_keys"),
            count_if(isnull("msg_value")).alias("null_values"),
            F.sum(size).alias("total_bytes"),
            F.max(size).alias("largest_bytes"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def student_avro_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every readable student message, regardless of its writer schema version."""
    decoded = decode(
        read_topic(spark, data_dir, STUDENT), read_registry(spark, data_dir), STUDENT
    )
    return readable(decoded).select(
        "partition_no", "log_offset", "schema_id", "record.*"
    )


def message_key_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each message key's format, decode it and check whether it matches the id in the payload.

    `key_form` is the first matching format, in this order: missing, avro, json, text, junk.
    """
    registry = read_registry(spark, data_dir)

    def decode_keys(entity: Entity) -> DataFrame:
        key_text = try_decode_utf8("msg_key")
        # Only parse keys that could be JSON objects, since each failed parse incurs the cost of an exception.
        json_field = when(
            key_text.contains("{"),
            parse_json_object(key_text, [entity.key], "variant")[entity.key],
        )
        decoded = read_topic(spark, data_dir, entity).select(
            "*",
            decode_frame(
                "msg_key", registry, f"{entity.topic}-key", entity, [entity.key]
            )[entity.key].alias("avro"),
            decode_frame(
                "msg_value", registry, f"{entity.topic}-value", entity, [entity.key]
            ).alias("payload"),
            json_field.alias("member"),
        )
        ids_by_format = {
            "avro": col("avro"),
            "json": when(
                is_json_type(col("member"), "STRING"), col("member").cast("string")
            ),
            "text": when((key_text != "") & ~key_text.startswith("\0"), key_text),
        }
        format_checks = {
            "missing": isnull("msg_key"),
            **{fmt: id_.isNotNull() for fmt, id_ in ids_by_format.items()},
        }
        return decoded.select(
            "topic",
            "partition_no",
            "log_offset",
            coalesce(first_matching_name(format_checks), lit("junk")).alias("key_form"),
            coalesce(*ids_by_format.values()).alias("key_id"),
            col("payload")[entity.key].alias("payload_id"),
        )

    return union_inputs(decode_keys).withColumn(
        "agrees", col("key_id") == col("payload_id")
    )


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and readable messages per topic, arrival month and writer schema.

    Values without a valid frame header are counted under schema id -1.
    """
    registry = read_registry(spark, data_dir)
    messages = union_inputs(
        lambda entity: decode(
            read_topic(spark, data_dir, entity), registry, entity, [entity.key]
        ).select(
            "topic",
            utc_month("arrived_at").alias("arrival_month"),
            "schema_id",
            "reason",
        )
    )
    usage = (
        messages.fillna({"schema_id": -1})
        .groupBy("topic", "arrival_month", "schema_id")
        .agg(count("*").alias("messages"), count_if(isnull("reason")).alias("readable"))
    )
    versions = read_table(spark, data_dir, "writer_schemas").select(
        "schema_id", "subject", "version_no"
    )
    return usage.join(versions, "schema_id", "left").select(
        "topic",
        "arrival_month",
        "schema_id",
        "subject",
        "version_no",
        "messages",
        "readable",
    )


def compaction_replay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that would change or be lost if rebuilt from compacted input topics."""
    registry = read_registry(spark, data_dir)

    def compute_drift(entity: Entity) -> DataFrame:
        decoded = stage(
            decode(read_topic(spark, data_dir, entity), registry, entity).drop(
                "msg_value"
            )
        )
        full_state, compacted_state = (
            get_latest_records(to_change_log(log, entity), entity.key).drop("arrival")
            for log in (decoded, compact(decoded))
        )
        return table_diff(full_state, compacted_state, entity.key).select(
            lit(entity.topic).alias("topic"),
            col(entity.key).alias("record_id"),
            when(isnull("after"), "lost").otherwise("changed").alias("drift"),
            col("before.updated_at").alias("full_updated_at"),
            col("after.updated_at").alias("replay_updated_at"),
        )

    return union_inputs(compute_drift)
