"""Decode raw messages into typed records and dead letters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StringType, StructType

from rollbook.functions.avro import frame_schema_id, from_frame
from rollbook.functions.columns import pushdown_barrier
from rollbook.functions.json_text import is_json_type, parse_json_object
from rollbook.functions.text import try_decode_utf8
from rollbook.model import INPUT_ENTITIES, Entity
from rollbook.sources.registry import Registry
from rollbook.sources.tables import ENVELOPE_COLUMNS


def decode_frame(
    column: str, registry: Registry, subject: str, entity: Entity, fields: list[str]
) -> Column:
    """Decode the entity's `fields` from a frame written with any version of `subject`, or return null on failure."""
    writer_schemas = {
        schema.schema_id: schema.fields for schema in registry.versions(subject)
    }
    return from_frame(
        column, writer_schemas, StructType([entity.schema[name] for name in fields])
    )


def decode(
    messages_df: DataFrame,
    registry: Registry,
    entity: Entity,
    fields: list[str] | None = None,
) -> DataFrame:
    """Add `schema_id` and either a decoded `record` or a failure `reason` to each message.

    Malformed bytes never raise an error. The key is ignored and field values are not validated, so an invalid
    date still decodes. A null message value is a decoding failure, not a tombstone. The encoding of the entire
    body is always checked, even if only some `fields` are requested.
    """
    subject = f"{entity.topic}-value"
    expected_ids = ", ".join(
        str(schema.schema_id) for schema in registry.versions(subject)
    )
    record = decode_frame(
        "msg_value", registry, subject, entity, fields or entity.fields
    )
    decoded_df = messages_df.select(
        "*",
        frame_schema_id("msg_value").alias("schema_id"),
        pushdown_barrier(record).alias("record"),
    )
    return registry.with_is_registered(decoded_df).selectExpr(
        *decoded_df.columns,
        f"""CASE WHEN record IS NOT NULL THEN NULL
                 WHEN msg_value IS NULL THEN 'null_value'
                 WHEN schema_id IS NULL THEN 'bad_header'
                 WHEN NOT is_registered THEN 'unknown_schema'
                 WHEN schema_id NOT IN ({expected_ids}) THEN 'wrong_subject'
                 ELSE 'bad_body' END AS reason""",
    )


def with_json_record(dead_letters_df: DataFrame, entity: Entity) -> DataFrame:
    """Add `record` where the value is a JSON object whose field types match the entity schema without coercion."""
    json_fields = parse_json_object(
        try_decode_utf8("msg_value"), entity.fields, "variant"
    )
    parsed_df = dead_letters_df.withColumn("record", pushdown_barrier(json_fields))
    matches_schema, values = lit(True), []
    for field in entity.schema:
        json_value = col("record")[field.name]
        allowed_types = [
            "STRING" if field.dataType == StringType() else "BIGINT",
            *(["VOID"] if field.nullable else []),
        ]
        matches_schema &= is_json_type(json_value, *allowed_types)
        values.append(json_value.try_cast(field.dataType).alias(field.name))
    return parsed_df.withColumn("record", when(matches_schema, struct(*values)))


def readable(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter("record IS NOT NULL")


def dead_letters(decoded_df: DataFrame) -> DataFrame:
    """Return exactly the messages that `readable` excludes, unchanged and with their failure reason."""
    return decoded_df.filter("reason IS NOT NULL").select(*ENVELOPE_COLUMNS, "reason")


def drop_decoded_bytes(decoded_df: DataFrame) -> DataFrame:
    """Null out the raw bytes of successfully decoded messages, halving the data retained for a second pass."""
    decode_failed = col("record").isNull()
    return decoded_df.withColumns(
        {name: when(decode_failed, col(name)) for name in ("msg_key", "msg_value")}
    )


def to_change_log(
    decoded_df: DataFrame, entity: Entity, batch_id: int = 0
) -> DataFrame:
    """Convert successfully decoded messages to a change log, keyed by the payload ID rather than the message key.

    `arrival` orders messages from both topics by arrival time, topic, partition and offset. Its first
    field is `batch`, so records stored by earlier batches sort before all records in this one. The
    frame's `schema_id` is included only as metadata.
    """
    feed_index = INPUT_ENTITIES.index(entity)
    arrival_expr = f"struct({batch_id} AS batch, arrived_at, {feed_index} AS feed, partition_no, log_offset, schema_id) AS arrival"
    return readable(decoded_df).selectExpr("record.*", arrival_expr)
