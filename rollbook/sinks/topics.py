"""Serialize rows as messages for a stored topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from rollbook.functions.avro import frame_size, to_frame
from rollbook.functions.json_text import to_json_object
from rollbook.model import Entity
from rollbook.operators.timeline import count_before, scan
from rollbook.sources.registry import Registry, WriterSchema

# Brokers reject messages whose combined key and value size exceeds this limit.
MAX_MESSAGE_BYTES = 1_048_576

# Topic partitions are column values, not Spark partitions, so a low count does not limit parallelism.
DEFAULT_PARTITIONS = 48


def encode_frame(schema: WriterSchema) -> Column:
    """Encode the columns matching the schema's field names as an Avro frame."""
    return to_frame(schema.schema_id, schema.fields)


def message_size(key: str, schema: WriterSchema) -> Column:
    """Return the size in bytes of the UTF-8 key plus `encode_frame(schema)`. A null value counts as zero bytes."""
    return octet_length(key).cast("long") + coalesce(frame_size(schema.fields), lit(0))


def partition_for_key(key: Column | str, num_partitions: int) -> Column:
    return pmod(xxhash64(key), lit(num_partitions)).cast("int")


def with_partition_offsets(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    num_partitions: int,
    start_offset: int = 0,
) -> DataFrame:
    """Add `partition_no` by hashing the key, and a per-partition `log_offset` from `start_offset` in `order_by` order."""
    partitioned_df = df.withColumn(
        "partition_no", partition_for_key(key, num_partitions)
    )
    offsets_df = scan(
        partitioned_df, "partition_no", order_by, log_offset=count_before()
    )
    return offsets_df.withColumn("log_offset", col("log_offset") + start_offset)


def encode_change_messages(
    changes_df: DataFrame,
    entity: Entity,
    registry: Registry | None,
    num_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Encode deduplicated exported changes as messages keyed by ID: framed Avro, or JSON if there is no registry.

    Offsets need not be contiguous, so `seq` is used as the offset, preserving per-key order without a sort.
    """
    if registry:
        key = encode_frame(registry[entity.key_schema_id])
        value = encode_frame(registry[entity.value_schema_id])
    else:
        key = to_json_object(entity.key).cast("binary")
        value = to_json_object(*entity.fields).cast("binary")
    return changes_df.select(
        col("seq").alias("log_offset"),
        partition_for_key(entity.key, num_partitions).alias("partition_no"),
        "arrived_at",
        key.alias("msg_key"),
        value.alias("msg_value"),
    )
