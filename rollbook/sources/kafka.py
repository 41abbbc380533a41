"""Kafka source. Requires the spark-sql-kafka connector on the classpath."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from rollbook import settings


def from_kafka_records(
    kafka_df: DataFrame, topic_mapping: Mapping[str, str]
) -> DataFrame:
    """Rename the connector's columns. `topic_mapping` maps broker topic names to Rollbook's internal names."""
    internal_topic = create_map(
        *(lit(name) for pair in topic_mapping.items() for name in pair)
    )[col("topic")]
    return kafka_df.select(
        internal_topic.alias("topic"),
        col("offset").alias("log_offset"),
        col("partition").alias("partition_no"),
        col("timestamp").alias("arrived_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def build_source_options(
    spark: SparkSession,
    servers: str,
    topics: Iterable[str],
    overrides: Mapping[str, str],
) -> dict:
    """Build Kafka source options, defaulting to earliest offsets, bounded batches and committed messages only."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": settings.BATCH_ROWS.get(spark),
        "kafka.isolation.level": "read_committed",
        **overrides,
    }


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic_mapping: Mapping[str, str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    kafka_df = (
        spark.readStream.format("kafka")
        .options(**build_source_options(spark, servers, topic_mapping, options or {}))
        .load()
    )
    return from_kafka_records(kafka_df, topic_mapping)
