"""Kafka sink. Requires the spark-sql-kafka connector on the classpath."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from rollbook.model import INPUT_ENTITIES, PROFILE
from rollbook.sinks.delivery import Destination
from rollbook.sinks.topics import MAX_MESSAGE_BYTES


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka connector's `key` and `value` columns.

    Kafka preserves per-key ordering only if one producer sends all of a key's messages, so a key cannot be
    split across tasks. The source's `maxOffsetsPerTrigger` limits the number of messages per batch.
    """
    # Salt null keys to avoid skew: these messages need no ordering and may be numerous.
    null_key_salt = when(isnull("msg_key"), col("log_offset"))
    sorted_messages = messages.repartition(
        "msg_key", null_key_salt
    ).sortWithinPartitions("log_offset")
    return sorted_messages.selectExpr("msg_key AS key", "msg_value AS value")


def kafka_writer(
    servers: str, topic: str, options: Mapping[str, str] | None = None
) -> Callable[[DataFrame], None]:
    """Return a writer that publishes messages to `topic`.

    Only the `kafka.*` client settings in `options`, such as those for security, are passed through.
    """
    client_options = {
        name: value
        for name, value in (options or {}).items()
        if name.startswith("kafka.")
    }
    # The producer's request size limit includes protocol overhead, so it must exceed the maximum message size.
    defaults = {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.max.request.size": 2 * MAX_MESSAGE_BYTES,
    }

    def write(messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **(defaults | client_options)
        ).save()

    return write


def build_kafka_destinations(
    servers: str,
    topic_overrides: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
) -> dict[str, Destination]:
    """Build the service's Kafka destinations for the profile topic and both dead-letter topics.

    Each topic uses its default name unless it is mapped in `topic_overrides`.
    """
    return {
        topic: Destination(
            f"kafka-{topic}",
            kafka_writer(servers, (topic_overrides or {}).get(topic, topic), options),
        )
        for topic in (
            PROFILE.topic,
            *(entity.dead_letter_topic for entity in INPUT_ENTITIES),
        )
    }
