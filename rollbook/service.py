"""The profile service: reads two raw topics and writes dead letters, views, a profile topic and a serving table.

    students ----> decode --> current per student ----+
                     +--> dead letters                +--> join --+--> profile view
    enrollments -> decode --> current per enrollment -+           +--> profile topic
                     +--> dead letters                            +--> serving table

Bulk loads and streaming micro-batches share the same processing logic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.dates import timestamp_literal
from rollbook.model import INPUT_ENTITIES, PROFILE, STUDENT, Entity
from rollbook.operators.logs import LOG_ORDER
from rollbook.operators.tables import get_latest_records
from rollbook.profiles import (
    get_latest_profile_updates,
    get_last_serving_writes,
    profile_changelog,
)
from rollbook.sinks.delivery import Destination
from rollbook.sinks.store import Store, Transaction
from rollbook.sinks.topics import (
    DEFAULT_PARTITIONS,
    MAX_MESSAGE_BYTES,
    encode_frame,
    message_size,
    with_partition_offsets,
)
from rollbook.sources.messages import (
    to_change_log,
    dead_letters,
    decode,
    drop_decoded_bytes,
)
from rollbook.sources.registry import Registry
from rollbook.streaming.batches import has_checkpoint, start_stream
from rollbook.views import PROFILES, SERVING, read_affected_records, entity_table
from rollbook.workspace import (
    bounded_union,
    row_bound,
    stage,
    stage_all,
    with_row_bound,
)

# Every profile update as typed columns, regardless of message size.
CHANGELOG_TABLE = "profile-changelog"

# Key and size of each profile that was too large for the topic.
OVERSIZE_TABLE = "oversize-profiles"


def get_batch_number(transaction: Transaction) -> int:
    """Return a batch number that increases with each commit.

    It is 0 whenever the outputs start empty, so reruns are deterministic.
    """
    return transaction.number if transaction.base.tables else 0


def ingest(
    messages: DataFrame,
    registry: Registry,
    entities: Sequence[Entity],
    transaction: Transaction,
) -> list[DataFrame]:
    """Decode each entity's messages once, append its dead letters and upsert its view.

    Returns the readable messages as one changelog per entity.
    """
    decoded_topics = [
        decode(messages.filter(col("topic") == entity.topic), registry, entity)
        for entity in entities
    ]
    staged = stage_all([drop_decoded_bytes(df) for df in decoded_topics], compact=True)
    changelogs = []
    for entity, decoded in zip(entities, staged, strict=True):
        changelog = to_change_log(decoded, entity, get_batch_number(transaction))
        transaction.write(entity.dead_letter_topic, dead_letters(decoded))
        latest_records = get_latest_records(changelog, entity.key, clustered=True)
        transaction.write(
            entity_table(entity),
            latest_records,
            at_most=row_bound(decoded),
            clustered=True,
        )
        changelogs.append(with_row_bound(changelog, row_bound(decoded)))
    return changelogs


def ingest_profile_topic(
    messages: DataFrame, registry: Registry, transaction: Transaction
) -> DataFrame:
    """Dead-letter the profile messages with a null key or an unreadable value, and return the rest decoded.

    `record` is null for tombstones.
    """
    reason = expr("IF(msg_key IS NULL, 'null_key', nullif(reason, 'null_value'))")
    decoded = decode(messages, registry, PROFILE).withColumn("reason", reason)
    decoded = stage(
        decoded.withColumn("msg_value", when(isnotnull("reason"), col("msg_value")))
    )
    transaction.write(PROFILE.dead_letter_topic, dead_letters(decoded))
    return decoded.filter("reason IS NULL").select("msg_key", *LOG_ORDER, "record")


def with_message_bytes(updates: DataFrame, registry: Registry) -> DataFrame:
    """Add each profile's encoded message size as `message_bytes`.

    Persisting the size lets oversize profiles be found without reading any string columns.
    """
    return updates.withColumn(
        "message_bytes", message_size(PROFILE.key, registry[PROFILE.value_schema_id])
    )


def publish_profiles(
    updates: DataFrame,
    registry: Registry,
    transaction: Transaction,
    partitions: int = DEFAULT_PARTITIONS,
    max_bytes: int = MAX_MESSAGE_BYTES,
) -> None:
    """Append profile updates to the profile topic in `arrival` order, keyed by enrollment.

    `updates` must include `message_bytes`. A key-only row becomes a tombstone, which deletes the profile.
    Messages over `max_bytes` are skipped and recorded in `OVERSIZE_TABLE`. Any other error fails the transaction.
    """
    within_limit = col("message_bytes") <= max_bytes
    transaction.write(
        OVERSIZE_TABLE,
        updates.filter(~within_limit).select(
            PROFILE.key, STUDENT.key, "message_bytes", "arrival"
        ),
    )

    # The total message count is an upper bound for every partition, so starting there keeps offsets increasing.
    start_offset = transaction.base.stored_rows(
        PROFILE.topic
    ) + transaction.base.stored_rows(OVERSIZE_TABLE)
    partitioned = with_partition_offsets(
        updates, PROFILE.key, ["arrival", PROFILE.key], partitions, start_offset
    )
    messages = partitioned.filter(within_limit).select(
        "log_offset",
        "partition_no",
        "arrival.arrived_at",
        col(PROFILE.key).cast("binary").alias("msg_key"),
        encode_frame(registry[PROFILE.value_schema_id]).alias("msg_value"),
        STUDENT.key,
        col("arrival").alias("cause"),
    )
    transaction.write(PROFILE.topic, messages)


@dataclass
class ProfileService:
    """Maintains all outputs in `store`. `destinations` maps table names to sinks that also receive their new rows."""

    store: Store
    registry: Registry
    partitions: int = DEFAULT_PARTITIONS
    max_bytes: int = MAX_MESSAGE_BYTES
    destinations: Mapping[str, Destination] = field(default_factory=dict)

    def load(self, messages: DataFrame, handover: str | None = None) -> None:
        """Rebuild all outputs in a single bulk load.

        If a `handover` time is given, only messages that arrived before it are loaded. The cutoff is
        committed with the outputs, so a stream on the same store processes only the remaining messages.
        """
        if has_checkpoint(self.store):
            raise ValueError(
                "A stream writes to this store and would not notice a reload; load into a new store"
            )
        with self.store.transaction(afresh=True) as transaction:
            self.apply(
                (
                    messages.filter(col("arrived_at") < timestamp_literal(handover))
                    if handover
                    else messages
                ),
                transaction,
            )
            transaction.progress["handover"] = handover

    @property
    def handover(self) -> str | None:
        return self.store.snapshot().progress.get("handover")

    def not_loaded(self, messages: DataFrame) -> DataFrame:
        """Return the messages that arrived at or after the handover time, or all of them if there was no bulk load."""
        if not self.handover and "handover" in self.store.snapshot().progress:
            raise ValueError(
                "This store was loaded without a handover time, so a stream would repeat its messages"
            )
        return (
            messages.filter(col("arrived_at") >= timestamp_literal(self.handover))
            if self.handover
            else messages
        )

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that keeps the outputs up to date from both input topics."""
        return start_stream(
            self.not_loaded(messages), self.store, self.apply, every=trigger_interval
        )

    def apply(self, messages: DataFrame, transaction: Transaction) -> None:
        """Process one batch as if its messages were applied sequentially after all earlier batches.

        The registry is refreshed first, so newly registered schemas take effect immediately.
        """
        self.registry = self.registry.refreshed()
        changelog = self.update_entities(messages, transaction)
        max_rows = row_bound(changelog)
        is_delete = isnull(STUDENT.key)
        transaction.write(
            PROFILES,
            get_latest_profile_updates(changelog),
            deleted=is_delete,
            at_most=max_rows,
            clustered=True,
        )
        transaction.write(
            SERVING,
            get_last_serving_writes(changelog),
            at_most=max_rows,
            clustered=True,
        )
        publish_profiles(
            changelog, self.registry, transaction, self.partitions, self.max_bytes
        )
        for table, destination in self.destinations.items():
            destination.deliver(transaction.written(table), transaction)

    def update_entities(
        self, messages: DataFrame, transaction: Transaction
    ) -> DataFrame:
        """Write the dead letters, both entity views and the changelog; return the changelog's new rows."""
        changelogs = ingest(messages, self.registry, INPUT_ENTITIES, transaction)
        # Replay the affected stored records before this batch, then filter out the updates the replay itself emits.
        updates = profile_changelog(
            *map(
                bounded_union,
                read_affected_records(transaction.base, *changelogs),
                changelogs,
            )
        )
        updates = updates.filter(col("arrival.batch") == get_batch_number(transaction))
        transaction.write(CHANGELOG_TABLE, with_message_bytes(updates, self.registry))
        return transaction.written(CHANGELOG_TABLE)
