"""Operators on raw keyed logs. Keys and values are compared without being deserialized."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from rollbook.operators.tables import latest
from rollbook.operators.timeline import previous_row, scan

# The sort columns that define arrival order within a topic.
LOG_ORDER = ["arrived_at", "partition_no", "log_offset"]


def last_messages(log: DataFrame) -> DataFrame:
    """Return the latest message for each key, including tombstones. Messages with a null key are dropped."""
    return latest(log.filter("msg_key IS NOT NULL"), "msg_key", struct(*LOG_ORDER))


def table_from_log(log: DataFrame) -> DataFrame:
    """Read the log as a table of the latest message per key. A tombstone (null value) deletes the key."""
    return last_messages(log).filter("msg_value IS NOT NULL")


def compact(log: DataFrame) -> DataFrame:
    """Simulate broker log compaction by keeping the highest offset for each key within each partition.

    That is not necessarily a record's latest version, so replaying a compacted input can change a result.
    """
    return latest(
        log.filter("msg_key IS NOT NULL"), ["partition_no", "msg_key"], "log_offset"
    )


def drop_unchanged(log: DataFrame) -> DataFrame:
    """Keep messages whose value differs from the previous one for their key. A key's initial value is null."""
    with_previous = scan(
        log.filter("msg_key IS NOT NULL"),
        "msg_key",
        LOG_ORDER,
        _before=previous_row("msg_value"),
    )
    return with_previous.filter("NOT msg_value <=> _before.msg_value").drop("_before")
