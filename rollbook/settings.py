"""Tuning settings read from the Spark session. They affect how work is distributed, never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Skip hot key detection for inputs of up to this many rows, since a single task processes them quickly.
SKEW_MIN_ROWS = Setting("spark.rollbook.skew.minRows", 250_000)

# Key sets of up to this size are broadcast as 8-byte hashes. Larger sets use a shuffle join.
BROADCAST_MAX_KEYS = Setting("spark.rollbook.broadcast.maxKeys", 2_000_000)

# The join changelog compares every version of a parent with every child record that references it,
# provided that either the parent's version count or the resulting pair count is within its limit.
DIRECT_JOIN_MAX_VERSIONS = Setting("spark.rollbook.join.maxDirectVersions", 64)
DIRECT_JOIN_MAX_PAIRS = Setting("spark.rollbook.join.maxDirectPairs", 2_000_000)

# Stored views are pruned to the records a batch affects when the ratio of view rows to batch rows exceeds
# this value. Otherwise the batch affects so many records that the views are read in full.
VIEW_PRUNING_RATIO = Setting("spark.rollbook.views.narrowRatio", 4)

# A stored table compacts its newest directories once at least this many have accumulated.
MERGE_FAN_IN = Setting("spark.rollbook.store.mergeFanIn", 8)

# Approximate maximum rows per directory in a keyed table. Larger writes are bucketed by key.
BUCKET_ROWS = Setting("spark.rollbook.store.bucketRows", 100_000)

# Approximate maximum rows per micro-batch for a replay, and the default limit for a Kafka source.
BATCH_ROWS = Setting("spark.rollbook.stream.batchRows", 20_000_000)

# Approximate maximum bytes read from each landing directory per micro-batch.
BATCH_BYTES = Setting("spark.rollbook.stream.batchBytes", 2 << 30)

# The number of state partitions is fixed when a stream first starts, so size it for future volume.
# A value of 0 falls back to `spark.sql.shuffle.partitions` if set, otherwise to the number of cores.
STATE_PARTITIONS = Setting("spark.rollbook.stream.statePartitions", 0)

# Up to this many schema ids are inlined into query plans. A larger registry is joined instead.
INLINE_SCHEMA_IDS = Setting("spark.rollbook.registry.inlineIds", 10_000)
