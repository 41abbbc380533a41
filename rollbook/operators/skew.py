"""Hot key detection and salted joins for skewed data.

Hot keys are detected from a sample whose size depends on the shuffle partition count, not the data volume.
Only their 64-bit hashes are collected. Misclassifying a key affects performance but never correctness.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rollbook import settings
from rollbook.workspace import row_bound

# A key is hot if it would fill a shuffle partition by itself. It is then divided into splits of an
# eighth of a partition, and the sample is just large enough to choose the split points.
PIECES_PER_PARTITION = 8
SAMPLES_PER_PIECE = 16
HOT_SAMPLES = PIECES_PER_PARTITION * SAMPLES_PER_PIECE

# Caps what the driver collects on any cluster: about this many hot keys, and eight times as many split points.
MAX_PARTITIONS = 4096

# The partition limit for the smallest sampled input; it scales proportionally for larger ones. Otherwise a
# modest batch on a large cluster would be divided into tiny splits that take longer to plan than to process.
PARTITIONS_AT_MIN_ROWS = 64

MAX_BUCKETS = 1 << 16


def as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def key_hash(key: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key. It also serves as the leading column wherever Spark sorts by key:
    the sorter's fast prefix comparison covers only the first eight bytes, which most ids share.
    """
    return xxhash64(*key) if key else lit(0).cast("long")


def key_bucket(key: Sequence[str], num_buckets: int, num_partitions: int = 1) -> Column:
    """Return the key's bucket id, with `num_buckets` buckets per partition of `repartition(num_partitions, *key)`."""
    return pmod(F.hash(*key), lit(num_partitions)) * num_buckets + pmod(
        key_hash(key), lit(num_buckets)
    )


def _require_same_types(keys: DataFrame, other_keys: DataFrame) -> None:
    """Raise if the key types differ, since equal values would hash differently and silently fail to match."""
    types, other_types = (
        [dtype for _, dtype in df.dtypes] for df in (keys, other_keys)
    )
    if types != other_types:
        raise TypeError(
            f"Cannot match keys of types {types} with keys of types {other_types}"
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(rows: DataFrame) -> bool:
    return row_bound(rows) <= settings.SKEW_MIN_ROWS.get(rows.sparkSession)


def sample_for_skew(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Sample about `HOT_SAMPLES` rows per shuffle partition, capping the partition count by input size."""
    spark = rows.sparkSession
    max_rows = max(row_bound(rows), 1)
    partition_limit = math.ceil(
        PARTITIONS_AT_MIN_ROWS * max_rows / max(settings.SKEW_MIN_ROWS.get(spark), 1)
    )
    num_partitions = min(get_shuffle_partitions(spark), partition_limit, MAX_PARTITIONS)
    return rows.select(*columns).sample(
        min(1.0, HOT_SAMPLES * num_partitions / max_rows), seed=1
    )


class HotKeys:
    """Detects the skewed values of `key` in `rows` and the number of splits each one needs.

    `rows` may be a cheaper upstream source of the table that is joined later, such as a changelog
    instead of its latest records.
    """

    def __init__(self, rows: DataFrame, key: str | Sequence[str]):
        self.key = as_list(key)
        self.pieces: dict[int, int] = {}
        if not is_small(rows):
            sample = sample_for_skew(rows, self.key)
            counts = (
                sample.groupBy(key_hash(self.key))
                .count()
                .filter(col("count") > HOT_SAMPLES)
                .collect()
            )
            sorted_counts = sorted(counts, key=lambda row: -row["count"])
            self.pieces = {
                hashed_key: math.ceil(count / SAMPLES_PER_PIECE)
                for hashed_key, count in sorted_counts
            }

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Equi-join on the key, salting each hot key's rows in `left` and replicating its rows in `right`.

        `how` must not preserve unmatched rows of `right`. Both sides are reshuffled, so adaptive query
        execution can still handle skew that salting cannot, such as a large number of identical rows.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A salted join cannot be of type {how}")
        _require_same_types(left.select(*self.key), right.select(*self.key))
        hashed_key = key_hash(self.key)
        if self.pieces:
            entries = ", ".join(
                f"{hot_hash}L, {num_splits}"
                for hot_hash, num_splits in self.pieces.items()
            )
            num_splits = when(
                hashed_key.isin(*self.pieces), expr(f"map({entries})")[hashed_key]
            ).otherwise(1)
            # Derive the salt from the row's content so that partitioning is deterministic across task retries.
            salt = when(
                num_splits > 1, pmod(F.hash(*left.columns), num_splits)
            ).otherwise(0)
            left = left.withColumn("_lane", hashed_key.bitwiseXOR(salt))
            right = right.withColumn("_lane", explode(sequence(lit(0), num_splits - 1)))
            right = right.withColumn("_lane", hashed_key.bitwiseXOR(col("_lane")))
        else:
            left = left.withColumn("_lane", hashed_key)
            right = right.withColumn("_lane", hashed_key)
        return left.join(right, ["_lane", *self.key], how).drop("_lane")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a one-off `HotKeys.join`, detecting hot keys from `like` if given and otherwise from `left`."""
    return HotKeys(left if like is None else like, key).join(left, right, how)


class KeyFilter:
    """Filters a large table to a set of keys, using a broadcast join where possible to avoid a shuffle.

    Keys are compared by hash, so the broadcast size depends only on the number of keys. On a hash
    collision `matching` also returns all rows of the colliding key; callers use it only as a pre-filter.
    """

    def __init__(self, rows: DataFrame, key: str | Sequence[str]):
        """Build the filter from the values of `key` in `rows`."""
        self._at_most = row_bound(rows)
        self._keys = rows.select(*as_list(key))
        self._buckets: dict[tuple[int, int], list[int]] = {}

    def buckets(self, num_buckets: int, num_partitions: int) -> list[int]:
        """Return the keys' distinct `key_bucket` values. At most one row per bucket is collected."""
        if (num_buckets, num_partitions) not in self._buckets:
            bucket_ids = self._keys.select(
                key_bucket(self._keys.columns, num_buckets, num_partitions)
            ).distinct()
            self._buckets[num_buckets, num_partitions] = sorted(
                row[0] for row in bucket_ids.collect()
            )
        return self._buckets[num_buckets, num_partitions]

    def matching(self, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
        return self._join(rows, key, "left_semi")

    def others(self, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
        """Return the exact complement of `matching`."""
        return self._join(rows, key, "left_anti")

    def _join(self, rows: DataFrame, key: str | Sequence[str], how: str) -> DataFrame:
        _require_same_types(rows.select(*as_list(key)), self._keys)
        hashed_rows = rows.withColumn("_key_hash", key_hash(as_list(key)))
        key_hashes = self._keys.select(
            key_hash(self._keys.columns).alias("_key_hash")
        ).distinct()
        if self._at_most <= settings.BROADCAST_MAX_KEYS.get(rows.sparkSession):
            return hashed_rows.join(broadcast(key_hashes), "_key_hash", how).select(
                *rows.columns
            )
        return salted_join(hashed_rows, key_hashes, "_key_hash", how).select(
            *rows.columns
        )
