"""Time-windowed stream-stream joins that evict state once the window and grace period have passed."""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
    window,
    window_time,
    xxhash64,
)

from rollbook import settings
from rollbook.functions.dates import microseconds, time_bucket
from rollbook.operators.joins import explode_candidate_time_buckets, with_time_bucket

# Limits how many hot keys are collected to the driver at each stream start.
_MAX_NEW_HOT_KEYS = 1000


def _format_duration(duration: timedelta) -> str:
    return f"{microseconds(duration)} microseconds"


@dataclass(frozen=True)
class JoinWindow:
    """A join window in which rows match if they share `key` and their event times are at most `within` apart.

    The grace period starts when a window ends, whereas a watermark trails the latest event time, so the
    watermark delay is the window plus the grace period. Rows that arrive later may be dropped.

    State is partitioned by join key and time bucket. Keys that are skewed even within one bucket are salted
    `hot_key_spread` ways. `hot_keys` holds each such key's hash and the time salting starts, in epoch microseconds.
    """

    key: str
    left_time: str
    right_time: str
    within: timedelta
    grace: timedelta
    hot_keys: tuple[tuple[int, int], ...] = ()
    hot_key_spread: int = 16

    def with_bursts(self, left: DataFrame, seen_right: DataFrame) -> "JoinWindow":
        """Return a window whose hot keys also include those skewed in any time bucket of the stored `left` rows.

        The stream's state may already hold `seen_right` rows that were not replicated across salts, so salting
        of the new keys starts only after the join windows of those rows end.
        """
        skew_threshold = max(
            settings.SKEW_MIN_ROWS.get(left.sparkSession) // self.hot_key_spread, 2
        )
        counts_df = (
            with_time_bucket(left, self.left_time, self.within)
            .groupBy(self._hash(), "_period")
            .count()
        )
        skewed_df = counts_df.filter(
            (col("count") > skew_threshold) & ~col("_hash").isin(*dict(self.hot_keys))
        )
        new_hot_keys = (
            skewed_df.groupBy("_hash")
            .max("count")
            .orderBy(desc("max(count)"))
            .take(_MAX_NEW_HOT_KEYS)
        )
        if not new_hot_keys:
            return self
        salt_start = coalesce(
            F.max(unix_micros(self.right_time)) + microseconds(self.within) + 1,
            lit(-(2**62)),
        )
        salt_start = seen_right.select(salt_start).first()[0]
        return replace(
            self,
            hot_keys=(
                *self.hot_keys,
                *((key_hash, salt_start) for key_hash, _ in new_hot_keys),
            ),
        )

    def pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner join the two streams, returning each matching pair exactly once."""
        left = self._spread(
            with_time_bucket(
                self._awaited(left, self.left_time), self.left_time, self.within
            )
        )
        right = self._copied(
            explode_candidate_time_buckets(
                self._awaited(right, self.right_time), self.right_time, self.within
            )
        )
        interval = f"INTERVAL {_format_duration(self.within)}"
        time_bounds = f"{self.right_time} BETWEEN {self.left_time} - {interval} AND {self.left_time} + {interval}"
        return self._join(left, right, time_bounds, "inner")

    def unmatched(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Left anti join the two streams, emitting each unmatched row once its window and grace period have passed.

        Generating all pairs only to discard them would be quadratic for a hot key. Instead, time is split into
        buckets of length `within`, and the right side is aggregated to two timestamps per key and bucket: the
        last before the bucket ends and the first at or after its start. If a left row in the bucket
        has any match, it matches one of those two.
        """
        interval = f"INTERVAL {_format_duration(self.within)}"
        time_col = self.right_time
        sliding_window = window(
            time_col, _format_duration(3 * self.within), _format_duration(self.within)
        )
        right_agg_df = (
            self._awaited(right, time_col)
            .groupBy(self.key, sliding_window)
            .agg(
                expr(
                    f"max({time_col}) FILTER (WHERE {time_col} < window.end - {interval})"
                ).alias("_last"),
                expr(
                    f"min({time_col}) FILTER (WHERE {time_col} >= window.start + {interval})"
                ).alias("_first"),
            )
            .select(
                self.key,
                "_last",
                "_first",
                time_bucket("window.start", self.within, shift=self.within).alias(
                    "_period"
                ),
                window_time("window").alias("_closes"),
            )
        )
        probe_df = self._awaited(left, self.left_time).withColumn(
            "_period", time_bucket(self.left_time, self.within)
        )
        # Always true within a bucket, but Spark needs a time range condition to know when to evict a row from state.
        time_bounds = f"_closes BETWEEN {self.left_time} AND {self.left_time} + INTERVAL {_format_duration(2 * self.within)}"
        joined_df = self._join(
            self._spread(probe_df), self._copied(right_agg_df), time_bounds, "left"
        )
        has_match = f"_last >= {self.left_time} - {interval} OR _first <= {self.left_time} + {interval}"
        return joined_df.filter(f"NOT coalesce({has_match}, false)").select(
            *left.columns
        )

    @property
    def closing_delay(self) -> timedelta:
        """How far event time must advance past a left row, on both streams, before its result is final."""
        return 4 * self.within + self.grace

    def _awaited(self, df: DataFrame, time_col: str) -> DataFrame:
        return df.withWatermark(time_col, _format_duration(self.within + self.grace))

    def _hash(self) -> Column:
        return xxhash64(self.key).alias("_hash")

    def _hot_since(self) -> Column:
        entries = ", ".join(
            f"{key_hash}L, {salt_start}L" for key_hash, salt_start in self.hot_keys
        )
        salt_start = expr(f"CAST(map({entries}) AS MAP<BIGINT, BIGINT>)")[self._hash()]
        return when(self._hash().isin(*dict(self.hot_keys)), salt_start)

    def _spread(self, df: DataFrame) -> DataFrame:
        is_hot = unix_micros(self.left_time) >= self._hot_since()
        return df.withColumn(
            "_salt",
            pmod(F.hash(*df.columns), when(is_hot, self.hot_key_spread).otherwise(1)),
        )

    def _copied(self, df: DataFrame) -> DataFrame:
        max_salt = when(
            self._hot_since().isNotNull(), self.hot_key_spread - 1
        ).otherwise(0)
        return df.withColumn("_salt", explode(sequence(lit(0), max_salt)))

    def _join(
        self, left: DataFrame, right: DataFrame, time_bounds: str, how: str
    ) -> DataFrame:
        right_aliases = {
            name: f"_right_{name}" for name in (self.key, "_period", "_salt")
        }
        condition = " AND ".join(
            [
                *(f"{name} = {alias}" for name, alias in right_aliases.items()),
                time_bounds,
            ]
        )
        joined_df = left.join(
            right.withColumnsRenamed(right_aliases), expr(condition), how
        )
        return joined_df.drop("_period", "_salt", *right_aliases.values())
