"""Skew-resistant ordered window functions that split hot keys across tasks.

Non-skewed keys use a regular window. A hot key's rows are range-partitioned into slices. Each
slice is windowed independently and aggregated to one summary row. A second window over those
summaries carries results across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from rollbook.operators.skew import (
    HOT_SAMPLES,
    SAMPLES_PER_PIECE,
    as_list,
    is_small,
    key_hash,
    get_shuffle_partitions,
    sample_for_skew,
)
from rollbook.workspace import stage

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate over rows with the same key, always excluding the current row."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    counts_copies: bool = False


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> WindowAggregate:
    """Sum `value` over the preceding rows, giving 0 if there are none."""
    return WindowAggregate(
        value,
        over=lambda values, window: coalesce(
            F.sum(values).over(_preceding_rows(window)), lit(0)
        ),
        summarise=lambda values, _: F.sum(values),
        combine=lambda slice_sum, carried_sum: slice_sum + carried_sum,
        counts_copies=True,
    )


def count_before() -> WindowAggregate:
    return sum_before(lit(1))


def max_before(value: Column) -> WindowAggregate:
    """Take the maximum `value` over the preceding rows, or null if there are none."""
    return WindowAggregate(
        value,
        over=lambda values, window: F.max(values).over(_preceding_rows(window)),
        summarise=lambda values, _: F.max(values),
        combine=greatest,
    )


def previous_row(*columns: str) -> WindowAggregate:
    """Get the previous row's `columns` as a struct, or null for a key's first row."""
    return WindowAggregate(
        struct(*columns),
        lambda values, window: lag(values).over(window),
        max_by,
        coalesce,
    )


def next_row(*columns: str) -> WindowAggregate:
    """Get the next row's `columns` as a struct, or null for a key's last row."""
    return WindowAggregate(
        struct(*columns),
        lambda values, window: lead(values).over(window),
        min_by,
        coalesce,
    )


class Timeline:
    """A window partitioned by `key` and sorted by `order`. An empty key gives one global window.

    The constructor samples `rows` to choose slice boundaries. Boundaries do not affect correctness,
    so `rows` may be a cheaper upstream input of the DataFrame that is scanned later.
    """

    def __init__(
        self, rows: DataFrame, key: str | Sequence[str], order: str | Sequence[str]
    ):
        self.key = as_list(key)
        self.order = as_list(order)
        self._sampled = rows
        self._hot_hashes: set[int] = set()
        self._cuts: list[str] = []
        if not is_small(rows):
            self._place_cuts(sample_for_skew(rows, [*self.key, *self.order]))

    def scan(
        self, rows: DataFrame, *, distinct: bool = False, **aggregates: WindowAggregate
    ) -> DataFrame:
        """Add one column per aggregate. With `distinct`, rows equal in key and order are duplicates and count once."""
        if not self._cuts:
            return self._scan_whole(rows, distinct, aggregates)
        if rows is not self._sampled:
            # Materialize the input: slicing reads it three times, and it was too expensive to sample.
            rows = stage(rows)
        is_hot = key_hash(self.key).isin(*sorted(self._hot_hashes))
        non_skewed = self._scan_whole(rows.filter(~is_hot), distinct, aggregates)
        return non_skewed.unionByName(
            self._scan_sliced(rows.filter(is_hot), distinct, aggregates)
        )

    def _place(self) -> Column:
        return struct(key_hash(self.key).alias("_key_hash"), *self.order)

    def _place_cuts(self, sample: DataFrame) -> None:
        key_window = Window.partitionBy("place._key_hash")
        ranked = sample.select(self._place().alias("place")).select(
            "place",
            count("*").over(key_window).alias("samples"),
            row_number().over(key_window.orderBy("place")).alias("position"),
        )
        boundaries = ranked.filter(
            f"samples > {HOT_SAMPLES if self.key else 0} AND position % {SAMPLES_PER_PIECE} = 0"
        )
        boundaries = boundaries.select(
            "place._key_hash",
            "position",
            to_json("place", _MICROSECOND_TIMESTAMP_OPTIONS),
        )
        for hot_hash, _, boundary in sorted(boundaries.collect()):
            self._hot_hashes.add(hot_hash)
            self._cuts.append(boundary)

    def _windowed(
        self,
        rows: DataFrame,
        partition_columns: list[str],
        distinct: bool,
        aggregates: dict[str, WindowAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(*self.order)
        if distinct:
            order = struct(*self.order)
            rows = rows.withColumn("_copy", lag(order).over(window).eqNullSafe(order))
            rows = rows.filter("NOT _copy").drop("_copy")
        return rows.withColumns(
            {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
        )

    def _scan_whole(
        self, rows: DataFrame, distinct: bool, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        # Repartition explicitly, or Spark would compute the aggregate inputs first and shuffle them with the rows.
        return self._windowed(
            rows.repartition(*self.key) if self.key else rows,
            self.key,
            distinct,
            aggregates,
        )

    def _scan_sliced(
        self, rows: DataFrame, distinct: bool, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        # Duplicates of a row cannot be split across slices. If they fill a slice, deduplicate before the shuffle.
        has_hot_duplicates = len(set(self._cuts)) < len(self._cuts)
        if distinct and (
            has_hot_duplicates or any(agg.counts_copies for agg in aggregates.values())
        ):
            rows, distinct = rows.distinct(), False
        # Wrap the key in a struct to make the join null-safe.
        sliced = self._with_slice(rows).withColumn("_key", struct(*self.key))
        partition_columns = ["_slice", "_key"]

        order = struct(*self.order)
        summaries = sliced.groupBy(*partition_columns).agg(
            *(
                agg.summarise(agg.value, order).alias(name)
                for name, agg in aggregates.items()
            )
        )
        summary_window = Window.partitionBy("_key").orderBy("_slice")
        carried = summaries.select(
            *partition_columns,
            *(
                agg.over(col(name), summary_window).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )
        # Pin the partition count: one key's rows compress so well that AQE would coalesce its slices again.
        repartitioned = sliced.repartition(
            get_shuffle_partitions(rows.sparkSession), *partition_columns
        )
        scanned = self._windowed(repartitioned, partition_columns, distinct, aggregates)
        return scanned.join(carried, partition_columns).select(
            *rows.columns,
            *(
                agg.combine(col(name), col(f"_carried_{name}")).alias(name)
                for name, agg in aggregates.items()
            ),
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, the number of slice boundaries at or before the row.

        Uses a binary search with one projection per step, each holding only the boundaries reachable
        at that step. Unlike a higher-order function over one array, this supports Spark codegen.
        """
        sort_key_type = rows.select(self._place()).schema.toNullable()[0].dataType
        rows = rows.withColumns(
            {"_place": self._place().cast(sort_key_type), "_slice": lit(0)}
        )
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = ",".join(self._cuts[(1 << bit) - 1 :: 2 << bit])
            midpoint = get(
                from_json(
                    lit(f"[{midpoints}]"),
                    ArrayType(sort_key_type),
                    _MICROSECOND_TIMESTAMP_OPTIONS,
                ),
                "_slice",
            )
            rows = rows.withColumn(
                "_slice",
                2 * col("_slice") + when(midpoint <= col("_place"), 1).otherwise(0),
            )
        return rows.drop("_place")


def scan(
    rows: DataFrame,
    key: str | Sequence[str],
    order: str | Sequence[str],
    *,
    distinct: bool = False,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Run `Timeline.scan` on `rows` that are cheap enough to sample directly."""
    return Timeline(rows, key, order).scan(rows, distinct=distinct, **aggregates)
