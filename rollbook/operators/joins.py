"""As-of, range and time-window joins whose cost scales with input and output size.

Written as an equi-join with an inequality filter, each would compare all pairs of rows that share a
key. Here the inequality is resolved by an ordered scan or by adding a bucket to the join key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    lit,
    struct,
    unix_micros,
)

from rollbook.functions.dates import microseconds, time_bucket
from rollbook.operators.skew import as_list, salted_join
from rollbook.operators.timeline import max_before, scan, sum_before
from rollbook.workspace import row_bound, stage, with_row_bound

# Ranges join to whole pages of consecutive points, so each range gets less than two pages of false positives.
PAGE_POINTS = 64
_PAGES_PER_STRIDE = 4096


def as_of_join(
    probes: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    rank_col: str,
    probe_id_col: str,
) -> DataFrame:
    """Match each probe to its key's version with the highest `rank_col` at or before the probe's `time_col`.

    Both sides must have `key` and `time_col`. Returns `probes`, one row per `probe_id_col`, with a struct
    `match` of the version's other columns, which is null if no version matches.
    """
    payload_cols = [
        name for name in versions.columns if name not in (key, time_col, rank_col)
    ]
    candidates = versions.select(
        key,
        time_col,
        lit(False).alias("_is_probe"),
        rank_col,
        struct(rank_col, *payload_cols).alias("_offer"),
    )
    events = candidates.unionByName(
        probes.withColumn("_is_probe", lit(True)), allowMissingColumns=True
    )
    order_cols = [time_col, "_is_probe", rank_col, probe_id_col]
    matched = scan(
        events, key, order_cols, distinct=True, match=max_before(col("_offer"))
    )
    return matched.filter("_is_probe").select(*probes.columns, "match")


def range_join(
    ranges: DataFrame,
    points: DataFrame,
    key: str | Sequence[str],
    point_col: str,
    low: str,
    high: str,
    with_previous: bool = False,
) -> DataFrame:
    """Join each range to the points with the same key and `point_col` between `low` and `high`, inclusive.

    Points must be unique by key and `point_col`, and ranges must be distinct rows. A null `high` means
    open-ended, while ranges with a null `low` or reversed bounds are dropped. `point_no` numbers each
    range's points from 1. With `with_previous`, the last point before the range is included as number 0.

    A single scan indexes the points and counts how many precede each range endpoint. This converts
    the ranges to index ranges, which are then equi-joined to the points by page.
    """
    key = as_list(key)
    valid_ranges = ranges.filter(
        f"{low} <= {high} OR {low} IS NOT NULL AND {high} IS NULL"
    )
    endpoints_sql = f"stack(2, false, {low}, -1, {high} IS NULL, {high}, 1) AS (_endless, _at, _side)"
    # Break ties with a hash so that a large number of equal endpoints can still be split across partitions.
    events = valid_ranges.selectExpr("*", "hash(*) AS _tie", endpoints_sql).unionByName(
        points.selectExpr(
            "*", "0 AS _tie", "false AS _endless", f"{point_col} AS _at", "0 AS _side"
        ),
        allowMissingColumns=True,
    )
    events = with_row_bound(events, 2 * row_bound(ranges) + row_bound(points))
    is_point = col("_side") == 0
    indexed = scan(
        events,
        key,
        ["_endless", "_at", "_side", "_tie"],
        _passed=sum_before(is_point.cast("long")),
    )
    indexed = stage(
        indexed.drop("_endless", "_at", "_tie").withColumn(
            "_page", expr(f"_passed DIV {PAGE_POINTS}")
        )
    )

    paged_points = indexed.filter(is_point).select(*points.columns, "_passed", "_page")
    index_ranges = (
        indexed.filter(~is_point)
        .groupBy(*ranges.columns)
        .agg(F.min("_passed").alias("_start"), F.max("_passed").alias("_stop"))
        .withColumn("_first", greatest(col("_start") - int(with_previous), lit(0)))
        .filter("_first < _stop")
    )
    # Explode in two steps so that a range over a very long history is never materialized as a single array.
    stride = PAGE_POINTS * _PAGES_PER_STRIDE
    chunks = index_ranges.selectExpr(
        "*", f"explode(sequence(_first, _stop - 1, {stride})) AS _from"
    )
    paged_ranges = chunks.withColumn(
        "_to", expr(f"least(_from + {stride}, _stop) - 1")
    ).selectExpr(
        "*",
        f"explode(sequence(_from DIV {PAGE_POINTS}, _to DIV {PAGE_POINTS})) AS _page",
    )

    pairs = salted_join(paged_ranges, paged_points, [*key, "_page"], like=indexed)
    pairs = pairs.filter("_passed BETWEEN _from AND _to")
    payload_cols = [name for name in points.columns if name not in key]
    return pairs.select(
        *ranges.columns, *payload_cols, expr("_passed - _start + 1").alias("point_no")
    )


def window_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time_col: str,
    right_time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join rows with the same `key` whose timestamps are at most `tolerance` apart, inclusive."""
    left = with_time_bucket(left, left_time_col, tolerance)
    right = explode_candidate_time_buckets(right, right_time_col, tolerance)
    pairs = salted_join(left, right, [key, "_period"])
    gap_micros = F.abs(unix_micros(right_time_col) - unix_micros(left_time_col))
    return pairs.filter(gap_micros <= microseconds(tolerance)).drop("_period")


def with_time_bucket(df: DataFrame, time_col: str, tolerance: timedelta) -> DataFrame:
    """Add `_period`, the row's time bucket of width `2 * tolerance`. This splits hot keys by time."""
    return df.withColumn("_period", time_bucket(time_col, 2 * tolerance))


def explode_candidate_time_buckets(
    df: DataFrame, time_col: str, tolerance: timedelta
) -> DataFrame:
    """Replicate each row into the two time buckets that can contain its matches."""
    first_bucket = time_bucket(time_col, 2 * tolerance, shift=-tolerance)
    return df.withColumn("_period", explode(array(first_bucket, first_bucket + 1)))
