"""Batch point and range lookups on a keyed table. All requests have `first_key`; range requests add `last_key`."""

import math
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, spark_partition_id

from rollbook.operators.joins import range_join
from rollbook.operators.skew import salted_join
from rollbook.workspace import row_bound, with_row_bound

MAX_SPANS = 32
_MAX_COLLECTED_RANGES = 50_000


def lookup_keys(requests: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join each request to the table row for its key, and add an `is_found` flag."""
    joined = salted_join(
        requests, table.withColumn("first_key", col(key)), "first_key", "left"
    )
    return joined.withColumn("is_found", isnotnull(key))


def build_range_predicate(requests: DataFrame, key: str) -> Column:
    """Build a predicate on `key` that covers all requested ranges and that Spark can push down to a scan.

    It is exact for up to `MAX_SPANS` ranges. Beyond that, neighbouring ranges are merged into wider spans.
    """
    bounds = requests.select("first_key", "last_key")
    ranges = bounds.take(_MAX_COLLECTED_RANGES + 1)
    if len(ranges) <= _MAX_COLLECTED_RANGES:
        with_row_bound(requests, len(ranges))
    else:
        by_partition = bounds.repartitionByRange(MAX_SPANS, "first_key").groupBy(
            spark_partition_id().alias("span")
        )
        ranges = (
            by_partition.agg(F.min("first_key"), F.max("last_key"))
            .drop("span")
            .collect()
        )
    spans = []
    for first, last in sorted(
        pair for pair in ranges if None not in tuple(pair) and pair[0] <= pair[1]
    ):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last)
        else:
            spans.append([first, last])
    groups = batched(spans, max(math.ceil(len(spans) / MAX_SPANS), 1))
    hex_bounds = (
        (group[0][0].encode().hex(), group[-1][1].encode().hex()) for group in groups
    )
    predicates = (
        f"{key} >= string(X'{low}') AND {key} <= string(X'{high}')"
        for low, high in hex_bounds
    )
    return expr(" OR ".join(predicates) or "false")


def lookup_ranges(requests: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join each request to the rows in its inclusive key range, numbered in key order as `row_no`.

    Requests with a null bound, reversed bounds or no match return no rows. Only keys are sorted and numbered;
    full rows are then fetched for the matches, so `table` is read twice and should be cheap to read.
    """
    keys = with_row_bound(table.select(key), row_bound(table))
    ranges = with_row_bound(
        requests.filter("first_key <= last_key"), row_bound(requests)
    )
    matches = range_join(ranges, keys, [], key, "first_key", "last_key")
    return matches.join(table, key).withColumnRenamed("point_no", "row_no")
