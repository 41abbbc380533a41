"""Operators that build keyed tables from changelogs.

A *changelog* is a DataFrame of full record versions with two extra columns: `updated_at`, the
source timestamp, and `arrival`, a struct that sorts rows in arrival order. The *latest* record for a
key has the greatest `updated_at` (null is treated as 0), with ties going to the last arrival.
Records are replaced in full; fields are never merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from rollbook import settings
from rollbook.functions.columns import matching_names
from rollbook.operators.skew import HotKeys, KeyFilter, as_list, key_hash
from rollbook.operators.timeline import next_row, max_before, scan
from rollbook.workspace import row_bound, stage

SOURCE_TIME_SQL = "coalesce(updated_at, 0L)"
VERSION_SQL = f"struct({SOURCE_TIME_SQL} AS time, arrival)"


def distinct_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate like `df.distinct()`, shuffling only `id_column` and the rows with duplicate values in it.

    The choice of column does not affect the result. Falls back to a full shuffle if there are too many
    duplicate values to broadcast.
    """
    duplicate_ids = stage(
        df.groupBy(id_column).count().filter(col("count") > 1).select(id_column)
    )
    if row_bound(duplicate_ids) > settings.BROADCAST_MAX_KEYS.get(df.sparkSession):
        return df.distinct()
    duplicate_filter = KeyFilter(duplicate_ids, id_column)
    return duplicate_filter.others(df, id_column).union(
        duplicate_filter.matching(df, id_column).distinct()
    )


def latest(
    df: DataFrame,
    key: str | Sequence[str],
    order: Column | str,
    clustered: bool = False,
) -> DataFrame:
    """Return the row with the greatest `order` per key. Each task keeps one row per key before the shuffle.

    With `clustered`, the result is partitioned as by `repartition(*key)`, and rows are shuffled without an extra
    hash or copy of `order`. This requires a window function, which streaming DataFrames do not support.
    """
    key = as_list(key)
    if clustered:
        rank = row_number().over(Window.partitionBy(*key).orderBy(desc(order)))
        return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
    value_columns = [name for name in df.columns if name not in key]
    latest_df = df.groupBy(key_hash(key), *key).agg(
        max_by(struct(*value_columns), order).alias("_winner")
    )
    return latest_df.select(
        *(name if name in key else f"_winner.{name}" for name in df.columns)
    )


def get_latest_records(
    changes: DataFrame, key: str, clustered: bool = False
) -> DataFrame:
    """Return the latest record per key. Supports streaming in update mode unless `clustered` (see `latest`)."""
    return latest(changes, key, expr(VERSION_SQL), clustered)


def get_latest_records_first_wins(changes: DataFrame, key: str) -> DataFrame:
    """Like `get_latest_records`, but ties go to the earliest arrival. `tied_versions` counts the tied rows."""
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    with_sort_key = changes.withColumn("_age", bitwise_not(expr(SOURCE_TIME_SQL)))
    scanned = scan(
        with_sort_key,
        key,
        ["_age", "arrival"],
        distinct=True,
        _newest=max_before(expr(SOURCE_TIME_SQL)),
    )
    tied = scanned.filter(f"_newest IS NULL OR _newest = {SOURCE_TIME_SQL}").groupBy(
        key
    )
    first_record = min_by(struct(*changes.columns), "arrival")
    return tied.agg(
        first_record.alias("_first"), count("*").alias("tied_versions")
    ).select("_first.*", "tied_versions")


def get_before_after_images(
    existing: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Return the before and after images for each key.

    `before` is the latest record in `existing`. `after` is the latest record in `changes`, or null if it does
    not supersede `before`.

    Records are shuffled unaggregated because their partial aggregates are much larger. This leaves the result
    partitioned as by `repartition(key)`. Only hot keys are pre-aggregated.
    """
    existing = _preaggregate_hot_keys(existing, key)
    changes = _preaggregate_hot_keys(changes, key)
    combined = existing.withColumn("_is_new", lit(False)).unionByName(
        changes.withColumn("_is_new", lit(True))
    )
    latest_sql = f"max_by(struct({', '.join(changes.columns)}), {VERSION_SQL})"
    images = (
        combined.repartition(key)
        .groupBy(key_hash([key]), key)
        .agg(
            expr(f"{latest_sql} FILTER (WHERE NOT _is_new) AS before"),
            expr(f"{latest_sql} FILTER (WHERE _is_new) AS after"),
        )
    )
    old_version, new_version = (
        f"struct(coalesce({side}.updated_at, 0L) AS time, {side}.arrival)"
        for side in ("before", "after")
    )
    return images.selectExpr(
        key,
        "before",
        f"IF(before IS NULL OR {new_version} > {old_version}, after, NULL) AS after",
    )


def _preaggregate_hot_keys(changes: DataFrame, key: str) -> DataFrame:
    hot_hashes = HotKeys(changes, key).pieces
    if not hot_hashes:
        return changes
    is_hot = key_hash([key]).isin(*hot_hashes)
    return changes.filter(~is_hot).union(
        get_latest_records(changes.filter(is_hot), key)
    )


def table_changelog(
    changes: DataFrame, key: str, ahead: Sequence[str] = ()
) -> DataFrame:
    """Replay a changelog in arrival order. Return one row per distinct record, with its key and:

    - `arrival` and `updated_at`: taken from the incoming record;
    - `outcome`: first, newer, tied or stale, relative to the key's latest record so far;
    - `before` and `after`: the key's latest record before and after the change, as structs of the input
      columns. `before` is null for a key's first record, and `after` equals `before` for a stale one;
    - `next`: the `arrival` and `ahead` columns of the key's next record, or null if there is none.
    """
    candidate = struct(
        expr(VERSION_SQL).alias("version"), struct(*changes.columns).alias("record")
    )
    aggregates = {"_held": max_before(candidate), "next": next_row("arrival", *ahead)}
    replayed = scan(changes, key, "arrival", distinct=True, **aggregates)
    return replayed.selectExpr(
        key,
        "arrival",
        "updated_at",
        f"""CASE WHEN _held IS NULL THEN 'first'
                 WHEN {SOURCE_TIME_SQL} > _held.version.time THEN 'newer'
                 WHEN {SOURCE_TIME_SQL} = _held.version.time THEN 'tied'
                 ELSE 'stale' END AS outcome""",
        "_held.record AS before",
        f"IF({SOURCE_TIME_SQL} < _held.version.time, _held.record, struct({', '.join(changes.columns)})) AS after",
        "next",
    )


def changed_fields(before: str, after: str, fields: Sequence[str]) -> Column:
    """Return the names of the `fields` that differ between two structs, using null-safe equality."""
    return matching_names(
        {name: expr(f"NOT {before}.{name} <=> {after}.{name}") for name in fields}
    )


def table_diff(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ between two keyed tables, with the rows as `before` and `after` structs."""
    before = old_df.select(key, struct(*old_df.columns).alias("before"))
    after = new_df.select(key, struct(*old_df.columns).alias("after"))
    return before.join(after, key, "full").filter("NOT before <=> after")


def fingerprint(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    # Spark's hash skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*df.columns, *(isnull(name) for name in df.columns))
    return tuple(df.select(count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first())


def fill_defaults(
    df: DataFrame,
    string_default: str,
    numeric_default: int,
    subset: Sequence[str] | None = None,
) -> DataFrame:
    """Fill nulls in string and numeric columns with the given defaults, optionally limited to `subset`."""
    defaults = {}
    for field in df.schema:
        if (subset is None or field.name in subset) and isinstance(
            field.dataType, StringType | NumericType
        ):
            defaults[field.name] = (
                string_default
                if isinstance(field.dataType, StringType)
                else numeric_default
            )
    return df.fillna(defaults) if defaults else df
