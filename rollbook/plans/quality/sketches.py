"""Approximate aggregations that use fixed-size sketches to avoid shuffling every row."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    substring,
    xxhash64,
)

from rollbook.functions.dates import utc_day
from rollbook.sinks.store import Store, Table
from rollbook.sources.tables import read_table

STUDENT_SKETCHES = Table("district_student_sketches", ("district_id", "month"))

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8192

# With this many counters, frequencies are overestimated by less than 0.1% of the total row count.
_MAX_ITEMS_TRACKED = 3000

_KEY_COLUMNS = {
    "student_changes": ["student_id"],
    "enrollment_changes": ["enrollment_id", "student_id", "school_id"],
}


def approx_distinct_students(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct students in each district's enrollment changes, per month and overall.

    Stores one HyperLogLog sketch per district and month, which `estimate_distinct_students` can merge
    over any range of months.
    """
    month = substring(utc_day("arrived_at").cast("string"), 1, 7).alias("month")
    # Hash the ids first: the sketch ignores empty strings, which count as ids here.
    sketch = hll_sketch_agg(xxhash64("student_id"), _HLL_LG_CONFIG_K).alias("sketch")
    changes = read_table(spark, data_dir, "enrollment_changes")
    sketches = changes.groupBy("district_id", month).agg(
        count("*").alias("change_rows"), sketch
    )
    sketches = Store(spark, out_dir).save(STUDENT_SKETCHES, sketches)
    monthly = sketches.selectExpr(
        "district_id",
        "month AS period_name",
        "change_rows",
        "hll_sketch_estimate(sketch) AS students",
    )
    return monthly.unionByName(
        estimate_distinct_students(sketches).withColumn("period_name", lit("all"))
    )


def estimate_distinct_students(
    sketches: DataFrame, first_month: str = "0001-01", last_month: str = "9999-12"
) -> DataFrame:
    """Return the change count and estimated distinct students per district over an inclusive range of months."""
    sketches_in_range = sketches.filter(col("month").between(first_month, last_month))
    return sketches_in_range.groupBy("district_id").agg(
        F.sum("change_rows").alias("change_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("students"),
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from source update to arrival for each district."""
    timestamped_changes = read_table(spark, data_dir, "enrollment_changes").filter(
        "updated_at > 0"
    )
    lags = timestamped_changes.selectExpr(
        "seq", "district_id", "unix_millis(arrived_at) - updated_at AS lag"
    ).distinct()
    # Unlike `percentile_approx`, this sketch does not round its values to doubles.
    sketch = f"kll_sketch_agg_bigint(lag, {_QUANTILE_SKETCH_SIZE})"
    summary = lags.groupBy("district_id").agg(
        count("*").alias("records"),
        expr(
            f"kll_sketch_get_quantile_bigint({sketch}, array(0.5D, 0.9D, 0.99D))"
        ).alias("quantiles"),
        F.max("lag").alias("max_lag_ms"),
    )
    quantiles = (
        f"quantiles[{index}] AS p{percentile}_ms"
        for index, percentile in enumerate((50, 90, 99))
    )
    return summary.selectExpr("district_id", "records", *quantiles, "max_lag_ms")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the change feeds that would cause partition or join skew.

    Makes a single pass with one frequent-items sketch per column. Reports every value that appears
    in at least 1% of a table's rows, and none that appears in less than 0.5%.
    """
    hot_keys = (
        _estimate_frequent_values(read_table(spark, data_dir, table), table, keys)
        for table, keys in _KEY_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, hot_keys)


def _estimate_frequent_values(
    df: DataFrame, table: str, columns: list[str]
) -> DataFrame:
    # Merge sketches in two stages so that no single task receives one from every input split.
    sketches = (
        expr(f"approx_top_k_accumulate({name}, {_MAX_ITEMS_TRACKED})").alias(name)
        for name in columns
    )
    partial_sketches = df.groupBy(spark_partition_id() % 1024).agg(
        count("*").alias("total_rows"), *sketches
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}), 200)"
    )
    return (
        partial_sketches.unpivot("total_rows", columns, "column", "sketch")
        .groupBy("column")
        .agg(F.sum("total_rows").alias("total_rows"), top_k.alias("top"))
        .selectExpr(
            f"concat('{table}.', column) AS key_column",
            "inline(top) AS (key_value, key_rows)",
            "total_rows",
        )
        .filter("key_rows >= 0.0075 * total_rows")
    )
