"""Tests for filtering a table to the key ranges covered by lookup requests."""

from rollbook.operators.lookups import build_range_predicate


def make_sequential_keys(spark, count: int):
    return spark.range(count).selectExpr("format_string('%06d', id) AS key")


def test_range_predicate_is_exact_for_few_ranges(spark):
    bounds = [
        ("000002", "000004"),
        ("000003", "000003"),
        ("000008", "é'"),
        ("000007", "0"),
        (None, "1"),
        ("0", None),
    ]
    requests_df = spark.createDataFrame(bounds, "first_key string, last_key string")
    filtered_df = make_sequential_keys(spark, 10).filter(
        build_range_predicate(requests_df, "key")
    )
    assert [int(row.key) for row in filtered_df.collect()] == [2, 3, 4, 8, 9]


def test_range_predicate_keeps_all_matching_keys_above_collect_limit(spark):
    requests_df = make_sequential_keys(spark, 60_000).selectExpr(
        "key AS first_key", "key AS last_key"
    )
    assert (
        make_sequential_keys(spark, 90_000)
        .filter(build_range_predicate(requests_df, "key"))
        .count()
        == 60_000
    )
