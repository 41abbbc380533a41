"""Test the generic operators against brute-force results, with and without skew handling."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lead,
    spark_partition_id,
    struct,
    unix_micros,
    zeroifnull,
)

from rollbook.operators.graph import connected_components
from rollbook.operators.joins import as_of_join, range_join, window_join
from rollbook.operators.similarity import one_edit_pairs
from rollbook.operators.skew import HotKeys, KeyFilter, salted_join
from rollbook.operators.tables import fill_defaults, fingerprint
from rollbook.operators.timeline import (
    count_before,
    next_row,
    max_before,
    previous_row,
    scan,
    sum_before,
)
from tests.models import edit_distance
from tests.support import to_multiset, get_executed_plan


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where a third of the keys are "hot", a third are null, and some values are null."""
    return spark.range(num_rows).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 101) END AS key",
        "xxhash64(id) AS at",
        "nullif(pmod(hash(id), 1000), id % 7) AS value",
    )


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Return a session with many shuffle partitions and AQE disabled, so they are not coalesced or split."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_max_partition_fraction(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("key", [["key"], []])
@pytest.mark.parametrize("copies", ["none", "few", "very many"])
def test_scan_matches_window_functions(large_spark, key, copies):
    unique_df = make_skewed_df(large_spark, 3000)
    input_df = {
        "none": unique_df,
        "few": unique_df.union(unique_df.filter("value % 5 = 0")),
        "very many": unique_df.withColumn(
            "_", expr("explode(sequence(1, IF(at = xxhash64(3L), 1500, 1)))")
        ).drop("_"),
    }[copies]
    value = col("value")
    window = Window.partitionBy(*key).orderBy("at")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)

    scan_exprs = {
        "most": max_before(value),
        "last": previous_row("value"),
        "next": next_row("value"),
    }
    expected_cols = [
        F.max(value).over(preceding),
        lag(struct(value)).over(window),
        lead(struct(value)).over(window),
    ]
    scanned_df = scan(input_df, key, "at", distinct=copies != "none", **scan_exprs)
    assert to_multiset(scanned_df) == to_multiset(unique_df.select("*", *expected_cols))

    running_sum_df = scan(
        input_df, key, "at", distinct=copies != "none", total=sum_before(value)
    )
    assert to_multiset(running_sum_df) == to_multiset(
        unique_df.select("*", zeroifnull(F.sum(value).over(preceding)))
    )


def test_scan_distributes_hot_keys_across_partitions(wide_spark):
    scanned_df = scan(
        make_skewed_df(wide_spark, 300_000), "key", "at", number=count_before()
    )
    assert get_max_partition_fraction(scanned_df.filter("number >= 0")) < 0.06


def test_salted_join_distributes_hot_keys_across_partitions(wide_spark):
    skewed_df = make_skewed_df(wide_spark, 300_000)
    lookup_df = skewed_df.groupBy("key").count().withColumnRenamed("count", "size")
    assert get_max_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.3
    assert get_max_partition_fraction(salted_join(skewed_df, lookup_df, "key")) < 0.06


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large_spark, how):
    skewed_df = make_skewed_df(large_spark, 900)
    lookup_df = large_spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("5", 4)], "key string, tag int"
    )
    hot_keys = HotKeys(skewed_df, "key")
    assert len(hot_keys.pieces) == 2
    assert to_multiset(hot_keys.join(skewed_df, lookup_df, how)) == to_multiset(
        skewed_df.join(lookup_df, "key", how)
    )


def test_mismatched_key_types_raise_type_error(spark):
    long_df = spark.range(3)
    int_df = spark.range(3).selectExpr("int(id) AS id")
    with pytest.raises(TypeError):
        salted_join(long_df, int_df, "id")
    with pytest.raises(TypeError):
        KeyFilter(int_df, "id").matching(long_df, "id")


def test_key_filter_broadcasts_only_within_threshold(large_spark):
    df = make_skewed_df(large_spark, 900).dropna(subset="key")
    for keys, expect_broadcast in (
        (["hot", "5"], True),
        (["hot", "5", "8", "absent"], False),
    ):
        key_filter = KeyFilter(large_spark.createDataFrame(keys, "string"), "value")
        assert (
            "Broadcast" in get_executed_plan(key_filter.matching(df, "key"))
        ) == expect_broadcast
        assert to_multiset(key_filter.matching(df, "key")) == to_multiset(
            df.filter(col("key").isin(keys))
        )
        assert to_multiset(key_filter.others(df, "key")) == to_multiset(
            df.filter(~col("key").isin(keys))
        )


def test_as_of_join_selects_highest_ranked_version_at_or_before_probe(either_spark):
    rng = random.Random(1)
    versions = [
        (rng.choice("aab"), rng.randrange(9), rank)
        for rank in rng.sample(range(999), 300)
    ]
    probes = [
        (rng.choice("aabc"), rng.randrange(-1, 9), probe_id) for probe_id in range(300)
    ]
    joined_df = as_of_join(
        either_spark.createDataFrame(probes * 2, "key string, at int, probe int"),
        either_spark.createDataFrame(versions, "key string, at int, rank int"),
        "key",
        "at",
        "rank",
        "probe",
    )
    assert to_multiset(joined_df.select("probe", "match.rank")) == Counter(
        (
            probe_id,
            max(
                (
                    rank
                    for version_key, valid_from, rank in versions
                    if version_key == key and valid_from <= as_of
                ),
                default=None,
            ),
        )
        for key, as_of, probe_id in probes
    )


@pytest.mark.parametrize("with_previous", [False, True])
def test_range_join_numbers_points_within_each_range(large_spark, with_previous):
    rng = random.Random(2)
    points = {"a": sorted(rng.sample(range(900), 400)), "b": [5], "c": []}
    bounds = [None, -1, 5, *range(0, 1000, 37)]
    ranges = [
        (range_id, rng.choice("aaabc"), rng.choice(bounds), rng.choice(bounds))
        for range_id in range(120)
    ]
    expected = Counter()
    for range_id, key, low, high in ranges:
        if low is None or (high is not None and high < low):
            continue
        in_range = [
            point
            for point in points[key]
            if point >= low and (high is None or point <= high)
        ]
        expected.update(
            (range_id, point, point_no) for point_no, point in enumerate(in_range, 1)
        )
        if with_previous:
            expected.update(
                (range_id, point, 0)
                for point in [point for point in points[key] if point < low][-1:]
            )
    joined_df = range_join(
        large_spark.createDataFrame(
            ranges, "number int, key string, low int, high int"
        ),
        large_spark.createDataFrame(
            [(key, point) for key in points for point in points[key]],
            "key string, at int",
        ),
        "key",
        "at",
        "low",
        "high",
        with_previous,
    )
    assert to_multiset(joined_df.select("number", "at", "point_no")) == expected


def test_range_join_returns_all_points_in_large_range(spark):
    ranges_df = spark.createDataFrame([(7, 299_000)], "low long, high long")
    joined_df = range_join(ranges_df, spark.range(300_000), [], "id", "low", "high")
    summary = joined_df.selectExpr(
        "count(*)", "count(DISTINCT id)", "every(point_no = id - 6)"
    ).first()
    assert tuple(summary) == (298_994, 298_994, True)


def test_window_join_bounds_are_inclusive_at_microsecond_precision(spark):
    timestamps = [
        minute * 60_000_000 + offset_us
        for minute in range(-12, 13)
        for offset_us in (-1, 0, 1)
    ]
    df = spark.createDataFrame(timestamps, "long")
    left_df, right_df = (
        df.selectExpr("'k' AS key", f"timestamp_micros(value) AS {name}")
        for name in "lr"
    )
    pairs_df = window_join(left_df, right_df, "key", "l", "r", timedelta(minutes=5))
    expected = Counter(
        (a, b) for a in timestamps for b in timestamps if abs(a - b) <= 300_000_000
    )
    assert to_multiset(pairs_df.select(unix_micros("l"), unix_micros("r"))) == expected


def test_connected_components_handles_long_chains_and_star_graphs(large_spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(500, 900)),
        (7000, 7000),
        (2001, 2000),
    ]
    expected = (
        dict.fromkeys(range(1, 100), 0)
        | dict.fromkeys([*range(501, 900), 999], 500)
        | {2001: 2000}
    )
    components_df = connected_components(
        large_spark.createDataFrame(edges * 2, "one int, other int")
    )
    assert to_multiset(components_df) == Counter(expected.items())


def test_one_edit_pairs_matches_brute_force(either_spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product("a\0😀", repeat=length)
    ]
    rows = [(row_id, "x", word) for row_id, word in enumerate(words)] + [
        (900, "y", "a"),
        (901, "z", "a"),
    ]
    expected = Counter(
        (a[0], b[0])
        for a, b in itertools.combinations(rows, 2)
        if a[1] == b[1] and edit_distance(a[2], b[2]) == 1
    )
    # This Thue-Morse string and its complement differ at every position but collide under polynomial hashing mod 2**64.
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    rows += [
        (902, "y", thue_morse),
        (903, "y", thue_morse.translate(str.maketrans("ab", "ba"))),
    ]
    df = either_spark.createDataFrame(rows, "id int, block string, text string")
    pairs_df = one_edit_pairs(df, "id", ["block"], "text")
    assert to_multiset(pairs_df.selectExpr("a.id AS a", "b.id AS b")) == expected


def test_fingerprint_ignores_row_order_but_not_null_position(spark):
    def fingerprint_rows(*rows):
        return fingerprint(spark.createDataFrame(rows, "a string, b string"))

    assert (
        fingerprint_rows(("x", None), ("y", "z"))
        == fingerprint_rows(("y", "z"), ("x", None))
        != fingerprint_rows((None, "x"), ("y", "z"))
    )


def test_fill_defaults_fills_selected_string_and_numeric_columns(spark):
    nulls_df = spark.createDataFrame(
        [(None,) * 5], "text string, small int, big long, real double, day date"
    )
    assert tuple(fill_defaults(nulls_df, "UNSET", -1).first()) == (
        "UNSET",
        -1,
        -1,
        -1.0,
        None,
    )
    assert tuple(fill_defaults(nulls_df, "UNSET", -1, ["big"]).first()) == (
        None,
        None,
        -1,
        None,
        None,
    )
