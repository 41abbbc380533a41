"""Unsupervised probabilistic record linkage based on Fellegi and Sunter (1969).

Each field of a record pair is classified as same, close, different or missing. A comparison level's weight is
log2(m / u), where m is its probability among true matches and u is its probability among random pairs.
"""

import math
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    exists,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    trim,
    when,
    xxhash64,
)

from rollbook.functions.dates import parse_date
from rollbook.functions.text import normalize_name, null_if_blank, within_one_edit
from rollbook.model import STUDENT
from rollbook.operators.graph import connected_components
from rollbook.operators.skew import salted_join
from rollbook.operators.timeline import previous_row, scan
from rollbook.sinks.store import Store
from rollbook.sources.tables import read_current_records
from rollbook.workspace import stage

WEIGHTS_TABLE = "match-weights"
MATCHES_TABLE = "student-matches"

COMPARISON_FIELDS = ["first", "last", "born", "state"]
COMPARISON_LEVELS = ["same", "close", "different"]

# Two students form a candidate pair if they agree on every field of at least one blocking key.
BLOCKING_KEYS = (["state"], ["last", "born"], ["first", "born"], ["first", "last"])

_RECORDS_PER_TILE = 512

# Sentinel values that source systems use for an unknown birth date.
PLACEHOLDER_BIRTH_DATES = ("1900-01-01", "9999-12-31")

PatternCounts = dict[tuple[str | None, ...], int]


def student_match_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = 0.9,
    listed_from: float = 0.001,
) -> DataFrame:
    """Fit match weights for names, birth dates and state ids, then score candidate student pairs.

    Unlike the deterministic rules, the model can match a pair despite a changed last name or a mistyped birth date.
    `found_by_rules` is false for pairs that the rules miss. All candidates are scored, and the output includes those
    that match the rules or have a probability of at least `listed_from` (or `threshold`, if lower). A match's
    `cluster_id` is the minimum student id in its connected component. Weights are written to `match-weights`.
    """
    store = Store(spark, out_dir)
    students = read_current_records(
        spark,
        data_dir,
        STUDENT,
        ["state_student_id", "first_name", "last_name", "date_of_birth"],
    )
    with store.transaction(afresh=True) as transaction:
        records = stage(normalize_students(students))
        # Most candidates share only a name and are needed only for counts, so recomputing is cheaper than staging.
        comparisons = compare_pairs(generate_candidate_pairs(records))
        model = MatchModel.fit(records, comparisons)
        transaction.write(WEIGHTS_TABLE, model.as_table(spark))
        probability = col("match_probability")
        scored_pairs = model.score(comparisons).filter(
            col("found_by_rules") | (probability >= min(listed_from, threshold))
        )
        scored_pairs = stage(
            scored_pairs.withColumn("is_match", probability >= threshold)
        )
        transaction.write(MATCHES_TABLE, _with_cluster_ids(scored_pairs))
    return store.read(MATCHES_TABLE)


def _with_cluster_ids(scored_pairs: DataFrame) -> DataFrame:
    components = connected_components(
        scored_pairs.filter("is_match").select("student_id_a", "student_id_b")
    )
    labelled_pairs = scored_pairs.join(
        components, col("student_id_b") == col("node"), "left"
    )
    return labelled_pairs.selectExpr(
        *scored_pairs.columns, "IF(is_match, component, NULL) AS cluster_id"
    )


def normalize_students(students: DataFrame) -> DataFrame:
    """Normalize the comparison fields. Birth dates may be space-padded, include a time or use MM/DD/YYYY format."""
    year_first_date = regexp_replace(
        trim("date_of_birth"), r"\A(\d\d?)/(\d\d?)/(\d{4})\z", "$3-$1-$2"
    )
    birth_date = (
        regexp_extract(year_first_date, r"\A(\d{4}-\d\d?-\d\d?)(T.*)?\z", 1)
        .try_cast("date")
        .cast("string")
    )
    return students.select(
        STUDENT.key,
        normalize_name("first_name").alias("first"),
        normalize_name("last_name").alias("last"),
        when(~birth_date.isin(*PLACEHOLDER_BIRTH_DATES), birth_date).alias("born"),
        null_if_blank("state_student_id").alias("state"),
        parse_date("date_of_birth").cast("string").alias("born_by_rules"),
    )


def generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Return the unique pairs of distinct records that share a blocking key, as structs `a` and `b`.

    Identical records are first deduplicated to the one with the minimum id, and each duplicate is paired only with
    that representative. Large blocks are split into tiles across tasks to avoid skew without truncating any block.
    """
    fields = [name for name in records.columns if name != STUDENT.key]
    block_hashes = (
        when(concat(*key).isNotNull(), xxhash64(lit(i), *key))
        for i, key in enumerate(BLOCKING_KEYS)
    )
    block_hashes = array(*block_hashes)
    records = records.filter(exists(block_hashes, isnotnull)).select(
        STUDENT.key, struct(*fields).alias("record")
    )
    distinct_records = stage(
        records.groupBy("record").agg(F.min(STUDENT.key).alias("first_id"))
    )
    duplicates = salted_join(records, distinct_records, "record").filter(
        "student_id != first_id"
    )
    duplicates = duplicates.selectExpr(
        "struct(first_id AS student_id, record.*) AS a",
        "struct(student_id, record.*) AS b",
    )

    members = distinct_records.selectExpr("first_id AS student_id", "record.*")
    members = members.select(
        struct("*").alias("member"), posexplode(block_hashes).alias("kind", "block")
    ).dropna()
    block_sizes = members.groupBy("block").count().filter("count > 1")
    members = stage(
        salted_join(members, block_sizes, "block").withColumn(
            "tiles", ceil(col("count") / _RECORDS_PER_TILE)
        )
    )
    tile_sql = "pmod(hash(member.student_id), tiles)"
    all_tiles_sql = "explode(sequence(0, tiles - 1))"
    left = members.selectExpr(
        "block",
        "kind",
        f"{tile_sql} AS row",
        f"{all_tiles_sql} AS column",
        "member AS a",
    )
    right = members.selectExpr(
        "block", f"{all_tiles_sql} AS row", f"{tile_sql} AS column", "member AS b"
    )
    key_matches = (
        expr(" AND ".join(f"a.{name} = b.{name}" for name in key))
        for key in BLOCKING_KEYS
    )
    is_first_matching_key = col("kind") == coalesce(
        *(when(is_match, i) for i, is_match in enumerate(key_matches))
    )
    pairs = (
        left.join(right, ["block", "row", "column"])
        .filter("a.student_id < b.student_id")
        .filter(is_first_matching_key)
    )
    return pairs.select("a", "b").union(duplicates)


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Compute each pair's comparison level per field. The level is null if either value is missing."""
    is_rule_match = expr("a.state = b.state") | (
        expr("a.born_by_rules = b.born_by_rules AND a.last = b.last")
        & within_one_edit(col("a.first"), col("b.first"))
    )
    return pairs.select(
        least("a.student_id", "b.student_id").alias("student_id_a"),
        greatest("a.student_id", "b.student_id").alias("student_id_b"),
        *(_level(field).alias(f"{field}_level") for field in COMPARISON_FIELDS),
        coalesce(is_rule_match, lit(False)).alias("found_by_rules"),
    )


def _level(field: str) -> Column:
    a, b = col(f"a.{field}"), col(f"b.{field}")
    is_close = within_one_edit(a, b)
    if field == "born":
        is_close |= a == regexp_replace(b, r"-(\d\d)-(\d\d)", "-$2-$1")
    elif field != "state":
        is_close |= a.startswith(concat(b, lit(" "))) | b.startswith(
            concat(a, lit(" "))
        )
    return when(a == b, "same").when(is_close, "close").when(a != b, "different")


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter parameters: m and u probabilities per field and level, and the prior odds of a match."""

    m: dict[str, dict[str, float]]
    u: dict[str, dict[str, float]]
    prior_odds: float

    @classmethod
    def fit(cls, records: DataFrame, comparisons: DataFrame) -> "MatchModel":
        """Fit the model on the driver after Spark aggregates the pairs into at most 256 comparison pattern counts."""
        pattern_counts = _count_patterns(comparisons)
        m = {
            field: _estimate_level_probabilities(
                _select_confident_matches(pattern_counts, field), field
            )
            for field in COMPARISON_FIELDS
        }
        u = _estimate_u_probabilities(records)

        student_count = records.count()
        total_pairs = max(student_count * (student_count - 1) / 2, 1)
        initial_model = cls(m, u, 1.0)
        likelihood_ratios = [
            (initial_model._likelihood_ratio(pattern), count)
            for pattern, count in pattern_counts.items()
        ]
        # Estimate the number of true matches by expectation-maximisation, starting from the candidate count.
        expected_matches = float(sum(pattern_counts.values()))
        for _ in range(50):
            odds = (expected_matches + 1) / total_pairs
            expected_matches = sum(
                count * odds * ratio / (1 + odds * ratio)
                for ratio, count in likelihood_ratios
            )
        return cls(m, u, (expected_matches + 1) / total_pairs)

    def weight(self, field: str, level: str) -> float:
        return math.log2(self.m[field][level] / self.u[field][level])

    def score(self, comparisons: DataFrame) -> DataFrame:
        """Add `match_weight` (the log2 likelihood ratio) and `match_probability`. Missing fields have zero weight."""
        weight_terms = (
            when(col(f"{field}_level") == level, self.weight(field, level)).otherwise(
                0.0
            )
            for field in COMPARISON_FIELDS
            for level in COMPARISON_LEVELS
        )
        weighted_pairs = comparisons.withColumn("match_weight", sum(weight_terms))
        odds = F.pow(2.0, "match_weight") * self.prior_odds
        return weighted_pairs.withColumn("match_probability", odds / (1 + odds))

    def as_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            {
                "field": field,
                "level": level,
                "m": self.m[field][level],
                "u": self.u[field][level],
                "weight": self.weight(field, level),
                "prior_odds": self.prior_odds,
            }
            for field in COMPARISON_FIELDS
            for level in COMPARISON_LEVELS
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows))

    def _likelihood_ratio(self, pattern: tuple[str | None, ...]) -> float:
        return 2 ** sum(
            self.weight(field, level)
            for field, level in zip(COMPARISON_FIELDS, pattern, strict=True)
            if level
        )


def _count_patterns(comparisons: DataFrame) -> PatternCounts:
    counts = (
        comparisons.groupBy(*(f"{field}_level" for field in COMPARISON_FIELDS))
        .count()
        .collect()
    )
    return {tuple(row[:-1]): row[-1] for row in sorted(counts, key=str)}


def _select_confident_matches(
    pattern_counts: PatternCounts, field: str
) -> PatternCounts:
    """Select patterns that indicate a match on the other fields alone, to estimate the m probabilities of `field`.

    For the state id, both names and the birth date must agree. For any other field, the state id and at least
    one more field must agree, because a source may assign the same placeholder id to many students.
    """
    confident_counts = {}
    for pattern, count in pattern_counts.items():
        matching_fields = {
            name
            for name, level in zip(COMPARISON_FIELDS, pattern, strict=True)
            if level == "same" and name != field
        }
        if len(matching_fields) == 3 or (
            "state" in matching_fields and len(matching_fields) == 2
        ):
            confident_counts[pattern] = count
    return confident_counts


def _estimate_level_probabilities(
    pattern_counts: PatternCounts, field: str
) -> dict[str, float]:
    """Estimate the probability of each level of a field, with additive smoothing of 0.5 to avoid zeros."""
    level_counts = Counter()
    for pattern, count in pattern_counts.items():
        level_counts[pattern[COMPARISON_FIELDS.index(field)]] += count
    total = sum(level_counts[level] + 0.5 for level in COMPARISON_LEVELS)
    return {level: (level_counts[level] + 0.5) / total for level in COMPARISON_LEVELS}


def _estimate_u_probabilities(records: DataFrame) -> dict[str, dict[str, float]]:
    """Estimate u from value frequencies for exact matches (too rare to sample) and from random pairs for close ones."""
    value_counts = (
        records.select(*COMPARISON_FIELDS)
        .unpivot([], None, "field", "value")
        .dropna()
        .groupBy("field", "value")
        .count()
    )
    exact_match_rate = expr(
        "(sum(double(count) * (count - 1)) + 1) / (pow(sum(count), 2) - sum(count) + 2)"
    )
    p_same_by_field = dict(
        value_counts.groupBy("field").agg(exact_match_rate).collect()
    )

    bucketed = records.withColumns(
        {"lot": pmod(F.hash(STUDENT.key), lit(256)), "draw": xxhash64(STUDENT.key)}
    )
    random_pairs = scan(
        bucketed, "lot", ["draw", STUDENT.key], a=previous_row(*records.columns)
    ).filter("a IS NOT NULL")
    pattern_counts = _count_patterns(
        compare_pairs(random_pairs.select("a", struct(*records.columns).alias("b")))
    )

    u_probabilities = {}
    for field in COMPARISON_FIELDS:
        observed_rates = _estimate_level_probabilities(pattern_counts, field)
        p_same = p_same_by_field.get(field, 0.5)
        close_fraction = observed_rates["close"] / (
            observed_rates["close"] + observed_rates["different"]
        )
        u_probabilities[field] = {
            "same": p_same,
            "close": (1 - p_same) * close_fraction,
            "different": (1 - p_same) * (1 - close_fraction),
        }
    return u_probabilities
