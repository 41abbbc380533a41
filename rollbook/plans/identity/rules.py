"""Deterministic, rule-based student matching on names, birth dates and state ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by

from rollbook.functions.dates import parse_date
from rollbook.functions.text import normalize_name, null_if_blank
from rollbook.model import STUDENT
from rollbook.operators.graph import connected_components
from rollbook.operators.similarity import one_edit_pairs
from rollbook.operators.skew import HotKeys, salted_join
from rollbook.operators.tables import VERSION_SQL, get_latest_records
from rollbook.sources.tables import read_changes
from rollbook.workspace import stage

_IDENTITY_FIELDS = ["born", "last", "first"]

# Students with the same name and birth date are paired in tiles of about this size to spread the work across tasks.
_STUDENTS_PER_TILE = 256


def _read_normalized_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest student records and normalize the match fields, setting blank or invalid values to null."""
    return get_latest_records(
        read_changes(spark, data_dir, STUDENT).drop("grade_level"), STUDENT.key
    ).select(
        STUDENT.key,
        null_if_blank("state_student_id").alias("state"),
        parse_date("date_of_birth").cast("string").alias("born"),
        normalize_name("last_name").alias("last"),
        normalize_name("first_name").alias("first"),
        expr(VERSION_SQL).alias("version"),
    )


def duplicate_student_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student pairs with the same birth date and last name, and first names within an edit distance of 1.

    Fuzzy matching runs on distinct spellings before they are expanded to student pairs,
    so the cost scales with the number of matching pairs.
    """
    students = stage(
        _read_normalized_students(spark, data_dir)
        .drop("version")
        .dropna(subset=_IDENTITY_FIELDS)
    )
    spellings = students.groupBy(*_IDENTITY_FIELDS).agg(
        F.min(STUDENT.key).alias("spelling"), count("*").alias("size")
    )
    fuzzy_matches = one_edit_pairs(spellings, "spelling", ["born", "last"], "first")
    matches = fuzzy_matches.selectExpr(
        "a.born", "a.last", "a.first", "b.first AS other", "b.size", "1 AS name_edits"
    ).union(
        spellings.filter("size > 1").selectExpr(*_IDENTITY_FIELDS, "first", "size", "0")
    )

    hot_keys = HotKeys(students, _IDENTITY_FIELDS)
    tile_count_sql = f"(size DIV {_STUDENTS_PER_TILE} + 1)"
    left = hot_keys.join(students, matches).selectExpr(
        "born",
        "last",
        "other AS first",
        f"explode(sequence(0, {tile_count_sql} - 1)) AS tile",
        "name_edits",
        "student_id AS a",
        "state AS a_state",
    )
    right = hot_keys.join(
        students, spellings.filter(f"size >= {_STUDENTS_PER_TILE}"), "left"
    ).selectExpr(
        *_IDENTITY_FIELDS,
        f"coalesce(pmod(hash(student_id), {tile_count_sql}), 0) AS tile",
        "student_id AS b",
        "state AS b_state",
    )
    return (
        left.join(right, [*_IDENTITY_FIELDS, "tile"])
        .filter("name_edits = 1 OR a < b")
        .selectExpr(
            "least(a, b) AS student_id_a",
            "greatest(a, b) AS student_id_b",
            "name_edits",
            "a_state = b_state AS same_state_id",
        )
    )


def student_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster student ids that refer to the same person and select the latest record as the survivor.

    Students are linked if they share a state id, or a birth date and both names. Clusters are the
    connected components of the resulting graph.
    """
    students = stage(_read_normalized_students(spark, data_dir))
    edges = _link_to_min_id(students, ["state"]).union(
        _link_to_min_id(students, _IDENTITY_FIELDS)
    )
    components = connected_components(edges).withColumnRenamed("node", STUDENT.key)
    members = students.join(components, STUDENT.key, "left").selectExpr(
        STUDENT.key, "coalesce(component, student_id) AS cluster_id", "version"
    )
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        max_by(STUDENT.key, "version").alias("survivor_id"),
    )
    clustered_students = salted_join(
        members,
        clusters,
        "cluster_id",
        like=components.selectExpr("component AS cluster_id"),
    )
    return clustered_students.select(
        STUDENT.key, "cluster_id", "cluster_size", "survivor_id"
    )


def _link_to_min_id(students: DataFrame, match_fields: list[str]) -> DataFrame:
    """Link each student to the minimum id with the same `match_fields`, giving one edge per student, not per pair."""
    valid_students = students.select(STUDENT.key, *match_fields).dropna()
    groups = valid_students.groupBy(*match_fields).agg(
        F.min(STUDENT.key).alias("first_id"), count("*").alias("size")
    )
    return salted_join(valid_students, groups.filter("size > 1"), match_fields).select(
        STUDENT.key, "first_id"
    )
