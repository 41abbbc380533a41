"""Tests that compare sketches with exact results and trained models with held-out ground truth."""

import random
import string
from datetime import date, timedelta

import pytest

from rollbook.plans.identity.match_model import (
    WEIGHTS_TABLE,
    generate_candidate_pairs,
    student_match_model,
)
from rollbook.plans.identity.rules import duplicate_student_pairs
from rollbook.plans.quality import sql
from rollbook.plans.quality.sketches import (
    STUDENT_SKETCHES,
    approx_arrival_lag,
    approx_distinct_students,
    approx_hot_keys,
    estimate_distinct_students,
)
from rollbook.plans.schools.exit_risk import METRICS_TABLE, enrollment_exit_risk
from rollbook.plans.schools.sql import EARLY_EXITS
from rollbook.sinks.store import Store
from tests.made_up import (
    START_TIME,
    EdgeCaseData,
    enrollment,
    student,
    write_history,
    write_tables,
)
from tests.support import assert_tables_equal, to_multiset, records, run_sql


def test_distinct_student_estimates_are_within_five_percent(inputs, tmp_path):
    spark, data_dir = inputs
    exact = {
        row[:3]: row[3]
        for row in to_multiset(run_sql(sql.EXACT_DISTINCT_STUDENTS, data_dir))
    }
    estimated = {
        row[:3]: row[3]
        for row in to_multiset(approx_distinct_students(spark, data_dir, str(tmp_path)))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)

    august_rows = estimate_distinct_students(
        Store(spark, str(tmp_path)).read(STUDENT_SKETCHES), "2025-08", "2025-08"
    ).collect()
    assert august_rows and all(
        estimated[district, "2025-08", row_count] == estimate
        for district, row_count, estimate in august_rows
    )


def test_lag_quantiles_are_within_rank_tolerance(inputs):
    exact = {
        row["district_id"]: row["lags"]
        for row in records(run_sql(sql.SORTED_ARRIVAL_LAGS, inputs[1]))
    }
    for row in records(approx_arrival_lag(*inputs)):
        lags = exact.pop(row["district_id"])
        assert (row["records"], row["max_lag_ms"]) == (len(lags), lags[-1])
        for percentile in (50, 90, 99):
            target_rank, tolerance = percentile / 100 * len(lags), 0.002 * len(lags) + 1
            assert row[f"p{percentile}_ms"] in [
                lag
                for rank, lag in enumerate(lags, 1)
                if abs(rank - target_rank) <= tolerance
            ]
    assert not exact


def test_lag_exceeding_double_precision_is_exact(spark, tmp_path):
    nanoseconds = 1_750_000_000_123_456_789
    (row,) = approx_arrival_lag(
        spark, write_history(tmp_path, [enrollment("E1", "S1", nanoseconds)])
    ).collect()
    assert set(row[2:]) == {int(START_TIME.timestamp()) * 1000 - nanoseconds}


def test_detects_all_hot_keys_and_excludes_rare_keys(inputs):
    hot_keys = {row[:2]: row[2:] for row in to_multiset(approx_hot_keys(*inputs))}
    for column, value, count, total in to_multiset(
        run_sql(sql.EXACT_KEY_COUNTS, inputs[1])
    ):
        if (column, value) in hot_keys:
            assert count >= 0.005 * total
            assert hot_keys.pop((column, value)) == (
                pytest.approx(count, abs=0.005 * total),
                total,
            )
        else:
            assert count < 0.01 * total
    assert not hot_keys


def test_exit_risk_ranks_next_year_exits_and_is_deterministic(
    spark, supplied_dir, tmp_path
):
    scores_df = enrollment_exit_risk(spark, supplied_dir, str(tmp_path))
    assert_tables_equal(scores_df.drop("risk"), run_sql(EARLY_EXITS, supplied_dir))
    positives, negatives = (
        [row.risk for row in scores_df.collect() if row.left_early == label]
        for label in (True, False)
    )
    auc = (
        sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        / len(positives)
        / len(negatives)
    )
    assert auc > 0.65
    assert Store(spark, str(tmp_path)).read(
        METRICS_TABLE
    ).first().roc_auc == pytest.approx(auc)
    assert_tables_equal(enrollment_exit_risk(spark, supplied_dir), scores_df)


def test_exit_risk_has_no_label_leakage_from_scored_year(spark, tmp_path):
    generator = EdgeCaseData(seed=6)
    students = [generator.student() for _ in range(200)]
    enrollments = [
        generator.enrollment() | {"enrollment_id": f"E{i}"} for i in range(300)
    ]
    early_exit = {
        "enrollment_status": "INACTIVE",
        "exit_date": "2025-10-01",
        "updated_at": 9,
    }
    relabeled = [
        row | early_exit if row["school_year"] == "2025-2026" else row
        for row in enrollments
    ]
    baseline_df, all_exited_df = (
        enrollment_exit_risk(
            spark, write_history(tmp_path / name, students + rows)
        ).drop("left_early")
        for name, rows in (("as_is", enrollments), ("all_left", relabeled))
    )
    assert_tables_equal(all_exited_df, baseline_df)
    assert (
        baseline_df.count() == baseline_df.filter("risk BETWEEN 0 AND 1").count() > 50
    )


def make_roster_with_duplicates(num_students: int) -> tuple[list[dict], set]:
    """Return a synthetic roster with twins and duplicates with data entry errors, plus the true duplicate pairs."""
    rng = random.Random(7)

    def make_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 8)))

    first_names = [make_word() for _ in range(300)]
    last_names = [make_word() for _ in range(1200)]
    roster, true_pairs = [], set()
    for i in range(num_students):
        birth_date = date(2008, 1, 1) + timedelta(days=rng.randrange(4000))
        first_name = rng.choice(first_names)
        last_name = rng.choice(last_names)
        record = student(f"A{i}", first_name=first_name, last_name=last_name)
        record |= {"date_of_birth": str(birth_date), "state_student_id": make_word()}
        roster.append(record)
        entry_errors = [
            {},
            {"first_name": "x" + first_name[1:]},
            {"first_name": f"{first_name} {make_word()}"},
            {"last_name": last_name[1:].upper()},
            {"date_of_birth": birth_date.strftime("%m/%d/%Y")},
        ]
        if i % 5 == 0:
            state_id_override = {
                "state_student_id": rng.choice(
                    [record["state_student_id"], None, make_word()]
                )
            }
            roster.append(
                record
                | {"student_id": f"B{i}"}
                | state_id_override
                | rng.choice(entry_errors)
            )
            true_pairs.add((f"A{i}", f"B{i}"))
        elif i % 41 == 0:
            roster.append(
                record
                | {
                    "student_id": f"T{i}",
                    "first_name": make_word(),
                    "state_student_id": make_word(),
                }
            )
    return roster, true_pairs


def test_match_model_finds_duplicates_missed_by_rules_without_matching_twins(
    spark, tmp_path
):
    roster, true_pairs = make_roster_with_duplicates(3000)
    matches_df = student_match_model(
        spark, write_history(tmp_path, roster), str(tmp_path / "out")
    ).filter("is_match")
    predicted = {
        (row.student_id_a, row.student_id_b): row.found_by_rules
        for row in matches_df.collect()
    }
    true_positives = true_pairs & predicted.keys()
    assert len(true_positives) > 0.98 * len(predicted) and len(
        true_positives
    ) > 0.98 * len(true_pairs)
    assert sum(not predicted[pair] for pair in true_positives) > 0.3 * len(true_pairs)
    weights_df = Store(spark, str(tmp_path / "out")).read(WEIGHTS_TABLE)
    weights = {(row.field, row.level): row.weight for row in weights_df.collect()}
    assert (
        weights["last", "same"]
        > weights["first", "same"]
        > 0
        > weights["first", "different"]
    )


def test_duplicate_pair_is_scored_when_student_has_twin(spark, tmp_path):
    roster, true_pairs = make_roster_with_duplicates(3000)
    for record in [record for record in roster if record["student_id"].startswith("A")][
        1:1500:5
    ]:
        student_id = record["student_id"]
        first_name = record["first_name"]
        roster.append(
            record
            | {
                "student_id": f"U{student_id}",
                "first_name": first_name[::-1],
                "state_student_id": student_id,
            }
        )
        roster.append(
            record
            | {
                "student_id": f"D{student_id}",
                "first_name": f"{first_name} jo",
                "state_student_id": None,
            }
        )
        true_pairs.add((student_id, f"D{student_id}"))
    scored_df = student_match_model(spark, write_history(tmp_path, roster))
    assert (
        true_pairs
        <= to_multiset(scored_df.select("student_id_a", "student_id_b")).keys()
    )


def test_multi_tile_block_generates_each_candidate_pair_once(spark):
    fields = (
        "'ann' AS first",
        "'lee' AS last",
        "string(id % 50) AS born",
        "string(id DIV 2) AS state",
    )
    pairs_df = generate_candidate_pairs(
        spark.range(1100).selectExpr("string(id) AS student_id", *fields)
    )
    counts = pairs_df.selectExpr(
        "count(*)", "count(DISTINCT a.student_id, b.student_id)"
    ).first()
    assert set(counts) == {1100 * 1099 // 2}


def test_match_model_handles_edge_case_records(large_spark, awkward_dir):
    pairs_df = student_match_model(large_spark, awkward_dir)
    valid_df = pairs_df.filter(
        "student_id_a < student_id_b AND match_probability BETWEEN 0 AND 1"
    )
    assert (
        valid_df.dropDuplicates(["student_id_a", "student_id_b"]).count()
        == pairs_df.count()
        > 0
    )


def test_duplicate_ids_form_one_cluster_without_all_pairs_comparison(spark, tmp_path):
    roster, _ = make_roster_with_duplicates(1000)
    roster += [roster[0] | {"student_id": f"C{i}"} for i in range(20)]
    matches = (
        student_match_model(spark, write_history(tmp_path, roster))
        .filter("student_id_b LIKE 'C%'")
        .collect()
    )
    assert len(matches) == 20 and {row.cluster_id for row in matches} == {"A0"}


def test_large_block_of_similar_names_yields_all_pairs(spark, tmp_path):
    names = ["Ann"] * 600 + ["Anna"] * 300
    roster = [
        student(f"S{i}", first_name=name, date_of_birth="2015-01-01")
        for i, name in enumerate(names)
    ]
    pairs_df = duplicate_student_pairs(spark, write_history(tmp_path, roster))
    counts = pairs_df.selectExpr(
        "count(*)", "count(DISTINCT student_id_a, student_id_b)", "sum(name_edits)"
    ).first()
    assert tuple(counts) == (900 * 899 // 2, 900 * 899 // 2, 600 * 300)


@pytest.mark.parametrize(
    "job",
    [
        approx_distinct_students,
        approx_arrival_lag,
        approx_hot_keys,
        enrollment_exit_risk,
        student_match_model,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []
