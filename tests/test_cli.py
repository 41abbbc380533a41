"""Tests for the CLI and for conversion to and from Kafka records."""

import pytest

from rollbook.cli import main
from rollbook.sinks.kafka import to_kafka_records
from rollbook.sources.kafka import from_kafka_records, build_source_options
from rollbook.sources.tables import read_input_topics
from tests.support import JOBS, assert_tables_equal


def test_generate_serve_and_query(spark, tmp_path):
    data_dir, out_dir, result_dir = (
        str(tmp_path / name) for name in ("data", "out", "result")
    )
    main(["generate", data_dir, "--students", "40"], spark)
    main(["serve", "--data-dir", data_dir, "--out-dir", out_dir], spark)
    query = """SELECT (SELECT count(school_id) FROM student_profiles) AS profiles,
                      (SELECT count(msg_value) FROM student_profiles_log) AS messages,
                      (SELECT count(*) FROM students_dlq_log) AS dead_letters"""
    main(["sql", out_dir, query, "--result", result_dir], spark.newSession())
    assert spark.read.parquet(result_dir).collect() == [(40, 40, 0)]


def test_recovers_json_from_producer_without_schema_registry(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    result_dir = str(tmp_path / "result")
    main(["generate", data_dir, "--students", "5", "--students-only", "--json"], spark)
    main(
        ["run", "dead_letter_recovery", "--data-dir", data_dir, "--result", result_dir],
        spark,
    )
    assert spark.read.parquet(result_dir).groupBy(
        "topic", "recovered"
    ).count().collect() == [("students", True, 5)]


def test_job_parameters_are_exposed_as_cli_options(spark, supplied_dir, capsys):
    main(
        ["run", "serving_first_rows", "--data-dir", supplied_dir, "--count", "3"], spark
    )
    assert capsys.readouterr().out.count("|STU") == 3


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_kafka_records_map_to_messages(spark, awkward_dir):
    messages_df = read_input_topics(spark, awkward_dir)
    kafka_df = messages_df.selectExpr(
        "msg_key AS key",
        "msg_value AS value",
        "concat('prod.', topic) AS topic",
        "partition_no AS partition",
        "log_offset AS offset",
        "arrived_at AS timestamp",
    )
    topic_mapping = {
        f"prod.{topic}": topic for topic in ("students", "student-enrollments")
    }
    assert_tables_equal(from_kafka_records(kafka_df, topic_mapping), messages_df)


def test_kafka_source_defaults_to_read_committed_and_bounded_batches_and_accepts_overrides(
    spark,
):
    options = build_source_options(
        spark, "broker", ["a", "b"], {"startingOffsets": "latest"}
    )
    assert (options["subscribe"], options["startingOffsets"]) == ("a,b", "latest")
    assert (
        options["kafka.isolation.level"] == "read_committed"
        and options["maxOffsetsPerTrigger"] > 0
    )


def test_kafka_records_are_ordered_by_offset_within_each_key(spark):
    messages_df = spark.range(300).selectExpr(
        "-id AS log_offset", "id % 3 AS msg_key", "-id AS msg_value"
    )
    kafka_records = to_kafka_records(messages_df).collect()
    assert [record.value for record in kafka_records if record.key == 0] == list(
        range(-297, 1, 3)
    )
