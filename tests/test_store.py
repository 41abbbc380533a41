"""Tests for the table store and the shared staging directory."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnull

from rollbook.operators.skew import KeyFilter
from rollbook.sinks.store import Store, Table
from rollbook.workspace import row_bound, get_shared_root, stage, staging_scope
from tests.support import to_multiset, get_executed_plan

SCORES_TABLE = Table("scores", ("key",))


def scores(spark, scores_by_key: dict):
    return spark.createDataFrame(
        list(scores_by_key.items()), "key int, score int"
    ).coalesce(1)


def upsert(store: Store, scores_by_key: dict) -> None:
    with store.transaction() as transaction:
        transaction.write(
            SCORES_TABLE, scores(store.spark, scores_by_key), deleted=isnull("score")
        )
        transaction.write("history", scores(store.spark, scores_by_key))


def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    large_spark, tmp_path
):
    store, rng, expected = Store(large_spark, str(tmp_path)), random.Random(4), {}
    for _ in range(7):
        batch = {key: rng.choice([None, 1, 2, 3]) for key in rng.sample(range(10), 5)}
        upsert(store, batch)
        expected = {
            key: score for key, score in (expected | batch).items() if score is not None
        }
        assert sorted(store.read(SCORES_TABLE).collect()) == sorted(expected.items())
    reopened = Store(large_spark, str(tmp_path))
    assert (
        reopened.read("history").count()
        == reopened.snapshot().stored_rows("history")
        == 35
    )
    assert [part.rows for part in reopened.snapshot().tables["history"].parts] == [
        20,
        10,
        5,
    ]
    active_files = " ".join(
        reopened.read(SCORES_TABLE).inputFiles() + reopened.read("history").inputFiles()
    )
    assert reopened.unlisted_folders() and not any(
        folder in active_files for folder in reopened.unlisted_folders()
    )


def test_small_upsert_does_not_rewrite_or_shuffle_existing_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    initial_scores = dict.fromkeys(range(50), 0)
    upsert(store, initial_scores)
    upsert(store, {0: None, 1: 7, 99: 8})
    assert store.snapshot().stored_rows(SCORES_TABLE) == 53
    assert "LeftAnti" in get_executed_plan(store.read(SCORES_TABLE))
    assert (
        sorted(store.read(SCORES_TABLE).collect())
        == sorted((initial_scores | {1: 7, 99: 8}).items())[1:]
    )
    key_filter = KeyFilter(spark.createDataFrame([0, 1, 2], "int"), "value")
    assert sorted(store.snapshot().read(SCORES_TABLE, key_filter).collect()) == [
        (1, 7),
        (2, 0),
    ]


def test_small_appends_are_compacted_without_rewriting_bulk_load(large_spark, tmp_path):
    store = Store(large_spark, str(tmp_path))
    for size in (100, 1, 1, 1, 1):
        upsert(store, dict.fromkeys(range(size), 0))
    bulk_part, compacted_part = store.snapshot().tables["history"].parts
    assert (bulk_part.rows, compacted_part.rows) == (
        100,
        4,
    ) and "/0000000001-" in bulk_part.path


def test_purge_keeps_only_live_rows_and_deletes_only_own_directories(
    either_spark, tmp_path
):
    upsert(Store(either_spark, str(tmp_path)), dict.fromkeys(range(200), 0))
    (previous_run_dir,) = (tmp_path / SCORES_TABLE.name).iterdir()
    store = Store(either_spark, str(tmp_path))
    upsert(store, {0: None, 1: 7})
    live_rows = to_multiset(store.read(SCORES_TABLE))
    for _ in range(2):
        store.purge(SCORES_TABLE)
        assert (
            to_multiset(store.snapshot().versions(SCORES_TABLE).select("key", "score"))
            == to_multiset(store.read(SCORES_TABLE))
            == live_rows
        )
        assert store.snapshot().number == 3 and store.unlisted_folders() == [
            str(previous_run_dir)
        ]
    assert store.files_of(SCORES_TABLE).count() == 200 + 199


def test_log_table_cannot_overwrite_keyed_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    upsert(store, {1: 1})
    with pytest.raises(ValueError, match="another kind of table"):
        store.save(SCORES_TABLE.name, scores(spark, {2: 2}))
    assert store.read(SCORES_TABLE).collect() == [(1, 1)]


def test_views_reflect_latest_commit_and_snapshots_are_isolated(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    upsert(store, {1: 1})
    snapshot = store.snapshot()
    upsert(store, {1: 2})
    assert snapshot.read(SCORES_TABLE).first().score == 1
    lookup_df = spark.sql("SELECT score FROM scores WHERE key = 1")
    assert lookup_df.first().score == 2
    assert "EqualTo(key,1)" in get_executed_plan(lookup_df)


def test_failed_write_aborts_entire_transaction(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    upsert(store, {1: 1})
    with pytest.raises(
        Exception, match="disk on fire"
    ), store.transaction() as transaction:
        transaction.write(SCORES_TABLE, scores(spark, {1: 2}))
        transaction.write(
            "history",
            spark.range(1).selectExpr("int(raise_error('disk on fire')) AS key"),
        )
    assert (
        store.read(SCORES_TABLE).collect()
        == store.read("history").collect()
        == [(1, 1)]
    )


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.transaction() as transaction:
        transaction.write(SCORES_TABLE, scores(spark, {1: 1}))
        upsert(Store(spark, str(tmp_path)), {1: 2})
    assert store.read(SCORES_TABLE).collect() == [(1, 2)]


def test_write_partitions_overwrites_only_affected_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for scores_by_key in ({1: 10, 2: 20}, {2: 21, 3: 30}):
        with store.transaction() as transaction:
            transaction.write_partitions(
                "archive", scores(spark, scores_by_key), {"folder": col("key")}
            )
    assert sorted(store.read("archive").collect()) == [(1, 10), (2, 21), (3, 30)]


def test_staging_scope_uses_shared_directory_and_cleans_up_only_own_data(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = stage(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with staging_scope():
        assert row_bound(stage(spark.range(5))) == 5
        assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert set(shared_dir.iterdir()) == paths_before and unscoped_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
