"""Tests that loads and view refreshes avoid unnecessary shuffles and write amplification."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook import settings
from rollbook.operators.skew import KeyFilter
from rollbook.operators.tables import distinct_rows
from rollbook.plans.service.drills import source_loads_to_profiles
from rollbook.service import ProfileService
from rollbook.sinks.store import Store, Table
from rollbook.sources.tables import read_change_logs, read_input_topics
from rollbook.views import PROFILES, SERVING, refresh_views
from tests.made_up import REGISTRY, enrollment, profile, student, write_history
from tests.models import ReferenceService
from tests.support import to_multiset, get_executed_plan, records


def measure_shuffle_bytes(spark, action) -> int:
    """Run `action` and return the total shuffle bytes written by its Spark jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def make_roster(size: int) -> list[dict]:
    return [student(f"S{n}") for n in range(size)] + [
        enrollment(f"E{n}", f"S{n}") for n in range(size)
    ]


def get_compression_codecs(folder: Path) -> set[str]:
    footers = map(pq.read_metadata, folder.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_distinct_rows_keeps_different_rows_with_same_key(either_spark):
    values = [(n % 7 or None, n % 3 or None) for n in range(50)] + [(8, 1), (9, None)]
    df = either_spark.createDataFrame(values, "seq int, value int")
    assert to_multiset(distinct_rows(df, "seq")) == dict.fromkeys(values, 1)


def test_distinct_rows_does_not_shuffle_unique_rows(spark):
    df = spark.range(5050).selectExpr(
        "id % 5000 AS seq", "sha2(string(id % 5000), 512) AS value"
    )
    baseline_bytes = measure_shuffle_bytes(spark, df.distinct().collect)
    assert (
        measure_shuffle_bytes(spark, lambda: distinct_rows(df, "seq").collect())
        < baseline_bytes / 4
    )


def test_topics_deliveries_and_views_use_zstd_compression(spark, tmp_path):
    source_loads_to_profiles(
        spark, write_history(tmp_path / "in", make_roster(3)), str(tmp_path / "out")
    )
    assert get_compression_codecs(tmp_path / "out") == {"ZSTD"}


def test_refresh_returns_full_before_and_after_profiles_without_recomputing_join(
    spark, tmp_path
):
    ann = student("S1", 1)
    bob = student("S2", 1)
    renamed = student("S1", 2, first_name="New")
    initial = [
        enrollment(f"E{n}", student_id, 1)
        for n, student_id in enumerate(["S1", "S1", "S2", "X", "X", "S2"])
    ]
    reassigned = {
        n: enrollment(f"E{n}", student_id, 2)
        for n, student_id in enumerate(["S2", "X", "S1", "Y"], start=1)
    }
    logs = read_change_logs(
        spark,
        write_history(tmp_path, [ann, bob, *initial, renamed, *reassigned.values()]),
    )
    store = Store(spark, str(tmp_path / "out"))
    with store.transaction() as transaction:
        refresh_views(*(log.filter("arrival.seq < 8") for log in logs), transaction)
    with store.transaction() as transaction:
        changes_df = refresh_views(
            *(log.filter("arrival.seq >= 8") for log in logs), transaction
        )
        assert "Join" not in get_executed_plan(changes_df)
        assert [
            tuple(row.values()) for row in records(changes_df.orderBy("enrollment_id"))
        ] == [
            ("E0", profile(ann, initial[0]), profile(renamed, initial[0])),
            ("E1", profile(ann, initial[1]), profile(bob, reassigned[1])),
            ("E2", profile(bob, initial[2]), None),
            ("E3", None, profile(renamed, reassigned[3])),
        ]


@pytest.fixture
def write_once_store(spark, tmp_path):
    """Return a store with small buckets that raises if a write is discarded and redone."""

    class WriteOnceStore(Store):
        def discard(self, part):
            raise AssertionError(f"{part} was written only to be written again")

    session = spark.newSession()
    session.conf.set(settings.BUCKET_ROWS.name, 10)
    return WriteOnceStore(session, str(tmp_path / "out"))


def test_large_refresh_writes_each_view_once(write_once_store, tmp_path):
    store = write_once_store
    history = make_roster(100)
    with store.transaction() as transaction:
        refresh_views(
            *read_change_logs(store.spark, write_history(tmp_path, history)),
            transaction,
        )
    assert to_multiset(store.read(PROFILES)) == to_multiset(
        list(ReferenceService(history).profiles.values())
    )


@pytest.mark.parametrize("spread_by", ["key", "value"])
def test_lookup_after_clustered_write_works_for_any_input_partitioning(
    write_once_store, spread_by
):
    store = write_once_store
    table = Table("numbers", ("key",))
    df = (
        store.spark.range(100)
        .selectExpr("id AS key", "id % 2 AS value")
        .repartition(8, spread_by)
    )
    with store.transaction() as transaction:
        transaction.write(table, df, at_most=100, clustered=True)
    result_df = store.snapshot().read(table, KeyFilter(store.spark.range(7, 8), "id"))
    assert result_df.collect() == [(7, 1)] and to_multiset(
        store.read(table)
    ) == to_multiset(df)
    assert len(result_df.inputFiles()) <= (1 if spread_by == "key" else 2)


def test_large_message_batch_writes_each_view_once_with_one_file_per_bucket(
    write_once_store, tmp_path
):
    store = write_once_store
    history = make_roster(100)
    store.spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    ProfileService(store, REGISTRY).load(
        read_input_topics(store.spark, write_history(tmp_path, history))
    )
    assert to_multiset(store.read(PROFILES)) == to_multiset(
        list(ReferenceService(history).profiles.values())
    )
    for table in ("students", "student_enrollments", PROFILES, SERVING):
        bucket_dirs = [Path(path).parent for path in store.read(table).inputFiles()]
        assert len(bucket_dirs) == len(set(bucket_dirs)) > 8
