"""Incremental maintenance of materialized views from batch loads or streams of exported changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollbook.functions.dates import timestamp_literal
from rollbook.model import INPUT_ENTITIES, PROFILE, STUDENT, UNSET_TEXT
from rollbook.operators.skew import KeyFilter
from rollbook.operators.tables import get_latest_records
from rollbook.sinks.store import Store, Table, Transaction
from rollbook.sources.tables import (
    union_inputs,
    read_change_feed,
    read_change_logs,
    read_changes,
    split_feed,
)
from rollbook.streaming.replay import (
    CHANGE_ORDER,
    DEFAULT_BATCHES,
    Replay,
    build_time_slice_filters,
)
from rollbook.views import PROFILES, entity_table, merge_changes, refresh_views
from rollbook.workspace import stage

HEADCOUNTS = Table("school_headcounts", ("school_year", "school_id", "grade_level"))


def entity_tables_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert successive loads of changes into the student and enrollment tables, then replay the first load.

    The merge is idempotent: only records newer than the stored version are written, so the replay is a no-op.
    Returns the stored version of every record.
    """
    store = Store(spark, out_dir)
    logs = read_change_logs(spark, data_dir)
    load_filters = build_time_slice_filters(
        read_change_feed(spark, data_dir), "arrival.arrived_at", lambda _: loads
    ) or [lit(True)]
    for load_filter in (*load_filters, load_filters[0]):
        with store.transaction() as transaction:
            for entity, log in zip(INPUT_ENTITIES, logs, strict=True):
                merge_changes(log.filter(load_filter), entity, transaction)
    return union_inputs(
        lambda entity: store.read(entity.view).select(
            lit(entity.view).alias("table_name"),
            col(entity.key).alias("record_id"),
            "arrival.seq",
            "updated_at",
        )
    )


def profile_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_until: str = "2026-03-01",
) -> DataFrame:
    """Materialize the views as of `base_until`, then refresh them incrementally from later changes.

    Returns the refreshed profiles, each with an `outcome` of inserted, updated or unchanged.
    """
    store = Store(spark, out_dir)
    logs = read_change_logs(spark, data_dir)
    is_before_cutoff = col("arrival.arrived_at") < timestamp_literal(base_until)
    if not store.snapshot().has(PROFILES):
        with store.transaction() as transaction:
            refresh_views(*(log.filter(is_before_cutoff) for log in logs), transaction)
    with store.transaction() as transaction:
        refresh_views(*(log.filter(~is_before_cutoff) for log in logs), transaction)
    outcomes = transaction.outcomes(PROFILES, existing="updated", new="inserted")
    profiles = store.read(PROFILES).join(outcomes, PROFILE.key, "left")
    return profiles.select(*PROFILE.fields, "outcome").fillna({"outcome": "unchanged"})


def stream_latest_students(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the latest record per student from a change stream, accepting arbitrarily late data.

    No watermark is set, because evicting a student's state would let a stale record overwrite a newer one.
    """
    store = Store(spark, out_dir)
    replay = Replay(
        read_changes(spark, data_dir, STUDENT), store, batches, CHANGE_ORDER
    )
    latest_records = get_latest_records(replay.stream, STUDENT.key)
    replay.run(
        lambda updates, transaction: transaction.write(entity_table(STUDENT), updates),
        latest_records,
        "update",
    )
    return store.read(STUDENT.view).select(*STUDENT.fields, "arrival.seq")


def stream_profile_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the profile view from a stream of student and enrollment changes, with no time bound on the join.

    After each micro-batch, the view equals the join of all input so far, regardless of arrival order.
    """
    store = Store(spark, out_dir)
    replay = Replay(read_change_feed(spark, data_dir), store, batches, CHANGE_ORDER)
    replay.run(
        lambda changes, transaction: refresh_views(*split_feed(changes), transaction)
    )
    return store.read(PROFILES)


def stream_school_headcounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain running counts of active profiles per school year, school and grade.

    Each profile change decrements its old group and increments its new one, so counts can also decrease.
    Counts are committed in the same transaction as the views, which prevents double counting after a restart.
    """
    store = Store(spark, out_dir)
    Replay(read_change_feed(spark, data_dir), store, batches, CHANGE_ORDER).run(
        _update_headcounts
    )
    return store.read(HEADCOUNTS)


def _update_headcounts(changes: DataFrame, transaction: Transaction) -> None:
    profile_changes = refresh_views(*split_feed(changes), transaction)
    decrements, increments = (
        profile_changes.filter(f"{image}.enrollment_status = 'ACTIVE'").select(
            *(f"{image}.{name}" for name in HEADCOUNTS.key),
            lit(delta).cast("long").alias("active_profiles"),
        )
        for image, delta in (("before", -1), ("after", 1))
    )
    deltas = decrements.unionByName(increments).fillna({"grade_level": UNSET_TEXT})
    totals = _sum_headcounts(deltas)
    if transaction.base.has(HEADCOUNTS):
        net_deltas = stage(totals.filter("active_profiles != 0"))
        totals = _sum_headcounts(
            net_deltas.unionByName(
                transaction.base.read(HEADCOUNTS, KeyFilter(net_deltas, HEADCOUNTS.key))
            )
        )
    transaction.write(HEADCOUNTS, totals, deleted=col("active_profiles") == 0)


def _sum_headcounts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*HEADCOUNTS.key).agg(
        F.sum("active_profiles").alias("active_profiles")
    )
