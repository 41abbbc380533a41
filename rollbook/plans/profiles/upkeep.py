"""Maintenance jobs for stored views: source consolidation, bad record rollback and storage purging."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, unix_millis

from rollbook.model import INPUT_ENTITIES, PROFILE, STUDENT, Entity
from rollbook.operators.logs import LOG_ORDER, last_messages
from rollbook.operators.skew import KeyFilter
from rollbook.operators.tables import get_latest_records, table_diff
from rollbook.profiles import build_current_profiles, profile_columns, profile_join
from rollbook.service import ingest_profile_topic
from rollbook.sinks.store import Store, Table, Transaction
from rollbook.sources.messages import dead_letters, decode, readable, drop_decoded_bytes
from rollbook.sources.registry import read_registry
from rollbook.sources.tables import read_change_logs, read_table, read_topic
from rollbook.streaming.replay import build_time_slice_filters
from rollbook.views import PROFILES, RESTORED, entity_table
from rollbook.workspace import stage

CORRECTIONS_TABLE = "profile-corrections"
MESSAGE_COUNTS_TABLE = "applied-messages"

# Sources in ascending order of precedence, used to break ties on `updated_at`.
SOURCES = ("archive", "export", "topic")


def multi_source_consolidation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the input topics, the exported changes and an earlier run's profile topic into one set of views.

    Keeps the record with the latest `updated_at` across all sources. Ties are broken by source (topic, then export,
    then archived profiles), then by latest arrival. Returns the profiles with their student and enrollment sources.
    """
    store = Store(spark, out_dir)
    registry = read_registry(spark, data_dir)
    message_order = "array(unix_micros(arrived_at), partition_no, log_offset)"
    with store.transaction(afresh=True) as transaction:
        updates = ingest_profile_topic(
            read_topic(spark, data_dir, PROFILE), registry, transaction
        )
        archive = stage(readable(last_messages(updates)).select("record.*", *LOG_ORDER))
        for entity in INPUT_ENTITIES:
            decoded = stage(
                drop_decoded_bytes(
                    decode(read_topic(spark, data_dir, entity), registry, entity)
                )
            )
            transaction.write(entity.dead_letter_topic, dead_letters(decoded))
            inputs_by_source = {
                "archive": (
                    archive.withColumnRenamed(
                        f"{entity.name}_updated_at", "updated_at"
                    ),
                    message_order,
                ),
                "export": (
                    read_table(spark, data_dir, f"{entity.name}_changes"),
                    "array(seq)",
                ),
                "topic": (
                    readable(decoded).select("record.*", *LOG_ORDER),
                    message_order,
                ),
            }
            logs = (
                df.selectExpr(
                    *entity.fields,
                    f"'{source}' AS source",
                    f"struct({SOURCES.index(source)} AS precedence, {order_expr} AS position) AS arrival",
                )
                for source, (df, order_expr) in inputs_by_source.items()
            )
            transaction.write(
                entity_table(entity),
                get_latest_records(reduce(DataFrame.unionByName, logs), entity.key),
            )
        joined = profile_join(
            *(transaction.written(entity.view) for entity in INPUT_ENTITIES)
        ).result()
        source_columns = (
            "parent.source AS student_source",
            "child.source AS enrollment_source",
        )
        transaction.write(
            PROFILES, joined.selectExpr(*profile_columns(), *source_columns)
        )
    return store.read(PROFILES)


def future_record_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance_hours: int = 24,
) -> DataFrame:
    """Roll back records timestamped more than `tolerance_hours` after arrival, which block updates to their key.

    An empty store is first initialized with views of all rows. Future-dated rows are quarantined, and each blocked
    key reverts to its latest remaining record or is deleted if it has none. Only changed profiles are written, and
    those corrections are returned as upserts and deletes. A rerun finds no blocked keys and changes nothing.
    """
    store = Store(spark, out_dir)
    logs = dict(zip(("student", "enrollment"), read_change_logs(spark, data_dir)))
    if not store.snapshot().has(PROFILES):
        with store.transaction() as transaction:
            for entity in INPUT_ENTITIES:
                transaction.write(
                    _last_write_wins_table(entity),
                    get_latest_records(logs[entity.name], entity.key),
                )
            transaction.write(
                PROFILES,
                build_current_profiles(
                    *(transaction.written(entity.view) for entity in INPUT_ENTITIES)
                ),
            )

    max_allowed_updated_at = (
        unix_millis("arrival.arrived_at") + tolerance_hours * 3_600_000
    )
    is_future = coalesce(col("updated_at") > max_allowed_updated_at, lit(False))
    with store.transaction() as transaction:
        students, enrollments = (
            _roll_back_records(logs[entity.name], is_future, entity, transaction)
            for entity in INPUT_ENTITIES
        )
        blocked_students, blocked_enrollments = (
            transaction.written(entity.view) for entity in INPUT_ENTITIES
        )
        dependent_enrollments = KeyFilter(blocked_students, STUDENT.key).matching(
            enrollments, STUDENT.key
        )
        affected_keys = KeyFilter(
            stage(
                dependent_enrollments.unionByName(blocked_enrollments).select(
                    PROFILE.key
                )
            ),
            PROFILE.key,
        )

        enrollments = stage(affected_keys.matching(enrollments, PROFILE.key))
        repaired = build_current_profiles(
            KeyFilter(enrollments, STUDENT.key).matching(students, STUDENT.key),
            enrollments,
        )
        fields = [
            name if name == PROFILE.key else f"after.{name}" for name in PROFILE.fields
        ]
        changed = table_diff(
            transaction.base.read(PROFILES, affected_keys), repaired, PROFILE.key
        )
        transaction.write(
            CORRECTIONS_TABLE,
            changed.selectExpr("IF(after IS NULL, 'delete', 'upsert') AS op", *fields),
        )
        transaction.write(
            PROFILES,
            transaction.written(CORRECTIONS_TABLE).drop("op"),
            deleted=isnull(STUDENT.key),
        )
    return store.read(CORRECTIONS_TABLE)


def _last_write_wins_table(entity: Entity) -> Table:
    """Return a last-write-wins table for the entity's view, so that an older record can overwrite a newer one."""
    return Table(entity.view, (entity.key,))


def _roll_back_records(
    log: DataFrame, is_invalid: Column, entity: Entity, transaction: Transaction
) -> DataFrame:
    """Quarantine invalid rows, roll back keys whose stored record is invalid, and return the updated view."""
    snapshot = transaction.base
    quarantine_table = f"{entity.name}-changes-quarantine"
    invalid_rows = log.filter(is_invalid).select(
        "arrival.seq", "arrival.arrived_at", *entity.fields
    )
    transaction.write(
        quarantine_table,
        (
            invalid_rows.exceptAll(snapshot.read(quarantine_table))
            if snapshot.has(quarantine_table)
            else invalid_rows
        ),
    )

    blocked_keys = stage(
        snapshot.read(entity.view).filter(is_invalid).select(entity.key)
    )
    fallbacks = get_latest_records(
        KeyFilter(blocked_keys, entity.key).matching(
            log.filter(~is_invalid), entity.key
        ),
        entity.key,
    )
    replacements = blocked_keys.join(fallbacks, entity.key, "left").select(*log.columns)
    transaction.write(
        _last_write_wins_table(entity), replacements, deleted=isnull("arrival")
    )
    unaffected = snapshot.read(entity.view).filter(~is_invalid)
    return unaffected.unionByName(
        transaction.written(entity.view).filter("arrival IS NOT NULL")
    )


def view_storage_purge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Purge a view's old versions, deleted rows and tombstones, and report what remains on disk for each key.

    An empty store is first loaded from the profile topic in `num_batches` batches. `messages` counts a key's applied
    messages. `stored_rows` counts its rows in all view files, including unreferenced ones: 1 if it is live, else 0.
    """
    store = Store(spark, out_dir)
    if not store.snapshot().has(MESSAGE_COUNTS_TABLE):
        _apply_profile_topic(store, data_dir, num_batches)
    store.purge(RESTORED)

    stored_counts = (
        store.files_of(RESTORED).groupBy("msg_key").agg(count("*").alias("stored_rows"))
    )
    live_rows = store.read(RESTORED).select(
        "msg_key", STUDENT.key, "enrollment_updated_at"
    )
    key_stats = (
        store.read(MESSAGE_COUNTS_TABLE)
        .join(stored_counts, "msg_key", "left")
        .join(live_rows, "msg_key", "left")
    )
    return key_stats.fillna({"stored_rows": 0}).selectExpr(
        "hex(msg_key) AS key_hex", "* EXCEPT (msg_key)"
    )


def _apply_profile_topic(store: Store, data_dir: str, num_batches: int) -> None:
    messages = read_topic(store.spark, data_dir, PROFILE)
    registry = read_registry(store.spark, data_dir)
    for batch_index, batch_filter in enumerate(
        build_time_slice_filters(messages, "arrived_at", lambda row_count: num_batches)
        or [lit(True)]
    ):
        with store.transaction(afresh=batch_index == 0) as transaction:
            updates = ingest_profile_topic(
                messages.filter(batch_filter), registry, transaction
            )
            latest_updates = last_messages(updates).select("msg_key", "record.*")
            transaction.write(RESTORED, latest_updates, deleted=isnull(PROFILE.key))
            transaction.write(
                f"{MESSAGE_COUNTS_TABLE}-by-load", updates.groupBy("msg_key").count()
            )
    batch_counts = store.read(f"{MESSAGE_COUNTS_TABLE}-by-load")
    store.save(
        MESSAGE_COUNTS_TABLE,
        batch_counts.groupBy("msg_key").agg(F.sum("count").alias("messages")),
    )
