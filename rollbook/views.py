"""Incremental maintenance of the materialized student, enrollment and profile views.

The cost of a small batch is proportional to its changes. It reads only the buckets that contain its keys, looks up
each student's enrollments in an index, processes those records, and appends the changed rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from rollbook import settings
from rollbook.model import ENROLLMENT, INPUT_ENTITIES, PROFILE, STUDENT, Entity
from rollbook.operators.skew import KeyFilter, salted_join
from rollbook.operators.tables import VERSION_SQL, get_before_after_images
from rollbook.profiles import diff_profiles
from rollbook.sinks.store import Snapshot, Table, Transaction
from rollbook.workspace import (
    bounded_union,
    row_bound,
    stage,
    stage_all,
    with_row_bound,
)

PROFILES = Table(PROFILE.view, (PROFILE.key,))

# One row per student, holding their most recently written profile. Rows are never retracted.
SERVING = Table("serving_profiles", (STUDENT.key,))

# Profiles keyed by message key, as restored by replaying the profile topic.
RESTORED = Table("restored_profiles", ("msg_key",))


def entity_table(entity: Entity) -> Table:
    """Return the table of an entity's current records and their `arrival`. Stale or duplicate writes are safe."""
    return Table(
        entity.view,
        (entity.key,),
        newest=VERSION_SQL,
        indexed=STUDENT.key if entity is ENROLLMENT else None,
    )


def read_profiles_with_arrivals(snapshot: Snapshot) -> DataFrame:
    """Read the stored profiles with the `student_arrival` and `enrollment_arrival` of their source records."""
    students, enrollments = (
        snapshot.read(entity.view).selectExpr(
            entity.key, f"arrival AS {entity.name}_arrival"
        )
        for entity in INPUT_ENTITIES
    )
    profiles = snapshot.read(PROFILES).join(enrollments, ENROLLMENT.key)
    return salted_join(
        profiles, students, STUDENT.key, like=snapshot.versions(PROFILES)
    )


def read_affected_records(
    snapshot: Snapshot, students: DataFrame, enrollments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Read the stored students and enrollments that a batch of changes must be joined with, as change logs.

    The result includes changed enrollments, enrollments of changed students, and every student referenced by those
    or by the batch. Superseded versions are also scanned, which may return extra records but never misses one.
    """
    if not _should_prune_views(snapshot, INPUT_ENTITIES, [students, enrollments]):
        return _read_stored_records(snapshot, STUDENT, students), _read_stored_records(
            snapshot, ENROLLMENT, enrollments
        )

    related_enrollment_keys = snapshot.keys_with(
        ENROLLMENT.view, KeyFilter(students, STUDENT.key)
    )
    enrollment_filter = KeyFilter(
        stage(enrollments.select(ENROLLMENT.key).union(related_enrollment_keys)),
        ENROLLMENT.key,
    )
    stored_enrollments = stage(
        _read_stored_records(snapshot, ENROLLMENT, enrollments, enrollment_filter)
    )

    student_filter = KeyFilter(
        bounded_union(students, enrollments, stored_enrollments), STUDENT.key
    )
    return (
        stage(_read_stored_records(snapshot, STUDENT, students, student_filter)),
        stored_enrollments,
    )


def merge_changes(changes: DataFrame, entity: Entity, transaction: Transaction) -> None:
    """Upsert into an entity's view only the records that are new or supersede the stored version."""
    key_filter = (
        KeyFilter(changes, entity.key)
        if _should_prune_views(transaction.base, [entity], [changes])
        else None
    )
    stored_records = _read_stored_records(transaction.base, entity, changes, key_filter)
    _write_latest_records(
        get_before_after_images(stored_records, changes, entity.key),
        row_bound(changes),
        entity,
        transaction,
    )


def refresh_views(
    students: DataFrame, enrollments: DataFrame, transaction: Transaction
) -> DataFrame:
    """Apply a batch of changes, which may be out of order, to the student, enrollment and profile views.

    Returns the changed profiles as `enrollment_id`, `before` and `after`, staged so that reads do not rerun the joins.
    """
    stored_students, stored_enrollments = read_affected_records(
        transaction.base, students, enrollments
    )
    max_student_changes = row_bound(students)
    max_enrollment_changes = row_bound(enrollments)
    students, enrollments = stage_all(
        [
            get_before_after_images(stored_students, students, STUDENT.key),
            get_before_after_images(stored_enrollments, enrollments, ENROLLMENT.key),
        ],
        compact=True,
    )
    _write_latest_records(
        students, min(max_student_changes, row_bound(students)), STUDENT, transaction
    )
    _write_latest_records(
        enrollments,
        min(max_enrollment_changes, row_bound(enrollments)),
        ENROLLMENT,
        transaction,
    )

    student_ids = enrollments.selectExpr(
        "stack(2, coalesce(before, after).student_id, coalesce(after, before).student_id) AS student_id"
    )
    profile_diff = diff_profiles(
        students,
        enrollments,
        like=with_row_bound(student_ids, 2 * row_bound(enrollments)),
    )
    profile_diff = stage(profile_diff, compact=True)
    fields = [
        name if name == PROFILE.key else f"after.{name}" for name in PROFILE.fields
    ]
    transaction.write(
        PROFILES,
        profile_diff.select(*fields),
        deleted=isnull(STUDENT.key),
        at_most=row_bound(profile_diff),
    )
    return profile_diff


def _read_stored_records(
    snapshot: Snapshot,
    entity: Entity,
    changes: DataFrame,
    key_filter: KeyFilter | None = None,
) -> DataFrame:
    versions = (
        snapshot.versions(entity.view, key_filter)
        if snapshot.has(entity.view)
        else changes.limit(0)
    )
    return with_row_bound(
        versions.select(*changes.columns), snapshot.stored_rows(entity.view)
    )


def _should_prune_views(
    snapshot: Snapshot, entities: Sequence[Entity], batch: list[DataFrame]
) -> bool:
    num_stored = sum(snapshot.stored_rows(entity.view) for entity in entities)
    return num_stored > 0 and num_stored > settings.VIEW_PRUNING_RATIO.get(
        snapshot.store.spark
    ) * sum(map(row_bound, batch))


def _write_latest_records(
    change_images: DataFrame, max_rows: int, entity: Entity, transaction: Transaction
) -> None:
    latest_records = change_images.filter("after IS NOT NULL").select("after.*")
    transaction.write(
        entity_table(entity), latest_records, at_most=max_rows, clustered=True
    )
