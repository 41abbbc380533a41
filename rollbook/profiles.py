"""Profiles: enrollments joined to their students."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, first, get, lit, struct

from rollbook.model import (
    ENROLLMENT,
    INPUT_ENTITIES,
    PROFILE,
    SERVING_FIELDS,
    STUDENT,
    STUDENT_ATTRIBUTES,
    Entity,
)
from rollbook.operators.foreign_key import ForeignKeyJoin
from rollbook.operators.skew import HotKeys
from rollbook.operators.tables import latest


def profile_join(students: DataFrame, enrollments: DataFrame) -> ForeignKeyJoin:
    return ForeignKeyJoin(
        enrollments, students, child_key=ENROLLMENT.key, parent_key=STUDENT.key
    )


def profile_columns(
    student: str = "parent", enrollment: str = "child", **overrides: str
) -> list[str]:
    """Build SQL expressions for the 15 profile fields from a student and an enrollment struct.

    The struct names default to those produced by `profile_join`. Nulls are preserved.
    """
    sources = {name: f"{student}.{name}" for name in STUDENT_ATTRIBUTES}
    sources |= {
        "student_updated_at": f"{student}.updated_at",
        "enrollment_updated_at": f"{enrollment}.updated_at",
    }
    return [
        f"{(sources | overrides).get(name, f'{enrollment}.{name}')} AS {name}"
        for name in PROFILE.fields
    ]


def build_current_profiles(students: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Join the two changelogs into one profile per current enrollment that has a matching student."""
    return profile_join(students, enrollments).result().selectExpr(*profile_columns())


def profile_changelog(students: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return every profile update with its `op` and the `arrival` of the record that triggered it.

    For a delete, all profile fields except the key are null.
    """
    updates = profile_join(students, enrollments).changelog()
    return updates.selectExpr(
        "arrival", "op", *profile_columns(enrollment_id="enrollment_id")
    )


def diff_profiles(
    students: DataFrame, enrollments: DataFrame, like: DataFrame
) -> DataFrame:
    """Return the changed profiles as `enrollment_id`, `before` and `after`.

    `students` and `enrollments` come from `get_before_after_images`. A single join matches each enrollment
    to both images of its student. A reassigned enrollment is split into two rows, which are joined to the
    old and the new student and then merged. Hot student keys are detected from `like`.
    """
    hot_keys = HotKeys(like, STUDENT.key)
    key_columns = {entity.key: entity.key for entity in INPUT_ENTITIES}

    def build_non_key_struct(image: str, entity: Entity) -> str:
        fields = ", ".join(
            f"{image}.{name} AS {name}"
            for name in entity.fields
            if name not in key_columns
        )
        return f"IF({image} IS NULL, NULL, struct({fields}))"

    def build_profile_struct(student: str, enrollment: str) -> str:
        fields = ", ".join(profile_columns(student, enrollment, **key_columns))
        return f"IF({enrollment} IS NULL OR {student} IS NULL, NULL, struct({fields}))"

    student_images = students.selectExpr(
        STUDENT.key,
        f"{build_non_key_struct('before', STUDENT)} AS old_student",
        f"{build_non_key_struct('after', STUDENT)} AS new_student",
    )

    def join_students(
        enrollment_images: DataFrame, new_enrollment_sql: str
    ) -> DataFrame:
        joined = hot_keys.join(enrollment_images, student_images)
        joined = joined.withColumns(
            {
                "new": expr(new_enrollment_sql),
                "new_student": coalesce("new_student", "old_student"),
            }
        )
        return joined.selectExpr(
            PROFILE.key,
            f"{build_profile_struct('old_student', 'old')} AS before",
            f"{build_profile_struct('new_student', 'new')} AS after",
        )

    old_sql = build_non_key_struct("before", ENROLLMENT)
    new_sql = build_non_key_struct("after", ENROLLMENT)
    is_not_reassigned = expr(
        "before IS NULL OR after IS NULL OR before.student_id <=> after.student_id"
    )
    same_student = enrollments.filter(is_not_reassigned).selectExpr(
        ENROLLMENT.key,
        "coalesce(before.student_id, after.student_id) AS student_id",
        f"{old_sql} AS old",
        f"{new_sql} AS new",
    )
    reassigned = enrollments.filter(~is_not_reassigned).selectExpr(
        ENROLLMENT.key,
        f"stack(2, before.student_id, {old_sql}, NULL, after.student_id, NULL, {new_sql}) AS (student_id, old, new)",
    )
    image_aggs = (
        first(image, ignorenulls=True).alias(image) for image in ("before", "after")
    )
    profiles = join_students(same_student, "coalesce(new, old)").union(
        join_students(reassigned, "new").groupBy(PROFILE.key).agg(*image_aggs)
    )
    return profiles.filter("NOT before <=> after")


def get_latest_profile_updates(changelog: DataFrame) -> DataFrame:
    """Return the latest update per enrollment, clustered by enrollment. `student_id` is null for deletes."""
    return latest(changelog, PROFILE.key, "arrival", clustered=True).select(
        *PROFILE.fields
    )


def get_last_serving_writes(changelog: DataFrame) -> DataFrame:
    """Return the latest upsert per student as a serving row, clustered by student.

    The row does not necessarily reflect the student's most recent enrollment.
    """
    upserts = changelog.filter("op = 'upsert'").select(*SERVING_FIELDS, "arrival")
    return latest(
        upserts, STUDENT.key, struct("arrival", PROFILE.key), clustered=True
    ).drop("arrival")


def feed_label(arrival_column: str, attribute: str = "name") -> Column:
    """Return the `name` or `topic` of the input entity that an arrival struct refers to."""
    return get(
        lit([getattr(entity, attribute) for entity in INPUT_ENTITIES]),
        col(f"{arrival_column}.feed"),
    )
