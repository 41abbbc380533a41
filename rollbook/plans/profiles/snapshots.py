"""Point-in-time snapshots of the views, computed from the full change logs."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    count_distinct,
    isnull,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

from rollbook.functions.dates import timestamp_literal
from rollbook.model import ENROLLMENT, INPUT_ENTITIES, PROFILE, STUDENT
from rollbook.operators.logs import last_messages
from rollbook.operators.tables import (
    get_before_after_images,
    changed_fields,
    get_latest_records,
    get_latest_records_first_wins,
    fingerprint,
)
from rollbook.profiles import build_current_profiles, diff_profiles
from rollbook.service import ingest_profile_topic
from rollbook.sinks.store import Store
from rollbook.sources.registry import read_registry
from rollbook.sources.tables import (
    read_change_logs,
    read_changes,
    read_current_records,
    read_table,
    read_topic,
)
from rollbook.views import PROFILES, RESTORED

EXPORT_TABLE = "profile-export"


def profile_fk_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build current profiles by joining the latest version of each enrollment to the latest version of its student."""
    return build_current_profiles(*read_change_logs(spark, data_dir))


def latest_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each student, breaking ties by latest arrival."""
    return get_latest_records(
        read_changes(spark, data_dir, STUDENT), STUDENT.key
    ).select(*STUDENT.fields, "arrival.seq")


def latest_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each enrollment, breaking ties by latest arrival."""
    return get_latest_records(
        read_changes(spark, data_dir, ENROLLMENT), ENROLLMENT.key
    ).select(*ENROLLMENT.fields, "arrival.seq")


def latest_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrollment's latest version and the number of tied versions, breaking ties by earliest arrival."""
    latest_records = get_latest_records_first_wins(
        read_changes(spark, data_dir, ENROLLMENT), ENROLLMENT.key
    )
    return latest_records.select(*ENROLLMENT.fields, "arrival.seq", "tied_versions")


def profiles_as_of(
    spark: SparkSession, data_dir: str, moment: str = "2025-10-01"
) -> DataFrame:
    """Return the profile view as of `moment`. Changes that arrived later are ignored, even if backdated."""
    is_before_cutoff = col("arrival.arrived_at") < timestamp_literal(moment)
    return build_current_profiles(
        *(log.filter(is_before_cutoff) for log in read_change_logs(spark, data_dir))
    )


def profile_snapshot_diff(
    spark: SparkSession, data_dir: str, since: str = "2025-01-01"
) -> DataFrame:
    """Return the profiles added, removed or changed since the given timestamp, with the names of the changed fields."""
    logs = read_change_logs(spark, data_dir)
    is_before_cutoff = col("arrival.arrived_at") < timestamp_literal(since)
    students, enrollments = (
        get_before_after_images(
            log.filter(is_before_cutoff), log.filter(~is_before_cutoff), entity.key
        )
        for entity, log in zip(INPUT_ENTITIES, logs, strict=True)
    )
    diff = diff_profiles(
        students, enrollments, like=read_changes(spark, data_dir, ENROLLMENT)
    )
    change_kind = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .otherwise("changed")
    )
    changed_field_names = array_join(
        changed_fields("before", "after", sorted(PROFILE.fields)), ","
    )
    return diff.select(
        PROFILE.key,
        change_kind.alias("change_kind"),
        col("before.student_id").alias("old_student_id"),
        col("after.student_id").alias("new_student_id"),
        when(change_kind == "changed", changed_field_names).alias("changed_fields"),
    )


def view_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the three views and the serving table as a basic check that data has landed."""
    students = read_changes(spark, data_dir, STUDENT)
    enrollments = read_current_records(spark, data_dir, ENROLLMENT, [STUDENT.key])
    counts_by_student = (
        enrollments.selectExpr(STUDENT.key, "0 AS known", "1 AS enrollments")
        .unionByName(students.selectExpr(STUDENT.key, "1 AS known", "0 AS enrollments"))
        .groupBy(STUDENT.key)
        .agg(F.max("known").alias("known"), F.sum("enrollments").alias("enrollments"))
    )
    view_counts = counts_by_student.selectExpr(
        "sum(known) AS students",
        "sum(enrollments) AS enrollments",
        "sum(known * enrollments) AS profiles",
    )
    serving_count = read_table(spark, data_dir, "serving_profiles").selectExpr(
        "count(*) AS serving"
    )
    counts = (
        totals.unpivot([], None, "store_name", "row_count")
        for totals in (view_counts, serving_count)
    )
    return reduce(DataFrame.unionByName, counts).fillna({"row_count": 0})


def profile_view_restore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the profile view by replaying the published profile topic.

    The last message per key is kept, and a tombstone (null value) deletes the key. Messages with a missing
    key or a value that cannot be deserialized are quarantined unchanged.
    """
    store = Store(spark, out_dir)
    messages = read_topic(spark, data_dir, PROFILE)
    with store.transaction(afresh=True) as transaction:
        latest_messages = last_messages(
            ingest_profile_topic(messages, read_registry(spark, data_dir), transaction)
        )
        transaction.write(
            RESTORED,
            latest_messages.filter("record IS NOT NULL").select("msg_key", "record.*"),
        )
    return store.read(RESTORED).select(
        F.hex("msg_key").alias("key_hex"), *PROFILE.fields
    )


def profile_view_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the profile view partitioned by school year and district, and return a partition manifest.

    The export is read back and committed only if its fingerprint matches the view's.
    """
    store = Store(spark, out_dir)
    view = store.save(PROFILES, profile_fk_join(spark, data_dir))
    with store.transaction(afresh=True) as transaction:
        partition_columns = {
            "year": _safe_partition_value("school_year"),
            "district": _safe_partition_value("district_id"),
        }
        transaction.write_partitions(EXPORT_TABLE, view, partition_columns)
        exported = transaction.written(EXPORT_TABLE)
        if fingerprint(view) != fingerprint(exported):
            raise RuntimeError("The exported profiles differ from the view")
    return exported.groupBy("school_year", "district_id").agg(
        count("*").alias("profiles"),
        count_distinct(STUDENT.key).alias("students"),
        F.min(PROFILE.key).alias("first_enrollment_id"),
        F.max(PROFILE.key).alias("last_enrollment_id"),
    )


def _safe_partition_value(column: str) -> Column:
    """Return the value if it is a safe partition name on any file system, otherwise a sanitized prefix plus a hash.

    Spark stores an empty partition value as null, and some file systems are case-insensitive. The original
    value is preserved in the data files.
    """
    sanitized_prefix = substring(regexp_replace(column, "[^A-Za-z0-9-]", "_"), 1, 40)
    is_safe = col(column).rlike(r"\A[A-Z0-9-]{1,60}\z")
    return when(is_safe, col(column)).otherwise(
        concat_ws("_", sanitized_prefix, F.hex(xxhash64(column)))
    )
