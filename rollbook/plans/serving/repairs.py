"""Serving-table reconciliation, stale-row detection and permanent erasure of student data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    size,
    struct,
    when,
)

from rollbook.model import ENROLLMENT, PROFILE, SERVING_FIELDS, STUDENT
from rollbook.operators.logs import LOG_ORDER, last_messages
from rollbook.operators.skew import salted_join
from rollbook.operators.tables import changed_fields, latest, table_diff
from rollbook.plans.serving.writes import get_or_create_serving_store
from rollbook.sinks.store import Store
from rollbook.sources.messages import decode, readable
from rollbook.sources.registry import read_registry
from rollbook.sources.tables import (
    read_changes,
    read_current_records,
    read_requests,
    read_table,
    read_topic,
)
from rollbook.views import SERVING
from rollbook.workspace import stage

FINDINGS_TABLE = "serving-findings"
ERASURE_REPORT_TABLE = "erasure-report"

# Maps each report column to the table whose deleted rows it counts.
_ERASURE_TARGETS = {
    "student_rows": "student_changes",
    "enrollment_rows": "enrollment_changes",
    "serving_rows": "serving_profiles",
}


def serving_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the serving table with each student's latest profile on the topic, and repair lost writes.

    Missing and mismatched rows are upserted from the topic, and rows absent from the topic are kept.
    Returns the discrepancies found before the repair.
    """
    store = get_or_create_serving_store(spark, data_dir, out_dir)
    decoded = decode(
        read_topic(spark, data_dir, PROFILE), read_registry(spark, data_dir), PROFILE
    )
    expected = latest(
        readable(decoded).select("record.*", *LOG_ORDER),
        STUDENT.key,
        struct(*LOG_ORDER),
    )
    with store.transaction() as transaction:
        transaction.write(
            FINDINGS_TABLE,
            table_diff(transaction.base.read(SERVING), expected, STUDENT.key),
        )
        findings = transaction.written(FINDINGS_TABLE)
        transaction.write(
            SERVING, findings.filter("after IS NOT NULL").select("after.*")
        )

    finding = (
        when(isnull("before"), "missing")
        .when(isnull("after"), "unlogged")
        .otherwise("different")
    )
    changed_field_count = size(changed_fields("before", "after", SERVING_FIELDS))
    return findings.select(
        STUDENT.key,
        finding.alias("finding"),
        col("before.enrollment_id").alias("served_enrollment_id"),
        col("after.enrollment_id").alias("logged_enrollment_id"),
        when(finding == "different", changed_field_count).alias("differing_fields"),
    )


def serving_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving rows whose enrollment has since been retracted or reassigned to another student."""
    decoded = decode(
        read_topic(spark, data_dir, PROFILE),
        read_registry(spark, data_dir),
        PROFILE,
        [STUDENT.key],
    )
    valid = decoded.filter("record IS NOT NULL OR msg_value IS NULL")
    compacted = last_messages(
        valid.select(
            "msg_key", *LOG_ORDER, col("record.student_id").alias("new_student_id")
        )
    )
    serving_rows = read_table(spark, data_dir, "serving_profiles").filter(
        "enrollment_id IS NOT NULL"
    )
    serving_rows = serving_rows.selectExpr(
        STUDENT.key, PROFILE.key, "binary(enrollment_id) AS msg_key"
    )
    return (
        salted_join(serving_rows, compacted, "msg_key")
        .filter("NOT new_student_id <=> student_id")
        .selectExpr(
            STUDENT.key,
            PROFILE.key,
            "IF(new_student_id IS NULL, 'retracted', 'moved') AS cause",
            "new_student_id",
            "arrived_at AS logged_at",
        )
    )


def student_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write copies of the change logs and the serving table, excluding students with a delete request.

    If an enrollment currently belongs to an erased student, all its versions are deleted, since a replay
    would otherwise restore an older one. For other enrollments, only versions referencing an erased
    student are deleted. The copies are committed only after verifying that no such references remain.
    Returns the deleted row counts for each requested id.
    """
    store = Store(spark, out_dir)
    with store.transaction(afresh=True) as transaction:
        requests = read_requests(spark, data_dir, "delete", "serving").filter(
            "first_key IS NOT NULL"
        )
        erased_ids = stage(
            requests.selectExpr(
                "first_key AS student_id", "first_key AS charged_to"
            ).distinct()
        )
        enrollments = read_current_records(spark, data_dir, ENROLLMENT, [STUDENT.key])
        matched = salted_join(
            enrollments,
            erased_ids,
            STUDENT.key,
            like=read_changes(spark, data_dir, ENROLLMENT),
        )
        enrollment_owners = stage(
            matched.selectExpr(ENROLLMENT.key, "charged_to AS owner")
        )

        deletions = erased_ids.selectExpr("charged_to", "'' AS tally")
        for metric, table in _ERASURE_TARGETS.items():
            rows = read_table(spark, data_dir, table)
            flagged = salted_join(rows, erased_ids, STUDENT.key, "left")
            if table == "enrollment_changes":
                flagged = salted_join(
                    flagged, enrollment_owners, ENROLLMENT.key, "left", like=rows
                )
                flagged = flagged.withColumn(
                    "charged_to", coalesce("owner", "charged_to")
                )
            transaction.write(
                table, flagged.filter("charged_to IS NULL").select(*rows.columns)
            )
            deletions = deletions.union(
                flagged.filter("charged_to IS NOT NULL").select(
                    "charged_to", lit(metric)
                )
            )

        counts = (
            count_if(col("tally") == metric).alias(metric)
            for metric in _ERASURE_TARGETS
        )
        transaction.write(
            ERASURE_REPORT_TABLE,
            deletions.groupBy(col("charged_to").alias(STUDENT.key)).agg(*counts),
        )

        remaining_ids = (
            transaction.written(table).select(STUDENT.key)
            for table in _ERASURE_TARGETS.values()
        )
        if (
            reduce(DataFrame.union, remaining_ids)
            .distinct()
            .join(erased_ids, STUDENT.key)
            .count()
        ):
            raise RuntimeError("A cleaned table still names an erased student")
    return store.read(ERASURE_REPORT_TABLE)
