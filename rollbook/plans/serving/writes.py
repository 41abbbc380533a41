"""Jobs that build, update and read the serving table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, expr, isnull, lit, row_number, struct

from rollbook.functions.dates import timestamp_literal
from rollbook.model import PROFILE, SERVING_FIELDS, STUDENT, UNSET_NUMBER, UNSET_TEXT
from rollbook.operators.tables import (
    SOURCE_TIME_SQL,
    get_latest_records,
    fill_defaults,
    latest,
)
from rollbook.profiles import (
    get_latest_profile_updates,
    get_last_serving_writes,
    profile_changelog,
    profile_columns,
    profile_join,
)
from rollbook.service import CHANGELOG_TABLE
from rollbook.sinks.delivery import Destination
from rollbook.sinks.store import Store
from rollbook.sources.tables import read_change_logs, read_requests, read_table
from rollbook.views import PROFILES, SERVING


def get_or_create_serving_store(
    spark: SparkSession, source_dir: str, out_dir: str | None
) -> Store:
    """Return the store at `out_dir`, seeding its serving table from `source_dir` if it has none."""
    store = Store(spark, out_dir)
    if not store.snapshot().has(SERVING):
        store.save(SERVING, read_table(spark, source_dir, "serving_profiles"))
    return store


def serving_table_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the joined profiles into the existing serving table: last write wins per student, with no deletes.

    Returns the table with each row's outcome: kept, replaced or inserted.
    """
    store = get_or_create_serving_store(spark, data_dir, out_dir)
    last_writes = profile_join(*read_change_logs(spark, data_dir)).last_emissions()
    with store.transaction() as transaction:
        transaction.write(
            SERVING, last_writes.selectExpr(*profile_columns()).select(*SERVING_FIELDS)
        )
    outcomes = transaction.outcomes(SERVING, existing="replaced", new="inserted")
    return (
        store.read(SERVING)
        .join(outcomes, STUDENT.key, "left")
        .fillna({"outcome": "kept"})
    )


def serving_latest_enrollment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a serving table with each student's most recently updated enrollment, regardless of arrival order.

    Enrollments are deduplicated before the join, so both sides have one row per student.
    """
    students, enrollments = read_change_logs(spark, data_dir)
    deduped = latest(
        get_latest_records(enrollments, PROFILE.key),
        STUDENT.key,
        struct(expr(SOURCE_TIME_SQL), PROFILE.key),
    )
    joined = deduped.select(STUDENT.key, struct("*").alias("child")).join(
        get_latest_records(students, STUDENT.key).select(
            STUDENT.key, struct("*").alias("parent")
        ),
        STUDENT.key,
    )
    return Store(spark, out_dir).save(
        SERVING, joined.selectExpr(*profile_columns()).select(*SERVING_FIELDS)
    )


def serving_delete_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove students with a delete request from the serving table, and return the remaining rows."""
    store = get_or_create_serving_store(spark, data_dir, out_dir)
    keys = (
        read_requests(spark, data_dir, "delete", "serving")
        .select(col("first_key").alias(STUDENT.key))
        .distinct()
    )
    with store.transaction() as transaction:
        rows_to_delete = transaction.base.read(SERVING).join(
            keys, STUDENT.key, "left_semi"
        )
        tombstones = rows_to_delete.select(STUDENT.key).unionByName(
            rows_to_delete.limit(0), allowMissingColumns=True
        )
        transaction.write(SERVING, tombstones, deleted=lit(True))
    return store.read(SERVING)


def serving_null_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table with null strings as UNSET and null timestamps as -1, for consumers that reject nulls."""
    return fill_defaults(
        read_table(spark, data_dir, "serving_profiles"), UNSET_TEXT, UNSET_NUMBER
    )


def serving_first_rows(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the first `count` rows of the serving table, ordered by key for a deterministic result."""
    first_rows = (
        read_table(spark, data_dir, "serving_profiles")
        .orderBy(STUDENT.key)
        .limit(count)
    )
    return first_rows.select(
        row_number().over(Window.orderBy(STUDENT.key)).alias("row_no"), "*"
    )


def serving_outage_isolation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    outage_from: str = "2025-08-01",
    outage_until: str = "2025-09-01",
) -> DataFrame:
    """Simulate a temporary serving database outage, which must not block the other outputs.

    Writes caused by changes that arrived during the outage fail, are recorded and are not retried.
    Reports per student the attempted and failed writes, the served enrollment, and the profile count in the view.
    """
    store = Store(spark, out_dir)
    database = Store(spark, store.path("serving-database"))
    healthy_sink = Destination(
        "serving",
        lambda writes: database.save(SERVING, get_last_serving_writes(writes)),
    )
    failing_sink = Destination("serving", _raise_connection_error, on_error="continue")
    with store.transaction(afresh=True) as transaction:
        transaction.write(
            CHANGELOG_TABLE, profile_changelog(*read_change_logs(spark, data_dir))
        )
        changelog = transaction.written(CHANGELOG_TABLE)
        transaction.write(
            PROFILES, get_latest_profile_updates(changelog), deleted=isnull(STUDENT.key)
        )

        writes = changelog.filter("op = 'upsert'")
        arrived_at = col("arrival.arrived_at")
        in_outage = (arrived_at >= timestamp_literal(outage_from)) & (
            arrived_at < timestamp_literal(outage_until)
        )
        failing_sink.deliver(writes.filter(in_outage), transaction)
        healthy_sink.deliver(writes.filter(~in_outage), transaction)

    counts = (
        writes.selectExpr(STUDENT.key, "'writes' AS tally")
        .union(
            store.read(failing_sink.failure_log).selectExpr(
                STUDENT.key, "'failed_writes'"
            )
        )
        .union(store.read(PROFILES).selectExpr(STUDENT.key, "'view_profiles'"))
        .groupBy(STUDENT.key)
        .agg(
            *(
                count_if(col("tally") == name).alias(name)
                for name in ("writes", "failed_writes", "view_profiles")
            )
        )
    )
    return counts.join(database.read(SERVING), STUDENT.key, "left").selectExpr(
        STUDENT.key,
        "writes",
        "failed_writes",
        "enrollment_id AS served_enrollment_id",
        "enrollment_updated_at AS served_enrollment_updated_at",
        "view_profiles",
    )


def _raise_connection_error(_: DataFrame) -> None:
    raise ConnectionError("The serving database is down")
