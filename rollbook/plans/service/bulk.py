"""Batch jobs that process the raw topics in full."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from rollbook.model import ENROLLMENT, INPUT_ENTITIES, STUDENT
from rollbook.operators.tables import table_changelog
from rollbook.profiles import profile_join
from rollbook.service import ProfileService, ingest
from rollbook.sinks.store import Store
from rollbook.sources.messages import to_change_log, dead_letters, decode
from rollbook.sources.registry import read_registry
from rollbook.sources.tables import union_inputs, read_input_topics, read_topic
from rollbook.views import PROFILES
from rollbook.workspace import stage_all


def profile_build_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutover_time: str | None = None,
) -> DataFrame:
    """Run the full profile service as one batch and return the stored profile view.

    Writes a dead-letter log per topic, the three views, the changelog, the profile topic and the
    serving table in one commit. The job is idempotent. To switch to streaming afterwards, pass a
    `cutover_time`: later messages are left for the stream to process.
    """
    service = ProfileService(Store(spark, out_dir), read_registry(spark, data_dir))
    service.load(read_input_topics(spark, data_dir), cutover_time)
    return service.store.read(PROFILES)


def student_table_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the raw student topic into the stored view of current students, dead-lettering undecodable messages."""
    store = Store(spark, out_dir)
    with store.transaction(afresh=True) as transaction:
        ingest(
            read_topic(spark, data_dir, STUDENT),
            read_registry(spark, data_dir),
            [STUDENT],
            transaction,
        )
    return store.read(STUDENT.view).select(*STUDENT.fields)


def dead_letter_routing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write undecodable messages unchanged to each topic's dead-letter log and return them with the failure reason."""
    store = Store(spark, out_dir)
    registry = read_registry(spark, data_dir)
    with store.transaction(afresh=True) as transaction:
        for entity in INPUT_ENTITIES:
            decoded = decode(read_topic(spark, data_dir, entity), registry, entity)
            transaction.write(entity.dead_letter_topic, dead_letters(decoded))
    return union_inputs(
        lambda entity: store.read(entity.dead_letter_topic).select(
            lit(entity.dead_letter_topic).alias("dlq_topic"),
            "partition_no",
            "log_offset",
            F.hex("msg_key").alias("key_hex"),
            F.hex("msg_value").alias("value_hex"),
            "reason",
        )
    )


def flow_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input topic's records at every stage of the service, from consumed to published.

    `upserts` and `deletes` are the profile updates triggered by the topic's records. They are counted
    without being materialized, so the cost depends on the number of input records, not on a student's fan-out.
    """
    registry = read_registry(spark, data_dir)
    topics = (
        decode(
            read_topic(spark, data_dir, entity), registry, entity, entity.link_fields
        )
        for entity in INPUT_ENTITIES
    )
    students, enrollments = stage_all(
        [decoded.drop("msg_key", "msg_value") for decoded in topics]
    )
    join = profile_join(
        to_change_log(students, STUDENT), to_change_log(enrollments, ENROLLMENT)
    )

    student_topic_expr, enrollment_topic_expr = (
        f"'{entity.topic}' AS topic" for entity in INPUT_ENTITIES
    )
    ingest_metrics = [
        "count(*) AS consumed",
        "count_if(reason IS NULL) AS decoded",
        "count(reason) AS dead_letters",
    ]
    counts = [
        students.selectExpr(student_topic_expr, *ingest_metrics),
        enrollments.selectExpr(enrollment_topic_expr, *ingest_metrics),
        table_changelog(join.parents, STUDENT.key).selectExpr(
            student_topic_expr,
            "count_if(outcome = 'first') AS current_rows",
            "count_if(outcome = 'stale') AS stale",
        ),
        join.fan_out().selectExpr(student_topic_expr, "sum(fan_out) AS upserts"),
        join.child_steps().selectExpr(
            enrollment_topic_expr,
            "count_if(old_parent IS NULL) AS current_rows",
            "count_if(is_stale) AS stale",
            "count_if(is_joined) AS upserts",
        ),
        join.moves().selectExpr(
            enrollment_topic_expr, "count_if(was_joined AND NOT is_joined) AS deletes"
        ),
    ]
    partial_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts
    )
    return partial_counts.groupBy("topic").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in partial_counts.columns[1:])
    )
