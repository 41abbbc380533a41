"""Read the stored input tables with explicit schemas.

A data directory contains one Parquet file or directory per table, named `<table>.parquet`. It may also be
a store written by another job, in which case only committed data is read.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook import settings
from rollbook.model import (
    ENROLLMENT,
    INPUT_ENTITIES,
    PROFILE,
    SERVING_FIELDS,
    STUDENT,
    Entity,
)
from rollbook.operators.tables import get_latest_records
from rollbook.sinks.store import Store

REGISTRY_TABLE = "writer_schemas"
STUDENTS_JSON_TOPIC = "students-json"
ENROLLMENTS_JSON_TOPIC = "enrollments-json"

# The columns of a raw log. A message is identified by its partition and offset.
ENVELOPE_COLUMNS = ["log_offset", "partition_no", "arrived_at", "msg_key", "msg_value"]

_POSITION_DDL = "log_offset bigint, partition_no int, arrived_at timestamp"
RAW_LOG_SCHEMA = f"{_POSITION_DDL}, msg_key binary, msg_value binary"
JSON_LOG_SCHEMA = f"{_POSITION_DDL}, msg_ts timestamp, msg_key string, msg_value string"


def _to_ddl(entity: Entity, fields: list[str]) -> str:
    return ", ".join(
        f"{name} {entity.schema[name].dataType.simpleString()}" for name in fields
    )


SCHEMAS = {
    "student_topic": RAW_LOG_SCHEMA,
    "enrollment_topic": RAW_LOG_SCHEMA,
    "profile_topic": RAW_LOG_SCHEMA,
    "student_json_topic": JSON_LOG_SCHEMA,
    "enrollment_json_topic": JSON_LOG_SCHEMA,
    "student_changes": f"seq bigint, arrived_at timestamp, {_to_ddl(STUDENT, STUDENT.fields)}",
    "enrollment_changes": f"seq bigint, arrived_at timestamp, {_to_ddl(ENROLLMENT, ENROLLMENT.fields)}",
    "serving_profiles": _to_ddl(PROFILE, SERVING_FIELDS),
    "store_requests": (
        "request_id bigint, requested_at timestamp, verb string, store_name string, first_key string, last_key string"
    ),
    REGISTRY_TABLE: "schema_id bigint, subject string, version_no int, schema_json string",
}

# Maps each topic table to the store logs that can be read in its place.
_STORED_TOPICS = {
    f"{entity.name}_topic": (entity.topic, f"{entity.topic}-resend")
    for entity in (*INPUT_ENTITIES, PROFILE)
}


def union_inputs(
    build_df: Callable[[Entity], DataFrame], entities: Sequence[Entity] = INPUT_ENTITIES
) -> DataFrame:
    """Union the results of `build_df` for each entity (students and enrollments by default)."""
    return reduce(DataFrame.unionByName, map(build_df, entities))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    store = Store(spark, data_dir)
    if not store.folder.has(f"{table}.parquet"):
        for name, metadata in store.snapshot().tables.items():
            if (
                name == table
                or name in _STORED_TOPICS.get(table, ())
                and not metadata.table.key
            ):
                return store.read(name).select(
                    *(column.split()[0] for column in SCHEMAS[table].split(","))
                )
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_topic(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read all messages in an entity's topic from the earliest offset, adding a `topic` column."""
    return read_table(spark, data_dir, f"{entity.name}_topic").select(
        lit(entity.topic).alias("topic"), "*"
    )


def read_input_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the student and enrollment topics, as seen by a consumer subscribed to both."""
    return union_inputs(lambda entity: read_topic(spark, data_dir, entity))


def stream_input_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both input topics in bounded micro-batches, oldest files first, picking up new files as they arrive."""

    def stream_topic(entity: Entity) -> DataFrame:
        reader = spark.readStream.schema(RAW_LOG_SCHEMA).option(
            "maxBytesPerTrigger", settings.BATCH_BYTES.get(spark)
        )
        # Use a glob pattern so that the path can match either a single file or a directory.
        messages_df = reader.parquet(f"{data_dir}/{{{entity.name}_topic.parquet}}")
        return messages_df.select(lit(entity.topic).alias("topic"), "*")

    return union_inputs(stream_topic)


def read_json_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the front-desk JSON topics for students and enrollments."""
    students_df = read_table(spark, data_dir, "student_json_topic").withColumn(
        "topic", lit(STUDENTS_JSON_TOPIC)
    )
    enrollments_df = read_table(spark, data_dir, "enrollment_json_topic").withColumn(
        "topic", lit(ENROLLMENTS_JSON_TOPIC)
    )
    return students_df.unionByName(enrollments_df)


def read_changes(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's exported changes as a change log with its fields and an `arrival` column.

    `arrival` orders the rows of both logs by `seq`, with students first on ties (`feed` is the entity's
    index in `INPUT_ENTITIES`). `arrived_at` is included only as metadata. Rows are not deduplicated.
    """
    arrival_expr = (
        f"struct(seq, {INPUT_ENTITIES.index(entity)} AS feed, arrived_at) AS arrival"
    )
    return read_table(spark, data_dir, f"{entity.name}_changes").selectExpr(
        *entity.fields, arrival_expr
    )


def read_current_records(
    spark: SparkSession, data_dir: str, entity: Entity, fields: list[str]
) -> DataFrame:
    """Return the key and `fields` of an entity's current records. Only the required columns are read and shuffled."""
    changes_df = read_changes(spark, data_dir, entity).select(
        entity.key, *fields, "updated_at", "arrival"
    )
    return get_latest_records(changes_df, entity.key).select(entity.key, *fields)


def read_change_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the student and enrollment change logs."""
    return read_changes(spark, data_dir, STUDENT), read_changes(
        spark, data_dir, ENROLLMENT
    )


def read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both change logs so that they can be processed as a single stream. See `split_feed`."""
    students_df, enrollments_df = read_change_logs(spark, data_dir)
    return students_df.unionByName(enrollments_df, allowMissingColumns=True)


def split_feed(feed_df: DataFrame) -> list[DataFrame]:
    """Split a batch of the change feed into student and enrollment change logs."""
    return [
        feed_df.filter(f"arrival.feed = {i}").select(*entity.fields, "arrival")
        for i, entity in enumerate(INPUT_ENTITIES)
    ]


def read_requests(
    spark: SparkSession, data_dir: str, verb: str, store_name: str
) -> DataFrame:
    requests_df = read_table(spark, data_dir, "store_requests")
    return requests_df.filter((col("verb") == verb) & (col("store_name") == store_name))
