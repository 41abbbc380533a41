"""Generates synthetic student data for demos and load tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.model import ENROLLMENT, INPUT_ENTITIES, STUDENT, Entity
from rollbook.sinks.topics import encode_change_messages
from rollbook.sources.generator import RecordGenerator
from rollbook.sources.registry import build_initial_registry
from rollbook.sources.tables import SCHEMAS, read_table


def write_demo_data(
    spark: SparkSession,
    data_dir: str,
    generator: RecordGenerator,
    num_students: int,
    students_only: bool = False,
    as_json: bool = False,
) -> None:
    """Write the schema registry, both change tables and both input topics, with one enrollment per student.

    `as_json` simulates a producer with no schema registry; its JSON messages end up in the dead-letter queue.
    """
    registry = build_initial_registry()
    schemas = [tuple(vars(schema).values()) for schema in registry.schemas.values()]
    spark.createDataFrame(schemas, SCHEMAS["writer_schemas"]).write.parquet(
        f"{data_dir}/writer_schemas.parquet"
    )

    numbers = spark.range(1, num_students + 1).toDF("number")
    enrolled = numbers.filter(lit(not students_only)).withColumn(
        STUDENT.key, generator.student_id()
    )
    for entity, records in (
        (STUDENT, generator.students(numbers)),
        (ENROLLMENT, generator.enrollments(enrolled)),
    ):
        _to_change_log(records, entity).write.parquet(
            f"{data_dir}/{entity.name}_changes.parquet"
        )
        changes = read_table(spark, data_dir, f"{entity.name}_changes")
        messages = encode_change_messages(
            changes, entity, None if as_json else registry
        )
        messages.write.parquet(f"{data_dir}/{entity.name}_topic.parquet")


def _to_change_log(records: DataFrame, entity: Entity) -> DataFrame:
    """Convert records to change log rows, sequenced so each student immediately precedes their enrollment."""
    seq = f"{len(INPUT_ENTITIES)} * number + {INPUT_ENTITIES.index(entity)} AS seq"
    return records.selectExpr(
        seq, "timestamp_millis(updated_at) AS arrived_at", *entity.fields
    )
