"""Look up writer schemas by ID in a schema registry export."""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructField

from rollbook import settings
from rollbook.functions.avro_body import WriterField
from rollbook.model import ENROLLMENT, PROFILE, STUDENT
from rollbook.sources.tables import REGISTRY_TABLE, read_table

# A registry may be shared by many applications. Only these subjects' schemas are collected to the driver.
SUBJECTS = [
    f"{entity.topic}-{suffix}"
    for entity in (STUDENT, ENROLLMENT, PROFILE)
    for suffix in ("key", "value")
]


@dataclass(frozen=True)
class WriterSchema:
    schema_id: int
    subject: str
    version_no: int
    schema_json: str

    @property
    def fields(self) -> list[WriterField]:
        """The fields in wire order. Only strings, longs and their unions with null are supported."""
        fields = []
        for field in json.loads(self.schema_json)["fields"]:
            declared_type = field["type"]
            is_nullable = (
                isinstance(declared_type, list)
                and len(declared_type) == 2
                and declared_type[0] == "null"
            )
            base_type = declared_type[1] if is_nullable else declared_type
            if isinstance(base_type, dict):
                base_type = base_type["type"]
            if base_type not in ("string", "long"):
                raise ValueError(
                    f"Schema {self.schema_id}: field {field['name']} has unsupported type {declared_type}"
                )
            fields.append(
                WriterField(field["name"], base_type == "string", is_nullable)
            )
        return fields


class Registry:
    def __init__(self, schemas: Iterable[WriterSchema]):
        self.schemas = {schema.schema_id: schema for schema in schemas}

    def __getitem__(self, schema_id: int) -> WriterSchema:
        return self.schemas[schema_id]

    def versions(self, subject: str) -> list[WriterSchema]:
        """Return all versions of a subject. Raise if there are none, to avoid dead-lettering an entire topic."""
        versions = [
            schema for schema in self.schemas.values() if schema.subject == subject
        ]
        if not versions:
            raise ValueError(f"The registry has no schema for subject {subject}")
        return versions

    def refreshed(self) -> "Registry":
        """Return an up-to-date view of the registry."""
        return self

    def with_is_registered(self, df: DataFrame) -> DataFrame:
        """Add `is_registered`, indicating whether the row's `schema_id` is registered under any subject."""
        return df.withColumn("is_registered", col("schema_id").isin(*self.schemas))


class StoredRegistry(Registry):
    """A table-backed registry. `load_table` must reload the table on every call."""

    def __init__(self, load_table: Callable[[], DataFrame]):
        self._read, self._table = load_table, load_table()
        is_app_subject = col("subject").isin(SUBJECTS)
        max_inline_ids = settings.INLINE_SCHEMA_IDS.get(self._table.sparkSession)
        rows = self._table.withColumn(
            "schema_json", when(is_app_subject, col("schema_json"))
        ).take(max_inline_ids + 1)
        self._ids = (
            [row.schema_id for row in rows] if len(rows) <= max_inline_ids else None
        )
        if self._ids is None:
            rows = self._table.filter(is_app_subject).collect()
        super().__init__(WriterSchema(*row) for row in rows if row.subject in SUBJECTS)

    def refreshed(self) -> Registry:
        return StoredRegistry(self._read)

    def with_is_registered(self, df: DataFrame) -> DataFrame:
        if self._ids is not None:
            return df.withColumn("is_registered", col("schema_id").isin(*self._ids))
        # Spark broadcasts the ID table if it is small enough, and otherwise splits the skewed join partitions.
        schema_ids_df = self._table.selectExpr("schema_id", "true AS is_registered")
        return df.join(schema_ids_df, "schema_id", "left").fillna(
            {"is_registered": False}
        )


def read_registry(spark: SparkSession, data_dir: str) -> Registry:
    return StoredRegistry(lambda: read_table(spark, data_dir, REGISTRY_TABLE))


def build_initial_registry() -> Registry:
    """Build version 1 of every key and value schema, to bootstrap a deployment that has no registry yet."""

    def build_schema(
        schema_id: int, subject: str, record_name: str, fields: Iterable[StructField]
    ) -> WriterSchema:
        avro_fields = [
            (
                {
                    "name": field.name,
                    "type": ["null", field.dataType.typeName()],
                    "default": None,
                }
                if field.nullable
                else {"name": field.name, "type": field.dataType.typeName()}
            )
            for field in fields
        ]
        return WriterSchema(
            schema_id,
            subject,
            1,
            json.dumps({"type": "record", "name": record_name, "fields": avro_fields}),
        )

    schemas = []
    # Profiles use the same key record as the serving table.
    for entity, key in (
        (STUDENT, STUDENT.key),
        (ENROLLMENT, ENROLLMENT.key),
        (PROFILE, STUDENT.key),
    ):
        record_name = entity.name.title()
        schemas.append(
            build_schema(
                entity.value_schema_id,
                f"{entity.topic}-value",
                record_name,
                entity.schema,
            )
        )
        schemas.append(
            build_schema(
                entity.key_schema_id,
                f"{entity.topic}-key",
                f"{record_name}Key",
                [entity.schema[key]],
            )
        )
    return Registry(schemas)
