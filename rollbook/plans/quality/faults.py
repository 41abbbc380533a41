"""Data quality checks for invalid values that decoding does not catch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, trim

from rollbook.functions.columns import matching_names
from rollbook.functions.dates import school_year_start, parse_date
from rollbook.model import GRADES, STATUSES, STUDENT, Entity
from rollbook.operators.tables import get_latest_records
from rollbook.sources.tables import union_inputs, read_changes


def record_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per failed check on each current record.

    Checks for blank names, invalid dates, unknown grades and statuses, and missing timestamps.
    """

    def audit_entity(entity: Entity) -> DataFrame:
        checks = _student_checks() if entity is STUDENT else _enrollment_checks()
        return get_latest_records(
            read_changes(spark, data_dir, entity), entity.key
        ).select(
            lit(entity.name).alias("entity"),
            col(entity.key).alias("record_id"),
            explode(
                matching_names({**checks, "no_timestamp": isnull("updated_at")})
            ).alias("fault"),
        )

    return union_inputs(audit_entity)


def _is_invalid_date(column: str) -> Column:
    return isnotnull(column) & parse_date(column).isNull()


def _student_checks() -> dict[str, Column]:
    return {
        "blank_name": (trim("first_name") == "") | (trim("last_name") == ""),
        "bad_birth_date": _is_invalid_date("date_of_birth"),
        "bad_grade": ~col("grade_level").isin(*GRADES),
    }


def _enrollment_checks() -> dict[str, Column]:
    return {
        "bad_entry_date": _is_invalid_date("entry_date"),
        "bad_exit_date": _is_invalid_date("exit_date"),
        "bad_school_year": school_year_start("school_year").isNull(),
        "exit_before_entry": parse_date("exit_date") < parse_date("entry_date"),
        "bad_status": ~col("enrollment_status").isin(*STATUSES),
    }
