"""Generate synthetic student and enrollment records.

Every value is derived from a hash of the seed, the record number and the field, so the output is
deterministic across clusters, partitionings and task retries. The input may be a
stream, such as Spark's rate source.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    date_sub,
    element_at,
    format_string,
    lit,
    md5,
    substring,
    unix_millis,
    when,
)

from rollbook.functions.dates import timestamp_literal
from rollbook.model import GRADES

# Sample names for synthetic students and schools.
FIRST_NAMES = (
    "Amara Beatriz Caleb Dmitri Elif Farid Greta Hana Idris Jonas Keiko Lucia "
    "Mateo Nadia Omar Priya Rafael Sanne Tomas Ulla Vera Wesley Yusuf Zoe"
).split()
LAST_NAMES = (
    "Abara Bergman Castillo D'Souza Eriksen Fontaine Gupta Haddad Ivanov Jensen Kowalski Lindgren "
    "Moreau Nakamura Okafor Petrov Ramirez Sato Tran Usman Vogel Whitaker Yilmaz Zhang"
).split()
NEIGHBOURHOODS = (
    "Alder Creek",
    "Birch Hill",
    "Cedar Point",
    "Maple Grove",
    "Willow Bend",
)
SCHOOL_KINDS = ("High School", "Middle School", "Elementary")


@dataclass(frozen=True)
class RecordGenerator:
    """Generates records that simulate a source system's output on the `as_of` date."""

    as_of: date
    seed: int = 0

    def students(self, numbers_df: DataFrame) -> DataFrame:
        """Generate one student aged 5 to 19 per row of `numbers_df`, whose `number` column starts at 1."""
        age_in_days = 365 * self._draw("age", 5, 18) + self._draw("birthday", 0, 365)
        return numbers_df.select(
            "number",
            self.student_id().alias("student_id"),
            format_string("ST%d", self._draw("state", 100_000, 999_999)).alias(
                "state_student_id"
            ),
            self._pick("first", FIRST_NAMES).alias("first_name"),
            self._pick("last", LAST_NAMES).alias("last_name"),
            self._days_ago(age_in_days).alias("date_of_birth"),
            self._pick("grade", GRADES).alias("grade_level"),
            self._clock(),
        )

    def enrollments(self, students_df: DataFrame) -> DataFrame:
        """Generate one enrollment per (`number`, `student_id`) row. About 80% are active; the rest have exited."""
        district = self._draw("district", 1, len(NEIGHBOURHOODS))
        school = concat_ws(
            " ",
            element_at(lit(list(NEIGHBOURHOODS)), district),
            self._pick("kind", SCHOOL_KINDS),
        )
        days_since_entry = self._draw("entry", 30, 730)
        has_exited = self._draw("left", 1, 5) == 1
        status = when(
            has_exited, self._pick("status", ("INACTIVE", "ON_LEAVE"))
        ).otherwise("ACTIVE")
        return students_df.select(
            "number",
            format_string(f"ENR{self.as_of.year}%06d", col("number") + 100_000).alias(
                "enrollment_id"
            ),
            "student_id",
            school.alias("school_id"),
            format_string("District %02d", district).alias("district_id"),
            lit(f"{self.as_of.year - 1}-{self.as_of.year}").alias("school_year"),
            self._days_ago(days_since_entry).alias("entry_date"),
            when(
                has_exited, self._days_ago(self._draw("exit", 0, days_since_entry - 1))
            ).alias("exit_date"),
            status.alias("enrollment_status"),
            self._clock(),
        )

    def student_id(self) -> Column:
        return format_string(f"STU{self.as_of.year}%05d", col("number") + 1000)

    def _draw(self, field: str, low: int, high: int | Column) -> Column:
        """Return a deterministic, uniformly distributed integer between `low` and `high`, inclusive."""
        digest = md5(format_string(f"{self.seed}:%d:{field}", "number"))
        return (
            conv(substring(digest, 1, 12), 16, 10).cast("long") % (high - low + 1) + low
        ).cast("int")

    def _pick(self, field: str, choices: Sequence[str]) -> Column:
        return element_at(lit(list(choices)), self._draw(field, 1, len(choices)))

    def _days_ago(self, days: Column) -> Column:
        return date_sub(lit(self.as_of), days).cast("string")

    def _clock(self) -> Column:
        return unix_millis(timestamp_literal(self.as_of.isoformat())).alias(
            "updated_at"
        )
