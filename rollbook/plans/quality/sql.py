"""DuckDB reference queries for the data quality audit, and exact baselines for the approximate aggregations."""

from rollbook.plans.common_sql import (
    FROM_CHANGES,
    school_year_start,
    utc_timestamp,
    parse_date,
)

_QUALITY_CHECKS = (
    (
        "student",
        "blank_name",
        "trim(first_name, ' ') = '' OR trim(last_name, ' ') = ''",
    ),
    (
        "student",
        "bad_birth_date",
        f"date_of_birth IS NOT NULL AND {parse_date('date_of_birth')} IS NULL",
    ),
    ("student", "bad_grade", "NOT regexp_full_match(grade_level, 'K|[1-9]|1[012]')"),
    ("student", "no_timestamp", "updated_at IS NULL"),
    (
        "enrollment",
        "bad_entry_date",
        f"entry_date IS NOT NULL AND {parse_date('entry_date')} IS NULL",
    ),
    (
        "enrollment",
        "bad_exit_date",
        f"exit_date IS NOT NULL AND {parse_date('exit_date')} IS NULL",
    ),
    ("enrollment", "bad_school_year", f"{school_year_start('school_year')} IS NULL"),
    (
        "enrollment",
        "exit_before_entry",
        f"{parse_date('exit_date')} < {parse_date('entry_date')}",
    ),
    (
        "enrollment",
        "bad_status",
        "enrollment_status NOT IN ('ACTIVE', 'INACTIVE', 'ON_LEAVE', 'COMPLETED')",
    ),
    ("enrollment", "no_timestamp", "updated_at IS NULL"),
)

RECORD_QUALITY_AUDIT = FROM_CHANGES + " UNION ALL ".join(
    f" SELECT '{entity}' AS entity, {entity}_id AS record_id, '{check_name}' AS fault FROM {entity}s WHERE {condition}"
    for entity, check_name, condition in _QUALITY_CHECKS
)

EXACT_DISTINCT_STUDENTS = f"""
SELECT district_id, coalesce(month, 'all') AS period_name, count(*) AS change_rows,
       count(DISTINCT student_id) AS students
FROM (SELECT *, strftime({utc_timestamp("arrived_at")}, '%Y-%m') AS month FROM enrollment_changes)
GROUP BY district_id, ROLLUP (month)
"""

SORTED_ARRIVAL_LAGS = """
SELECT district_id, list_sort(list(epoch_us(arrived_at) // 1000 - updated_at)) AS lags
FROM (SELECT DISTINCT * FROM enrollment_changes WHERE updated_at > 0) GROUP BY 1
"""

EXACT_KEY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS key_column, {column} AS key_value, count(*) AS key_rows,
               (SELECT count(*) FROM {table}) AS total_rows
        FROM {table} GROUP BY 2"""
    for table, column in (
        ("student_changes", "student_id"),
        ("enrollment_changes", "enrollment_id"),
        ("enrollment_changes", "student_id"),
        ("enrollment_changes", "school_id"),
    )
)
