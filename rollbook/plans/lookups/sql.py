"""DuckDB SQL equivalents of the key and range lookup jobs."""

from rollbook.plans.common_sql import (
    ENROLLMENT_COLUMNS,
    STUDENT_COLUMNS,
    qualify_latest,
)

_LATEST_STUDENTS = f"(FROM student_changes {qualify_latest('student_id')})"

STUDENT_KEY_LOOKUP = f"""
SELECT request_id, student_id IS NOT NULL AS is_found, {STUDENT_COLUMNS}
FROM store_requests LEFT JOIN {_LATEST_STUDENTS} ON student_id = first_key WHERE verb = 'get' AND store_name = 'students'
"""

STUDENT_KEY_RANGE = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY student_id) AS row_no, {STUDENT_COLUMNS}
FROM store_requests JOIN {_LATEST_STUDENTS} ON student_id BETWEEN first_key AND last_key
WHERE verb = 'range' AND store_name = 'students'
"""

ENROLLMENT_LOOKUP_AS_OF = f"""
SELECT request_id, seq IS NOT NULL AS is_found, seq, {ENROLLMENT_COLUMNS}
FROM store_requests LEFT JOIN enrollment_changes ON enrollment_id = first_key AND arrived_at <= requested_at
WHERE verb = 'get' AND store_name = 'enrollments' {qualify_latest("request_id")}
"""
