"""DuckDB SQL equivalents of the history jobs."""

from rollbook.plans.common_sql import (
    ENROLLMENT_COLUMNS,
    FROM_CHANGES,
    STUDENT_COLUMNS,
    STUDENT_STRING_COLUMNS,
    format_per_column,
    qualify_first,
    utc_timestamp,
)

STUDENT_TABLE_CHANGELOG = f"""{FROM_CHANGES}
SELECT causes.seq, steps.seq AS winner_seq, {STUDENT_COLUMNS} FROM student_steps steps JOIN causes USING (turn)
"""

ENROLLMENT_TABLE_CHANGELOG = f"""{FROM_CHANGES}
SELECT causes.seq, steps.seq AS winner_seq, {ENROLLMENT_COLUMNS} FROM enrollment_steps steps JOIN causes USING (turn)
"""

STUDENT_VERSION_HISTORY = f"""
WITH versions AS (
    SELECT *, coalesce(updated_at, 0) AS valid_from FROM student_changes
    {qualify_first("student_id, valid_from", "seq DESC")}
),
starts AS (
    FROM versions
    QUALIFY [{STUDENT_STRING_COLUMNS}] IS DISTINCT FROM lag([{STUDENT_STRING_COLUMNS}]) OVER (PARTITION BY student_id ORDER BY valid_from)
)
SELECT student_id, row_number() OVER history AS version_no, {STUDENT_STRING_COLUMNS},
       valid_from, lead(valid_from) OVER history AS valid_to
FROM starts WINDOW history AS (PARTITION BY student_id ORDER BY valid_from)
"""

ENROLLMENT_STUDENT_AS_OF = f"""
SELECT e.seq, enrollment_id, e.student_id, s.seq AS student_seq, first_name, last_name, grade_level,
       s.updated_at AS student_updated_at
FROM enrollment_changes e
LEFT JOIN student_changes s ON s.student_id = e.student_id AND coalesce(s.updated_at, 0) <= coalesce(e.updated_at, 0)
{qualify_first("e.seq", "coalesce(s.updated_at, 0) DESC, s.seq DESC")}
"""

UPDATE_OUTCOMES_DAILY = f"""
WITH records AS (
    SELECT 'student' AS entity, student_id AS id, seq, arrived_at, updated_at FROM student_changes
    UNION SELECT 'enrollment', enrollment_id, seq, arrived_at, updated_at FROM enrollment_changes
),
compared AS (
    SELECT *, coalesce(updated_at, 0) AS own,
           max(own) OVER (PARTITION BY entity, id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
    FROM records
)
SELECT entity, {utc_timestamp("arrived_at")}::DATE AS arrival_day, count(*) FILTER (best IS NULL) AS first_rows,
       count(*) FILTER (own > best) AS newer_rows, count(*) FILTER (own = best) AS tied_rows,
       count(*) FILTER (own < best) AS stale_rows, count(*) - count(updated_at) AS unstamped_rows
FROM compared GROUP BY 1, 2
"""

STUDENT_FIELD_CHANGES = f"""{FROM_CHANGES}
FROM (
    SELECT b.student_id, b.seq, {utc_timestamp("b.arrived_at")} AS arrived_at,
           unnest([{format_per_column("'@'", STUDENT_STRING_COLUMNS)}]) AS field_name,
           unnest([{format_per_column("a.@", STUDENT_STRING_COLUMNS)}]) AS old_value,
           unnest([{format_per_column("b.@", STUDENT_STRING_COLUMNS)}]) AS new_value
    FROM student_steps b JOIN student_log a ON a.turn = b.held WHERE b.winner = b.turn
) WHERE old_value IS DISTINCT FROM new_value
"""

ENROLLMENT_STATUS_TRANSITIONS = f"""{FROM_CHANGES}
SELECT b.district_id, coalesce(a.enrollment_status, 'UNSET') AS from_status,
       coalesce(b.enrollment_status, 'UNSET') AS to_status,
       count(*) AS transitions, count(DISTINCT b.enrollment_id) AS enrollments
FROM enrollment_steps b JOIN enrollment_log a ON a.turn = b.held
WHERE b.winner = b.turn AND from_status != to_status GROUP BY 1, 2, 3
"""
