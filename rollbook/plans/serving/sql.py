"""DuckDB reference queries for the serving-table jobs."""

from rollbook.plans.common_sql import (
    DECODED_PROFILES,
    FROM_CHANGES,
    LAST_MESSAGE_FIRST,
    PLACEMENT_STRING_COLUMNS,
    SERVING_COLUMNS,
    STUDENT_STRING_COLUMNS,
    format_per_column,
    qualify_first,
    record_columns,
    utc_timestamp,
)

_DELETED_STUDENT_IDS = """(
    SELECT DISTINCT first_key FROM store_requests
    WHERE verb = 'delete' AND store_name = 'serving' AND first_key IS NOT NULL
)"""

SERVING_TABLE_UPSERT = f"""{FROM_CHANGES}
SELECT {SERVING_COLUMNS},
       if(student_id IN (SELECT student_id FROM serving_profiles), 'replaced', 'inserted') AS outcome
FROM last_writes
UNION ALL
SELECT {SERVING_COLUMNS}, 'kept' FROM serving_profiles WHERE student_id NOT IN (SELECT student_id FROM last_writes)
"""

SERVING_LATEST_ENROLLMENT = f"""{FROM_CHANGES}
SELECT {SERVING_COLUMNS} FROM profiles
{qualify_first("student_id", "coalesce(enrollment_updated_at, 0) DESC, enrollment_id DESC")}
"""

SERVING_DELETE_BY_KEY = f"SELECT {SERVING_COLUMNS} FROM serving_profiles WHERE student_id NOT IN {_DELETED_STUDENT_IDS}"

SERVING_NULL_DEFAULTS = f"""
SELECT * REPLACE (
    {format_per_column("coalesce(@, 'UNSET') AS @", f"{STUDENT_STRING_COLUMNS}, enrollment_id, {PLACEMENT_STRING_COLUMNS}")},
    {format_per_column("coalesce(@, -1) AS @", "student_updated_at, enrollment_updated_at")}
) FROM serving_profiles
"""

SERVING_FIRST_ROWS = """
SELECT row_number() OVER (ORDER BY student_id)::INT AS row_no, * FROM serving_profiles QUALIFY row_no <= 10
"""

SERVING_OUTAGE_ISOLATION = f"""{FROM_CHANGES},
tried AS (SELECT *, strftime({utc_timestamp("arrived_at")}, '%Y-%m') = '2025-08' AS failed FROM changelog WHERE op = 'upsert'),
tallies AS (SELECT student_id, count(*) AS writes, count(*) FILTER (failed) AS failed_writes FROM tried GROUP BY 1),
served AS (FROM tried WHERE NOT failed {qualify_first("student_id", "turn DESC, enrollment_id DESC")})
SELECT tallies.*, enrollment_id AS served_enrollment_id, enrollment_updated_at AS served_enrollment_updated_at,
       (SELECT count(*) FROM enrollments e WHERE e.student_id = tallies.student_id) AS view_profiles
FROM tallies LEFT JOIN served USING (student_id)
"""

SERVING_RECONCILIATION = f"""{DECODED_PROFILES},
logged AS (
    SELECT {record_columns(SERVING_COLUMNS)} FROM messages WHERE record IS NOT NULL
    {qualify_first("record['student_id']", LAST_MESSAGE_FIRST)}
),
compared AS (
    SELECT student_id,
           CASE WHEN s.student_id IS NULL THEN 'missing' WHEN l.student_id IS NULL THEN 'unlogged'
                ELSE 'different' END AS finding,
           s.enrollment_id AS served_enrollment_id, l.enrollment_id AS logged_enrollment_id,
           if(finding = 'different', {format_per_column("(s.@ IS DISTINCT FROM l.@)::INT", SERVING_COLUMNS, " + ")}, NULL)
               AS differing_fields
    FROM serving_profiles s FULL JOIN logged l USING (student_id)
)
FROM compared WHERE differing_fields IS DISTINCT FROM 0
"""

SERVING_STALE_ROWS = f"""{DECODED_PROFILES}
SELECT student_id, enrollment_id, if(msg_value IS NULL, 'retracted', 'moved') AS cause,
       record['student_id'] AS new_student_id, {utc_timestamp("arrived_at")} AS logged_at
FROM serving_profiles JOIN last_messages ON msg_key = encode(enrollment_id)
WHERE msg_value IS NULL OR record['student_id'] != student_id
"""

STUDENT_ERASURE = f"""{FROM_CHANGES},
charges AS (
    SELECT if(e.student_id IN {_DELETED_STUDENT_IDS}, e.student_id, c.student_id) AS student_id
    FROM enrollment_changes c JOIN enrollments e USING (enrollment_id)
)
SELECT first_key AS student_id,
       (SELECT count(*) FROM student_changes t WHERE t.student_id = first_key) AS student_rows,
       (SELECT count(*) FROM charges t WHERE t.student_id = first_key) AS enrollment_rows,
       (SELECT count(*) FROM serving_profiles t WHERE t.student_id = first_key) AS serving_rows
FROM {_DELETED_STUDENT_IDS}
"""
