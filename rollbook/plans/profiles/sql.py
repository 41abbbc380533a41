"""DuckDB reference queries for the profile jobs."""

from rollbook.plans.common_sql import (
    DECODED_PROFILES,
    ENROLLMENT_COLUMNS,
    FROM_CHANGES,
    PROFILE_COLUMNS,
    RAW_MESSAGES,
    STUDENT_COLUMNS,
    decode_avro_cte,
    format_per_column,
    qualify_first,
    joined,
    qualify_latest,
    record_columns,
    utc_timestamp,
)


def _profiles_before_sql(cutoff_date: str) -> str:
    cutoff_filter = f"WHERE {utc_timestamp('arrived_at')} < '{cutoff_date}'"
    return joined(
        f"(FROM student_changes {cutoff_filter} {qualify_latest('student_id')})",
        f"(FROM enrollment_changes {cutoff_filter} {qualify_latest('enrollment_id')})",
    )


def _normalize_id_sql(id_expr: str) -> str:
    return f"translate(trim({id_expr}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


PROFILE_FK_JOIN = f"{FROM_CHANGES} FROM profiles"

STREAM_PROFILE_JOIN = PROFILE_FK_JOIN

LATEST_STUDENTS = (
    f"SELECT {STUDENT_COLUMNS}, seq FROM student_changes {qualify_latest('student_id')}"
)

STREAM_LATEST_STUDENTS = LATEST_STUDENTS

LATEST_ENROLLMENTS = f"SELECT {ENROLLMENT_COLUMNS}, seq FROM enrollment_changes {qualify_latest('enrollment_id')}"

LATEST_FIRST_WINS = f"""
SELECT {ENROLLMENT_COLUMNS}, seq, count(*) OVER (PARTITION BY enrollment_id, coalesce(updated_at, 0)) AS tied_versions
FROM (SELECT DISTINCT * FROM enrollment_changes) {qualify_first("enrollment_id", "coalesce(updated_at, 0) DESC, seq")}
"""

PROFILES_AS_OF = _profiles_before_sql("2025-10-01")

PROFILE_SNAPSHOT_DIFF = f"""{FROM_CHANGES},
compared AS (
    SELECT enrollment_id, a.student_id AS old_student_id, b.student_id AS new_student_id,
           [{format_per_column("if(a.@ IS DISTINCT FROM b.@, '@', NULL)", PROFILE_COLUMNS)}] AS names
    FROM ({_profiles_before_sql("2025-01-01")}) a FULL JOIN profiles b USING (enrollment_id)
)
SELECT enrollment_id,
       CASE WHEN old_student_id IS NULL THEN 'added' WHEN new_student_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_student_id, new_student_id,
       if(change_kind = 'changed', array_to_string(list_sort(names), ','), NULL) AS changed_fields
FROM compared WHERE list_count(names) > 0
"""

VIEW_ROW_COUNTS = f"""{FROM_CHANGES}
SELECT 'students' AS store_name, count(*) AS row_count FROM students
UNION ALL SELECT 'enrollments', count(*) FROM enrollments
UNION ALL SELECT 'profiles', count(*) FROM profiles
UNION ALL SELECT 'serving', count(*) FROM serving_profiles
"""

PROFILE_VIEW_RESTORE = f"""{DECODED_PROFILES}
SELECT hex(msg_key) AS key_hex, {record_columns(PROFILE_COLUMNS)} FROM last_messages WHERE record IS NOT NULL
"""

PROFILE_VIEW_EXPORT = f"""{FROM_CHANGES}
SELECT school_year, district_id, count(*) AS profiles, count(DISTINCT student_id) AS students,
       min(enrollment_id) AS first_enrollment_id, max(enrollment_id) AS last_enrollment_id
FROM profiles GROUP BY 1, 2
"""

ENTITY_TABLES_MERGE = f"""
SELECT 'students' AS table_name, student_id AS record_id, seq, updated_at FROM ({LATEST_STUDENTS})
UNION ALL SELECT 'student_enrollments', enrollment_id, seq, updated_at FROM ({LATEST_ENROLLMENTS})
"""

PROFILE_INCREMENTAL_REFRESH = f"""{FROM_CHANGES}
SELECT b.*, CASE WHEN a.student_id IS NULL THEN 'inserted'
                 WHEN {format_per_column("a.@ IS DISTINCT FROM b.@", PROFILE_COLUMNS, " OR ")} THEN 'updated'
                 ELSE 'unchanged' END AS outcome
FROM profiles b LEFT JOIN ({_profiles_before_sql("2026-03-01")}) a USING (enrollment_id)
"""

STREAM_SCHOOL_HEADCOUNTS = f"""{FROM_CHANGES}
SELECT school_year, school_id, coalesce(grade_level, 'UNSET') AS grade_level, count(*) AS active_profiles
FROM profiles WHERE enrollment_status = 'ACTIVE' GROUP BY 1, 2, 3
"""

PROFILE_JOIN_CHANGELOG = (
    f"{FROM_CHANGES} SELECT cause, seq, op, {PROFILE_COLUMNS} FROM changelog"
)

ENROLLMENT_REASSIGNMENTS = f"""{FROM_CHANGES},
moves AS (
    SELECT b.seq, b.enrollment_id, a.student_id AS from_student_id, b.student_id AS to_student_id,
           EXISTS (FROM student_log s WHERE s.student_id = a.student_id AND s.turn < b.turn) AS old_known,
           EXISTS (FROM student_log s WHERE s.student_id = b.student_id AND s.turn < b.turn) AS new_known
    FROM enrollment_steps b JOIN enrollment_log a ON a.turn = b.held WHERE a.student_id != b.student_id
)
SELECT seq, enrollment_id, from_student_id, to_student_id,
       if(old_known, if(new_known, 'moved', 'retracted'), if(new_known, 'joined', 'waiting')) AS effect
FROM moves
"""

JOIN_WAIT_TIMES = f"""{FROM_CHANGES}
SELECT enrollment_id, {utc_timestamp("seen.arrived_at")} AS first_seen_at, cause AS joined_by,
       {utc_timestamp("shown.arrived_at")} AS first_joined_at, epoch_us(shown.arrived_at) - epoch_us(seen.arrived_at) AS wait_us
FROM (FROM enrollment_log {qualify_first("enrollment_id", "turn")}) seen
LEFT JOIN (FROM changelog {qualify_first("enrollment_id", "turn")}) shown USING (enrollment_id)
"""

JOIN_FANOUT_TOP = f"""{FROM_CHANGES},
fan_outs AS (
    SELECT s.student_id, count(op) AS fan_out FROM student_log s LEFT JOIN changelog USING (turn) GROUP BY 1, turn
)
SELECT row_number() OVER (ORDER BY sum(fan_out) DESC, student_id)::INT AS rank_no, student_id,
       count(*) AS student_rows, sum(fan_out)::BIGINT AS upserts, max(fan_out) AS largest_fanout
FROM fan_outs GROUP BY student_id QUALIFY rank_no <= 100
"""

ORPHAN_ENROLLMENTS = f"""{FROM_CHANGES}
SELECT {ENROLLMENT_COLUMNS},
       (SELECT min(s.student_id) FROM students s
        WHERE {_normalize_id_sql("s.student_id")} = {_normalize_id_sql("e.student_id")}) AS likely_student_id
FROM enrollments e WHERE student_id NOT IN (SELECT student_id FROM students)
"""

STUDENTS_WITHOUT_ENROLLMENT = f"""{FROM_CHANGES}
SELECT {STUDENT_COLUMNS},
       (SELECT count(DISTINCT enrollment_id) FROM enrollment_changes e
        WHERE e.student_id = s.student_id) AS former_enrollments
FROM students s WHERE student_id NOT IN (SELECT student_id FROM enrollments)
"""


def _consolidate_sql(entity: str, topic: str, columns: str) -> str:
    fields = columns.removesuffix(", updated_at")
    message_order = "[epoch_us(arrived_at), partition_no, log_offset]"
    return f"""
    FROM (
        SELECT {record_columns(columns)}, 'topic' AS source, 1 AS rank, {message_order} AS place
        FROM inputs WHERE topic = '{topic}' AND record IS NOT NULL
        UNION ALL SELECT {columns}, 'export', 2, [seq] FROM {entity}_changes
        UNION ALL SELECT {record_columns(f"{fields}, {entity}_updated_at")}, 'archive', 3, {message_order}
        FROM last_messages WHERE record IS NOT NULL
    ) {qualify_first(f"{entity}_id", "coalesce(updated_at, 0) DESC, rank, place DESC")}"""


MULTI_SOURCE_CONSOLIDATION = f"""{DECODED_PROFILES}, {decode_avro_cte("inputs", RAW_MESSAGES)},
students AS ({_consolidate_sql("student", "students", STUDENT_COLUMNS)}),
enrollments AS ({_consolidate_sql("enrollment", "student-enrollments", ENROLLMENT_COLUMNS)})
SELECT p.*, s.source AS student_source, e.source AS enrollment_source
FROM ({joined("students", "enrollments")}) p JOIN students s USING (student_id) JOIN enrollments e USING (enrollment_id)
"""


def _latest_plausible_sql(entity: str) -> str:
    is_plausible = "coalesce(updated_at::HUGEINT * 1000 <= epoch_us(arrived_at) + 86400000000, true)"
    return (
        f"(FROM {entity}_changes WHERE {is_plausible} {qualify_latest(f'{entity}_id')})"
    )


FUTURE_RECORD_ROLLBACK = f"""{FROM_CHANGES},
repaired AS ({joined(_latest_plausible_sql("student"), _latest_plausible_sql("enrollment"))})
SELECT 'upsert' AS op, * FROM (FROM repaired EXCEPT FROM profiles)
UNION ALL BY NAME SELECT 'delete' AS op, enrollment_id FROM profiles ANTI JOIN repaired USING (enrollment_id)
"""

VIEW_STORAGE_PURGE = f"""{DECODED_PROFILES},
counts AS (SELECT msg_key, count(*) AS applied FROM messages WHERE record IS NOT NULL OR msg_value IS NULL GROUP BY 1)
SELECT hex(msg_key) AS key_hex, applied AS messages, (record IS NOT NULL)::BIGINT AS stored_rows,
       {record_columns("student_id, enrollment_updated_at")}
FROM last_messages JOIN counts USING (msg_key)
"""
