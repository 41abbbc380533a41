"""DuckDB reference queries for the front-desk jobs."""

from rollbook.plans.common_sql import (
    LAST_MESSAGE_FIRST,
    qualify_first,
    parse_json_object,
    utc_timestamp,
)

_MESSAGES_CTE = f"""
WITH messages AS (
    SELECT *, {parse_json_object("msg_value")} AS object,
           msg_ts <= max(msg_ts) OVER (ORDER BY arrived_at) - INTERVAL 6 MINUTE AS is_late
    FROM (SELECT 'students-json' AS topic, * FROM student_json_topic
          UNION ALL SELECT 'enrollments-json', * FROM enrollment_json_topic)
),
s AS (FROM messages WHERE topic = 'students-json' AND msg_key IS NOT NULL AND msg_value IS NOT NULL),
e AS (FROM messages WHERE topic = 'enrollments-json' AND msg_key IS NOT NULL AND msg_value IS NOT NULL)"""

_JOIN_CONDITION = "s.msg_key = e.msg_key AND abs(epoch_us(e.msg_ts) - epoch_us(s.msg_ts)) <= 300_000_000"

_POSITION_COLUMNS = """s.partition_no AS student_partition, s.log_offset AS student_offset,
       e.partition_no AS enrollment_partition, e.log_offset AS enrollment_offset, s.msg_key"""

JSON_TOPIC_DECODE = f"""{_MESSAGES_CTE},
parsed AS (
    SELECT *, topic = 'students-json' AS is_student, object ->> 'student_id' AS student_id,
           if(is_student, object ->> 'first_name', NULL) AS first_name,
           if(is_student, object ->> 'last_name', NULL) AS last_name,
           if(is_student, NULL, object ->> 'enrollment_id') AS enrollment_id,
           if(is_student, NULL, object ->> 'enrollment_status') AS enrollment_status
    FROM messages
)
SELECT topic, partition_no, log_offset,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN object IS NULL THEN 'not_object'
            WHEN student_id || if(is_student, first_name || last_name, enrollment_id) IS NULL THEN 'missing_field'
            ELSE 'ok' END AS outcome,
       student_id, first_name, last_name, enrollment_id, enrollment_status
FROM parsed
"""

WINDOW_JOIN_PAIRS = f"""{_MESSAGES_CTE}
SELECT {_POSITION_COLUMNS}, epoch_us(e.msg_ts) - epoch_us(s.msg_ts) AS gap_us,
       {utc_timestamp("greatest(s.msg_ts, e.msg_ts)")} AS joined_at
FROM s JOIN e ON {_JOIN_CONDITION}
"""

# All JSON profiles. `is_optional` flags those that the streaming join may drop because a message arrived late.
VISIT_PROFILES = f"""{_MESSAGES_CTE}
SELECT {_POSITION_COLUMNS}, s.object ->> 'student_id' AS student_id, s.object ->> 'first_name' AS first_name,
       s.object ->> 'last_name' AS last_name, e.object ->> 'enrollment_id' AS enrollment_id,
       e.object ->> 'enrollment_status' AS enrollment_status, s.is_late OR e.is_late AS is_optional
FROM s JOIN e ON {_JOIN_CONDITION} WHERE s.object IS NOT NULL AND e.object IS NOT NULL
"""

# Student messages that the streaming join may report as unmatched. `is_optional` flags those it may omit.
UNMATCHED_STUDENTS = f"""{_MESSAGES_CTE}
SELECT partition_no, log_offset, msg_key, {utc_timestamp("msg_ts")} AS msg_ts,
       is_late OR EXISTS (FROM e WHERE {_JOIN_CONDITION}) AS is_optional
FROM s WHERE is_late OR NOT EXISTS (FROM e WHERE {_JOIN_CONDITION} AND NOT e.is_late)
"""

JSON_STUDENT_TABLE = f"""
SELECT msg_key, msg_value, partition_no, log_offset
FROM (FROM student_json_topic WHERE msg_key IS NOT NULL {qualify_first("msg_key", LAST_MESSAGE_FIRST)})
WHERE msg_value IS NOT NULL
"""

JSON_STUDENT_TABLE_STREAM = JSON_STUDENT_TABLE

LATE_MESSAGE_AUDIT = f"""{_MESSAGES_CTE}
SELECT topic, partition_no, count(*) AS messages, count(*) FILTER (lateness > 0) AS out_of_order,
       count(*) FILTER (lateness >= 60_000_000) AS past_grace,
       count(*) FILTER (lateness >= 360_000_000) AS past_window_and_grace, max(lateness) AS max_lateness_us
FROM (
    SELECT *, epoch_us(max(msg_ts) OVER (PARTITION BY topic, partition_no ORDER BY log_offset)) - epoch_us(msg_ts)
              AS lateness
    FROM messages
) GROUP BY 1, 2
"""
