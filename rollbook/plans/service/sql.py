"""DuckDB reference queries for the service jobs."""

from rollbook.plans.common_sql import (
    DECODED_MESSAGES,
    ENROLLMENT_COLUMNS,
    FROM_TOPICS,
    LAST_MESSAGE_FIRST,
    PROFILE_COLUMNS,
    SERVING_COLUMNS,
    STUDENT_COLUMNS,
    qualify_first,
    joined,
    parse_json_object,
    json_record,
    record_columns,
    utc_timestamp,
)

PROFILE_BUILD_BATCH = f"{FROM_TOPICS} FROM profiles"

STUDENT_TABLE_INGEST = f"{FROM_TOPICS} SELECT {STUDENT_COLUMNS} FROM students"

ENROLLMENT_TABLE_INGEST = f"{FROM_TOPICS} SELECT {ENROLLMENT_COLUMNS} FROM enrollments"

PROFILE_SERVICE_STREAM = f"{FROM_TOPICS} SELECT {SERVING_COLUMNS} FROM last_writes"

PROFILE_SERVICE_RESTART = f"{FROM_TOPICS} SELECT topic, partition_no, log_offset, op, {PROFILE_COLUMNS} FROM changelog"

DEAD_LETTER_ROUTING = f"""{DECODED_MESSAGES}
SELECT if(topic = 'students', 'students-dlq', 'enrollments-dlq') AS dlq_topic, partition_no, log_offset,
       hex(msg_key) AS key_hex, hex(msg_value) AS value_hex,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN schema_id IS NULL THEN 'bad_header'
            WHEN subject IS NULL THEN 'unknown_schema'
            WHEN subject != topic || '-value' THEN 'wrong_subject'
            ELSE 'bad_body' END AS reason
FROM messages LEFT JOIN writer_schemas USING (schema_id) WHERE record IS NULL
"""

FLOW_METRICS = f"""{FROM_TOPICS},
steps AS (SELECT turn, winner, held FROM student_turns UNION ALL SELECT turn, winner, held FROM enrollment_turns)
SELECT name AS topic,
       (SELECT count(*) FROM messages WHERE topic = name) AS consumed,
       (SELECT count(record) FROM messages WHERE topic = name) AS decoded,
       (SELECT count(*) FROM messages WHERE topic = name AND record IS NULL) AS dead_letters,
       if(name = 'students', (SELECT count(*) FROM students), (SELECT count(*) FROM enrollments)) AS current_rows,
       (SELECT count(*) FROM steps JOIN causes USING (turn) WHERE topic = name AND winner != turn) AS stale,
       (SELECT count(*) FROM changelog WHERE topic = name AND op = 'upsert') AS upserts,
       (SELECT count(*) FROM changelog WHERE topic = name AND op = 'delete') AS deletes
FROM (VALUES ('students'), ('student-enrollments')) topics(name)
"""

STREAM_BACKFILL_HANDOVER = f"""{FROM_TOPICS}
SELECT profiles.*, {utc_timestamp("greatest(s.arrived_at, e.arrived_at)")} >= '2026-01-01' AS from_stream
FROM profiles JOIN students s USING (student_id) JOIN enrollments e USING (enrollment_id)
"""

STREAM_DEAD_LETTER_RATES = f"""{DECODED_MESSAGES}
SELECT topic, date_trunc('hour', {utc_timestamp("arrived_at")}) AS hour_start, count(*) AS messages,
       count(*) - count(record) AS dead_letters, count(*) - count(msg_value) AS null_values,
       (count(*) - count(record)) / count(*) AS dead_share
FROM messages GROUP BY 1, 2
"""

_NEWEST_FIRST = "coalesce(updated_at, 0) DESC"


def _latest_loaded_sql(entity: str) -> str:
    return f"""(
    SELECT *, {utc_timestamp("arrived_at")} >= '2025-07-01' AS is_late FROM {entity}_changes WHERE load_no = 3 OR NOT is_late
    {qualify_first(f"{entity}_id", f"{_NEWEST_FIRST}, is_late DESC, seq DESC")})"""


SOURCE_LOADS_TO_PROFILES = f"""
FROM (VALUES (1), (2), (3)) loads(load_no), LATERAL ({joined(_latest_loaded_sql("student"), _latest_loaded_sql("enrollment"))})
"""


def _latest_accepted_sql(topic: str, columns: str) -> str:
    return f"""
    SELECT schema_id, {record_columns(columns)} FROM accepted WHERE topic = '{topic}'
    {qualify_first(columns.split(", ")[0], f"{_NEWEST_FIRST}, {LAST_MESSAGE_FIRST}")}"""


STREAM_SCHEMA_UPGRADE = f"""{DECODED_MESSAGES},
accepted AS (
    FROM messages JOIN writer_schemas USING (schema_id)
    WHERE record IS NOT NULL AND (version_no <= 2 OR {utc_timestamp("arrived_at")} >= '2025-07-01')
),
students AS ({_latest_accepted_sql("students", STUDENT_COLUMNS)}),
enrollments AS ({_latest_accepted_sql("student-enrollments", ENROLLMENT_COLUMNS)})
SELECT p.*, s.schema_id AS student_schema_id, e.schema_id AS enrollment_schema_id
FROM ({joined("students", "enrollments")}) p JOIN students s USING (student_id) JOIN enrollments e USING (enrollment_id)
"""


def _redriven(topic: str, dlq_topic: str, columns: str) -> str:
    key, (values, matches_schema) = columns.split(", ")[0], json_record(columns)
    return f"""
    SELECT '{dlq_topic}' AS dlq_topic, partition_no, log_offset, remedy, record_id,
           remedy != 'none' AND row_number() OVER (
               PARTITION BY record_id ORDER BY coalesce(clock, 0) DESC, was_dead DESC, {LAST_MESSAGE_FIRST}
           ) = 1 AS is_current
    FROM (
        SELECT *, CASE WHEN record IS NOT NULL THEN 'schema' WHEN {matches_schema} THEN 'json' ELSE 'none' END AS remedy,
               CASE remedy WHEN 'schema' THEN record['{key}'] WHEN 'json' THEN {key} END AS record_id,
               if(remedy = 'json', updated_at, record['updated_at']::BIGINT) AS clock
        FROM (SELECT *, {values} FROM judged WHERE topic = '{topic}')
    )
    QUALIFY was_dead"""


DEAD_LETTER_REDRIVE = f"""{DECODED_MESSAGES},
texts AS (SELECT *, try(decode(msg_value)) AS text FROM messages LEFT JOIN writer_schemas USING (schema_id)),
judged AS (SELECT *, record IS NULL OR version_no > 2 AS was_dead, {parse_json_object("text")} AS object FROM texts)
{_redriven("students", "students-dlq", STUDENT_COLUMNS)}
UNION ALL {_redriven("student-enrollments", "enrollments-dlq", ENROLLMENT_COLUMNS)}
"""
