"""DuckDB reference queries for the topic jobs."""

from rollbook.plans.common_sql import (
    DECODED_MESSAGES,
    ENROLLMENT_COLUMNS,
    FROM_CHANGES,
    LAST_MESSAGE_FIRST,
    PROFILE_COLUMNS,
    RAW_MESSAGES,
    REQUIRED_COLUMNS,
    STUDENT_COLUMNS,
    decode_avro_cte,
    qualify_first,
    frame_hex,
    parse_json_object,
    json_record,
    record_columns,
    utc_timestamp,
)

_ID_FIELD = "if(topic = 'students', 'student_id', 'enrollment_id')"
_ARRIVAL_MONTH = (
    f"date_trunc('month', {utc_timestamp('arrived_at')})::DATE AS arrival_month"
)
_COMPACTION_FILTER = f"WHERE msg_key IS NOT NULL {qualify_first('topic, partition_no, msg_key', 'log_offset DESC')}"
_INPUT_TOPICS = (
    ("students", 1, STUDENT_COLUMNS),
    ("student-enrollments", 2, ENROLLMENT_COLUMNS),
)

TOPIC_PARTITION_SUMMARY = f"""
SELECT topic, partition_no, count(*) AS messages, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       max(log_offset) - min(log_offset) + 1 - count(*) AS skipped_offsets,
       count(*) - count(msg_key) AS null_keys, count(*) - count(msg_value) AS null_values,
       sum(size)::BIGINT AS total_bytes, max(size) AS largest_bytes,
       {utc_timestamp("min(arrived_at)")} AS first_arrived_at, {utc_timestamp("max(arrived_at)")} AS last_arrived_at
FROM (SELECT *, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size FROM {RAW_MESSAGES})
GROUP BY 1, 2
"""

STUDENT_AVRO_DECODE = f"""{DECODED_MESSAGES}
SELECT partition_no, log_offset, schema_id, {record_columns(STUDENT_COLUMNS)}
FROM messages WHERE topic = 'students' AND record IS NOT NULL
"""

ENROLLMENT_AVRO_DECODE = f"""{DECODED_MESSAGES}
SELECT partition_no, log_offset, {_ARRIVAL_MONTH}, schema_id, {record_columns(ENROLLMENT_COLUMNS)}
FROM messages WHERE topic = 'student-enrollments' AND record IS NOT NULL
"""

MESSAGE_KEY_DECODE = f"""{DECODED_MESSAGES}, {decode_avro_cte("keys", RAW_MESSAGES, "key")},
texts AS (
    SELECT topic, partition_no, log_offset, keys.msg_key, try(decode(keys.msg_key)) AS text,
           keys.record[{_ID_FIELD}] AS avro_id, messages.record[{_ID_FIELD}] AS payload_id
    FROM keys JOIN messages USING (topic, partition_no, log_offset)
),
members AS (SELECT *, json_extract({parse_json_object("text")}, {_ID_FIELD}) AS member FROM texts)
SELECT topic, partition_no, log_offset,
       CASE WHEN msg_key IS NULL THEN 'missing'
            WHEN avro_id IS NOT NULL THEN 'avro'
            WHEN json_type(member) = 'VARCHAR' THEN 'json'
            WHEN text != '' AND hex(msg_key) NOT LIKE '00%' THEN 'text'
            ELSE 'junk' END AS key_form,
       CASE key_form WHEN 'avro' THEN avro_id WHEN 'json' THEN member ->> '$' WHEN 'text' THEN text END AS key_id,
       payload_id, key_id = payload_id AS agrees
FROM members
"""

SCHEMA_VERSION_USAGE = f"""{DECODED_MESSAGES}
SELECT topic, {_ARRIVAL_MONTH}, coalesce(schema_id, -1) AS schema_id, subject, version_no,
       count(*) AS messages, count(record) AS readable
FROM messages LEFT JOIN writer_schemas USING (schema_id) GROUP BY 1, 2, 3, 4, 5
"""

_LATEST_PER_RECORD = qualify_first(
    "topic, record_id", f"coalesce(updated_at, 0) DESC, {LAST_MESSAGE_FIRST}"
)

COMPACTION_REPLAY_DRIFT = f"""{DECODED_MESSAGES},
versions AS (
    SELECT *, record[{_ID_FIELD}] AS record_id, record['updated_at']::BIGINT AS updated_at,
           [record[name] FOR name IN string_split('{STUDENT_COLUMNS}, {ENROLLMENT_COLUMNS}', ', ')] AS content
    FROM messages
),
whole AS (FROM versions WHERE record IS NOT NULL {_LATEST_PER_RECORD}),
replayed AS (FROM (FROM versions {_COMPACTION_FILTER}) WHERE record IS NOT NULL {_LATEST_PER_RECORD})
SELECT topic, record_id, if(replayed.record IS NULL, 'lost', 'changed') AS drift,
       whole.updated_at AS full_updated_at, replayed.updated_at AS replay_updated_at
FROM whole LEFT JOIN replayed USING (topic, record_id) WHERE whole.content IS DISTINCT FROM replayed.content
"""

# Omits the new partition and offset, which are implementation-defined.
REKEYED_MESSAGES = f"""{DECODED_MESSAGES}
SELECT partition_no, log_offset, record['enrollment_id'] AS new_key, hex(msg_value) AS value_hex,
       row_number() OVER (PARTITION BY new_key ORDER BY arrived_at, partition_no, log_offset) AS key_position
FROM messages WHERE topic = 'student-enrollments' AND record IS NOT NULL
"""

TOPIC_SCHEMA_MIGRATION = DECODED_MESSAGES + " UNION ALL ".join(
    f"""
    SELECT topic, partition_no, log_offset, hex(msg_key) AS key_hex, schema_id AS old_schema_id,
           {frame_hex(schema_id, columns)} AS value_hex
    FROM (SELECT *, {record_columns(columns)} FROM messages)
    WHERE topic = '{topic}' AND (record IS NOT NULL OR msg_value IS NULL)"""
    for topic, schema_id, columns in _INPUT_TOPICS
)

COMPACT_LOG = f"""
SELECT topic, partition_no, log_offset, {utc_timestamp("arrived_at")} AS arrived_at,
       hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM {RAW_MESSAGES} {_COMPACTION_FILTER}
"""

CHANGELOG_DROP_UNCHANGED = """
SELECT partition_no, log_offset, hex(msg_key) AS key_hex, msg_value IS NULL AS is_delete
FROM profile_topic WHERE msg_key IS NOT NULL
QUALIFY msg_value IS DISTINCT FROM
        lag(msg_value) OVER (PARTITION BY msg_key ORDER BY arrived_at, partition_no, log_offset)
"""


def _recovery_sql(topic: str, schema_id: int, columns: str) -> str:
    field_exprs, matches_schema = json_record(columns)
    return f"""
    SELECT topic, partition_no, log_offset, {matches_schema} AS recovered,
           if(recovered, {columns.split(", ")[0]}, NULL) AS record_id,
           if(recovered, {frame_hex(schema_id, columns)}, NULL) AS value_hex
    FROM (SELECT *, {field_exprs} FROM letters WHERE topic = '{topic}')"""


DEAD_LETTER_RECOVERY = f"""{DECODED_MESSAGES},
texts AS (SELECT *, try(decode(msg_value)) AS text FROM messages WHERE record IS NULL),
letters AS (SELECT *, {parse_json_object("text")} AS object FROM texts)
{" UNION ALL ".join(_recovery_sql(*entity) for entity in _INPUT_TOPICS)}
"""

# Omits the partition and offset, which are implementation-defined.
AVRO_RECORD_MESSAGES = f"""
SELECT 'students' AS topic, seq, {frame_hex(4, "student_id")} AS key_hex, {frame_hex(1, STUDENT_COLUMNS)} AS value_hex
FROM (SELECT DISTINCT * FROM student_changes)
UNION ALL
SELECT 'student-enrollments', seq, {frame_hex(5, "enrollment_id")}, {frame_hex(2, ENROLLMENT_COLUMNS)}
FROM (SELECT DISTINCT * FROM enrollment_changes)
"""

PROFILE_TOPIC_PUBLISH = f"""{FROM_CHANGES},
encoded AS MATERIALIZED (SELECT cause, seq, enrollment_id, {frame_hex(3, PROFILE_COLUMNS)} AS value_hex FROM changelog)
FROM encoded WHERE strlen(enrollment_id) + coalesce(length(value_hex), 0) // 2 <= 1048576
"""

OVERSIZE_PROFILE_GUARD = f"""{FROM_CHANGES},
encoded AS MATERIALIZED (SELECT enrollment_id, student_id, {frame_hex(3, PROFILE_COLUMNS)} AS value_hex FROM profiles)
SELECT enrollment_id, student_id, strlen(enrollment_id) + length(value_hex) // 2 AS message_bytes,
       message_bytes <= 1048576 AS published
FROM encoded
"""

SERVING_AVRO_EXPORT = f"""
SELECT student_id, CASE {" ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in REQUIRED_COLUMNS)} END AS missing_field,
       if(missing_field IS NULL, {frame_hex(6, "student_id")}, NULL) AS key_hex,
       {frame_hex(3, PROFILE_COLUMNS)} AS value_hex
FROM serving_profiles
"""
