"""Shared SQL fragments for the jobs' DuckDB reference queries.

The queries favour readability over performance and share no logic with the Spark code.
They expect each input table to be registered as a view with the same name.
"""

STUDENT_STRING_COLUMNS = (
    "state_student_id, first_name, last_name, date_of_birth, grade_level"
)
PLACEMENT_STRING_COLUMNS = (
    "school_id, district_id, school_year, entry_date, exit_date, enrollment_status"
)
STUDENT_COLUMNS = f"student_id, {STUDENT_STRING_COLUMNS}, updated_at"
ENROLLMENT_COLUMNS = (
    f"enrollment_id, student_id, {PLACEMENT_STRING_COLUMNS}, updated_at"
)
PROFILE_COLUMNS = f"student_id, {STUDENT_STRING_COLUMNS}, enrollment_id, {PLACEMENT_STRING_COLUMNS}, student_updated_at, enrollment_updated_at"
SERVING_COLUMNS = f"student_id, {STUDENT_STRING_COLUMNS}, student_updated_at, enrollment_id, {PLACEMENT_STRING_COLUMNS}, enrollment_updated_at"
REQUIRED_COLUMNS = (
    "student_id",
    "first_name",
    "last_name",
    "enrollment_id",
    "school_id",
    "district_id",
    "school_year",
)

LAST_MESSAGE_FIRST = "arrived_at DESC, partition_no DESC, log_offset DESC"


def format_per_column(template: str, columns: str, separator: str = ", ") -> str:
    """Render `template` once per column, replacing `@` with the column name."""
    return separator.join(template.replace("@", name) for name in columns.split(", "))


def qualify_first(key: str, order: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


def qualify_latest(key: str, arrival_column: str = "seq") -> str:
    return qualify_first(key, f"coalesce(updated_at, 0) DESC, {arrival_column} DESC")


def utc_timestamp(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_date(text: str) -> str:
    matches_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {matches_format} THEN try_cast({text} AS DATE) END"


def school_year_start(text: str) -> str:
    start_year = f"try_cast({text}[1:4] AS INT)"
    end_year = f"try_cast({text}[6:9] AS INT)"
    matches_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{4}}')"
    return f"CASE WHEN {matches_format} AND {start_year} > 0 AND {end_year} = {start_year} + 1 THEN {start_year} END"


def parse_json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def joined(students: str, enrollments: str) -> str:
    """Build a query that joins the latest student and enrollment records into profiles."""
    return f"""
    SELECT student_id, {STUDENT_STRING_COLUMNS}, enrollment_id, {PLACEMENT_STRING_COLUMNS},
           s.updated_at AS student_updated_at, e.updated_at AS enrollment_updated_at
    FROM {enrollments} e JOIN {students} s USING (student_id)"""


def _avro_long(number: str) -> str:
    zigzag = f"if({number} >= 0, 2 * {number}::HUGEINT, -2 * {number}::HUGEINT - 1)"
    varint_byte = f"printf('%02X', (({zigzag} >> bits) % 128 + if({zigzag} >> bits > 127, 128, 0))::INT)"
    return f"array_to_string([{varint_byte} FOR bits IN range(0, 70, 7) IF bits = 0 OR {zigzag} >> bits > 0], '')"


def frame_hex(schema_id: int, columns: str) -> str:
    """Build SQL that encodes `columns` as an Avro frame in hex, or null if a required column is null."""
    parts = [f"'00{schema_id:08X}'"]
    for name in columns.split(", "):
        value = (
            _avro_long(name)
            if name.endswith("updated_at")
            else f"{_avro_long(f'strlen({name})')} || hex({name})"
        )
        parts.append(
            value
            if name in REQUIRED_COLUMNS
            else f"if({name} IS NULL, '00', '02' || {value})"
        )
    return " || ".join(parts)


def decode_avro_cte(cte_name: str, messages: str, part: str = "value") -> str:
    """Build a CTE that adds `schema_id` and `record` to `messages`.

    `record` is a map of strings, or null if decoding fails. Each recursive step consumes one field
    from the start of the hex-encoded frame.
    """
    varint_terms = "[('0x' || number[i:i + 1])::INT::HUGEINT % 128 << i // 2 * 7 FOR i IN range(1, length(number), 2)]"
    return f"""
{cte_name}_frames AS (
    SELECT *, CASE WHEN hex(msg_{part}) LIKE '00________%' THEN ('0x' || hex(msg_{part})[3:10])::BIGINT END AS schema_id
    FROM {messages}
),
{cte_name}_steps AS (
    SELECT topic, partition_no, log_offset, json_extract(schema_json, '$.fields[*]') AS fields,
           hex(msg_{part})[11:] AS rest, MAP {{}}::MAP(VARCHAR, VARCHAR) AS record
    FROM {cte_name}_frames JOIN writer_schemas USING (schema_id) WHERE subject = topic || '-{part}'
    UNION ALL
    SELECT topic, partition_no, log_offset, fields[2:], tail[taken + 1:],
           map_concat(record, MAP {{(fields[1] ->> 'name'): CASE WHEN branch = '00' THEN NULL
               WHEN is_text THEN decode(unhex(tail[:taken]), 'replace') ELSE amount::VARCHAR END}})
    FROM (
        SELECT *, json_type(fields[1], 'type') = 'ARRAY' AS is_union,
               contains(fields[1] ->> 'type', 'string') AS is_text,
               if(is_union, rest[:2], '02') AS branch,
               if(is_union, rest[3:], rest) AS body,
               if(branch = '00', '', regexp_extract(body[:20], '^([89A-F].)*[0-7].')) AS number,
               body[length(number) + 1:] AS tail
        FROM {cte_name}_steps WHERE len(fields) > 0
    ),
    LATERAL (SELECT coalesce(list_sum({varint_terms}), 0) AS zigzag),
    LATERAL (SELECT try_cast(if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) AS BIGINT) AS amount),
    LATERAL (SELECT if(is_text, 2 * greatest(least(amount, length(tail) + 1), -1), 0) AS taken)
    WHERE branch = '00' OR branch = '02' AND number != '' AND taken BETWEEN 0 AND length(tail)
),
{cte_name} AS (
    SELECT frames.*, record FROM {cte_name}_frames frames
    LEFT JOIN (FROM {cte_name}_steps WHERE len(fields) = 0) USING (topic, partition_no, log_offset)
)"""


def record_columns(columns: str) -> str:
    """Build a select list that extracts typed columns from a decoded `record` map."""
    return ", ".join(
        f"record['{name}']{'::BIGINT' if name.endswith('updated_at') else ''} AS {name}"
        for name in columns.split(", ")
    )


def json_record(columns: str) -> tuple[str, str]:
    """Build a typed select list for a JSON `object` and a predicate that validates it against the record schema."""
    type_checks, projections = [], []
    for name in columns.split(", "):
        json_type = f"coalesce(json_type(object, '{name}'), 'NULL')"
        if name == "updated_at":
            projections.append(f"try_cast(object ->> '{name}' AS BIGINT) AS {name}")
            type_checks.append(
                f"({json_type} = 'NULL' OR {json_type} LIKE '%BIGINT' AND {name} IS NOT NULL)"
            )
        else:
            projections.append(f"object ->> '{name}' AS {name}")
            type_checks.append(
                f"{json_type} = 'VARCHAR'"
                if name in REQUIRED_COLUMNS
                else f"{json_type} IN ('VARCHAR', 'NULL')"
            )
    return ", ".join(projections), " AND ".join(type_checks)


def _replay_cte(entity: str) -> str:
    """Build the `<entity>_steps` CTE: each record's `turn`, the key's `next_turn`, and its latest record so far."""
    return f"""
{entity}_turns AS (
    SELECT turn, lead(turn) OVER so_far AS next_turn,
           (max([coalesce(updated_at, 0), turn]) OVER so_far)[2] AS winner,
           (max([coalesce(updated_at, 0), turn])
            OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))[2] AS held
    FROM {entity}_log WINDOW so_far AS (PARTITION BY {entity}_id ORDER BY turn)
),
{entity}_steps AS (SELECT t.*, w.* EXCLUDE (turn) FROM {entity}_turns t JOIN {entity}_log w ON w.turn = t.winner)"""


# Requires `student_log` and `enrollment_log`, where `turn` is an arrival sequence number shared by both.
_JOIN_CTES = f"""
students AS (FROM student_log {qualify_latest("student_id", "turn")}),
enrollments AS (FROM enrollment_log {qualify_latest("enrollment_id", "turn")}),
profiles AS ({joined("students", "enrollments")}),
{_replay_cte("student")},
{_replay_cte("enrollment")},
attempts AS (
    SELECT e.turn, e.winner AS enrollment, s.winner AS student, enrollment_id
    FROM enrollment_steps e ASOF LEFT JOIN student_steps s ON e.student_id = s.student_id AND e.turn > s.turn
    UNION ALL
    SELECT s.turn, e.winner, s.winner, enrollment_id
    FROM student_steps s JOIN enrollment_steps e USING (student_id)
    WHERE e.turn < s.turn AND coalesce(s.turn < e.next_turn, true)
),
emitted AS (
    FROM attempts QUALIFY coalesce(student, lag(student) OVER (PARTITION BY enrollment_id ORDER BY turn)) IS NOT NULL
),
changelog AS (
    SELECT causes.*, if(student IS NULL, 'delete', 'upsert') AS op,
           s.student_id, {STUDENT_STRING_COLUMNS}, emitted.enrollment_id, {PLACEMENT_STRING_COLUMNS},
           s.updated_at AS student_updated_at, e.updated_at AS enrollment_updated_at
    FROM emitted JOIN causes USING (turn)
    LEFT JOIN student_log s ON s.turn = student
    LEFT JOIN enrollment_log e ON e.turn = if(student IS NULL, NULL, enrollment)
),
last_writes AS (FROM changelog WHERE op = 'upsert' {qualify_first("student_id", "turn DESC, enrollment_id DESC")})"""

# CTEs for the views and the join changelog, built from the exported changes.
FROM_CHANGES = f"""
WITH causes AS (
    SELECT *, row_number() OVER (ORDER BY seq, cause DESC) AS turn
    FROM (SELECT 'student' AS cause, seq, arrived_at FROM student_changes
          UNION SELECT 'enrollment', seq, arrived_at FROM enrollment_changes)
),
student_log AS (SELECT DISTINCT turn, c.* FROM student_changes c JOIN causes USING (seq) WHERE cause = 'student'),
enrollment_log AS (
    SELECT DISTINCT turn, c.* FROM enrollment_changes c JOIN causes USING (seq) WHERE cause = 'enrollment'
),
{_JOIN_CTES}"""

RAW_MESSAGES = """(
    SELECT 'students' AS topic, * FROM student_topic UNION ALL SELECT 'student-enrollments', * FROM enrollment_topic
)"""

DECODED_MESSAGES = f"WITH RECURSIVE {decode_avro_cte('messages', RAW_MESSAGES)}"

# CTEs for the views and the join changelog, built from the raw topics.
FROM_TOPICS = f"""{DECODED_MESSAGES},
turns AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at, topic != 'students', partition_no, log_offset) AS turn
    FROM messages WHERE record IS NOT NULL
),
causes AS (SELECT turn, topic, partition_no, log_offset FROM turns),
student_log AS (SELECT turn, arrived_at, {record_columns(STUDENT_COLUMNS)} FROM turns WHERE topic = 'students'),
enrollment_log AS (SELECT turn, arrived_at, {record_columns(ENROLLMENT_COLUMNS)} FROM turns WHERE topic != 'students'),
{_JOIN_CTES}"""

DECODED_PROFILES = f"""
WITH RECURSIVE {decode_avro_cte("messages", "(SELECT 'student-profiles' AS topic, * FROM profile_topic)")},
last_messages AS (
    FROM messages WHERE msg_key IS NOT NULL AND (record IS NOT NULL OR msg_value IS NULL)
    {qualify_first("msg_key", LAST_MESSAGE_FIRST)}
)"""
