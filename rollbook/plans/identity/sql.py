"""DuckDB SQL equivalents of the rule-based student matching jobs."""

from rollbook.plans.common_sql import qualify_latest, parse_date


def _normalize_name_sql(column: str) -> str:
    """Build SQL to normalize a name. DuckDB lowercases per code point, so dotted I and final sigma are special-cased."""
    trimmed_sql = f"replace(trim({column}, ' '), 'İ', 'i' || chr(775))"
    return rf"nullif(lower(regexp_replace({trimmed_sql}, '(\pL\pM*)Σ($|[^\pL\pM])', '\1ς\2', 'g')), '')"


_STUDENTS_CTE = f"""
students AS (
    SELECT student_id, updated_at, seq, if(trim(state_student_id, ' ') = '', NULL, state_student_id) AS state,
           {parse_date("date_of_birth")} AS born, {_normalize_name_sql("first_name")} AS given, {_normalize_name_sql("last_name")} AS family
    FROM student_changes {qualify_latest("student_id")}
)"""

DUPLICATE_STUDENT_PAIRS = f"""
WITH {_STUDENTS_CTE}
SELECT a.student_id AS student_id_a, b.student_id AS student_id_b, (a.given != b.given)::INT AS name_edits,
       a.state = b.state AS same_state_id
FROM students a JOIN students b USING (born, family)
WHERE a.student_id < b.student_id AND CASE WHEN abs(length(a.given) - length(b.given)) <= 1 THEN list_bool_or([
    a.given[:i] = b.given[:i]
    AND (a.given[i + 2:] IN (b.given[i + 2:], b.given[i + 1:]) OR a.given[i + 1:] = b.given[i + 2:])
    FOR i IN range(length(a.given) + 1)
]) END
"""

STUDENT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {_STUDENTS_CTE},
links AS (
    SELECT a.student_id AS one, b.student_id AS other FROM students a JOIN students b USING (state)
    UNION SELECT a.student_id, b.student_id FROM students a JOIN students b USING (born, given, family)
),
reached AS (
    SELECT student_id, student_id AS member FROM students
    UNION SELECT student_id, other FROM reached JOIN links ON one = member
)
SELECT reached.student_id, min(member) AS cluster_id, count(*) AS cluster_size,
       first(member ORDER BY coalesce(updated_at, 0) DESC, seq DESC) AS survivor_id
FROM reached JOIN students ON students.student_id = member GROUP BY 1
"""
