"""DuckDB reference queries for the school reports."""

from rollbook.plans.common_sql import (
    FROM_CHANGES,
    qualify_latest,
    school_year_start,
    parse_date,
)

_ENROLLMENTS_CTE = f"""
WITH enrollments AS (
    SELECT *, {school_year_start("school_year")} AS year, {parse_date("entry_date")} AS entered,
           if(exit_date IS NULL, DATE '9999-12-31', {parse_date("exit_date")}) AS exited
    FROM enrollment_changes {qualify_latest("enrollment_id")}
),
assigned AS (FROM enrollments WHERE student_id != 'STU000000000000'),
days AS (
    FROM (
        SELECT enrollment_id, student_id, school_id, entered, exited,
               unnest(generate_series(make_date(year, 7, 1), make_date(year + 1, 6, 30), INTERVAL 1 DAY))::DATE AS day
        FROM enrollments
    ) WHERE day BETWEEN entered AND exited
)"""

SCHOOL_DAILY_MEMBERSHIP = f"""{_ENROLLMENTS_CTE}
SELECT school_id, day AS roll_day, count(*) AS enrollments, count(DISTINCT student_id) AS students
FROM days GROUP BY 1, 2
"""

OVERLAPPING_ENROLLMENTS = f"""{_ENROLLMENTS_CTE},
spans AS (SELECT enrollment_id, student_id, school_id, min(day) AS opens, max(day) AS closes FROM days GROUP BY ALL)
SELECT a.enrollment_id, student_id, a.school_id, count(*) AS overlap_count,
       count(*) FILTER (a.school_id != b.school_id) AS other_school_count
FROM spans a JOIN spans b USING (student_id)
WHERE a.enrollment_id != b.enrollment_id AND a.opens <= b.closes AND b.opens <= a.closes GROUP BY 1, 2, 3
"""

ENROLLMENT_SPELLS = f"""{_ENROLLMENTS_CTE},
islands AS (SELECT *, day - dense_rank() OVER (PARTITION BY student_id ORDER BY day)::INT AS island FROM days)
SELECT student_id, min(day) AS spell_start, max(day) AS spell_end,
       count(DISTINCT enrollment_id) AS enrollments, count(DISTINCT school_id) AS schools,
       (min(day) - lag(max(day)) OVER (PARTITION BY student_id ORDER BY min(day)) - 1)::INT AS gap_days
FROM islands GROUP BY student_id, island
"""

ENROLLMENT_HEADCOUNT_ROLLUP = f"""{FROM_CHANGES}
SELECT CASE grouping(school_year, district_id, school_id)
            WHEN 0 THEN 'school' WHEN 1 THEN 'district' WHEN 3 THEN 'year' ELSE 'total' END AS rollup_level,
       school_year, district_id, school_id, count(*) AS profiles,
       count(*) FILTER (enrollment_status = 'ACTIVE') AS active_profiles, count(DISTINCT student_id) AS students
FROM profiles GROUP BY ROLLUP (school_year, district_id, school_id)
"""

SCHOOL_TRANSFER_FLOWS = f"""{_ENROLLMENTS_CTE}
SELECT school_year, from_school_id, school_id AS to_school_id, count(*) AS transfers,
       count(DISTINCT student_id) AS students, count(*) FILTER (from_district_id != district_id) AS cross_district
FROM (
    SELECT *, lag(school_id) OVER stays AS from_school_id, lag(district_id) OVER stays AS from_district_id
    FROM assigned WHERE entered IS NOT NULL
    WINDOW stays AS (PARTITION BY student_id, school_year ORDER BY entered, enrollment_id)
) WHERE from_school_id != school_id GROUP BY 1, 2, 3
"""

SCHOOL_YEAR_RETENTION = f"""{_ENROLLMENTS_CTE},
fates AS (
    SELECT DISTINCT school_year, district_id, student_id,
           (SELECT bool_or(b.district_id = a.district_id) FROM assigned b
            WHERE b.student_id = a.student_id AND b.year = a.year + 1) AS stays
    FROM assigned a WHERE year + 1 IN (SELECT year FROM assigned)
)
SELECT school_year, district_id, count(*) AS students, count(*) FILTER (stays) AS stayed,
       count(*) FILTER (NOT stays) AS moved, count(*) FILTER (stays IS NULL) AS gone,
       count(*) FILTER (stays) / count(*) AS retention_rate
FROM fates GROUP BY 1, 2
"""

# Ground-truth labels for the profiles scored by the exit risk model.
EARLY_EXITS = f"""{FROM_CHANGES}
SELECT enrollment_id, student_id, enrollment_status IS NOT DISTINCT FROM 'INACTIVE' AS left_early
FROM profiles WHERE school_year = '2025-2026'
"""
