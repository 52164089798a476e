"""DuckDB reference queries for the jobs in `timelines`."""

from morbiscope.plans.terms_sql import (
    COMMON_CTES,
    build_person_score_sql,
    build_scores_sql,
)

SCORE_HISTORY = f"""
WITH {COMMON_CTES}
SELECT person_id, onset AS valid_from, lead(onset) OVER (PARTITION BY person_id ORDER BY onset) AS valid_to,
    {build_person_score_sql("days.person_id", "condition_start_date <= onset")} AS comorbidity_score
FROM (SELECT DISTINCT person_id, onset FROM onsets) AS days"""

SCORE_AT_VISIT = f"""
WITH {COMMON_CTES}
SELECT visit_occurrence_id, person_id,
    {build_person_score_sql("v.person_id", "condition_start_date < visit_start_date")} AS prior_score,
    {build_person_score_sql("v.person_id", "visit_start_date - condition_start_date BETWEEN 1 AND 365")} AS past_year_score
FROM (SELECT DISTINCT visit_occurrence_id, person_id, visit_start_date FROM visits) AS v"""

SCORE_ROLLING_YEAR = f"""
WITH {COMMON_CTES},
covered AS (
    SELECT *, CAST(date_trunc('month', condition_start_date) + to_months(later) AS DATE) AS score_month
    FROM (SELECT *, unnest(range(12)) AS later FROM hits)
)
SELECT * FROM {build_scores_sql("covered", "person_id, score_month")}"""

CATEGORY_ONSETS = f"""
WITH {COMMON_CTES}
SELECT person_id, category_id, min(condition_start_date) AS first_date, max(condition_start_date) AS last_date,
    count(DISTINCT condition_occurrence_id) AS diagnosis_count,
    CAST(min(condition_start_date - birth_date) AS INTEGER) AS onset_age_days
FROM hits
GROUP BY ALL"""

CATEGORY_EPISODES = f"""
WITH {COMMON_CTES},
spans AS (
    SELECT DISTINCT person_id, category_id, condition_occurrence_id AS id, condition_start_date AS first_day,
        IF(condition_end_date >= condition_start_date, condition_end_date, condition_start_date) AS last_day
    FROM hits
),
marked AS (
    SELECT *, coalesce(first_day - max(last_day) OVER (
        PARTITION BY person_id, category_id ORDER BY first_day, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) > 30, true) AS opens
    FROM spans
),
assigned AS (
    SELECT *, max(IF(opens, first_day, NULL)) OVER (PARTITION BY person_id, category_id ORDER BY first_day, id)
        AS episode_start
    FROM marked
)
SELECT person_id, category_id, episode_start, max(last_day) AS episode_end, count(*) AS diagnosis_count
FROM assigned
GROUP BY ALL"""

CATEGORY_PROGRESSION = f"""
WITH {COMMON_CTES}
SELECT earlier.category_id AS from_category, later.category_id AS to_category, count(*) AS person_count,
    CAST(median(later.onset - earlier.onset) AS DOUBLE) AS median_days
FROM onsets AS earlier JOIN onsets AS later ON later.person_id = earlier.person_id AND later.onset > earlier.onset
GROUP BY ALL"""
