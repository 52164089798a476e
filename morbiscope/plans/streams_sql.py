"""DuckDB reference queries for the output of the jobs in `streams` after all input has been processed."""

from morbiscope.plans.graphs_sql import SCORE_LINKED_PERSONS
from morbiscope.plans.scores_sql import SCORE_LIFETIME
from morbiscope.plans.terms_sql import (
    CHANGED_SCORES_CTES,
    COMMON_CTES,
    build_person_score_sql,
    build_scores_sql,
)

STREAM_LIFETIME_SCORES = SCORE_LIFETIME

STREAM_HIGH_SCORE_ALERTS = f"""
WITH {COMMON_CTES},
moments AS (
    SELECT *, {build_person_score_sql("times.person_id", "recorded_at <= moment")} AS score
    FROM (SELECT DISTINCT person_id, recorded_at AS moment FROM hits) AS times
)
SELECT person_id, min(moment) AS reached_at, arg_min(score, moment) AS score_reached
FROM moments
WHERE score >= 5
GROUP BY person_id"""

STREAM_DAILY_CATEGORY_COUNTS = f"""
WITH {COMMON_CTES}
SELECT CAST(recorded_at AS DATE) AS recorded_date, category_id,
    count(DISTINCT condition_occurrence_id) AS diagnosis_count
FROM hits
WHERE recorded_at IS NOT NULL
GROUP BY ALL"""

STREAM_VISIT_SCORES = f"""
WITH {COMMON_CTES},
visit_hits AS (
    SELECT * FROM hits JOIN visits USING (visit_occurrence_id, person_id)
    WHERE CAST(recorded_at AS DATE) - visit_start_date BETWEEN 0 AND 30
)
SELECT * FROM {build_scores_sql("visit_hits", "visit_occurrence_id, person_id")}"""

STREAM_SCORE_CORRECTIONS = (
    f"WITH {COMMON_CTES}, {CHANGED_SCORES_CTES} SELECT * FROM changed_scores"
)

STREAM_LINKED_SCORES = SCORE_LINKED_PERSONS
