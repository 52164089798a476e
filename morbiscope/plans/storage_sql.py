"""DuckDB reference queries for the jobs in `storage`."""

from morbiscope.plans.terms_sql import (
    CHANGED_DIAGNOSES_CTES,
    CHANGED_SCORES_CTES,
    COMMON_CTES,
    build_hits_sql,
    build_scores_sql,
)

SCORE_TABLE_REBUILD = (
    f"WITH {COMMON_CTES} SELECT * FROM {build_scores_sql('database_hits')}"
)

SCORE_DATABASE_DATE_WINDOW = f"""
WITH {COMMON_CTES},
windowed AS (
    SELECT * FROM database_hits WHERE condition_start_date >= '2015-01-03' AND condition_start_date < '2016-01-03'
)
SELECT * FROM {build_scores_sql("windowed")}"""

SCORE_FROM_CATALOG = f"WITH {COMMON_CTES} SELECT * FROM scores"

SCORE_CSV_EXPORT = f"WITH {COMMON_CTES} SELECT *, row_number() OVER (ORDER BY person_id) AS line_position FROM scores"

SCORE_YEARLY_BACKFILL = f"""
WITH {COMMON_CTES},
yearly AS (SELECT *, CAST(year(condition_start_date) AS INTEGER) AS score_year FROM hits)
SELECT * FROM {build_scores_sql("yearly", "person_id, score_year")}"""

DIAGNOSES_MERGE_CHANGES = f"WITH {CHANGED_DIAGNOSES_CTES} SELECT * FROM changed"

SCORE_INCREMENTAL_UPSERT = f"""
WITH {COMMON_CTES}, {CHANGED_SCORES_CTES}
SELECT person_id, scores.comorbidity_score AS old_score, changed_scores.comorbidity_score AS new_score,
    CASE
        WHEN old_score IS NULL THEN 'inserted'
        WHEN new_score IS NULL THEN 'deleted'
        WHEN old_score <> new_score THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM scores FULL JOIN changed_scores USING (person_id)"""

SCORE_AFTER_PERSON_CHANGES = f"""
WITH RECURSIVE {COMMON_CTES},
in_force AS (
    SELECT * FROM person_changes
    QUALIFY row_number() OVER (PARTITION BY person_id, operation ORDER BY changed_at DESC, change_id DESC) = 1
),
pointers AS (
    SELECT person_id AS here, merged_into_id AS there FROM in_force WHERE operation = 'M' AND merged_into_id IS NOT NULL
),
reached AS (
    SELECT here AS origin, there AS node FROM pointers
    UNION
    SELECT origin, there FROM reached JOIN pointers ON here = node
),
survivors AS (
    SELECT origin AS person_id, min(node) AS survivor_id
    FROM reached
    WHERE node NOT IN (SELECT here FROM pointers) OR node IN (SELECT origin FROM reached WHERE origin = node)
    GROUP BY origin
),
corrected AS (SELECT person_id, CAST(birth_datetime AS DATE) AS birth_date FROM in_force WHERE operation = 'B'),
new_births AS (SELECT * FROM corrected UNION ALL SELECT * FROM births ANTI JOIN corrected USING (person_id)),
passed_on AS (
    SELECT new_births.person_id, code, vocabulary
    FROM dx
    LEFT JOIN survivors USING (person_id)
    JOIN new_births ON new_births.person_id = coalesce(survivor_id, dx.person_id)
    WHERE condition_type_concept_id = 32840 AND condition_start_date >= birth_date
)
SELECT person_id, coalesce(survivor_id, person_id) AS survivor_id, scores.comorbidity_score AS old_score,
    rescored.comorbidity_score AS new_score
FROM scores
FULL JOIN {build_scores_sql(build_hits_sql("passed_on"))} AS rescored USING (person_id)
LEFT JOIN survivors USING (person_id)"""
