"""DuckDB SQL reference queries for the jobs in `scores`."""

from morbiscope.codesets import published_code_set
from morbiscope.plans.terms_sql import (
    DIAGNOSES_CTES,
    MAIN_GUARD,
    STUDY_CATEGORIES_CTES,
    COMMON_CTES,
    build_hits_sql,
    listed,
    build_scores_sql,
)

SCORE_LIFETIME = f"WITH {COMMON_CTES} SELECT * FROM scores"

SCORE_DATE_WINDOW = f"""
WITH {COMMON_CTES},
in_window AS (
    SELECT * FROM hits WHERE condition_start_date >= DATE '2015-01-03' AND condition_start_date < DATE '2016-01-03'
)
SELECT * FROM {build_scores_sql("in_window")}"""

_PUBLISHED_ROWS = ", ".join(
    f"({category.category_id}, {list(category.prefixes)}, {category.weights['weight']})"
    for category in published_code_set().categories
)

SCORE_PUBLISHED_CODE_SET = f"""
WITH {DIAGNOSES_CTES},
published (category_id, prefixes, weight) AS (VALUES {_PUBLISHED_ROWS}),
{listed("published")}
SELECT * FROM {build_scores_sql(build_hits_sql("eligible"))}"""

SCORE_WITH_CODES = f"""
WITH {COMMON_CTES},
with_parents AS (
    SELECT person_id, parent.prefix, vocabulary
    FROM triples JOIN (SELECT DISTINCT prefix FROM listed) AS parent ON starts_with(triples.prefix, parent.prefix)
),
kept AS (SELECT * FROM with_parents WHERE {MAIN_GUARD})
SELECT person_id, list(prefix ORDER BY prefix) AS codes, comorbidity_score
FROM kept JOIN {build_scores_sql("kept JOIN listed USING (prefix)")} USING (person_id)
GROUP BY ALL"""

SCORE_STORED_CODE_LISTS = f"""
SELECT person_id, comorbidity_score AS stored_score,
    (SELECT CAST(coalesce(sum(revised_weight), 0) AS BIGINT) FROM code_set WHERE list_has_any(prefixes, codes))
        AS new_score
FROM ({SCORE_WITH_CODES})"""

SCORE_STOCK_SCHEMA = f"""
WITH {COMMON_CTES},
looked_up AS (
    SELECT person_id, code, vocabulary_id AS vocabulary
    FROM eligible LEFT JOIN concepts ON concept_id = condition_source_concept_id
)
SELECT * FROM {build_scores_sql(build_hits_sql("looked_up"))}"""

SCORE_REVISED_WEIGHTS = f"""
WITH {COMMON_CTES}
SELECT person_id, CAST(sum(weight) AS BIGINT) AS comorbidity_score, CAST(sum(revised_weight) AS BIGINT) AS revised_score
FROM (SELECT DISTINCT person_id, category_id, weight, revised_weight FROM hits)
GROUP BY person_id"""

SCORE_SEVERITY_HIERARCHY = f"""
WITH {COMMON_CTES},
judged AS (
    SELECT DISTINCT person_id, category_id, weight, EXISTS (
        SELECT 1 FROM categories AS other WHERE other.person_id = hits.person_id AND other.category_id = superseded_by
    ) AS superseded
    FROM hits
)
SELECT person_id, CAST(sum(IF(superseded, 0, weight)) AS BIGINT) AS comorbidity_score,
    count(*) FILTER (superseded) AS superseded_count
FROM judged
GROUP BY person_id"""

SCORE_STUDY_CODE_SETS = f"""
WITH {DIAGNOSES_CTES}, {STUDY_CATEGORIES_CTES}
SELECT code_set_name, person_id, count(*) AS category_count, CAST(sum(weight) AS BIGINT) AS comorbidity_score
FROM study_categories
GROUP BY ALL"""

SCORE_CLAIM_CODE_LISTS = f"""
WITH {listed()},
claimed AS (SELECT visit_occurrence_id, unnest(claim_codes) AS code, claim_vocabulary_id AS vocabulary FROM visits),
claim_hits AS {build_hits_sql("claimed")},
lists AS (SELECT visit_occurrence_id, list(DISTINCT prefix ORDER BY prefix) AS prefixes FROM claim_hits GROUP BY ALL)
SELECT visit_occurrence_id, coalesce(prefixes, []) AS prefixes, coalesce(comorbidity_score, 0) AS comorbidity_score
FROM (SELECT DISTINCT visit_occurrence_id FROM visits)
LEFT JOIN lists USING (visit_occurrence_id)
LEFT JOIN {build_scores_sql("claim_hits", "visit_occurrence_id")} USING (visit_occurrence_id)"""

SCORE_BY_DIAGNOSIS_SOURCE = f"""
WITH {COMMON_CTES}
SELECT person_id, condition_type_concept_id, own.comorbidity_score AS source_score,
    overall.comorbidity_score AS all_sources_score
FROM {build_scores_sql("all_source_hits", "person_id, condition_type_concept_id")} AS own
JOIN {build_scores_sql("all_source_hits")} AS overall USING (person_id)"""

SCORE_CONFIRMED_DIAGNOSES = f"""
WITH {COMMON_CTES},
stays AS (
    SELECT DISTINCT visit_occurrence_id, person_id, true AS in_hospital FROM visits WHERE visit_concept_id = 9201
),
judged AS (
    SELECT person_id, category_id, weight,
        max(condition_start_date) - min(condition_start_date) > 30 OR count(in_hospital) > 0 AS confirmed
    FROM all_source_hits LEFT JOIN stays USING (visit_occurrence_id, person_id)
    GROUP BY ALL
)
SELECT person_id, CAST(sum(IF(confirmed, weight, 0)) AS BIGINT) AS comorbidity_score,
    count(*) FILTER (NOT confirmed) AS unconfirmed_count
FROM judged
GROUP BY person_id"""

PERSON_CATEGORY_FLAGS = f"""
WITH {COMMON_CTES},
lists AS (SELECT person_id, list(category_id) AS category_ids FROM categories GROUP BY ALL)
SELECT person_id, birth_date IS NOT NULL AS scorable,
    (SELECT coalesce(list(IF(list_contains(category_ids, category_id), 1, 0) ORDER BY category_id), []) FROM code_set)
        AS flags,
    coalesce(comorbidity_score, 0) AS comorbidity_score
FROM births LEFT JOIN lists USING (person_id) LEFT JOIN scores USING (person_id)"""
