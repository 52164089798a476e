"""DuckDB SQL reference queries for the jobs in `quality`."""

from morbiscope.plans.terms_sql import (
    DIAGNOSES_CTES,
    STUDY_CATEGORIES_CTES,
    COMMON_CTES,
    matches,
    build_scores_sql,
)

INPUT_QUALITY_REPORT = f"""
WITH {DIAGNOSES_CTES},
counts AS (
    SELECT
        (SELECT count(*) FROM diagnoses) - count(*) AS repeated_diagnosis,
        (SELECT count(*) - count(DISTINCT person_id) FROM persons) AS repeated_person,
        count(*) FILTER (births.person_id IS NULL) AS unknown_person,
        count(*) FILTER (births.person_id IS NOT NULL AND birth_date IS NULL) AS null_birth,
        count(*) FILTER (condition_type_concept_id IS NULL) AS null_type,
        count(*) FILTER (condition_start_date IS NULL) AS null_start,
        count(*) FILTER (condition_start_date < birth_date) AS before_birth,
        count(*) FILTER (condition_end_date < condition_start_date) AS end_before_start,
        count(*) FILTER (coalesce(code, '') = '') AS empty_code,
        count(*) FILTER (vocabulary IS NULL) AS null_vocabulary
    FROM dx LEFT JOIN births USING (person_id)
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE row_count)"""

STAGE_COUNTS = f"""
WITH {COMMON_CTES}
SELECT 'input_rows' AS stage, count(*) AS row_count FROM diagnoses
UNION ALL SELECT 'distinct_diagnoses', count(*) FROM dx
UNION ALL SELECT 'problem_list', count(*) FROM dx WHERE condition_type_concept_id = 32840
UNION ALL SELECT 'eligible', count(*) FROM eligible
UNION ALL SELECT 'matched', count(*) FROM eligible JOIN longest USING (code)
UNION ALL SELECT 'matched_codes', count(*) FROM triples
UNION ALL SELECT 'person_categories', count(*) FROM categories
UNION ALL SELECT 'scored_persons', count(*) FROM scores"""

CODE_SET_AUDIT = """
WITH judged AS (
    SELECT code_set_name, category, prefix, [
        IF(prefix IS NULL OR length(prefix) NOT BETWEEN 3 AND 5, 'bad_length', NULL),
        IF(regexp_matches(prefix, '[^A-Z0-9]'), 'bad_character', NULL),
        IF(count(*) OVER (PARTITION BY code_set_name, category, prefix) > 1, 'repeated', NULL),
        IF(EXISTS (
            SELECT 1 FROM study_code_sets AS other
            WHERE other.code_set_name = own.code_set_name AND other.prefix = own.prefix
                AND other.category <> own.category
        ), 'shared', NULL),
        IF(EXISTS (
            SELECT 1 FROM study_code_sets AS other
            WHERE other.code_set_name = own.code_set_name AND other.prefix <> own.prefix
                AND length(other.prefix) BETWEEN 3 AND 5 AND starts_with(own.prefix, other.prefix)
        ), 'nested', NULL),
        IF(weight IS NULL OR weight < max(weight) OVER (PARTITION BY code_set_name, category), 'bad_weight', NULL)
    ] AS findings
    FROM study_code_sets AS own
)
SELECT DISTINCT * FROM (SELECT code_set_name, category, prefix, unnest(findings) AS finding FROM judged)
WHERE finding IS NOT NULL"""

NEAR_MISS_CODES = f"""
WITH {COMMON_CTES},
cleaned AS (
    SELECT condition_occurrence_id, person_id, eligible.code AS as_written,
        upper(regexp_replace(eligible.code, '[^A-Za-z0-9]', '', 'g')) AS code
    FROM eligible ANTI JOIN longest USING (code)
)
SELECT as_written AS code, arg_max(prefix, length(prefix)) AS prefix,
    count(DISTINCT condition_occurrence_id) AS diagnosis_count, count(DISTINCT person_id) AS person_count
FROM cleaned JOIN {matches("cleaned")} USING (code)
GROUP BY as_written"""

# The exact counts that `approx_frequent_unlisted_codes` estimates.
UNLISTED_CODE_COUNTS = f"""
WITH {COMMON_CTES}
SELECT replace(code, '.', '') AS dotless_code, count(*) AS diagnosis_count
FROM eligible ANTI JOIN longest USING (code)
WHERE code IS NOT NULL
GROUP BY ALL"""

TOP_CODES_PER_CATEGORY = f"""
WITH {COMMON_CTES},
reach AS (
    SELECT category_id, replace(code, '.', '') AS dotless_code, count(DISTINCT person_id) AS person_count
    FROM hits
    GROUP BY ALL
)
SELECT category_id,
    CAST(row_number() OVER (PARTITION BY category_id ORDER BY person_count DESC, dotless_code) AS INTEGER) AS code_rank,
    dotless_code, person_count
FROM reach
QUALIFY code_rank <= 10"""

PROBLEM_LIST_GAPS = f"""
WITH {COMMON_CTES}
SELECT person_id, category_id, count(DISTINCT condition_occurrence_id) AS diagnosis_count,
    min(condition_start_date) AS first_date, max(condition_start_date) AS last_date
FROM all_source_hits ANTI JOIN categories USING (person_id, category_id)
GROUP BY ALL"""

CATEGORY_SOURCE_AGREEMENT = f"""
WITH {COMMON_CTES},
elsewhere AS (
    SELECT DISTINCT person_id, category_id, weight
    FROM all_source_hits
    WHERE condition_type_concept_id IS DISTINCT FROM 32840
),
verdicts AS (
    SELECT category_id, IF(categories.weight IS NULL, 0, 1) AS a, IF(elsewhere.weight IS NULL, 0, 1) AS b
    FROM (SELECT *, unnest((SELECT list(DISTINCT category_id) FROM all_source_hits)) AS category_id FROM births)
    LEFT JOIN categories USING (person_id, category_id)
    LEFT JOIN elsewhere USING (person_id, category_id)
    WHERE birth_date IS NOT NULL
)
SELECT category_id, count(*) FILTER (a + b = 2) AS both_count, count(*) FILTER (a > b) AS problem_list_only,
    count(*) FILTER (b > a) AS other_sources_only,
    1 - avg(abs(a - b)) / nullif(avg(a) * (1 - avg(b)) + avg(b) * (1 - avg(a)), 0) AS kappa
FROM verdicts
GROUP BY ALL"""

VOCABULARY_TRANSITION = f"""
WITH {COMMON_CTES},
months AS (
    SELECT CAST(date_trunc('month', condition_start_date) AS DATE) AS start_month, count(*) AS total
    FROM eligible
    GROUP BY ALL
),
monthly_hits AS (
    SELECT DISTINCT condition_occurrence_id, category_id, coalesce(vocabulary, '') AS vocabulary,
        CAST(date_trunc('month', condition_start_date) AS DATE) AS start_month
    FROM hits
)
SELECT category_id, start_month,
    count(*) FILTER (vocabulary = 'ICD9CM') AS icd9_count,
    count(*) FILTER (vocabulary = 'ICD10CM') AS icd10_count,
    count(*) FILTER (vocabulary NOT IN ('ICD9CM', 'ICD10CM')) AS other_count,
    count(*) / any_value(total) AS share
FROM monthly_hits JOIN months USING (start_month)
GROUP BY ALL"""

SCORE_RULES_RECONCILIATION = f"""
WITH {COMMON_CTES},
one_sided AS (
    SELECT person_id,
        coalesce(list(category_id ORDER BY category_id) FILTER (db.weight IS NULL), []) AS only_main,
        coalesce(list(category_id ORDER BY category_id) FILTER (categories.weight IS NULL), []) AS only_database
    FROM categories
    FULL JOIN (SELECT DISTINCT person_id, category_id, weight FROM database_hits) AS db USING (person_id, category_id)
    WHERE db.weight IS NULL OR categories.weight IS NULL
    GROUP BY ALL
)
SELECT person_id, scores.comorbidity_score AS main_score, db.comorbidity_score AS database_score,
    only_main, only_database
FROM one_sided LEFT JOIN scores USING (person_id) LEFT JOIN {build_scores_sql("database_hits")} AS db USING (person_id)"""

SCORE_CODE_SET_REVISION = f"""
WITH {COMMON_CTES}, {STUDY_CATEGORIES_CTES},
before AS (
    SELECT person_id, category, sum(weight) AS old_weight
    FROM (SELECT DISTINCT person_id, category_id, category, weight FROM hits)
    GROUP BY ALL
),
after AS (SELECT person_id, category, weight AS new_weight FROM study_categories WHERE code_set_name = 'revision')
SELECT person_id,
    CAST(coalesce(sum(old_weight), 0) AS BIGINT) AS old_score,
    CAST(coalesce(sum(new_weight), 0) AS BIGINT) AS new_score,
    count(*) FILTER (old_weight IS NULL) AS categories_gained,
    count(*) FILTER (new_weight IS NULL) AS categories_lost
FROM before FULL JOIN after USING (person_id, category)
GROUP BY ALL
HAVING old_score <> new_score OR categories_gained > 0 OR categories_lost > 0"""
