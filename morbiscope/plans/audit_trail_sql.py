"""DuckDB reference queries for the jobs in `audit_trail`."""

from morbiscope.plans.terms_sql import (
    AMBIGUOUS_PREFIX,
    DATABASE_GUARD,
    DIAGNOSES_CTES,
    MAIN_GUARD,
    COMMON_CTES,
    matches,
)

ELIGIBLE_DIAGNOSES = f"""
WITH {DIAGNOSES_CTES}
SELECT condition_occurrence_id, person_id, birth_date, condition_start_date, condition_end_date, code, vocabulary
FROM eligible"""

DIAGNOSIS_PREFIXES = f"""
WITH {COMMON_CTES}
SELECT condition_occurrence_id, replace(code, '.', '') AS dotless_code, prefix FROM dx LEFT JOIN longest USING (code)"""

CLASSIFIED_DIAGNOSES = f"""
WITH {COMMON_CTES}
SELECT person_id, condition_start_date, condition_end_date, code, vocabulary,
    coalesce(min(category_id), 0) AS category_id
FROM eligible LEFT JOIN database_matches USING (code)
GROUP BY ALL"""

EXPANDED_DIAGNOSES = f"""
WITH {COMMON_CTES}
SELECT DISTINCT person_id, condition_start_date, condition_end_date, code, vocabulary, category_id, weight
FROM database_hits"""

MATCHED_CODES_WITH_PARENTS = f"""
WITH {COMMON_CTES}
SELECT person_id, parent.prefix, vocabulary, bool_or(parent.prefix = triples.prefix) AS is_direct, count(*) AS copies
FROM triples JOIN (SELECT DISTINCT prefix FROM listed) AS parent ON starts_with(triples.prefix, parent.prefix)
GROUP BY ALL"""

AMBIGUOUS_V_CODES = f"""
WITH {COMMON_CTES}
SELECT condition_occurrence_id, prefix, person_id, code, vocabulary,
    {MAIN_GUARD} AS kept_main, {DATABASE_GUARD} AS kept_database
FROM eligible JOIN {matches("eligible")} USING (code)
WHERE {AMBIGUOUS_PREFIX}"""

MATCHED_CODE_CATEGORIES = f"""
WITH {COMMON_CTES}
SELECT DISTINCT person_id, prefix, vocabulary, category_id, category, weight FROM hits"""

CATEGORY_EVIDENCE = f"""
WITH {COMMON_CTES}
SELECT person_id, category_id, weight, prefix, vocabulary
FROM hits
QUALIFY row_number() OVER (PARTITION BY person_id, category_id ORDER BY prefix, vocabulary NULLS LAST) = 1"""

FLAT_CODE_SET = (
    "SELECT category_id, category, unnest(prefixes) AS prefix, weight FROM code_set"
)

PREFIXES_BY_LENGTH = f"""
SELECT CAST(length(prefix) AS INTEGER) AS prefix_length, list(prefix ORDER BY prefix) AS prefixes,
    length(prefix) IN (3, 4, 5) AS matchable
FROM ({FLAT_CODE_SET})
WHERE prefix IS NOT NULL
GROUP BY ALL"""
