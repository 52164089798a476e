"""DuckDB reference queries for the jobs in `ingest`."""

from morbiscope.plans.scores_sql import SCORE_WITH_CODES
from morbiscope.plans.terms_sql import COMMON_CTES, build_hits_sql, build_scores_sql

MATCHED_CODES_FROM_DATABASE = f"WITH {COMMON_CTES} SELECT * FROM triples"

SCORE_EXPORT_FROM_DATABASE = f"""
SELECT *, row_number() OVER (ORDER BY person_id) AS record_position FROM ({SCORE_WITH_CODES})"""

SCORE_IN_DATABASE = f"WITH {COMMON_CTES} SELECT * FROM scores"


def _is_invalid_date_sql(expr: str) -> str:
    well_formed = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"({expr} <> '' AND NOT ({well_formed} AND try_cast({expr} AS DATE) IS NOT NULL))"


EXTRACT_LINE_VALIDATION = f"""
WITH judged AS (
    SELECT line_id, string_split(line_text, '|') AS f,
        CASE
            WHEN coalesce(line_text, '') = '' THEN 'blank'
            WHEN f[1] = 'person_id' THEN 'header'
            WHEN len(f) <> 6 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '[0-9]{{1,18}}') THEN 'bad_person'
            WHEN NOT regexp_full_match(f[2], '[0-9]{{0,9}}') THEN 'bad_type'
            WHEN {_is_invalid_date_sql("f[3]")} OR {_is_invalid_date_sql("f[4]")} THEN 'bad_date'
            ELSE 'valid'
        END AS status
    FROM diagnosis_lines
)
SELECT line_id, status,
    try_cast(kept[1] AS BIGINT) AS person_id,
    try_cast(kept[2] AS INTEGER) AS condition_type_concept_id,
    try_cast(kept[3] AS DATE) AS condition_start_date,
    try_cast(kept[4] AS DATE) AS condition_end_date,
    nullif(kept[5], '') AS code,
    nullif(kept[6], '') AS vocabulary
FROM (SELECT *, IF(status = 'valid', f, NULL) AS kept FROM judged)"""

SCORE_FROM_TEXT_FILES = f"""
WITH {COMMON_CTES},
eligible_lines AS (
    SELECT * FROM ({EXTRACT_LINE_VALIDATION}) JOIN births USING (person_id)
    WHERE condition_type_concept_id = 32840 AND condition_start_date >= birth_date
)
SELECT * FROM {build_scores_sql(build_hits_sql("eligible_lines"))}"""
