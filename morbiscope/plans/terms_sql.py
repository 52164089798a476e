"""Shared DuckDB common table expressions (CTEs) over views named after the input tables.

The SQL in this package defines the expected results. It favours readability over performance and is deliberately
implemented independently of the Spark jobs, so that comparing the two is a meaningful test.
"""

DIAGNOSES_CTES = """
births AS (SELECT DISTINCT person_id, CAST(birth_datetime AS DATE) AS birth_date FROM persons),
dx AS (
    SELECT DISTINCT *, condition_source_value AS code, condition_source_concept_vocabulary_id AS vocabulary
    FROM diagnoses
),
after_birth AS (SELECT * FROM dx JOIN births USING (person_id) WHERE condition_start_date >= birth_date),
eligible AS (SELECT * FROM after_birth WHERE condition_type_concept_id = 32840)"""

AMBIGUOUS_PREFIX = "prefix IN ('V420', 'V427', 'V434', 'V451', 'V56')"
MAIN_GUARD = f"NOT ({AMBIGUOUS_PREFIX} AND vocabulary IS NOT DISTINCT FROM 'ICD10CM')"
DATABASE_GUARD = """NOT (
    regexp_matches(replace(code, '.', ''), '^(V420|V4276|V434|V451|V56)')
    AND coalesce(vocabulary, 'ICD10CM') = 'ICD10CM'
)"""
DIRECT_MATCH_CONDITION = "starts_with(IF(length(direct.prefix) = 3, code, replace(code, '.', '')), direct.prefix)"


def listed(code_set: str = "code_set") -> str:
    """Build a CTE of the valid prefixes (3 to 5 characters) in a code set table, with their categories."""
    return f"""listed AS (
    SELECT DISTINCT * FROM (SELECT * EXCLUDE (prefixes), unnest(prefixes) AS prefix FROM {code_set})
    WHERE length(prefix) BETWEEN 3 AND 5
)"""


def matches(relation: str) -> str:
    """Build a subquery mapping codes in `relation` to matching prefixes and their listed ancestors under the main rules."""
    return f"""(
    SELECT DISTINCT code, brought.prefix
    FROM (SELECT DISTINCT code FROM {relation})
    JOIN listed AS direct ON {DIRECT_MATCH_CONDITION}
    JOIN listed AS brought ON starts_with(direct.prefix, brought.prefix)
)"""


def build_hits_sql(relation: str) -> str:
    """Build a subquery joining `relation` to its matching prefixes and categories under the main rules."""
    return f"(SELECT * FROM {relation} JOIN {matches(relation)} USING (code) JOIN listed USING (prefix) WHERE {MAIN_GUARD})"


def build_scores_sql(hits: str, group_by: str = "person_id") -> str:
    """Build a subquery summing the weights of the distinct categories in `hits` for each `group_by` key."""
    return f"""(
    SELECT {group_by}, CAST(sum(weight) AS BIGINT) AS comorbidity_score
    FROM (SELECT DISTINCT {group_by}, category_id, weight FROM {hits})
    GROUP BY ALL
)"""


def build_person_score_sql(
    person_id: str, condition: str, weight_column: str = "weight"
) -> str:
    """Build a scalar subquery for one person's score over the hits matching `condition`, or 0 if none match."""
    return f"""(
    SELECT CAST(coalesce(sum({weight_column}), 0) AS BIGINT)
    FROM (SELECT DISTINCT category_id, {weight_column} FROM hits WHERE hits.person_id = {person_id} AND {condition})
)"""


COMMON_CTES = f"""{DIAGNOSES_CTES},
{listed()},
longest AS (SELECT code, arg_max(prefix, length(prefix)) AS prefix FROM {matches("dx")} GROUP BY code),
triples AS (SELECT DISTINCT person_id, prefix, vocabulary FROM eligible JOIN longest USING (code)),
hits AS {build_hits_sql("eligible")},
all_source_hits AS {build_hits_sql("after_birth")},
categories AS (SELECT DISTINCT person_id, category_id, weight FROM hits),
onsets AS (SELECT person_id, category_id, weight, min(condition_start_date) AS onset FROM hits GROUP BY ALL),
scores AS {build_scores_sql("hits")},
database_matches AS (
    SELECT DISTINCT code, category_id, weight
    FROM (SELECT DISTINCT code, replace(code, '.', '') AS plain FROM eligible)
    JOIN listed ON starts_with(plain, prefix) AND (prefix <> '36234' OR plain = prefix)
),
database_hits AS (SELECT * FROM eligible JOIN database_matches USING (code) WHERE {DATABASE_GUARD})"""

STUDY_CATEGORIES_CTES = f"""
study_listed AS (
    SELECT DISTINCT code_set_name, category, prefix FROM study_code_sets WHERE length(prefix) BETWEEN 3 AND 5
),
study_weights AS (SELECT code_set_name, category, coalesce(max(weight), 0) AS weight FROM study_code_sets GROUP BY ALL),
study_matches AS (
    SELECT DISTINCT code, brought.*
    FROM (SELECT DISTINCT code FROM eligible)
    JOIN study_listed AS direct ON {DIRECT_MATCH_CONDITION}
    JOIN study_listed AS brought
        ON brought.code_set_name = direct.code_set_name AND starts_with(direct.prefix, brought.prefix)
),
study_categories AS (
    SELECT DISTINCT person_id, code_set_name, category, weight
    FROM eligible JOIN study_matches USING (code) JOIN study_weights USING (code_set_name, category)
    WHERE {MAIN_GUARD}
)"""

_STORED_COLUMNS = """condition_occurrence_id, person_id, condition_type_concept_id, condition_start_date,
    condition_end_date, condition_source_value, condition_source_concept_vocabulary_id"""

CHANGED_DIAGNOSES_CTES = f"""
last_changes AS (
    SELECT * FROM diagnosis_changes
    QUALIFY row_number() OVER (PARTITION BY condition_occurrence_id ORDER BY changed_at DESC, change_id DESC) = 1
),
changed AS (
    SELECT {_STORED_COLUMNS} FROM diagnoses ANTI JOIN last_changes USING (condition_occurrence_id)
    UNION
    SELECT {_STORED_COLUMNS} FROM last_changes WHERE operation <> 'D'
)"""

CHANGED_SCORES_CTES = f"""{CHANGED_DIAGNOSES_CTES},
changed_eligible AS (
    SELECT person_id, condition_source_value AS code, condition_source_concept_vocabulary_id AS vocabulary
    FROM changed JOIN births USING (person_id)
    WHERE condition_type_concept_id = 32840 AND condition_start_date >= birth_date
),
changed_scores AS {build_scores_sql(build_hits_sql("changed_eligible"))}"""
