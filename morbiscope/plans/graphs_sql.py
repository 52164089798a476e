"""DuckDB reference queries for the jobs in `graphs`."""

from morbiscope.plans.terms_sql import COMMON_CTES, build_hits_sql, build_scores_sql

_LINKS_CTES = """
links AS (
    SELECT DISTINCT concept_id_1 AS source, concept_id_2 AS target, relationship_id
    FROM concept_links
    WHERE invalid_reason IS NULL
),
parents AS (SELECT source, target FROM links WHERE relationship_id = 'Is a')"""

CONCEPT_ANCESTORS = f"""
WITH RECURSIVE {_LINKS_CTES},
walks AS (
    SELECT [source, target] AS nodes FROM parents WHERE source <> target
    UNION ALL
    SELECT list_append(nodes, target)
    FROM walks JOIN parents ON source = nodes[-1]
    WHERE NOT list_contains(nodes, target)
)
SELECT nodes[1] AS concept_id, nodes[-1] AS ancestor_id, CAST(min(len(nodes)) - 1 AS INTEGER) AS min_steps
FROM walks
GROUP BY ALL"""

SCORE_MAPPED_CONCEPTS = f"""
WITH RECURSIVE {COMMON_CTES}, {_LINKS_CTES},
icd AS (
    SELECT concept_id, concept_code AS code, vocabulary_id AS vocabulary
    FROM concepts
    WHERE vocabulary_id IN ('ICD9CM', 'ICD10CM')
),
members AS (
    SELECT target AS member_id, category_id, weight
    FROM {build_hits_sql("icd")} JOIN links ON source = concept_id AND relationship_id = 'Maps to'
    UNION
    SELECT source, category_id, weight FROM members JOIN parents ON target = member_id
),
mapped_hits AS (SELECT * FROM eligible JOIN members ON member_id = condition_concept_id)
SELECT person_id, coalesce(scores.comorbidity_score, 0) AS source_score,
    coalesce(mapped.comorbidity_score, 0) AS mapped_score
FROM scores FULL JOIN {build_scores_sql("mapped_hits")} AS mapped USING (person_id)"""

SCORE_LINKED_PERSONS = f"""
WITH RECURSIVE {COMMON_CTES},
ties AS (
    SELECT person_id AS here, other_person_id AS there FROM person_links WHERE other_person_id IS NOT NULL
    UNION
    SELECT other_person_id, person_id FROM person_links WHERE other_person_id IS NOT NULL
),
reached AS (
    SELECT person_id AS origin, person_id FROM births
    UNION
    SELECT origin, there FROM reached JOIN ties ON here = person_id
),
group_hits AS (SELECT * FROM reached JOIN categories USING (person_id))
SELECT origin AS person_id, min(reached.person_id) AS master_person_id, count(*) AS record_count,
    coalesce(any_value(comorbidity_score), 0) AS comorbidity_score
FROM reached LEFT JOIN {build_scores_sql("group_hits", "origin")} USING (origin)
GROUP BY origin"""
