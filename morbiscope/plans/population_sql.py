"""DuckDB SQL reference queries for the jobs in `population`."""

from morbiscope.plans.terms_sql import COMMON_CTES, build_person_score_sql

CATEGORY_PREVALENCE = f"""
WITH {COMMON_CTES},
cells AS (
    SELECT DISTINCT person_id,
        CASE gender_concept_id WHEN 8532 THEN 'female' WHEN 8507 THEN 'male' ELSE 'unknown' END AS own_gender,
        CAST(CAST(floor(year_of_birth / 10) * 10 AS INTEGER) AS VARCHAR) AS own_decade,
        unnest((SELECT list(category_id) FROM code_set)) AS category_id
    FROM persons
)
SELECT coalesce(own_gender, 'all') AS gender, coalesce(own_decade, 'all') AS birth_decade, category_id,
    count(*) AS person_count, count(weight) AS case_count, count(weight) / count(*) AS prevalence
FROM cells LEFT JOIN categories USING (person_id, category_id)
GROUP BY category_id, CUBE (own_gender, own_decade)"""

SCORE_DISTRIBUTION = f"""
WITH {COMMON_CTES},
everyone AS (
    SELECT coalesce(comorbidity_score, 0) AS score, cume_dist() OVER (ORDER BY score) AS at_or_below
    FROM births LEFT JOIN scores USING (person_id)
)
SELECT score AS comorbidity_score, count(*) AS person_count, count(*) / (SELECT count(*) FROM births) AS share,
    max(at_or_below) AS cumulative_share
FROM everyone
GROUP BY score"""

HIGHEST_SCORES_PER_SITE = f"""
WITH {COMMON_CTES}
SELECT care_site_id,
    CAST(row_number() OVER (PARTITION BY care_site_id ORDER BY comorbidity_score DESC, person_id) AS INTEGER)
        AS site_rank,
    person_id, comorbidity_score
FROM scores JOIN (SELECT DISTINCT person_id, care_site_id FROM persons) USING (person_id)
WHERE care_site_id IS NOT NULL
QUALIFY site_rank <= 20"""

SITE_CASE_MIX = f"""
WITH {COMMON_CTES},
scored AS (
    SELECT *, {build_person_score_sql("seen.person_id", "year(condition_start_date) <= visit_year")} AS score
    FROM (
        SELECT DISTINCT care_site_id, CAST(year(visit_start_date) AS INTEGER) AS visit_year, person_id FROM visits
    ) AS seen
)
SELECT care_site_id, visit_year, count(*) AS person_count, avg(score) AS mean_score,
    list(score ORDER BY score)[(count(*) + 1) // 2] AS median_score,
    list(score ORDER BY score)[(9 * count(*) + 9) // 10] AS p90_score
FROM scored
GROUP BY care_site_id, visit_year"""

READMISSION_BY_SCORE = f"""
WITH {COMMON_CTES},
admissions AS (
    SELECT DISTINCT visit_occurrence_id, person_id, visit_start_date, visit_end_date
    FROM visits
    WHERE visit_concept_id = 9201
),
stays AS (
    SELECT {build_person_score_sql("stay.person_id", "condition_start_date <= visit_end_date")} AS discharge_score,
        EXISTS (
            SELECT 1 FROM admissions AS later
            WHERE later.person_id = stay.person_id AND later.visit_start_date - stay.visit_end_date BETWEEN 1 AND 30
        ) AS readmitted
    FROM admissions AS stay
    WHERE visit_end_date >= visit_start_date
)
SELECT discharge_score, count(*) AS stay_count, count(*) FILTER (readmitted) AS readmitted_count,
    readmitted_count / stay_count AS readmission_rate
FROM stays
GROUP BY discharge_score"""

CATEGORY_COOCCURRENCE = f"""
WITH {COMMON_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY category_id) AS size FROM categories)
SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS both_count,
    a.size AS a_count, b.size AS b_count, count(*) * (SELECT count(*) FROM births) / (a.size * b.size) AS lift
FROM sized AS a JOIN sized AS b ON a.person_id = b.person_id AND a.category_id < b.category_id
GROUP BY a.category_id, b.category_id, a.size, b.size"""

FREQUENT_CATEGORY_SETS = f"""
WITH RECURSIVE {COMMON_CTES},
subsets AS (
    SELECT person_id, [category_id] AS category_ids FROM categories
    UNION ALL
    SELECT person_id, list_append(category_ids, category_id)
    FROM subsets JOIN categories USING (person_id)
    WHERE category_id > category_ids[-1]
)
SELECT category_ids, count(*) AS person_count, count(*) / (SELECT count(*) FROM scores) AS support
FROM subsets
WHERE len(category_ids) >= 2
GROUP BY category_ids
HAVING count(*) >= 2 AND 100 * count(*) >= (SELECT count(*) FROM scores)"""

# The exact counts that `approx_persons_per_category` estimates.
PERSONS_PER_CATEGORY = f"""
WITH {COMMON_CTES}
SELECT category_id, coalesce(CAST(year(condition_start_date) AS VARCHAR), 'all') AS period,
    count(DISTINCT person_id) AS person_count
FROM hits
GROUP BY category_id, ROLLUP (year(condition_start_date))"""

SITE_ADJUSTED_MORTALITY = f"""
WITH {COMMON_CTES},
stays AS (
    SELECT care_site_id, coalesce(death_date - visit_start_date <= 30, false) AS died,
        {build_person_score_sql("v.person_id", "condition_start_date < visit_start_date")} AS prior_score,
        floor((year(visit_start_date) - year_of_birth) / 10) AS age_group
    FROM (
        SELECT DISTINCT visit_occurrence_id, person_id, visit_start_date, care_site_id
        FROM visits WHERE visit_concept_id = 9201
    ) AS v
    JOIN (SELECT DISTINCT person_id, year_of_birth FROM persons) USING (person_id)
    LEFT JOIN (SELECT person_id, min(death_date) AS death_date FROM deaths GROUP BY ALL) USING (person_id)
    WHERE coalesce(death_date >= visit_start_date, true)
),
rated AS (SELECT *, avg(CAST(died AS DOUBLE)) OVER (PARTITION BY prior_score, age_group) AS rate FROM stays)
SELECT care_site_id, count(*) AS stay_count, count(*) FILTER (died) AS observed_deaths, sum(rate) AS expected_deaths,
    observed_deaths / nullif(expected_deaths, 0) AS mortality_ratio
FROM rated
GROUP BY care_site_id"""
