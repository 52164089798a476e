"""DuckDB reference queries for the jobs in `cohorts`."""

from morbiscope.plans.terms_sql import COMMON_CTES, build_person_score_sql

ENTRIES_CTES = f"""{COMMON_CTES},
entries AS (
    SELECT e.*, death_date,
        least(follow_up_end_date, death_date) AS exit_date,
        {build_person_score_sql("e.person_id", "condition_start_date < index_date")} AS baseline_score
    FROM cohort_entries AS e
    LEFT JOIN (SELECT person_id, min(death_date) AS death_date FROM deaths GROUP BY ALL) USING (person_id)
),
alive_entries AS (
    SELECT *, coalesce(death_date - index_date <= 365, false) AS died
    FROM entries
    WHERE death_date IS NULL OR death_date >= index_date
),
entry_categories AS (
    SELECT * FROM (SELECT *, unnest((SELECT list(category_id) FROM code_set)) AS category_id FROM entries)
    LEFT JOIN onsets USING (person_id, category_id)
)"""

SCORE_COHORT_LOOKBACK = f"""
WITH {ENTRIES_CTES}
SELECT entry_id, person_id,
    {build_person_score_sql("entries.person_id", "index_date - condition_start_date BETWEEN 1 AND 365")} AS lookback_score,
    baseline_score
FROM entries"""

SCORE_LOOKBACK_SENSITIVITY = f"""
WITH {ENTRIES_CTES},
scored AS (
    SELECT *, {build_person_score_sql("e.person_id", "index_date - condition_start_date BETWEEN 1 AND lookback_days")} AS score
    FROM (SELECT *, unnest([90, 180, 365, 730, 1825]) AS lookback_days FROM entries) AS e
)
SELECT cohort_name, lookback_days, count(*) AS entry_count, avg(score) AS mean_score,
    count(*) FILTER (score = 0) / count(*) AS zero_share, sum(score) / nullif(sum(baseline_score), 0) AS captured_share
FROM scored
GROUP BY ALL"""

SCORE_KNOWN_AT_ENTRY = f"""
WITH {ENTRIES_CTES}
SELECT entry_id, baseline_score,
    {build_person_score_sql("entries.person_id", "condition_start_date < index_date AND recorded_at < index_date")} AS known_score
FROM entries"""

SCORE_AGE_ADJUSTED = f"""
WITH {ENTRIES_CTES}
SELECT entry_id,
    (CAST(strftime(index_date, '%Y%m%d') AS INTEGER) - CAST(strftime(birth_date, '%Y%m%d') AS INTEGER)) // 10000 AS age,
    least(greatest(age // 10 - 4, 0), 4) AS age_points,
    baseline_score + age_points AS adjusted_score
FROM entries JOIN births USING (person_id)
WHERE birth_date <= index_date"""

COHORT_BASELINE_BALANCE = f"""
WITH {ENTRIES_CTES},
shares AS (
    SELECT category_id,
        avg(IF(onset < index_date, 1, 0)) FILTER (cohort_name = 'treated') AS p,
        avg(IF(onset < index_date, 1, 0)) FILTER (cohort_name = 'comparator') AS q
    FROM code_set LEFT JOIN entry_categories USING (category_id)
    GROUP BY ALL
)
SELECT category_id, p AS treated_share, q AS comparator_share,
    (p - q) / nullif(sqrt((p * (1 - p) + q * (1 - q)) / 2), 0) AS standardized_difference
FROM shares"""

MATCHED_COMPARATORS = f"""
WITH {ENTRIES_CTES},
firsts AS (
    SELECT * FROM entries
    WHERE cohort_name IN ('treated', 'comparator')
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY index_date, entry_id) = 1
),
queued AS (
    SELECT *, floor(year_of_birth / 10) AS decade,
        row_number() OVER (
            PARTITION BY gender_concept_id, decade, baseline_score, cohort_name ORDER BY index_date, entry_id
        ) AS place
    FROM firsts JOIN (SELECT DISTINCT * FROM persons) USING (person_id)
)
SELECT t.entry_id AS treated_entry_id, c.entry_id AS comparator_entry_id, t.baseline_score
FROM queued AS t
LEFT JOIN queued AS c
    ON c.cohort_name = 'comparator' AND c.gender_concept_id IS NOT DISTINCT FROM t.gender_concept_id
    AND c.decade = t.decade AND c.baseline_score = t.baseline_score AND c.place = t.place
WHERE t.cohort_name = 'treated'"""

COHORT_CATEGORY_INCIDENCE = f"""
WITH {ENTRIES_CTES}
SELECT cohort_name, category_id, count(*) AS entry_count, count(*) FILTER (onset <= exit_date) AS case_count,
    CAST(sum(IF(onset <= exit_date, onset, exit_date) - index_date + 1) AS BIGINT) AS days_at_risk,
    365250 * case_count / days_at_risk AS rate
FROM entry_categories
WHERE exit_date >= index_date AND (onset IS NULL OR onset >= index_date)
GROUP BY cohort_name, category_id"""

MORTALITY_BY_SCORE = f"""
WITH {ENTRIES_CTES}
SELECT cohort_name, baseline_score, count(*) AS entry_count, count(*) FILTER (died) AS death_count,
    death_count / entry_count AS mortality
FROM alive_entries
GROUP BY cohort_name, baseline_score"""

SURVIVAL_BY_SCORE_BAND = f"""
WITH {ENTRIES_CTES},
timed AS (
    SELECT
        CASE
            WHEN baseline_score >= 5 THEN 'severe'
            WHEN baseline_score >= 3 THEN 'moderate'
            WHEN baseline_score >= 1 THEN 'mild'
            ELSE 'none'
        END AS score_band,
        CAST(exit_date - index_date AS INTEGER) AS day_number,
        exit_date = death_date AS died,
        count(*) OVER (PARTITION BY score_band ORDER BY day_number DESC) AS at_risk
    FROM entries
    WHERE exit_date >= index_date
)
SELECT *, product(1 - death_count / at_risk) OVER (PARTITION BY score_band ORDER BY day_number) AS survival
FROM (SELECT score_band, day_number, at_risk, count(*) AS death_count FROM timed WHERE died GROUP BY ALL)"""

SCORE_DISCRIMINATION = f"""
WITH {ENTRIES_CTES},
scored AS (
    SELECT cohort_name, died, 'weight' AS weight_column, baseline_score AS score FROM alive_entries
    UNION ALL
    SELECT cohort_name, died, 'revised_weight',
        {build_person_score_sql("alive_entries.person_id", "condition_start_date < index_date", "revised_weight")}
    FROM alive_entries
),
concordance AS (
    SELECT cohort_name, weight_column, avg((sign(death.score - survivor.score) + 1) / 2) AS c_statistic
    FROM scored AS death JOIN scored AS survivor USING (cohort_name, weight_column)
    WHERE death.died AND NOT survivor.died
    GROUP BY ALL
)
SELECT cohort_name, weight_column, count(*) FILTER (died) AS death_count, count(*) FILTER (NOT died) AS survivor_count,
    c_statistic
FROM scored LEFT JOIN concordance USING (cohort_name, weight_column)
GROUP BY ALL"""
