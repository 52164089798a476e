"""Jobs for cohort studies, where each entry is scored on the history before its own index date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from morbiscope.operators import cohorts, outcomes, timelines
from morbiscope.operators.eligibility import get_birth_dates
from morbiscope.operators.hits import find_hits, find_hit_dates
from morbiscope.sources.tables import Tables


def score_cohort_lookback(
    spark: SparkSession, data_dir: str, *, lookback_days: int = 365
) -> DataFrame:
    """Score each study entry on the diagnoses before its index date, within a look-back and over all time.

    One row per entry: entry_id, person_id, lookback_score, baseline_score.
    """
    tables = Tables(spark, data_dir)
    entries, hits = _load_entries_and_hits(tables)
    lookbacks = {"lookback_score": lookback_days, "baseline_score": None}
    scored = timelines.score_as_of(
        entries, "index_date", hits, tables.code_set.weights(), lookbacks
    )
    return scored.select("entry_id", "person_id", *lookbacks)


def score_lookback_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_days: Sequence[int] = (90, 180, 365, 730, 1825)
) -> DataFrame:
    """Measure the share of each cohort's baseline burden captured by each look-back length, to help choose one.

    One row per cohort and length: cohort_name, lookback_days, entry_count, mean_score, zero_share, captured_share.
    """
    tables = Tables(spark, data_dir)
    entries, hits = _load_entries_and_hits(tables)
    return cohorts.compare_lookbacks(
        entries, hits, tables.code_set.weights(), lookback_days
    )


def score_known_at_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entry's baseline score with the score from diagnoses recorded before its index date.

    Diagnoses are often recorded long after onset. Training a prediction model on the baseline score therefore
    leaks information that is unavailable at prediction time.

    One row per entry: entry_id, baseline_score, known_score.
    """
    tables = Tables(spark, data_dir)
    entries = tables.read("cohort_entries")
    hits = find_hits(*tables.scoring_inputs)
    return cohorts.known_scores(entries, hits, tables.code_set.weights())


def score_age_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add points for age to each study entry's baseline score.

    One row per entry of a patient born on or before the index date: entry_id, age, age_points, adjusted_score.
    """
    tables = Tables(spark, data_dir)
    entries, hits = _load_entries_and_hits(tables)
    baseline = cohorts.baseline(
        entries, hits, tables.code_set, get_birth_dates(tables.persons)
    )
    return cohorts.age_adjusted_scores(baseline, tables.code_set.weights())


def cohort_baseline_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's baseline prevalence between the treated and the comparator cohort.

    One row per category: category_id, treated_share, comparator_share, standardized_difference.
    """
    tables = Tables(spark, data_dir)
    entries, hits = _load_entries_and_hits(tables)
    return cohorts.compute_covariate_balance(
        cohorts.baseline(cohorts.filter_study_arms(entries), hits, tables.code_set),
        tables.code_set,
    )


def matched_comparators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically match each treated patient to a comparator on gender, birth decade and baseline score.

    One row per treated patient: treated_entry_id, comparator_entry_id, baseline_score.
    """
    tables = Tables(spark, data_dir)
    entries, hits = _load_entries_and_hits(tables)
    return cohorts.match_comparators(
        entries, tables.persons, hits, tables.code_set.weights()
    )


def cohort_category_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's incidence rate for each disease category, based on time at risk.

    One row per cohort and category with an entry at risk: cohort_name, category_id, entry_count, case_count,
    days_at_risk, rate.
    """
    tables = Tables(spark, data_dir)
    return outcomes.compute_incidence_rates(
        _build_baseline_with_deaths(tables), tables.code_set
    )


def mortality_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the score against one-year mortality in each cohort.

    One row per cohort and score: cohort_name, baseline_score, entry_count, death_count, mortality.
    """
    tables = Tables(spark, data_dir)
    return outcomes.mortality(
        _build_baseline_with_deaths(tables), tables.code_set.weights()
    )


def survival_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves by baseline score band, accounting for censoring.

    One row per band and day with a death: score_band, day_number, at_risk, death_count, survival.
    """
    tables = Tables(spark, data_dir)
    return outcomes.estimate_survival_curves(
        _build_baseline_with_deaths(tables), tables.code_set.weights()
    )


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default and revised weights by their C-statistic for one-year mortality.

    One row per cohort and weighting: cohort_name, weight_column, death_count, survivor_count, c_statistic.
    """
    tables = Tables(spark, data_dir)
    return outcomes.compute_c_statistics(
        _build_baseline_with_deaths(tables),
        tables.code_set,
        ["weight", "revised_weight"],
    )


def _load_entries_and_hits(tables: Tables) -> tuple[DataFrame, DataFrame]:
    entries = tables.read("cohort_entries")
    return entries, find_hit_dates(*tables.scoring_inputs, needed_for=entries)


def _build_baseline_with_deaths(tables: Tables) -> DataFrame:
    return cohorts.baseline(
        *_load_entries_and_hits(tables),
        tables.code_set,
        outcomes.get_death_dates(tables.read("deaths"))
    )
