"""Jobs that track disease burden over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morbiscope.operators import timelines
from morbiscope.operators.hits import find_hits, find_hit_dates, person_categories
from morbiscope.sources.tables import Tables


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an effective-dated history of each patient's lifetime score for point-in-time lookups.

    One row per patient and category onset date: person_id, valid_from, valid_to, comorbidity_score.
    """
    tables = Tables(spark, data_dir)
    return timelines.build_score_periods(
        find_hit_dates(*tables.scoring_inputs), tables.code_set.weights()
    )


def score_at_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patient's lifetime and past-year scores before the start of each visit.

    One row per visit: visit_occurrence_id, person_id, prior_score, past_year_score.
    """
    tables = Tables(spark, data_dir)
    visits = tables.read("visits")
    visit_starts = visits.select(
        "visit_occurrence_id", "person_id", "visit_start_date"
    ).distinct()
    hits = find_hit_dates(*tables.scoring_inputs)
    weights = tables.code_set.weights()
    lookbacks = {"prior_score": None, "past_year_score": timelines.DAYS_PER_YEAR}
    scored_visits = timelines.score_as_of(
        visit_starts, "visit_start_date", hits, weights, lookbacks, keys_from=visits
    )
    return scored_visits.drop("visit_start_date")


def score_rolling_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's monthly score over a trailing 12-month window.

    One row per patient and month with a hit in its window: person_id, score_month, comorbidity_score.
    """
    tables = Tables(spark, data_dir)
    month = F.trunc("condition_start_date", "month").alias("hit_month")
    return timelines.compute_rolling_scores(
        person_categories(*tables.scoring_inputs, by=[month]), tables.code_set.weights()
    )


def category_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a disease register with the first and last diagnosis dates for each patient and category.

    One row per patient and category with a hit: person_id, category_id, first_date, last_date, diagnosis_count,
    onset_age_days.
    """
    return timelines.build_disease_register(
        find_hits(*Tables(spark, data_dir).scoring_inputs)
    )


def category_episodes(
    spark: SparkSession, data_dir: str, *, gap_days: int = 30
) -> DataFrame:
    """Merge diagnoses that overlap or are at most `gap_days` apart into episodes per patient and category.

    One row per episode: person_id, category_id, episode_start, episode_end, diagnosis_count.
    """
    return timelines.build_episodes(
        find_hits(*Tables(spark, data_dir).scoring_inputs), gap_days
    )


def category_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patient count and median days between onsets for each ordered pair of disease categories.

    One row per observed pair: from_category, to_category, person_count, median_days.
    """
    tables = Tables(spark, data_dir)
    return timelines.compute_progressions(
        find_hit_dates(*tables.scoring_inputs), tables.code_set.category_ids
    )


def approx_onset_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of age at first diagnosis for each category.

    One row per category and percentile 5, 25, 50, 75 or 95: category_id, percentile, age_days.
    """
    return timelines.estimate_onset_age_quantiles(
        find_hit_dates(*Tables(spark, data_dir).scoring_inputs)
    )
