"""Jobs that report on the patient population and its care sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morbiscope.operators import population, visits
from morbiscope.operators.hits import find_hit_dates, person_categories
from morbiscope.operators.outcomes import get_death_dates
from morbiscope.operators.scoring import score
from morbiscope.sources.exports import write_parquet
from morbiscope.sources.tables import Tables
from morbiscope.sources.workspace import resolve_output_folder


def category_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prevalence of each category by gender and birth decade, with all subtotals.

    One row per group of patients and category: gender, birth_decade, category_id, person_count, case_count,
    prevalence.
    """
    tables = Tables(spark, data_dir)
    return population.prevalence(
        person_categories(*tables.scoring_inputs), tables.persons, tables.code_set
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of lifetime scores over all patients, including those with a score of zero.

    One row per score: comorbidity_score, person_count, share, cumulative_share.
    """
    tables = Tables(spark, data_dir)
    return population.compute_score_histogram(
        score(*tables.scoring_inputs), tables.persons
    )


def highest_scores_per_site(
    spark: SparkSession, data_dir: str, *, size: int = 20
) -> DataFrame:
    """List each care site's highest-scoring patients, for care management.

    One row per site and rank: care_site_id, site_rank, person_id, comorbidity_score.
    """
    tables = Tables(spark, data_dir)
    return population.get_top_scores_per_site(
        score(*tables.scoring_inputs), tables.persons, size
    )


def site_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the disease burden of the patients that each care site saw in each year.

    One row per site and year: care_site_id, visit_year, person_count, mean_score, median_score, p90_score.
    """
    tables = Tables(spark, data_dir)
    return visits.compute_case_mix(
        tables.read("visits"),
        find_hit_dates(*tables.scoring_inputs),
        tables.code_set.weights(),
    )


def readmission_by_score(
    spark: SparkSession, data_dir: str, *, within_days: int = 30
) -> DataFrame:
    """Compute the hospital readmission rate by score at discharge.

    One row per score: discharge_score, stay_count, readmitted_count, readmission_rate.
    """
    tables = Tables(spark, data_dir)
    hits = find_hit_dates(*tables.scoring_inputs)
    return visits.compute_readmission_rates(
        tables.read("visits"), hits, tables.code_set.weights(), within_days
    )


def site_adjusted_mortality(
    spark: SparkSession, data_dir: str, *, within_days: int = 30
) -> DataFrame:
    """Compare observed and expected deaths within `within_days` of admission per site, adjusting for score and age.

    One row per site with a stay: care_site_id, stay_count, observed_deaths, expected_deaths, mortality_ratio.
    """
    tables = Tables(spark, data_dir)
    birth_years = population.get_person_attributes(tables.persons, "year_of_birth")
    vital_records = birth_years.join(
        get_death_dates(tables.read("deaths")), "person_id", "left"
    )
    hits = find_hit_dates(*tables.scoring_inputs)
    return visits.compute_adjusted_mortality(
        tables.read("visits"),
        vital_records,
        hits,
        tables.code_set.weights(),
        within_days,
    )


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often two categories occur in the same patient, compared with chance.

    One row per pair that occurs: category_a, category_b, both_count, a_count, b_count, lift.
    """
    tables = Tables(spark, data_dir)
    return population.compute_cooccurrence(
        person_categories(*tables.scoring_inputs), tables.persons
    )


def frequent_category_sets(
    spark: SparkSession, data_dir: str, *, min_percent: int = 1
) -> DataFrame:
    """Find frequent itemsets of categories, with a minimum support of `min_percent` percent.

    One row per itemset: category_ids, person_count, support.
    """
    return population.find_frequent_itemsets(
        person_categories(*Tables(spark, data_dir).scoring_inputs), min_percent
    )


def approx_persons_per_category(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate each category's distinct patient count per year and overall, from stored, mergeable sketches.

    One row per category and year, and one for `all` years: category_id, period, person_estimate.
    """
    year = F.year("condition_start_date").alias("year")
    sketches = population.person_sketches(
        person_categories(*Tables(spark, data_dir).scoring_inputs, by=[year])
    )
    stored_sketches = write_parquet(
        sketches,
        f"{resolve_output_folder(spark, output_dir, 'sketches')}/person_sketches",
    )
    return population.estimate_distinct_persons(stored_sketches)
