"""Jobs that check the data, the code sets and the coding practice behind the scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morbiscope.operators import code_set_tables, coding, comparisons, quality
from morbiscope.operators.hits import find_hits, person_categories
from morbiscope.sources.tables import Tables


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in diagnoses and patients that scoring would silently ignore.

    One row per check: check_name, row_count.
    """
    tables = Tables(spark, data_dir)
    return quality.count_quality_issues(tables.diagnoses, tables.persons)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows remain at each stage between raw diagnoses and scored patients.

    One row per stage: stage, row_count.
    """
    return quality.count_stages(*Tables(spark, data_dir).scoring_inputs)


def code_set_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit manually maintained code sets for invalid prefixes, overlapping entries and null or inconsistent weights.

    One row per entry and finding: code_set_name, category, prefix, finding.
    """
    return code_set_tables.audit_entries(
        Tables(spark, data_dir).read("study_code_sets")
    )


def near_miss_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source codes that match a code set prefix only after normalizing case, whitespace and punctuation.

    One row per raw code: code, prefix, diagnosis_count, person_count.
    """
    return coding.find_near_misses(*Tables(spark, data_dir).scoring_inputs)


def approx_frequent_unlisted_codes(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Estimate the most frequent problem-list codes that the code set does not cover.

    One row per frequent code: dotless_code, diagnosis_estimate.
    """
    return coding.frequent_unlisted_codes(
        *Tables(spark, data_dir).scoring_inputs, min_share
    )


def top_codes_per_category(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """List the top source codes in each category by patient count.

    One row per category and rank: category_id, code_rank, dotless_code, person_count.
    """
    return coding.top_codes(*Tables(spark, data_dir).scoring_inputs, size)


def problem_list_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diseases that are recorded in other sources but missing from the problem list, and therefore not scored.

    One row per patient and missing category: person_id, category_id, diagnosis_count, first_date, last_date.
    """
    return coding.missing_from_problem_list(
        find_hits(*Tables(spark, data_dir).scoring_inputs, all_sources=True)
    )


def category_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure for each category how well the problem list agrees with the other sources of diagnoses.

    One row per category with a hit from any source: category_id, both_count, problem_list_only, other_sources_only,
    kappa.
    """
    return coding.source_agreement(*Tables(spark, data_dir).scoring_inputs)


def vocabulary_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each category's monthly share of diagnoses, to reveal discontinuities at the ICD-9 to ICD-10 transition.

    One row per category and month with a hit: category_id, start_month, icd9_count, icd10_count, other_count,
    share.
    """
    return coding.monthly_vocabulary_mix(*Tables(spark, data_dir).scoring_inputs)


def chart_review_sample(
    spark: SparkSession, data_dir: str, *, size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of patients from each category, to check the coding against their charts.

    One row per category and draw: category_id, draw_number, person_id, population_count.
    """
    return coding.sample_persons(
        person_categories(*Tables(spark, data_dir).scoring_inputs), size, seed
    )


def score_rules_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patients whose categories differ between the main rules and the database rules.

    One row per such patient: person_id, main_score, database_score, only_main, only_database.
    """
    return comparisons.reconcile_rules(*Tables(spark, data_dir).scoring_inputs)


def score_code_set_revision(
    spark: SparkSession, data_dir: str, *, code_set_name: str = "revision"
) -> DataFrame:
    """Show which patients would be affected if one of the study code sets replaced the current one.

    One row per affected patient: person_id, old_score, new_score, categories_gained, categories_lost.
    """
    tables = Tables(spark, data_dir)
    proposed_code_set = tables.read("study_code_sets").filter(
        F.col("code_set_name") == code_set_name
    )
    return comparisons.compare_code_sets(
        tables.diagnoses, tables.persons, tables.code_set_table, proposed_code_set
    )
