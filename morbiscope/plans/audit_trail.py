"""Jobs that expose the intermediate tables of scoring, for tracing a score back to its diagnoses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morbiscope.codesets import DATABASE_RULES
from morbiscope.operators import audit_trail, code_set_tables, matching
from morbiscope.operators.eligibility import select_eligible_diagnoses
from morbiscope.operators.hits import (
    find_hit_prefixes,
    matched_codes,
    person_categories,
)
from morbiscope.operators.scoring import assign_weights
from morbiscope.sources.tables import Tables


def eligible_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the distinct problem-list diagnoses that start on or after the patient's birth date.

    One row per diagnosis: condition_occurrence_id, person_id, birth_date, condition_start_date, condition_end_date,
    code, vocabulary.
    """
    tables = Tables(spark, data_dir)
    columns = [
        "birth_date",
        "condition_start_date",
        "condition_end_date",
        "code",
        "vocabulary",
    ]
    return select_eligible_diagnoses(
        tables.diagnoses,
        tables.persons,
        ["condition_occurrence_id", "person_id", *columns],
    )


def diagnosis_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the dots from each diagnosis code and find its longest matching prefix in the code set, if any.

    One row per diagnosis, eligible or not: condition_occurrence_id, dotless_code, prefix.
    """
    tables = Tables(spark, data_dir)
    codes = tables.diagnoses.select(
        "condition_occurrence_id", F.col("condition_source_value").alias("code")
    ).distinct()
    return matching.match_prefix(
        matching.normalize_codes(codes), tables.code_set, how="left"
    ).drop("code")


def classified_diagnoses(
    spark: SparkSession, data_dir: str, *, listed_only: bool = False
) -> DataFrame:
    """Deduplicate eligible diagnoses and label each with its first category under the database rules, or 0.

    One row per deduplicated diagnosis: person_id, condition_start_date, condition_end_date, code, vocabulary,
    category_id.
    """
    classified = audit_trail.classify_diagnoses(*Tables(spark, data_dir).scoring_inputs)
    return audit_trail.drop_uncategorized(classified) if listed_only else classified


def expanded_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each diagnosis that qualifies under the database rules to its categories and their weights.

    One row per deduplicated diagnosis and category: person_id, condition_start_date, condition_end_date, code,
    vocabulary, category_id, weight.
    """
    tables = Tables(spark, data_dir)
    hits = audit_trail.distinct_hits(*tables.scoring_inputs, DATABASE_RULES)
    return assign_weights(hits, tables.code_set.weights())


def matched_codes_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each patient's matched prefixes with their parent prefixes in the code set, counting duplicates.

    One row per patient, prefix and vocabulary, before the guard: person_id, prefix, vocabulary, is_direct, copies.
    """
    tables = Tables(spark, data_dir)
    return matching.union_parent_prefixes(
        matched_codes(*tables.scoring_inputs), tables.code_set
    )


def ambiguous_v_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether each rule set keeps the diagnoses whose code is valid in both ICD versions.

    One row per eligible diagnosis and ambiguous prefix: condition_occurrence_id, prefix, person_id, code,
    vocabulary, kept_main, kept_database.
    """
    return audit_trail.guard_decisions(*Tables(spark, data_dir).scoring_inputs)


def matched_code_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach categories and weights to each patient's qualifying prefixes.

    One row per patient, prefix, vocabulary and category: person_id, prefix, vocabulary, category_id, category,
    weight.
    """
    tables = Tables(spark, data_dir)
    categorised = matching.lookup_categories(
        find_hit_prefixes(*tables.scoring_inputs), tables.code_set
    )
    return assign_weights(categorised, tables.code_set.weights())


def category_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each patient's distinct categories, with the weight and one supporting code.

    One row per patient and category with a hit: person_id, category_id, weight, prefix, vocabulary.
    """
    tables = Tables(spark, data_dir)
    category_codes = person_categories(
        *tables.scoring_inputs, by=["prefix", "vocabulary"], free_text=True
    )
    evidence = audit_trail.first_code_per_category(category_codes)
    weighted = assign_weights(evidence, tables.code_set.weights())
    return weighted.select("person_id", "category_id", "weight", "prefix", "vocabulary")


def flat_code_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest the code set into one row per category and prefix.

    One row per list element: category_id, category, prefix, weight.
    """
    return code_set_tables.flatten_code_set(Tables(spark, data_dir).code_set_table)


def prefixes_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the code set's prefixes by length and flag the lengths that can never match.

    One row per length: prefix_length, prefixes, matchable.
    """
    return code_set_tables.group_by_length(flat_code_set(spark, data_dir))
