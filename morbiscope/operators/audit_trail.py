"""Diagnosis-level audit tables that show how a score was derived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morbiscope.codesets import DATABASE_RULES, MAIN_RULES, CodeSet, Rules
from morbiscope.codesets.rules import AMBIGUOUS_PREFIXES
from morbiscope.operators import matching
from morbiscope.operators.eligibility import (
    get_birth_dates,
    distinct_on_or_after_birth,
    filter_on_or_after_birth,
    filter_problem_list,
    on_or_after_birth,
    with_column_aliases,
)
from morbiscope.operators.hits import find_candidate_hits
from morbiscope.operators.skew import join_for_grouping, aggregate_groups

# Deduplication key: diagnoses that match on these columns are duplicates, regardless of their ids.
DIAGNOSIS_CONTENT = (
    "person_id",
    "condition_start_date",
    "condition_end_date",
    "code",
    "vocabulary",
)

UNCATEGORIZED = 0


def distinct_hits(
    diagnoses: DataFrame, persons: DataFrame, code_set: CodeSet, rules: Rules
) -> DataFrame:
    """Return hits deduplicated on `DIAGNOSIS_CONTENT` and `category_id`, treating nulls as equal."""
    matched = find_candidate_hits(diagnoses, code_set, rules)
    return distinct_on_or_after_birth(
        matched, persons, [*DIAGNOSIS_CONTENT, "category_id"], keys_from=diagnoses
    )


def classify_diagnoses(
    diagnoses: DataFrame,
    persons: DataFrame,
    code_set: CodeSet,
    rules: Rules = DATABASE_RULES,
) -> DataFrame:
    """Return each distinct eligible diagnosis with its lowest matching `category_id`, or 0. No guard is applied."""
    matched = matching.match_categories(
        filter_problem_list(with_column_aliases(diagnoses)), code_set, rules, how="left"
    )
    joined = join_for_grouping(
        matched,
        get_birth_dates(persons),
        "person_id",
        ["condition_start_date"],
        diagnoses,
    )
    eligible = joined.filter(on_or_after_birth())
    classified = aggregate_groups(
        eligible, "person_id", DIAGNOSIS_CONTENT[1:], category_id=(F.min, "category_id")
    )
    return classified.select(
        *DIAGNOSIS_CONTENT,
        F.coalesce("category_id", F.lit(UNCATEGORIZED)).alias("category_id")
    )


def drop_uncategorized(classified: DataFrame) -> DataFrame:
    """Keep the classified diagnoses that have a category."""
    return classified.filter(F.col("category_id") != UNCATEGORIZED)


def guard_decisions(
    diagnoses: DataFrame, persons: DataFrame, code_set: CodeSet
) -> DataFrame:
    """Return eligible diagnoses that match an ambiguous V prefix, flagging whether each rule set keeps them."""
    matched = matching.match_categories(
        filter_problem_list(with_column_aliases(diagnoses)), code_set
    )
    ambiguous = matched.filter(F.col("prefix").isin(*AMBIGUOUS_PREFIXES))
    decisions = filter_on_or_after_birth(
        ambiguous, persons, keys_from=diagnoses
    ).select(
        "condition_occurrence_id",
        "prefix",
        "person_id",
        "code",
        "vocabulary",
        matching.passes_guard(MAIN_RULES).alias("kept_main"),
        matching.passes_guard(DATABASE_RULES).alias("kept_database"),
    )
    return decisions.distinct()


def first_code_per_category(coded_categories: DataFrame) -> DataFrame:
    """Return the smallest (prefix, vocabulary) for each person and category, sorting null vocabularies last."""
    sort_key = F.struct("prefix", F.col("vocabulary").isNull(), "vocabulary")
    first_codes = coded_categories.groupBy("person_id", "category_id").agg(
        F.min(sort_key).alias("first")
    )
    return first_codes.select(
        "person_id", "category_id", "first.prefix", "first.vocabulary"
    )
