"""Per-person impact analysis for changes to the rules or the code set. Each comparison scans the diagnoses once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.codesets import DATABASE_RULES, MAIN_RULES, CodeSet, Rules
from morbiscope.functions.scores import score_categories
from morbiscope.operators.code_set_tables import flatten_code_set
from morbiscope.operators.eligibility import (
    filter_problem_list,
    groups_on_or_after_birth,
    with_column_aliases,
)
from morbiscope.operators.matching import match_rule_sets
from morbiscope.operators.study_sets import match_categories_by_set


def reconcile_rules(
    diagnoses: DataFrame, persons: DataFrame, code_set: CodeSet
) -> DataFrame:
    """Return the persons whose categories differ between the main and the database rules.

    Includes both scores (null if a rule set has no hits) and the category ids unique to each rule set.
    """
    matched = match_rule_sets(
        filter_problem_list(with_column_aliases(diagnoses)),
        code_set,
        MAIN_RULES,
        DATABASE_RULES,
    )
    categories = groups_on_or_after_birth(
        matched, persons, "category_id", MAIN_RULES.name, DATABASE_RULES.name
    )

    def collect_categories(rules: Rules) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col(rules.name), F.col("category_id")))
        ).alias(rules.name)

    def compute_score(rules: Rules) -> Column:
        return F.when(
            F.size(rules.name) > 0, score_categories(rules.name, code_set.weights())
        )

    per_person = categories.groupBy("person_id").agg(
        collect_categories(MAIN_RULES), collect_categories(DATABASE_RULES)
    )
    return per_person.filter(F.col("main") != F.col("database")).select(
        "person_id",
        compute_score(MAIN_RULES).alias("main_score"),
        compute_score(DATABASE_RULES).alias("database_score"),
        F.array_except("main", "database").alias("only_main"),
        F.array_except("database", "main").alias("only_database"),
    )


def compare_code_sets(
    diagnoses: DataFrame, persons: DataFrame, current: DataFrame, proposed: DataFrame
) -> DataFrame:
    """Return the persons whose score or category names differ between two code sets.

    `current` has one row per category, as returned by `CodeSet.to_table`; `proposed` has rows of
    (category, prefix, weight). Categories are matched by exact name.
    """
    old_set = flatten_code_set(current).withColumn("code_set_name", F.lit("old"))
    new_set = proposed.select(
        "category", "prefix", "weight", F.lit("new").alias("code_set_name")
    )
    categories = match_categories_by_set(
        diagnoses, persons, old_set.unionByName(new_set, allowMissingColumns=True)
    )

    is_old = F.col("code_set_name") == "old"
    category_weights = categories.groupBy("person_id", "category").agg(
        F.sum(F.when(is_old, F.col("weight"))).alias("old_weight"),
        F.sum(F.when(~is_old, F.col("weight"))).alias("new_weight"),
    )
    comparison = category_weights.groupBy("person_id").agg(
        F.sum(F.zeroifnull("old_weight")).alias("old_score"),
        F.sum(F.zeroifnull("new_weight")).alias("new_score"),
        F.count_if(F.col("old_weight").isNull()).alias("categories_gained"),
        F.count_if(F.col("new_weight").isNull()).alias("categories_lost"),
    )
    return comparison.filter(
        "old_score != new_score OR categories_gained > 0 OR categories_lost > 0"
    )
