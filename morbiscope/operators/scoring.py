"""Per-person comorbidity scores: the sum of the weights of the distinct categories with a hit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morbiscope.codesets import MAIN_RULES, CodeSet, Rules, published_code_set
from morbiscope.functions.dates import DateLike
from morbiscope.functions.literals import literal_array, map_lookup
from morbiscope.functions.scores import Weights, score_categories, get_category_weight
from morbiscope.operators import matching
from morbiscope.operators.eligibility import get_birth_dates, filter_date_window
from morbiscope.operators.hits import collect_category_ids, person_categories


def score(
    diagnoses: DataFrame,
    persons: DataFrame,
    code_set: CodeSet | None = None,
    *,
    since: DateLike | None = None,
    until: DateLike | None = None,
    weight_column: str = "weight",
    rules: Rules = MAIN_RULES,
) -> DataFrame:
    """Score every person who has a hit, as (person_id, comorbidity_score).

    Each category counts once and none excludes another. Persons without a hit have no row. `since` and `until`
    restrict the diagnoses to those with `since <= start < until`. The published code set is the default.
    """
    code_set = code_set or published_code_set()
    weights = code_set.weights(weight_column)
    categories = person_categories(
        filter_date_window(diagnoses, since, until), persons, code_set, rules=rules
    )
    return sum_weights(categories, weights)


def assign_weights(categories: DataFrame, weights: Weights) -> DataFrame:
    """Add the `weight` of each row's `category_id`, defaulting to 0."""
    return categories.withColumn("weight", get_category_weight("category_id", weights))


def sum_weights(categories: DataFrame, weights: Weights, *by: str) -> DataFrame:
    """Sum the weights of distinct categories into one `comorbidity_score` per (person_id, *by)."""
    weighted = assign_weights(categories, weights)
    return weighted.groupBy("person_id", *by).agg(
        F.sum("weight").alias("comorbidity_score")
    )


def score_with_weight_sets(categories: DataFrame, **weight_sets: Weights) -> DataFrame:
    """Compute one score column per weight set, named after its keyword argument."""
    scores = [
        F.sum(get_category_weight("category_id", weights)).alias(name)
        for name, weights in weight_sets.items()
    ]
    return categories.groupBy("person_id").agg(*scores)


def collect_person_codes(
    matched: DataFrame, code_set: CodeSet, weights: Weights
) -> DataFrame:
    """Aggregate `matched_codes` to one row per person, with their score and the qualifying prefixes in `codes`.

    `codes` is sorted ascending and keeps duplicates: a prefix appears once per vocabulary and once per longer prefix
    that expands to it. It is empty if the vocabulary guard drops every match. `matched_count` is the person's
    input row count.
    """
    prefixes = matching.attach_category_ids(
        matching.append_parent_prefixes(matched, code_set), code_set
    )
    is_valid = matching.passes_guard()
    categories = F.array_distinct(
        F.flatten(F.collect_list(F.when(is_valid, F.col("category_ids"))))
    )
    return prefixes.groupBy("person_id").agg(
        F.sort_array(F.collect_list(F.when(is_valid, F.col("prefix")))).alias("codes"),
        score_categories(categories, weights).alias("comorbidity_score"),
        F.count_if("is_direct").alias("matched_count"),
    )


def score_with_hierarchy(
    categories: DataFrame, code_set: CodeSet, weight_column: str = "weight"
) -> DataFrame:
    """Score each person, excluding a category when they also have its `superseded_by` category."""
    superseded_by = {
        c.category_id: c.superseded_by
        for c in code_set.categories
        if c.superseded_by is not None
    }
    superseded = F.filter(
        "category_ids",
        lambda category_id: F.array_contains(
            "category_ids", map_lookup(category_id, superseded_by, "bigint")
        ),
    )
    remaining = F.array_except("category_ids", "superseded")
    return (
        collect_category_ids(categories)
        .withColumn("superseded", superseded)
        .select(
            "person_id",
            score_categories(remaining, code_set.weights(weight_column)).alias(
                "comorbidity_score"
            ),
            F.size("superseded").cast("bigint").alias("superseded_count"),
        )
    )


def score_by_source(source_categories: DataFrame, weights: Weights) -> DataFrame:
    """Compute scores per condition type and across all types from distinct (person, type, category) rows."""
    category_window = Window.partitionBy("person_id", "category_id").orderBy(
        "condition_type_concept_id"
    )
    deduplicated_weight = F.when(
        F.row_number().over(category_window) == 1, F.col("weight")
    ).otherwise(0)
    per_source = (
        assign_weights(source_categories.repartition("person_id"), weights)
        .withColumn("new_weight", deduplicated_weight)
        .groupBy("person_id", "condition_type_concept_id")
        .agg(
            F.sum("weight").alias("source_score"),
            F.sum("new_weight").alias("new_weight"),
        )
    )
    overall_score = F.sum("new_weight").over(Window.partitionBy("person_id"))
    return per_source.withColumn("all_sources_score", overall_score).drop("new_weight")


def build_category_flags(
    categories: DataFrame, persons: DataFrame, code_set: CodeSet
) -> DataFrame:
    """Return one row for every person, with their score and a 0/1 flag per category in ascending ID order.

    `scorable` is false for persons without a birth date, who cannot have a hit regardless of their diagnoses.
    """

    def to_flag(category_id: Column) -> Column:
        return (
            F.array_contains("category_ids", category_id).eqNullSafe(True).cast("int")
        )

    all_persons = get_birth_dates(persons).join(
        collect_category_ids(categories), "person_id", "left"
    )
    return all_persons.select(
        "person_id",
        F.isnotnull("birth_date").alias("scorable"),
        F.transform(literal_array(code_set.category_ids, "bigint"), to_flag).alias(
            "flags"
        ),
        score_categories("category_ids", code_set.weights()).alias("comorbidity_score"),
    )
