"""Reports on diagnosis coding practice: matched codes, near misses and codes missing from the code set."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morbiscope.codesets import CodeSet
from morbiscope.codesets.rules import ICD9, ICD10
from morbiscope.functions.codes import cleaned, remove_dots, is_clean_code
from morbiscope.operators import matching
from morbiscope.operators.eligibility import (
    filter_on_or_after_birth,
    filter_problem_list,
    on_problem_list,
    with_column_aliases,
)
from morbiscope.operators.hits import person_categories
from morbiscope.operators.skew import get_top_n_per_group


def find_near_misses(
    diagnoses: DataFrame, persons: DataFrame, code_set: CodeSet
) -> DataFrame:
    """Return the codes of eligible diagnoses that match only after cleaning, with the prefix they would match."""
    malformed = filter_problem_list(with_column_aliases(diagnoses)).filter(
        ~is_clean_code(F.col("code"))
    )
    unlisted = matching.filter_unlisted_codes(malformed, code_set)
    cleaned_df = unlisted.withColumnRenamed("code", "as_written").withColumn(
        "code", cleaned("as_written")
    )
    eligible = filter_on_or_after_birth(
        matching.match_prefix(cleaned_df, code_set), persons, keys_from=diagnoses
    )
    return eligible.groupBy(F.col("as_written").alias("code"), "prefix").agg(
        F.count_distinct("condition_occurrence_id").alias("diagnosis_count"),
        F.count_distinct("person_id").alias("person_count"),
    )


def frequent_unlisted_codes(
    diagnoses: DataFrame,
    persons: DataFrame,
    code_set: CodeSet,
    min_share: float = 0.002,
) -> DataFrame:
    """Return the dotless codes that make up at least `min_share` of the eligible diagnoses matching no prefix.

    Counts are estimated with a frequent-items sketch to avoid a second shuffle on high-cardinality free text.
    The error is under a quarter of `min_share`, so every code at that share is reported and none below half of it.
    """
    unlisted = matching.filter_unlisted_codes(
        filter_problem_list(with_column_aliases(diagnoses)), code_set
    )
    eligible = filter_on_or_after_birth(
        matching.normalize_codes(unlisted), persons, keys_from=diagnoses
    )
    deduplicated = eligible.select("condition_occurrence_id", "dotless_code").distinct()
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    sketch = F.call_function(
        "approx_top_k", F.col("dotless_code"), F.lit(top_k), F.lit(max_items_tracked)
    )
    estimates = deduplicated.agg(
        sketch.alias("top"), F.count("*").alias("total")
    ).select(F.inline("top"), "total")
    frequent = estimates.filter(F.col("count") >= 0.75 * min_share * F.col("total"))
    return frequent.select(
        F.col("item").alias("dotless_code"), F.col("count").alias("diagnosis_estimate")
    )


def top_codes(
    diagnoses: DataFrame, persons: DataFrame, code_set: CodeSet, size: int = 10
) -> DataFrame:
    """Return the top `size` dotless codes in each category, ranked by person count."""
    by_code = [remove_dots("code").alias("dotless_code")]
    person_codes = person_categories(
        diagnoses, persons, code_set, by=by_code, free_text=True
    )
    counts = person_codes.groupBy("category_id", "dotless_code").agg(
        F.count("*").alias("person_count")
    )
    ranked = get_top_n_per_group(
        counts,
        "category_id",
        [F.desc("person_count"), "dotless_code"],
        size,
        "code_rank",
    )
    return ranked.select("category_id", "code_rank", "dotless_code", "person_count")


def missing_from_problem_list(all_source_hits: DataFrame) -> DataFrame:
    """Return each person's categories recorded only outside the problem list, with diagnosis count and date range."""
    evidence = all_source_hits.groupBy("person_id", "category_id").agg(
        F.count_distinct(
            F.when(~on_problem_list(), F.col("condition_occurrence_id"))
        ).alias("diagnosis_count"),
        F.min("condition_start_date").alias("first_date"),
        F.max("condition_start_date").alias("last_date"),
        F.some(on_problem_list()).alias("is_listed"),
    )
    return evidence.filter(~F.col("is_listed")).drop("is_listed")


def source_agreement(
    diagnoses: DataFrame, persons: DataFrame, code_set: CodeSet
) -> DataFrame:
    """Measure agreement between the problem list and other sources for each category with a hit.

    Returns the number of persons found by both and by each alone, and Cohen's kappa. Kappa is computed over all
    persons with a birth date, since the others cannot have a hit in any source.
    """
    hits = person_categories(
        diagnoses,
        persons,
        code_set,
        by=[on_problem_list().alias("listed")],
        all_sources=True,
    )
    per_person = hits.groupBy("person_id", "category_id").agg(
        F.some("listed").alias("on_list"), F.some(~F.col("listed")).alias("elsewhere")
    )
    counts = per_person.groupBy("category_id").agg(
        F.count_if(F.col("on_list") & F.col("elsewhere")).alias("both_count"),
        F.count_if(~F.col("elsewhere")).alias("problem_list_only"),
        F.count_if(~F.col("on_list")).alias("other_sources_only"),
    )
    both, list_only, other_only = (
        F.col(name).cast("double") for name in counts.columns[1:]
    )
    population_size = (
        persons.filter(F.isnotnull("birth_datetime"))
        .agg(F.count_distinct("person_id"))
        .scalar()
    )
    list_total = both + list_only
    other_total = both + other_only
    expected_disagreements = (
        list_total + other_total - 2 * list_total * other_total / population_size
    )
    return counts.withColumn(
        "kappa", 1 - F.try_divide(list_only + other_only, expected_disagreements)
    )


def monthly_vocabulary_mix(
    diagnoses: DataFrame, persons: DataFrame, code_set: CodeSet
) -> DataFrame:
    """Count hits by vocabulary per category and start month, with their share of the month's eligible diagnoses."""
    matched = matching.match_categories(
        filter_problem_list(with_column_aliases(diagnoses)), code_set, how="left"
    )
    # Every diagnosis is also counted under a null category, which yields the monthly total in the same pass.
    category_keys = F.array_distinct(
        F.array(F.lit(None), matching.guarded_category_id())
    )
    exploded = filter_on_or_after_birth(matched, persons, keys_from=diagnoses).select(
        "condition_occurrence_id",
        F.trunc("condition_start_date", "month").alias("start_month"),
        F.when(F.col("vocabulary").isin(ICD9, ICD10), F.col("vocabulary")).alias(
            "vocabulary"
        ),
        F.explode(category_keys).alias("category_id"),
    )
    month_total = F.sum(F.when(F.isnull("category_id"), F.col("diagnoses"))).over(
        Window.partitionBy("start_month")
    )
    by_category = (
        exploded.groupBy("start_month", "category_id", "vocabulary")
        .agg(F.count_distinct("condition_occurrence_id").alias("diagnoses"))
        .withColumn("month_total", month_total)
        .filter(F.isnotnull("category_id"))
    )

    def count_for_vocabulary(vocabulary: str | None) -> Column:
        return F.sum(
            F.when(
                F.col("vocabulary").eqNullSafe(vocabulary), F.col("diagnoses")
            ).otherwise(0)
        )

    return by_category.groupBy("category_id", "start_month").agg(
        count_for_vocabulary(ICD9).alias("icd9_count"),
        count_for_vocabulary(ICD10).alias("icd10_count"),
        count_for_vocabulary(None).alias("other_count"),
        (F.sum("diagnoses") / F.max("month_total")).alias("share"),
    )


def sample_persons(categories: DataFrame, size: int = 25, seed: int = 0) -> DataFrame:
    """Sample `size` persons from each category without replacement.

    Rows are ranked by a seeded hash of category and person, so the sample is independent of row order and partitioning.
    """
    sort_key = F.xxhash64(F.lit(seed).cast("bigint"), "category_id", "person_id")
    sample = get_top_n_per_group(
        categories, "category_id", [sort_key, "person_id"], size, "draw_number"
    )
    populations = categories.groupBy("category_id").agg(
        F.count("person_id").alias("population_count")
    )
    return sample.join(populations, "category_id").select(
        "category_id", "draw_number", "person_id", "population_count"
    )
