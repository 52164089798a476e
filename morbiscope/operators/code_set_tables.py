"""Transformations and validation for code sets stored as tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morbiscope.functions.codes import (
    PREFIX_LENGTHS,
    has_matchable_length,
    extract_prefixes,
)


def flatten_code_set(code_set_table: DataFrame) -> DataFrame:
    """Explode `prefixes` into one row per element, leaving the values unchanged."""
    return code_set_table.select(
        "category_id", "category", F.explode("prefixes").alias("prefix"), "weight"
    )


def group_by_length(flat_code_set: DataFrame) -> DataFrame:
    """Group non-null prefixes by length into sorted arrays, keeping duplicates, and flag the matchable lengths."""
    by_length = flat_code_set.filter(F.col("prefix").isNotNull()).groupBy(
        F.length("prefix").alias("prefix_length")
    )
    return by_length.agg(
        F.sort_array(F.collect_list("prefix")).alias("prefixes"),
        F.every(has_matchable_length("prefix")).alias("matchable"),
    )


def audit_entries(study_sets: DataFrame) -> DataFrame:
    """Return one row per distinct (code_set_name, category, prefix) and `finding`. Valid entries are omitted.

    bad_length     the prefix is null or not 3 to 5 characters long
    bad_character  the prefix contains characters other than uppercase ASCII letters and digits
    repeated       the entry appears in multiple rows
    shared         another category in the set lists the same prefix
    nested         the prefix starts with a shorter, matchable prefix in the set
    bad_weight     a row's weight is null or below the category's maximum
    """
    entries = study_sets.groupBy("code_set_name", "category", "prefix").agg(
        F.count("*").alias("row_count"),
        F.count("weight").alias("weight_count"),
        F.min("weight").alias("lowest_weight"),
    )
    categories = study_sets.groupBy("code_set_name", "category").agg(
        F.max("weight").alias("category_weight")
    )
    entry_stats = entries.join(categories, ["code_set_name", "category"]).join(
        _find_prefix_overlaps(study_sets), ["code_set_name", "prefix"], "left"
    )
    checks = {
        "bad_length": ~has_matchable_length("prefix"),
        "bad_character": F.col("prefix").rlike("[^A-Z0-9]"),
        "repeated": F.col("row_count") > 1,
        "shared": F.col("category_count") > 1,
        "nested": F.col("is_nested"),
        "bad_weight": F.expr(
            "weight_count < row_count OR lowest_weight < category_weight"
        ),
    }
    findings = F.array_compact(
        F.array(*[F.when(condition, finding) for finding, condition in checks.items()])
    )
    return entry_stats.select(
        "code_set_name", "category", "prefix", F.explode(findings).alias("finding")
    )


def _find_prefix_overlaps(study_sets: DataFrame) -> DataFrame:
    """Count the categories per code set and prefix, and flag prefixes nested under a shorter one in the same set."""
    prefixes = study_sets.groupBy("code_set_name", "prefix").agg(
        F.count_distinct("category").alias("category_count")
    )
    matchable_prefixes = prefixes.filter(has_matchable_length("prefix")).select(
        "code_set_name",
        F.col("prefix").alias("beginning"),
        F.lit(True).alias("is_listed"),
    )
    return (
        prefixes.withColumn(
            "beginning", F.explode(extract_prefixes(F.col("prefix"), PREFIX_LENGTHS))
        )
        .join(matchable_prefixes, ["code_set_name", "beginning"], "left")
        .groupBy("code_set_name", "prefix", "category_count")
        .agg(
            F.some(F.col("is_listed") & (F.col("beginning") != F.col("prefix"))).alias(
                "is_nested"
            )
        )
    )
