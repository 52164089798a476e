"""Column expressions that compute scores from categories or code lists."""

from __future__ import annotations

from collections.abc import Mapping
from typing import TYPE_CHECKING

from pyspark.sql import Column
from pyspark.sql import functions as F

from morbiscope.functions.literals import literal_array, map_lookup

if TYPE_CHECKING:
    from morbiscope.codesets import CodeSet

Weights = Mapping[int, int]

# Each threshold reached adds one point to the age-adjusted score.
AGE_THRESHOLDS = (50, 60, 70, 80)


def get_category_weight(category_id: Column | str, weights: Weights) -> Column:
    """Return the category's weight, or 0 if it has none."""
    return F.coalesce(map_lookup(category_id, weights, "int"), F.lit(0))


def score_categories(category_ids: Column | str, weights: Weights) -> Column:
    """Sum the weights of an array of distinct category ids, returning 0 for a null or empty array."""
    zero = F.lit(0).cast("bigint")
    total = F.aggregate(
        category_ids,
        zero,
        lambda acc, category_id: acc + get_category_weight(category_id, weights),
    )
    return F.coalesce(total, zero)


def score_code_array(
    prefixes: Column | str, code_set: CodeSet, weight_column: str = "weight"
) -> Column:
    """Sum the weights of the categories with a prefix that exactly matches an element of `prefixes`."""
    matched_ids = [
        F.when(
            F.arrays_overlap(prefixes, literal_array(category.prefixes, "string")),
            category.category_id,
        )
        for category in code_set.categories
    ]
    return score_categories(
        F.array(*matched_ids).cast("array<bigint>"), code_set.weights(weight_column)
    )


def score_band(score: Column) -> Column:
    """Bucket a score into the standard severity bands: none, mild (1-2), moderate (3-4) and severe (5 or more)."""
    return (
        F.when(score < 1, "none")
        .when(score < 3, "mild")
        .when(score < 5, "moderate")
        .otherwise("severe")
    )


def age_points(age: Column) -> Column:
    """Return the age adjustment: one point each for reaching 50, 60, 70 and 80."""
    return sum((age >= threshold).cast("int") for threshold in AGE_THRESHOLDS)
