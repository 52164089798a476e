"""Features shared by the regression models."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morbiscope.codesets import CodeSet
from morbiscope.functions.literals import literal_array
from morbiscope.operators.cohorts import baseline
from morbiscope.operators.population import get_person_attributes

# The objective is the mean loss per entry plus this factor times the sum of squared non-intercept coefficients.
RIDGE_PENALTY = 0.0005
REFERENCE_AGE = 60


def build_entry_features(
    entries: DataFrame,
    hits: DataFrame,
    persons: DataFrame,
    code_set: CodeSet,
    *person_attributes: DataFrame,
) -> DataFrame:
    """Return baseline features, `gender_concept_id` and `age` (decades from 60) for entries with a known birth year."""
    demographics = get_person_attributes(persons, "year_of_birth", "gender_concept_id")
    features = baseline(entries, hits, code_set, demographics, *person_attributes)
    age = (F.year("index_date") - F.col("year_of_birth") - REFERENCE_AGE) / 10
    return features.filter(F.isnotnull("year_of_birth")).withColumn("age", age)


def build_ratio_table(
    spark: SparkSession,
    terms: Iterable,
    coefficients: Iterable[float] | None,
    ratio_col: str,
) -> DataFrame:
    """Return one row per `term` with exp(coefficient) in `ratio_col`, or no rows if `coefficients` is None."""
    pairs = [] if coefficients is None else zip(terms, coefficients, strict=True)
    rows = [
        {"term": str(term), ratio_col: math.exp(coefficient)}
        for term, coefficient in pairs
    ]
    return spark.tvf.inline(
        literal_array(rows, f"struct<term: string, {ratio_col}: double>")
    )
