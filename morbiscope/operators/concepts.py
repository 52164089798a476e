"""Concept dictionary operations: vocabulary lookup, hierarchy traversal and standard concept category mapping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.codesets import CodeSet
from morbiscope.codesets.rules import ICD9, ICD10
from morbiscope.errors import require_columns
from morbiscope.functions.scores import get_category_weight
from morbiscope.operators.eligibility import (
    filter_problem_list,
    groups_on_or_after_birth,
)
from morbiscope.operators.graphs import propagate_labels, shortest_paths
from morbiscope.operators.hits import person_categories
from morbiscope.operators.matching import match_categories_with_guard
from morbiscope.operators.skew import join_lookup, materialize_if_large


def attach_vocabulary(diagnoses: DataFrame, concepts: DataFrame) -> DataFrame:
    """Set the vocabulary column from each diagnosis's source concept, or to null if the concept is null or unknown."""
    join_key = "condition_source_concept_id"
    vocabulary_col = "condition_source_concept_vocabulary_id"
    require_columns(diagnoses, "diagnoses", [join_key])
    vocabularies = concepts.select(
        F.col("concept_id").alias(join_key),
        F.col("vocabulary_id").alias(vocabulary_col),
    )
    return join_lookup(diagnoses.drop(vocabulary_col), vocabularies, join_key, "left")


def filter_icd10_concepts(concepts: DataFrame) -> DataFrame:
    """Keep the ICD-10 concepts. The main guard needs only this small subset of a full dictionary."""
    return materialize_if_large(
        concepts.filter(F.col("vocabulary_id") == ICD10).select(
            "concept_id", "vocabulary_id"
        )
    )


def filter_valid_links(concept_links: DataFrame, relationship: str) -> DataFrame:
    """Return the links of type `relationship` that have no `invalid_reason`, as (source, target) edges."""
    valid_links = concept_links.filter(
        (F.col("relationship_id") == relationship) & F.isnull("invalid_reason")
    )
    return valid_links.select(
        F.col("concept_id_1").alias("source"), F.col("concept_id_2").alias("target")
    )


def find_ancestors(concept_links: DataFrame) -> DataFrame:
    """Return (concept_id, ancestor_id, min_steps) for ancestors at any depth, excluding the concept itself."""
    paths = shortest_paths(filter_valid_links(concept_links, "Is a"))
    return paths.withColumnsRenamed(
        {"source": "concept_id", "target": "ancestor_id", "steps": "min_steps"}
    )


def category_members(
    concepts: DataFrame, concept_links: DataFrame, code_set: CodeSet
) -> DataFrame:
    """Map a code set to standard concepts, returning each `concept_id` with its `category_ids`.

    A category's members are the concepts that its ICD codes map to, and all their descendants.
    """
    icd_codes = concepts.filter(F.col("vocabulary_id").isin(ICD9, ICD10)).select(
        F.col("concept_id").alias("source"),
        F.col("concept_code").alias("code"),
        F.col("vocabulary_id").alias("vocabulary"),
    )
    mapped = match_categories_with_guard(icd_codes, code_set).join(
        filter_valid_links(concept_links, "Maps to"), "source"
    )
    seed_labels = mapped.selectExpr("target AS node", "category_id AS label")
    return propagate_labels(
        filter_valid_links(concept_links, "Is a"), seed_labels
    ).toDF("concept_id", "category_ids")


def mapped_categories(
    diagnoses: DataFrame, persons: DataFrame, members: DataFrame
) -> DataFrame:
    """The distinct (person_id, category_id) of the eligible diagnoses whose standard concept is a member."""
    lookup = materialize_if_large(
        members.withColumnRenamed("concept_id", "condition_concept_id")
    )
    joined = join_lookup(filter_problem_list(diagnoses), lookup, "condition_concept_id")
    return groups_on_or_after_birth(
        joined.withColumn("category_id", F.explode("category_ids")),
        persons,
        "category_id",
    )


def source_and_mapped_scores(
    diagnoses: DataFrame, persons: DataFrame, code_set: CodeSet, members: DataFrame
) -> DataFrame:
    """Score each person from source codes and from standard concepts. If only one method matches, the other is 0."""
    by_code = person_categories(diagnoses, persons, code_set).withColumn(
        "route", F.lit("source")
    )
    by_concept = mapped_categories(diagnoses, persons, members).withColumn(
        "route", F.lit("mapped")
    )
    weight = get_category_weight("category_id", code_set.weights())

    def sum_weights(route: str) -> Column:
        return F.sum(F.when(F.col("route") == route, weight).otherwise(0)).alias(
            f"{route}_score"
        )

    return (
        by_code.unionByName(by_concept)
        .groupBy("person_id")
        .agg(sum_weights("source"), sum_weights("mapped"))
    )
