"""Record linkage for patients whose history spans multiple person ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morbiscope.functions.scores import Weights, score_categories
from morbiscope.operators.graphs import connected_components
from morbiscope.operators.skew import join_lookup


def find_linked_groups(person_links: DataFrame) -> DataFrame:
    """Return each linked `person_id` with its group's smallest id (`master_person_id`) and `record_count`."""
    edges = person_links.select(
        F.col("person_id").alias("source"), F.col("other_person_id").alias("target")
    )
    column_mapping = {
        "node": "person_id",
        "smallest_node": "master_person_id",
        "node_count": "record_count",
    }
    return connected_components(edges).withColumnsRenamed(column_mapping)


def score_groups(
    categories: DataFrame, persons: DataFrame, groups: DataFrame, weights: Weights
) -> DataFrame:
    """Score each person using the categories of all ids in their linked group. Unlinked ids are scored individually."""

    def attach_group(df: DataFrame) -> DataFrame:
        unlinked_defaults = {
            "master_person_id": F.coalesce("master_person_id", "person_id"),
            "record_count": F.coalesce("record_count", F.lit(1)),
        }
        return df.join(groups, "person_id", "left").withColumns(unlinked_defaults)

    group_score = score_categories(F.collect_set("category_id"), weights).alias(
        "comorbidity_score"
    )
    scores = attach_group(categories).groupBy("master_person_id").agg(group_score)
    all_persons = attach_group(persons.select("person_id").distinct())
    scored = join_lookup(
        all_persons, scores, "master_person_id", "left", keys_from=groups
    )
    return scored.select(
        "person_id",
        "master_person_id",
        "record_count",
        F.zeroifnull("comorbidity_score").alias("comorbidity_score"),
    )
