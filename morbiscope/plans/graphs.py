"""Graph traversal jobs for the concept hierarchy and patient record linkage."""

from pyspark.sql import DataFrame, SparkSession

from morbiscope.operators import concepts, linkage
from morbiscope.operators.hits import person_categories
from morbiscope.sources.tables import Tables


def concept_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the concept hierarchy, so concepts can be rolled up to their ancestors.

    One row per concept and ancestor: concept_id, ancestor_id, min_steps.
    """
    return concepts.find_ancestors(Tables(spark, data_dir).read("concept_links"))


def score_mapped_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how scores change when categories come from mapped standard concepts instead of source codes.

    One row per patient with a category under either method: person_id, source_score, mapped_score.
    """
    tables = Tables(spark, data_dir)
    members = concepts.category_members(
        tables.read("concepts"), tables.read("concept_links"), tables.code_set
    )
    return concepts.source_and_mapped_scores(*tables.scoring_inputs, members)


def score_linked_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score patients whose history is spread over several linked record ids.

    One row per patient record: person_id, master_person_id, record_count, comorbidity_score.
    """
    tables = Tables(spark, data_dir)
    groups = linkage.find_linked_groups(tables.read("person_links"))
    categories = person_categories(*tables.scoring_inputs)
    return linkage.score_groups(
        categories, tables.persons, groups, tables.code_set.weights()
    )
