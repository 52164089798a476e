"""Declared schemas of the input tables. Clinical columns use their OMOP CDM names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Diagnosis payload columns. Change feeds and text extracts use the same six columns, in this order.
DIAGNOSIS_VALUE_COLUMNS = {
    "person_id": "bigint",
    "condition_type_concept_id": "int",
    "condition_start_date": "date",
    "condition_end_date": "date",
    "condition_source_value": "string",
    "condition_source_concept_vocabulary_id": "string",
}

SCORE_COLUMNS = {"person_id": "bigint", "comorbidity_score": "bigint"}

SCHEMAS = {
    "diagnoses": {
        "condition_occurrence_id": "bigint",
        **DIAGNOSIS_VALUE_COLUMNS,
        "condition_source_concept_id": "bigint",
        "condition_concept_id": "bigint",
        "visit_occurrence_id": "bigint",
        "recorded_at": "timestamp_ntz",
    },
    "persons": {
        "person_id": "bigint",
        "birth_datetime": "timestamp_ntz",
        "year_of_birth": "int",
        "gender_concept_id": "int",
        "care_site_id": "bigint",
    },
    "visits": {
        "visit_occurrence_id": "bigint",
        "person_id": "bigint",
        "visit_concept_id": "int",
        "visit_start_date": "date",
        "visit_end_date": "date",
        "care_site_id": "bigint",
        "claim_codes": "array<string>",
        "claim_vocabulary_id": "string",
    },
    "deaths": {"person_id": "bigint", "death_date": "date", "death_source": "string"},
    "cohort_entries": {
        "entry_id": "bigint",
        "cohort_name": "string",
        "person_id": "bigint",
        "index_date": "date",
        "follow_up_end_date": "date",
    },
    "diagnosis_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "operation": "string",
        "condition_occurrence_id": "bigint",
        **DIAGNOSIS_VALUE_COLUMNS,
    },
    "diagnosis_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "person_links": {
        "link_id": "bigint",
        "person_id": "bigint",
        "other_person_id": "bigint",
        "linked_at": "timestamp_ntz",
    },
    "person_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "operation": "string",
        "person_id": "bigint",
        "birth_datetime": "timestamp_ntz",
        "merged_into_id": "bigint",
    },
    "code_set": {
        "category_id": "bigint",
        "category": "string",
        "prefixes": "array<string>",
        "weight": "int",
        "revised_weight": "int",
        "superseded_by": "bigint",
    },
    "study_code_sets": {
        "code_set_name": "string",
        "category": "string",
        "prefix": "string",
        "weight": "int",
    },
    "concepts": {
        "concept_id": "bigint",
        "concept_name": "string",
        "vocabulary_id": "string",
        "concept_code": "string",
        "standard_concept": "string",
    },
    "concept_links": {
        "concept_id_1": "bigint",
        "concept_id_2": "bigint",
        "relationship_id": "string",
        "invalid_reason": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def create_empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    null_columns = [
        F.lit(None).cast(data_type).alias(name) for name, data_type in columns.items()
    ]
    return spark.range(0).select(null_columns).limit(0)
