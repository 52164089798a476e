"""Test catalog inputs and input validation."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from morbiscope import InputError, Tables
from morbiscope.plans import scores, storage, streams
from morbiscope.sources.tables import CHECK_EVERY_FILE
from tests.support import (
    as_dict,
    append_file,
    make_diagnosis,
    make_input_df,
    make_person,
    to_sorted_rows,
    session_settings,
    write_tables,
)

TABLES = {
    "persons": [make_person(1), make_person(2)],
    "diagnoses": [make_diagnosis(1, "I21"), make_diagnosis(2, "B20", "2016-01-01")],
}


@pytest.fixture
def data(tmp_path):
    return write_tables(tmp_path / "data", **TABLES)


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory):
    """Create a catalog schema whose diagnoses view exposes person_id in uppercase with a different type."""
    tables = Tables(spark, write_tables(tmp_path_factory.mktemp("clinic"), **TABLES))
    spark.sql("CREATE SCHEMA clinic")
    for name, df in {
        "rows": tables.diagnoses,
        "persons": tables.persons,
        "code_set": tables.code_set_table,
    }.items():
        df.write.saveAsTable(f"clinic.{name}")
    columns = "int(person_id) AS PERSON_ID, * EXCEPT (person_id)"
    spark.sql(f"CREATE VIEW clinic.diagnoses AS SELECT {columns} FROM clinic.rows")
    return "catalog:clinic"


@pytest.mark.parametrize("job", [scores.score_with_codes, storage.score_csv_export])
def test_catalog_and_directory_inputs_produce_same_results(spark, data, clinic, job):
    assert to_sorted_rows(job(spark, clinic)) == to_sorted_rows(job(spark, data)) != []


def test_named_input_tables_are_validated_and_scored_without_overwrite(spark, clinic):
    table_names = {
        "diagnosis_table": "clinic.diagnoses",
        "person_table": "clinic.persons",
        "code_set_table": "clinic.code_set",
    }
    for since, expected in ((None, {1: 1, 2: 6}), ("2016-01-01", {2: 6})):
        storage.score_from_catalog(
            spark, "unused", score_table="clinic.scores", since=since, **table_names
        )
        assert as_dict(spark.table("clinic.scores")) == expected
    error_cases = {
        "one of the inputs": {"score_table": "CLINIC.code_set"},
        "catalog has no clinic.gone": {"person_table": "clinic.gone"},
        "lacks the column.*birth_datetime": {"person_table": "clinic.rows"},
    }
    for message, options in error_cases.items():
        with pytest.raises(InputError, match=message):
            storage.score_from_catalog(spark, "unused", **table_names | options)


def test_registered_tables_include_newly_appended_files(spark, tmp_path):
    data = write_tables(tmp_path / "data", ["diagnoses"], **TABLES)
    assert as_dict(storage.score_from_catalog(spark, data)) == {1: 1, 2: 6}
    append_file(data, "diagnoses", [make_diagnosis(1, "N18")])
    assert as_dict(storage.score_from_catalog(spark, data)) == {1: 3, 2: 6}


def rewrite_diagnoses(spark, data, column, data_type):
    cast_df = make_input_df(spark, "diagnoses", TABLES["diagnoses"]).withColumn(
        column, F.col(column).try_cast(data_type)
    )
    pq.write_table(cast_df.toArrow(), f"{data}/diagnoses.parquet")


@pytest.mark.parametrize("job", [scores.score_lifetime, streams.stream_lifetime_scores])
def test_wider_integers_are_cast(spark, data, job):
    rewrite_diagnoses(spark, data, "condition_type_concept_id", "bigint")
    assert as_dict(job(spark, data)) == {1: 1, 2: 6}


def test_rejects_numeric_code_column(spark, data):
    rewrite_diagnoses(spark, data, "condition_source_value", "double")
    with pytest.raises(
        InputError,
        match="condition_source_value of diagnoses holds double, but must hold string",
    ):
        scores.score_lifetime(spark, data)


def test_per_file_schema_validation_detects_missing_column(spark, tmp_path):
    data = write_tables(tmp_path / "some data", ["diagnoses"], **TABLES)
    file = append_file(data, "diagnoses", [make_diagnosis(1, "N18")])
    pq.write_table(pq.read_table(file).drop_columns("condition_source_value"), file)
    with session_settings(spark, {CHECK_EVERY_FILE: "true"}), pytest.raises(
        InputError, match=f"{file.name} lacks"
    ):
        scores.score_lifetime(spark, data)


def test_stream_restart_rejects_changed_code_set_or_source_file(spark, data, tmp_path):
    def run():
        return as_dict(
            streams.stream_lifetime_scores(
                spark, data, output_dir=str(tmp_path / "out")
            )
        )

    assert run() == {1: 1, 2: 6}
    write_tables(
        data,
        **TABLES,
        code_set=[
            {"category_id": 1, "category": "Only", "prefixes": ["I21"], "weight": 1}
        ],
    )
    with pytest.raises(InputError, match="code_set has changed"):
        run()
    write_tables(data, **TABLES | {"diagnoses": [make_diagnosis(1, "N18")]})
    with pytest.raises(InputError, match="diagnoses has changed"):
        run()
