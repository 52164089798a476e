"""Check that jobs that deduplicate diagnoses keep rows per task bounded as the input grows."""

import re

import pytest

from morbiscope import Tables
from morbiscope.operators import skew
from morbiscope.plans import audit_trail, audit_trail_sql, quality, quality_sql
from tests.support import (
    make_diagnosis,
    make_person,
    to_sorted_rows,
    run_sql,
    session_settings,
    write_tables,
)

REFERENCE_SQL_BY_JOB = {
    quality.stage_counts: quality_sql.STAGE_COUNTS,
    quality.input_quality_report: quality_sql.INPUT_QUALITY_REPORT,
    audit_trail.classified_diagnoses: audit_trail_sql.CLASSIFIED_DIAGNOSES,
    audit_trail.eligible_diagnoses: audit_trail_sql.ELIGIBLE_DIAGNOSES,
    audit_trail.expanded_diagnoses: audit_trail_sql.EXPANDED_DIAGNOSES,
}
CODES = ["B20", "V43.4", "437.3", "404.03", "R51", "", None]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "GROUPING_BYTES_PER_PARTITION", 2_000, raising=False)


def clinic(data_dir, num_rows, num_duplicates=1):
    """Write synthetic diagnoses, a third of them for one person, plus `num_duplicates` copies of the first row."""
    diagnoses = [
        make_diagnosis(
            n % 3 and n % 401,
            CODES[n % 7],
            f"{1950 + n % 71}-06-{1 + n % 23:02}",
            ("ICD10CM", None)[n % 2],
        )
        | ({"condition_type_concept_id": None} if n % 11 == 5 else {})
        for n in range(21, 21 + num_rows)
    ]
    persons = [make_person(n) for n in range(390)] + [
        make_person(1),
        make_person(390, None),
    ]
    return write_tables(
        data_dir, diagnoses=diagnoses + diagnoses[:1] * num_duplicates, persons=persons
    )


@pytest.mark.parametrize("threshold", ["-1", "20000"])
@pytest.mark.parametrize("copies", [1, 2_000])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_diagnosis_shuffle_partitions_scale_with_input_size(
    spark, tmp_path, capsys, job, copies, threshold
):
    data = clinic(tmp_path, 4_000, copies)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result = job(spark, data)
        result.explain()
        assert (
            to_sorted_rows(result)
            == to_sorted_rows(run_sql(data, REFERENCE_SQL_BY_JOB[job]).fetchall())
            != []
        )
    shuffles = re.findall(
        r"hashpartitioning\((.*), (\d+)\), (\w+)", capsys.readouterr().out
    )
    diagnosis_shuffles = [
        (int(num_partitions), origin)
        for keys, num_partitions, origin in shuffles
        if "," in keys
    ]
    assert diagnosis_shuffles
    assert all(
        num_partitions > 20 and origin == "REPARTITION_BY_NUM"
        for num_partitions, origin in diagnosis_shuffles
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_max_partition_size_stays_bounded_as_input_grows(spark, tmp_path):
    def get_max_partition_size(num_rows):
        tables = Tables(spark, clinic(tmp_path / str(num_rows), num_rows))
        joined_df = skew.join_for_grouping(
            tables.diagnoses, tables.persons, "person_id", ["condition_occurrence_id"]
        )
        return max(
            size
            for _, size in joined_df.selectExpr("spark_partition_id() task")
            .groupBy("task")
            .count()
            .collect()
        )

    assert get_max_partition_size(16_000) < 2 * get_max_partition_size(4_000)


def test_unknown_source_size_falls_back_to_session_partition_count(spark):
    assert (
        skew.estimate_grouping_partitions(spark.createDataFrame([(1,)], "key bigint"))
        == 8
    )
