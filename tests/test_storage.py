"""Tests for persisted results across reruns and failures."""

import os
from pathlib import Path

import pytest

from morbiscope import InputError
from morbiscope.plans import storage
from morbiscope.sources.schemas import SCORE_COLUMNS
from morbiscope.sources.upsert_table import UpsertTable
from morbiscope.sources.yearly_table import YearlyScoreTable
from tests.support import (
    Stop,
    as_dict,
    change,
    make_diagnosis,
    make_person,
    to_sorted_rows,
    inject_failure_once,
    write_tables,
)

PERSONS = [make_person(person_id) for person_id in range(1, 11)]


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def data_with(tmp_path):
    return lambda diagnoses, **tables: write_tables(
        tmp_path / "data", persons=PERSONS, diagnoses=diagnoses, **tables
    )


def test_rebuild_overwrites_existing_table(spark, data_with, out):
    storage.score_table_rebuild(
        spark,
        data_with([make_diagnosis(1, "B20")]),
        table_name="rebuilt",
        output_dir=out,
    )
    data = data_with([make_diagnosis(2, "42.8")])
    assert as_dict(
        storage.score_table_rebuild(spark, data, table_name="rebuilt", output_dir=out)
    ) == {2: 1}

    # An interrupted run can leave data files without a catalog entry.
    spark.sql("DROP TABLE rebuilt")
    storage.score_table_rebuild(spark, data, table_name="rebuilt", output_dir=out)
    assert as_dict(spark.table("rebuilt")) == {2: 1}


def test_rebuild_without_output_dir_leaves_no_stale_files(spark, data_with):
    [old_file] = storage.score_table_rebuild(
        spark, data_with([make_diagnosis(1, "B20")]), table_name="Unplaced"
    ).inputFiles()
    data = data_with([make_diagnosis(2, "I21"), make_diagnosis(3, "I21", "2016-01-03")])
    rebuilt_df = storage.score_database_date_window(
        spark, data, table_name="default.unplaced"
    )
    old_file, new_file = (
        Path(file.removeprefix("file://"))
        for file in (old_file, *rebuilt_df.inputFiles())
    )
    assert list(old_file.parent.glob("*.parquet")) == [new_file] and as_dict(
        rebuilt_df
    ) == {2: 1}
    with pytest.raises(InputError, match="until must be a date"):
        storage.score_database_date_window(
            spark, data, table_name="unplaced", until="2015-02-30"
        )
    assert as_dict(spark.table("unplaced")) == {2: 1}


def test_relative_output_dir_resolves_against_working_directory(spark, data_with, out):
    data = data_with([make_diagnosis(1, "B20")])
    result = storage.score_table_rebuild(
        spark, data, table_name="placed", output_dir=os.path.relpath(out)
    )
    assert {
        Path(file.removeprefix("file://")).parent for file in result.inputFiles()
    } == {Path(out) / "placed"}


def test_csv_export_overwrites_previous_export(spark, data_with, out):
    storage.score_csv_export(
        spark, data_with([make_diagnosis(1, "B20")]), output_dir=out
    )
    result = storage.score_csv_export(
        spark,
        data_with([make_diagnosis(10, "I21"), make_diagnosis(9, "N18")]),
        output_dir=out,
    )
    assert to_sorted_rows(result) == [(9, 2, 1), (10, 1, 2)]
    assert [file.read_text() for file in Path(out).rglob("*.csv")] == [
        "person_id,comorbidity_score\n9,2\n10,1\n"
    ]


YEARLY_DIAGNOSES = [
    make_diagnosis(1, "I21", "2011-12-31"),
    make_diagnosis(1, "B20", "2012-01-01"),
    make_diagnosis(2, "N18", "2014-05-05"),
]


def list_year_partition_files(output_dir, year):
    return set(Path(output_dir).glob(f"yearly_scores/score_year={year}/*.parquet"))


def test_resumed_backfill_writes_only_missing_years(spark, data_with, out, monkeypatch):
    data = data_with(YEARLY_DIAGNOSES)
    inject_failure_once(
        monkeypatch,
        UpsertTable,
        "merge",
        when=lambda table, df: df.first().score_year == 2012,
    )
    with pytest.raises(Stop):
        storage.score_yearly_backfill(spark, data, output_dir=out, years_per_commit=1)
    assert to_sorted_rows(YearlyScoreTable(spark, out).read()) == [(1, 2011, 1)]

    first_year_files = list_year_partition_files(out, 2011)
    resumed_df = storage.score_yearly_backfill(spark, data, output_dir=out)
    assert to_sorted_rows(resumed_df) == [(1, 2011, 1), (1, 2012, 6), (2, 2014, 2)]
    assert list_year_partition_files(out, 2011) == first_year_files


def test_redo_years_overwrites_only_requested_partitions(spark, data_with, out):
    storage.score_yearly_backfill(spark, data_with(YEARLY_DIAGNOSES), output_dir=out)
    corrected_data = data_with(
        [make_diagnosis(3, "C78", "2011-03-03"), make_diagnosis(3, "I21", "2012-12-31")]
    )
    result = storage.score_yearly_backfill(
        spark, corrected_data, output_dir=out, redo_years=[2012, 2014]
    )
    assert to_sorted_rows(result) == [(1, 2011, 1), (3, 2012, 1)]
    assert spark.read.parquet(f"{out}/yearly_scores").count() == 2


INITIAL_DIAGNOSES = [
    make_diagnosis(key, "I21", condition_occurrence_id=key) for key in (1, 2, 3, 4)
]
CHANGE_FEED = [
    change(2, "2022-01-02", "U", 1, person_id=1, code="B20"),
    change(9, "2022-01-01", "D", 1),
    change(4, "2022-01-03", "D", 2),
    change(3, "2022-01-03", "U", 2, person_id=2, code="B20"),
    change(5, "2022-01-04", "U", 3, person_id=5, code="I21"),
    change(6, "2022-01-05", "D", 404),
]


def test_merge_recovers_from_failure_and_is_idempotent(
    spark, data_with, out, monkeypatch
):
    data = data_with(INITIAL_DIAGNOSES * 2, diagnosis_changes=CHANGE_FEED * 2)
    inject_failure_once(monkeypatch, UpsertTable, "merge")
    with pytest.raises(Stop):
        storage.diagnoses_merge_changes(spark, data, output_dir=out)
    for _ in range(2):
        merged_df = storage.diagnoses_merge_changes(spark, data, output_dir=out)
        result = merged_df.select(
            "condition_occurrence_id", "person_id", "condition_source_value"
        )
        assert to_sorted_rows(result) == [(1, 1, "B20"), (3, 5, "I21"), (4, 4, "I21")]


def test_upsert_rescores_only_affected_persons(spark, data_with, out, monkeypatch):
    data = data_with(INITIAL_DIAGNOSES, diagnosis_changes=CHANGE_FEED)
    inject_failure_once(monkeypatch, UpsertTable, "merge")
    with pytest.raises(Stop):
        storage.score_incremental_upsert(spark, data, output_dir=out)
    expected = [
        (1, 1, 6, "updated"),
        (2, 1, None, "deleted"),
        (3, 1, None, "deleted"),
        (4, 1, 1, "unchanged"),
        (5, None, 1, "inserted"),
    ]
    score_table = UpsertTable(
        spark, f"{out}/updated_scores", SCORE_COLUMNS, ["person_id"]
    )
    assert (
        to_sorted_rows(storage.score_incremental_upsert(spark, data, output_dir=out))
        == expected
    )
    assert as_dict(score_table.upserted_at(1)) == {1: 6, 5: 1}

    rerun_df = storage.score_incremental_upsert(spark, data, output_dir=out)
    assert {row.action for row in rerun_df.collect()} == {"unchanged"}
    assert as_dict(score_table.read()) == {1: 6, 4: 1, 5: 1}
