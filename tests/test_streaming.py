"""Tests for streaming jobs across file arrivals, restarts and failures."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from morbiscope import Tables
from morbiscope.plans import streams, streams_sql
from morbiscope.sources.upsert_table import UpsertTable
from morbiscope.streaming.aggregations import build_lifetime_scores_job
from morbiscope.streaming.arrivals import read_table_stream
from tests.support import (
    assert_same_rows,
    change,
    append_file,
    make_diagnosis,
    make_person,
    to_sorted_rows,
    run_sql,
    inject_failure_once,
    make_visit,
    write_tables,
)


@pytest.fixture
def run_after(spark, tmp_path):
    """Provide a factory that writes the input tables and returns a function to append files and restart the job."""

    def make_runner(job, streaming_tables=("diagnoses", "visits"), **tables):
        data = write_tables(
            tmp_path / "data",
            streaming_tables,
            persons=[make_person(1), make_person(2)],
            **tables
        )

        def run(**new_rows_by_table):
            for name, rows in new_rows_by_table.items():
                append_file(data, name, rows)
            return to_sorted_rows(job(spark, data, output_dir=str(tmp_path / "out")))

        return run

    return make_runner


def test_repeated_category_does_not_increase_score(run_after):
    run = run_after(
        streams.stream_lifetime_scores,
        diagnoses=[make_diagnosis(1, "I21"), make_diagnosis(2, "N18")],
    )
    assert run() == [(1, 1), (2, 2)]
    assert run(
        diagnoses=[make_diagnosis(1, "I22"), make_diagnosis(1, "B20", "1990-01-01")]
    ) == [(1, 7), (2, 2)]
    assert run() == [(1, 7), (2, 2)]


def test_processes_file_with_old_modification_time(run_after, tmp_path):
    run = run_after(
        streams.stream_lifetime_scores, diagnoses=[make_diagnosis(1, "I21")]
    )
    assert run() == [(1, 1)]
    os.utime(
        append_file(tmp_path / "data", "diagnoses", [make_diagnosis(2, "N18")]),
        (1e9, 1e9),
    )
    assert run() == [(1, 1), (2, 2)]


def test_running_job_checkpoints_state_and_preserves_session_config(spark, tmp_path):
    data = write_tables(
        tmp_path / "data",
        ["diagnoses"],
        persons=[make_person(1)],
        diagnoses=[make_diagnosis(1, "I21")],
    )
    tables = Tables(spark, data)
    output_dir = str(tmp_path / "out")
    original_conf = spark.conf.getAll
    job = build_lifetime_scores_job(
        read_table_stream(tables, "diagnoses", output_dir),
        tables.persons,
        tables.code_set,
        output_dir,
    )
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        append_file(data, "diagnoses", [make_diagnosis(1, "B20")])
        while query.isActive and job.table.version() < 2:
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_rows(job.table.read()) == [(1, 7)]
    assert list(Path(job.checkpoint).glob("state/**/*.changelog"))
    assert spark.conf.getAll == original_conf


def test_late_rows_backdate_alert(run_after):
    initial_diagnoses = [
        make_diagnosis(1, "K70.4", recorded_at="2016-01-01"),
        make_diagnosis(1, "B20", recorded_at="2018-01-01"),
    ]
    run = run_after(
        streams.stream_high_score_alerts,
        diagnoses=[*initial_diagnoses, make_diagnosis(2, "B20")],
    )
    assert run() == [(1, datetime(2018, 1, 1), 9)]
    late_diagnoses = [
        make_diagnosis(1, code, recorded_at="2017-01-01") for code in ("N18", "I21")
    ]
    assert run(diagnoses=late_diagnoses) == [(1, datetime(2017, 1, 1), 6)]


def test_late_row_with_negative_weight_retracts_alert(run_after):
    code_set = [
        {"category_id": 1, "category": "Harmful", "prefixes": ["AAA"], "weight": 6},
        {"category_id": 2, "category": "Protective", "prefixes": ["BBB"], "weight": -2},
    ]
    initial_diagnoses = [make_diagnosis(1, "AAA", recorded_at="2018-01-01")]
    run = run_after(
        streams.stream_high_score_alerts, code_set=code_set, diagnoses=initial_diagnoses
    )
    assert run() == [(1, datetime(2018, 1, 1), 6)]
    assert run(diagnoses=[make_diagnosis(1, "BBB", recorded_at="2017-01-01")]) == []


def test_deduplicates_redelivered_rows(run_after):
    recent_diagnosis = make_diagnosis(1, "I21", recorded_at="2021-05-05 23:59")
    run = run_after(streams.stream_daily_category_counts, diagnoses=[recent_diagnosis])
    assert run() == [(date(2021, 5, 5), 1, 1)]
    new_diagnoses = [
        make_diagnosis(2, "I21", recorded_at=day)
        for day in ("2021-05-05", "2010-01-01")
    ]
    assert run(diagnoses=[recent_diagnosis, *new_diagnoses]) == [
        (date(2010, 1, 1), 1, 1),
        (date(2021, 5, 5), 1, 2),
    ]


def test_joins_visits_and_diagnoses_in_either_arrival_order(run_after):
    def make_visit_diagnosis(visit_id, code, recorded_at):
        return make_diagnosis(
            1, code, visit_occurrence_id=visit_id, recorded_at=recorded_at
        )

    early_diagnoses = [
        make_visit_diagnosis(10, "I21", "2015-07-01 23:59"),
        make_visit_diagnosis(10, "B20", "2015-07-02"),
        make_visit_diagnosis(12, "B20", "2015-06-01"),
    ]
    run = run_after(
        streams.stream_visit_scores,
        diagnoses=early_diagnoses,
        visits=[make_visit(11, 1, "2015-06-01")],
    )
    assert run() == []
    visits = [
        make_visit(10, 1, "2015-06-01"),
        make_visit(10, 1, "2015-06-01"),
        make_visit(12, 2, "2015-06-01"),
    ]
    late_diagnoses = [
        make_visit_diagnosis(11, "N18", "2015-06-01"),
        make_visit_diagnosis(11, "B20", "2015-05-31"),
    ]
    assert run(diagnoses=late_diagnoses, visits=visits) == [(10, 1, 1), (11, 1, 2)]


def test_stale_update_does_not_restore_deleted_row(run_after):
    codes = ["B20", "I21", "I22", "R51"]
    initial_diagnoses = [
        make_diagnosis(1, code, condition_occurrence_id=key)
        for key, code in enumerate(codes)
    ]
    deletions = [change(5, "2022-02-01", "D", 0), change(6, "2022-02-01", "D", 1)]
    tables = {"diagnoses": initial_diagnoses, "diagnosis_changes": deletions}
    run = run_after(streams.stream_score_corrections, ["diagnosis_changes"], **tables)
    assert run() == [(1, 1)]
    updates = [
        change(7, "2022-01-01", "U", 0, person_id=1, code="C78"),
        change(8, "2022-03-01", "U", 2, person_id=2, code="I22"),
        change(9, "2022-03-01", "U", 3, person_id=2, code="N18"),
    ]
    assert run(diagnosis_changes=updates) == [(2, 3)]


def test_links_merge_connected_components_and_score_existing_and_new_diagnoses(
    run_after,
):
    def make_link(person_id, other_person_id):
        return {"person_id": person_id, "other_person_id": other_person_id}

    tables = {
        "diagnoses": [make_diagnosis(1, "I21"), make_diagnosis(7, "B20")],
        "person_links": [make_link(1, 7), make_link(8, 2)],
    }
    run = run_after(
        streams.stream_linked_scores, ["diagnoses", "person_links"], **tables
    )
    assert run() == [(1, 1, 2, 1), (2, 2, 2, 0)]
    assert run(person_links=[make_link(7, 0), make_link(0, 8), make_link(7, 1)]) == [
        (1, 0, 5, 1),
        (2, 0, 5, 1),
    ]
    assert run(
        diagnoses=[make_diagnosis(2, "N18"), make_diagnosis(2, "B20", "1959-12-31")]
    ) == [(1, 0, 5, 3), (2, 0, 5, 3)]


@pytest.mark.parametrize(
    ("job", "after_storing"),
    [
        (streams.stream_daily_category_counts, False),
        (streams.stream_daily_category_counts, True),
        (streams.stream_lifetime_scores, True),
        (streams.stream_high_score_alerts, True),
        (streams.stream_visit_scores, False),
        (streams.stream_score_corrections, True),
        (streams.stream_linked_scores, True),
    ],
)
def test_mid_batch_failure_preserves_exactly_once_semantics(
    spark, awkward_data, tmp_path, monkeypatch, job, after_storing
):
    inject_failure_once(
        monkeypatch,
        UpsertTable,
        "merge",
        lambda *_, version, **__: version == 2,
        after=after_storing,
    )
    with pytest.raises(StreamingQueryException, match="Stop"):
        job(spark, awkward_data, output_dir=str(tmp_path))
    resumed_df = job(spark, awkward_data, output_dir=str(tmp_path))
    assert_same_rows(
        resumed_df,
        run_sql(awkward_data, getattr(streams_sql, job.__name__.upper())).fetchall(),
    )
    assert len(list(Path(tmp_path).glob("*_checkpoint/commits/[0-9]*"))) == 3
