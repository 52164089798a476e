"""Test incremental score updates across successive change feeds and interrupted runs."""

import re
from pathlib import Path

import pytest

from morbiscope.plans import storage
from morbiscope.sources.upsert_table import UpsertTable
from tests.support import (
    Stop,
    change,
    make_diagnosis,
    make_person,
    inject_failure_once,
    write_tables,
)

PERSONS = [make_person(key) for key in range(1, 101)]
DIAGNOSES = [
    make_diagnosis(key, "I21", condition_occurrence_id=key) for key in range(1, 101)
]


@pytest.fixture
def feed_to(spark, tmp_path):
    """Build runners that apply a change feed and return the new scores. Source tables exist only on the first run."""

    def make_runner(job, feed_table, **tables):
        def run(*changes):
            data = write_tables(
                tmp_path / "data",
                **{"persons": PERSONS, **tables, feed_table: list(changes)},
            )
            if (tmp_path / "out").exists():
                for name in ("diagnoses", "persons"):
                    (tmp_path / "data" / f"{name}.parquet").unlink()
            result_df = job(spark, data, output_dir=str(tmp_path / "out"))
            return dict(
                result_df.filter("new_score IS NOT NULL")
                .select("person_id", "new_score")
                .collect()
            )

        return run

    return make_runner


def fail_before_merge(monkeypatch, table_name):
    inject_failure_once(
        monkeypatch,
        UpsertTable,
        "merge",
        when=lambda table, *_, **__: table.path.endswith(table_name),
    )


def test_incremental_upsert_reuses_state_and_accesses_only_affected_buckets(
    feed_to, tmp_path, monkeypatch
):
    run = feed_to(
        storage.score_incremental_upsert, "diagnosis_changes", diagnoses=DIAGNOSES
    )
    assert run(change(1, "2022-01-01", "I", 501, person_id=1, code="B20"))[1] == 7

    scanned_dirs = set()
    original_scan = UpsertTable._scan

    def record_scan(table, commits, columns):
        scanned_dirs.update(commit.folder for commit in commits)
        return original_scan(table, commits, columns)

    monkeypatch.setattr(UpsertTable, "_scan", record_scan)
    assert run(change(2, "2022-01-02", "I", 502, person_id=1, code="N18"))[1] == 9
    for table in ("updated_scores_ledger", "updated_scores_support"):
        assert len(list(Path(tmp_path).glob(f"out/{table}/*0-full-*/bucket=*"))) == 8
        assert (
            len(
                set(re.findall(rf"{table}/[^/ ]+/(bucket=\d+)", " ".join(scanned_dirs)))
            )
            == 1
        )
    assert (
        len(list(Path(tmp_path).glob("out/updated_scores*/*2-delta-*/bucket=*"))) == 3
    )


@pytest.mark.parametrize("table_name", ["updated_scores_support", "updated_scores"])
def test_interrupted_update_recovers_without_original_feed(
    feed_to, monkeypatch, table_name
):
    run = feed_to(
        storage.score_incremental_upsert, "diagnosis_changes", diagnoses=DIAGNOSES[:2]
    )
    fail_before_merge(monkeypatch, table_name)
    with pytest.raises(Stop):
        run(change(5, "2022-01-05", "U", 1, person_id=2, code="B20"))
    assert run(change(6, "2022-01-01", "D", 1), change(7, "2022-01-01", "D", 2)) == {
        2: 6
    }


def make_person_change(day, operation, person_id, **values):
    metadata = {"change_id": 100 * day + person_id, "changed_at": f"2022-01-{day:02d}"}
    return {**metadata, "operation": operation, "person_id": person_id, **values}


def test_applies_person_merges_and_birth_date_changes_across_feeds_and_failure(
    feed_to, monkeypatch
):
    diagnoses = [
        make_diagnosis(1, "I21"),
        make_diagnosis(2, "N18", "1990-01-01"),
        make_diagnosis(3, "B20"),
    ]
    run = feed_to(
        storage.score_after_person_changes, "person_changes", diagnoses=diagnoses
    )
    assert run(
        make_person_change(1, "M", 3, merged_into_id=2),
        make_person_change(1, "M", 2, merged_into_id=700),
    ) == {1: 1}
    assert run(make_person_change(2, "B", 700, birth_datetime="2000-01-01")) == {
        1: 1,
        700: 6,
    }

    fail_before_merge(monkeypatch, "merged_scores")
    with pytest.raises(Stop):
        run(make_person_change(4, "M", 2, merged_into_id=3))
    assert run(
        make_person_change(3, "M", 2, merged_into_id=1), make_person_change(3, "B", 1)
    ) == {2: 8}
