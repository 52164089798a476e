from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from morbiscope.sources.upsert_table import BucketedTable, UpsertTable
from tests.support import as_dict, make_df_from_tuples

COLUMNS = {"key": "bigint", "value": "string"}


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(spark, str(tmp_path / "table"), COLUMNS, ["key"], max_deltas=3)


def rows(table, values_by_key):
    return make_df_from_tuples(table.spark, values_by_key.items(), **COLUMNS)


def merge(table, values_by_key, **options):
    table.merge(
        rows(table, values_by_key), delete_when=F.col("value") == "gone", **options
    )


def test_new_table_is_empty(table):
    assert not table.exists()
    assert table.read().dtypes == list(COLUMNS.items())
    assert table.read().isEmpty()


def test_merge_applies_inserts_updates_and_deletes(table):
    table.replace(rows(table, {1: "a", 2: "b", 3: "c"}))
    merge(table, {2: None, 3: "gone", 4: "d", 5: "gone"})
    merge(table, {3: "back", 4: "gone"})
    assert as_dict(table.read()) == {1: "a", 2: None, 3: "back"}
    assert as_dict(table.read(version=1)) == {1: "a", 2: None, 4: "d"}
    assert as_dict(table.upserted_at(1)) == {2: None, 4: "d"}


def test_filtered_read_matches_only_latest_values(table):
    table.replace(rows(table, {1: "a", 2: "a", 3: "b", 4: "b"}))
    merge(table, {2: "b", 3: "a", 4: "a"})
    merge(table, {4: "c"})
    assert as_dict(table.read(only=lambda df: df.filter("value = 'a'"))) == {
        1: "a",
        3: "a",
    }


def test_merge_skips_already_committed_version(table):
    merge(table, {1: "first"}, version=4)
    merge(table, {1: "again"}, version=4)
    assert (table.version(), as_dict(table.read())) == (4, {1: "first"})


def test_failed_write_leaves_table_unchanged(table):
    table.replace(rows(table, {1: "a"}))
    failing_df = rows(table, {1: "b", 2: "c"}).withColumn(
        "value", F.when(F.col("key") == 2, F.raise_error("stop"))
    )
    with pytest.raises(PySparkException, match="stop"):
        table.merge(failing_df)
    assert as_dict(table.read()) == {1: "a"}
    merge(table, {1: "b"})
    assert (table.version(), as_dict(table.read())) == (1, {1: "b"})


def test_ignores_files_without_success_marker(table):
    table.replace(rows(table, {1: "a"}))
    merge(table, {1: "half written"})
    next(Path(table.path).glob("*delta*/_SUCCESS")).unlink()
    assert (table.version(), as_dict(table.read())) == (0, {1: "a"})


def test_deltas_are_compacted(table):
    for key in range(4):
        merge(table, {key: "new", key - 1: "old", key - 2: "gone"})
    assert as_dict(table.read()) == {2: "old", 3: "new"}
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    expired_dirs = {Path(directory).name for directory in table.expired_folders()}
    assert (len(active_dirs), len(expired_dirs), active_dirs & expired_dirs) == (
        2,
        2,
        set(),
    )


def test_compaction_rewrites_only_buckets_with_too_many_deltas(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path / "table"), COLUMNS, ["key"], buckets=4, max_deltas=2
    )
    expected = dict.fromkeys(range(40), "first")
    table.replace(rows(table, expected))
    for value in ("second", "gone", "back"):
        merge(table, {7: value})
    assert as_dict(table.read()) == expected | {7: "back"}
    assert 7 not in as_dict(table.read(version=2))
    [compacted_bucket] = Path(table.path).glob("*partial*/bucket=*")

    matched_df = table.read_keys(rows(table, {7: None}))
    assert as_dict(matched_df) == {7: "back"}
    assert [Path(file).parent.name for file in matched_df.inputFiles()] == [
        compacted_bucket.name
    ] * 2
