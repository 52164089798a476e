from collections import Counter

import pytest
from pyspark.sql import functions as F

from morbiscope import InputError
from morbiscope.llm import queries
from morbiscope.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
)


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(range(10), 1_009)
    assert sorted(Counter(lookup_table).values()) == [100] + [101] * 9
    assert build_lookup_table(range(9, -1, -1), 1_009) == lookup_table


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(20))
    after = build_lookup_table([shard for shard in range(20) if shard != 7])
    assert sum(old != new for old, new in zip(before, after) if old != 7) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "size"),
    [([], 7), ([1, 1], 7), ([1], 9), (range(8), 7), ([1], 2**31 - 1)],
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(InputError):
        build_lookup_table(shards, size)


def test_edge_case_rows_are_written_to_assigned_shards(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(200_000, 0)]),
        (None, "x"),
        (None, "y"),
        (4, "one"),
    ]
    df = documents(spark, rows).withColumns(
        {"shard": F.lit("old"), "slot": F.lit("old")}
    )
    actual = write_shards(df, str(tmp_path / "out"), [3, 5, 8]).collect()
    lookup_table = build_lookup_table([3, 5, 8])
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(row.shard == lookup_table[row.slot] for row in actual)
    assert len({(row.doc_id, row.slot) for row in actual}) == len(dict(rows))
    assert {path.name for path in (tmp_path / "out").glob("shard=*")} == {
        "shard=3",
        "shard=5",
        "shard=8",
    }


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "out"), [0]).collect() == []
    )


def test_shard_assignment_avoids_shuffle(spark, sample_data, without_broadcasts):
    plan = get_executed_plan(
        assign_shards(queries.read_table(spark, sample_data, "documents"), range(4))
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_sample_data_is_evenly_distributed_across_shards(spark, sample_data):
    rows_by_id = collect_by_id(
        queries.document_shards(spark, sample_data, shard_count=4)
    )
    assert (
        rows_by_id.keys()
        == collect_by_id(queries.read_table(spark, sample_data, "documents")).keys()
    )
    assert all(
        0.19 < count / len(rows_by_id) < 0.31
        for count in Counter(row.shard for row in rows_by_id.values()).values()
    )
