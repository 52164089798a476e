import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from morbiscope import InputError
from morbiscope.llm import mixing, queries
from morbiscope.llm.mixing import SOURCES_PER_TREE, plan_mix, allocate_targets
from morbiscope.llm.splitting_tree import get_shard_blocks
from tests.llm.corpus import collect_by_id, documents, get_executed_plan, generate_text
from tests.support import assert_same_rows


def test_allocate_targets_redistributes_excess_over_limits(spark):
    def get_targets(total, weights, limits):
        sources_df = spark.createDataFrame(
            pa.table({"weight": pa.array(weights, pa.float64()), "limit": limits})
        )
        return [row.target for row in allocate_targets(sources_df, total).collect()]

    assert get_targets(100, [5, 2, 1, 0], [10, 40, 999, 999]) == [10, 40, 50, 0]
    assert get_targets(100, [1, 1], [0, 30]) == [0, 30]
    for weight in (-1, None, float("nan"), float("inf")):
        with pytest.raises(InputError):
            get_targets(1, [weight], [1])


@pytest.mark.parametrize("shards", [1, 7, 16, 900])
def test_splitting_tree_assigns_each_block_once_and_balances_shards(shards):
    quotas = np.array([500, 0, 1, 64, 235])
    assigned = [
        list(zip(*get_shard_blocks(quotas, shards, shard, seed=3)))
        for shard in range(shards)
    ]
    assert sorted(sum(assigned, [])) == [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert max(map(len, assigned)) - min(map(len, assigned)) <= 1


def test_shard_distribution_matches_full_shuffle():
    assigned = [
        get_shard_blocks(np.array([300, 700]), 5, 3, seed) for seed in range(1_000)
    ]
    counts = [np.count_nonzero(sources == 0) for sources, _ in assigned]
    assert np.mean(counts) == pytest.approx(60, abs=0.6)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.15)
    assert np.mean(
        [blocks[sources == 0].mean() for sources, blocks in assigned]
    ) == pytest.approx(149.5, abs=1.5)


def test_mix_matches_worked_example(spark, without_broadcasts):
    sources = ["small"] * 10 + ["large"] * 160 + [None] * 30
    df = documents(
        spark,
        [(n, generate_text(10, n), None, source) for n, source in enumerate(sources)],
    )
    weights = {"small": 6, "large": 1, None: 1}
    mix = plan_mix(df, weights, block_words=50, min_shards=4)
    copy_counts = defaultdict(Counter)
    for row in mix.report().collect():
        copy_counts[row.source, row.source_size, row.target][row.taken // 10] += 1
    assert copy_counts == {
        ("small", 100, 300): {3: 10},
        ("large", 1_600, 850): {1: 85, 0: 75},
        (None, 300, 850): {3: 25, 2: 5},
    }

    mixed_rows = mix.apply(df, with_shard=True).collect()
    assert [row.shard for row in mixed_rows] == [
        shard for shard in range(4) for _ in range(50)
    ]
    assert (
        sum(
            row.source != next_row.source
            for row, next_row in zip(mixed_rows, mixed_rows[1:])
        )
        > 12
    )
    repartitioned_mix = plan_mix(
        df.orderBy("text").repartition(3), weights, block_words=50, min_shards=4
    )
    assert repartitioned_mix.apply(df, with_shard=True).collect() == mixed_rows


def test_shards_are_balanced_when_sources_span_multiple_trees(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 500)
    num_sites = 2 * SOURCES_PER_TREE + 100
    sources = [f"site{n:05d}" for n in range(num_sites)] + [None] * num_sites
    df = documents(
        spark, [(n, "one two", None, source) for n, source in enumerate(sources)]
    )
    mix = plan_mix(
        df,
        lambda source, index: F.when(index == num_sites, num_sites).otherwise(1),
        block_words=2,
    )
    mixed_rows = mix.apply(df, with_shard=True).collect()
    assert sorted(row.doc_id for row in mixed_rows) == list(range(2 * num_sites))
    shard_sizes = Counter(row.shard for row in mixed_rows).values()
    assert len(shard_sizes) == 16 and max(shard_sizes) - min(shard_sizes) <= 1
    assert {
        min(row.doc_id, num_sites) // SOURCES_PER_TREE for row in mixed_rows[:40]
    } == {0, 1, 2}


def test_sources_are_numbered_by_code_point_with_null_last(spark):
    sorted_sources = ["", "Z", "a", "\uff5e", "\U0001f600", None]
    df = documents(
        spark,
        [
            (n, generate_text(7, n), None, source)
            for n, source in enumerate(sorted_sources)
        ][::-1],
    )
    report = collect_by_id(plan_mix(df, lambda source, index: index + 1).report())
    assert [report[n].target for n in range(6)] == [2, 4, 6, 8, 10, 12]


@pytest.mark.parametrize(
    ("weights", "taken"),
    [({"a": 1}, [6, 0, 0]), ({None: 2}, [0, 0, 6]), ({}, [0, 0, 0])],
)
def test_source_without_weight_is_excluded(spark, weights, taken):
    df = documents(
        spark,
        [(n, "one two", None, source) for n, source in enumerate(["a", "b", None])],
    )
    assert [
        row.taken for row in sorted(plan_mix(df, weights).report().collect())
    ] == taken


def test_handles_edge_case_rows(spark):
    rows = [(1, None, None, "a"), (2, " \n", None, "a")]
    rows += [
        (3, generate_text(200_000, 0), None, "b"),
        (None, "x\u00a0y\x0bz", None, "b"),
    ]
    df = documents(spark, rows * 2).withColumns(
        dict.fromkeys(["size", "shard", "row", "content"], F.lit("mine"))
    )
    mix = plan_mix(df, queries.repeating_weights)
    expected = [(1, 0, 0, 0, 0), (2, 0, 0, 0, 0)]
    expected += [
        (3, 200_000, 200_002, 200_002, 200_000),
        (None, 2, 200_002, 200_002, 2),
    ]
    assert_same_rows(mix.report().drop("source", "shards"), expected)
    assert_same_rows(mix.apply(df), df.filter("source = 'b'").distinct())


def test_block_table_is_never_broadcast(spark):
    draws_df = plan_mix(documents(spark, ["a b"]), queries.repeating_weights).draws
    assert re.search(
        r"SortMergeJoin \[number#\d+L, block#", get_executed_plan(draws_df)
    )


def test_join_with_draws_shuffles_texts_once(spark, without_broadcasts):
    df = documents(spark, ["a b"])
    plan = get_executed_plan(plan_mix(df, queries.repeating_weights).apply(df))
    assert len(re.findall(r"hashpartitioning\((?:cast\()?identity", plan)) == 2


def test_handles_empty_input(spark):
    mix = plan_mix(documents(spark, []), queries.repeating_weights)
    assert mix.report().collect() == mix.apply(documents(spark, [])).collect() == []


def test_sample_data_source_totals_are_within_half_a_document_of_targets(
    spark, large_sample_data
):
    rows_by_source = defaultdict(list)
    for row in collect_by_id(queries.source_mix(spark, large_sample_data)).values():
        rows_by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1
        )
    targets = [rows_by_source[source][0].target for source in sorted(rows_by_source)]
    assert sum(targets) == pytest.approx(
        sum(rows[0].source_size for rows in rows_by_source.values())
    )
    assert [target / targets[2] for target in targets[:4]] == pytest.approx(
        [5, 2, 1, 5]
    )
