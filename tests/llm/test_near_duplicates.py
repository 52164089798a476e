import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from morbiscope.llm import near_duplicates, queries, queries_sql
from morbiscope.llm.components import connected_components
from morbiscope.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from morbiscope.llm.shingles import MinHash
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, run_sql, words
from tests.support import as_dict, assert_same_rows


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def shingle_set(text, size=5):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_near_duplicates(texts):
    sets = list(map(shingle_set, texts))
    pairs = combinations([n for n, shingles in enumerate(sets) if shingles], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b]))
    ]
    return [
        (n, len(sets[n]), root, n == root)
        for n, root in reference_connected_components(range(len(sets)), edges).items()
    ]


def mutate_text(base_tokens, num_edits, rng):
    tokens = list(base_tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"new{rng.randrange(3)}"
    return " ".join(tokens)


def test_connected_components_on_chain_star_and_random_graphs(
    spark, without_broadcasts
):
    rng = random.Random(0)
    chain = rng.sample(range(1_000), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(2_000, 2_300)),
        (7_000, 7_000),
    ]
    edges += [
        (rng.randrange(3_000, 3_200), rng.randrange(3_000, 3_200)) for _ in range(120)
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (None, 1), (2, None)], "source bigint, target bigint"
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert as_dict(connected_components(edges_df)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash(bands=250)
    tokens = words(404, 0)
    shingle_sets = minhash.sets(
        pa.array([" ".join(tokens[:304]), " ".join(tokens[100:])])
    )
    first, second = minhash.signatures(shingle_sets)
    assert (first == second).mean() == pytest.approx(0.5, abs=0.05)


def test_groups_match_brute_force_near_similarity_threshold(spark, without_broadcasts):
    rng = random.Random(1)
    base_tokens = words(150, 0)
    sliding_window_tokens = words(400, 1)
    texts = [mutate_text(base_tokens, rng.randint(2, 5), rng) for _ in range(250)]
    texts += [
        " ".join(sliding_window_tokens[start : start + 100])
        for start in range(0, 300, 9)
    ]
    texts += [
        generate_text(60, 2) + " " + generate_text(rng.randint(3, 40), seed)
        for seed in range(100, 200)
    ]
    texts += texts[:20]
    rng.shuffle(texts)
    expected = brute_force_near_duplicates(texts)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 330
    assert_same_rows(
        find_near_duplicates(documents(spark, texts), tile_shingles=60_000), expected
    )


def test_handles_edge_case_texts_and_exact_threshold(spark):
    tokens = [f"w{n}" for n in range(104)]
    long_doc_tokens = words(150_000, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "\u00c9",
        "\u00e9",
        " ".join(tokens),
        " ".join(tokens[:84]),
        " ".join(tokens[21:]),
    ]
    texts += [
        " ".join(long_doc_tokens),
        " ".join(long_doc_tokens[10_000:]),
        " ".join(long_doc_tokens[:100_000]),
    ]
    df = documents(spark, texts).withColumns(
        {"component_id": F.lit("old"), "buckets": F.lit(0)}
    )
    assert_same_rows(find_near_duplicates(df), brute_force_near_duplicates(texts))


def test_near_duplicates_and_boilerplate_need_no_second_comparison(spark, monkeypatch):
    rng = random.Random(2)
    base_tokens = words(300, 0)
    unresolved_counts = []
    texts = [mutate_text(base_tokens, 1, rng) for _ in range(600)] + [
        generate_text(100, 1) + " " + generate_text(50, n) for n in range(2, 602)
    ]
    original = near_duplicates._open_seats

    def record_unresolved_count(*args):
        unresolved_df = original(*args)
        unresolved_counts.append(unresolved_df.count())
        return unresolved_df

    monkeypatch.setattr(near_duplicates, "_open_seats", record_unresolved_count)
    assert find_near_duplicates(documents(spark, texts)).filter("kept").count() == 601
    assert unresolved_counts == [0]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    df = documents(
        spark,
        [(3, "a b"), (1, "A  b"), (1, "A  b"), (None, "a b"), (4, None), (5, None)],
    )
    deduplicated_df = drop_near_duplicates(df.withColumn("kept", F.lit("mine")))
    assert deduplicated_df.columns == [*df.columns, "kept"]
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in (1, 4, 5, None)],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_data(spark, sample_data):
    expected = run_sql(sample_data, "documents", queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_data), expected)
