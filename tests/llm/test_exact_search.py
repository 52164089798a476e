import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from morbiscope.llm import queries, queries_sql
from morbiscope.llm.exact_search import quantize, search
from tests.llm.corpus import get_executed_plan, run_sql
from tests.support import assert_same_rows


def make_sparse_vectors_df(spark, vectors):
    rows = [(vec_id, list(vector), list(vector.values())) for vec_id, vector in vectors]
    return spark.createDataFrame(
        rows, "vec_id bigint, terms array<bigint>, weights array<bigint>"
    )


def brute_force_top_k(query_vectors, corpus, k, skip_own_id=True):
    for query_id, query in query_vectors:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus
            if vec_id != query_id or not skip_own_id
        ]
        scores = [
            (-sum(query.get(term, 0) * w for term, w in vector.items()), vec_id)
            for vec_id, vector in candidates
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_sharded_search_matches_brute_force_with_ties_and_duplicates(
    spark, skip_own_id
):
    rng = random.Random(0)
    corpus = [
        (
            n,
            {
                term: rng.randint(-2, 2)
                for term in rng.sample(range(30), rng.randint(0, 5))
            },
        )
        for n in range(300)
    ]
    query_vectors = corpus[::10]
    corpus_df = make_sparse_vectors_df(spark, corpus + corpus[:40]).withColumn(
        "shard", F.lit("old")
    )
    result_df = search(
        make_sparse_vectors_df(spark, query_vectors * 2),
        corpus_df,
        7,
        skip_own_id=skip_own_id,
        shard_rows=50,
        block_queries=16,
    )
    assert_same_rows(
        result_df, list(brute_force_top_k(query_vectors, corpus, 7, skip_own_id))
    )
    assert "Broadcast" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


def test_edge_case_embeddings(spark):
    embeddings = [
        (0, [1.0, -0.0001]),
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (5, []),
    ]
    embeddings += [(6, [0.5, 1.0, 9.0]), (7, [-1.0] * 50_000), (None, [1.0])]
    vectors_df = quantize(
        spark.createDataFrame(embeddings, "vec_id bigint, embedding array<float>")
    )
    result_df = search(vectors_df.filter("vec_id < 5"), vectors_df)
    assert_same_rows(
        result_df,
        [(0, 1, 6, 1024 * 512 - 1024), (0, 2, 5, 0), (0, 3, 7, -1024 * 1024 + 1024)],
    )


def test_empty_inputs_and_self_match_return_no_rows(spark):
    df = make_sparse_vectors_df(spark, [(1, {1: 1})])
    empty_df = make_sparse_vectors_df(spark, [])
    assert (
        search(df, empty_df).collect()
        == search(empty_df, df).collect()
        == search(df, df).collect()
        == []
    )


def test_large_scores_raise_only_on_overflow(spark):
    in_range_df = make_sparse_vectors_df(
        spark, [(1, {1: 2**40, 2: 1}), (2, {1: 1, 2: 2**40})]
    )
    assert (
        search(in_range_df.filter("vec_id = 1"), in_range_df.filter("vec_id = 2"))
        .first()
        .score
        == 2**41
    )
    overflow_df = make_sparse_vectors_df(spark, [(1, {1: 2**40}), (2, {1: 2**40})])
    with pytest.raises(PythonException, match="too large"):
        search(overflow_df, overflow_df).collect()


def test_sample_data_matches_reference_sql(spark, large_sample_data):
    expected = run_sql(large_sample_data, "embeddings", queries_sql.NEAREST_VECTORS)
    assert_same_rows(queries.nearest_vectors(spark, large_sample_data), expected)
