"""Tests for toxicity scoring. The insults are made-up nonsense words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from morbiscope.llm import queries, toxicity
from morbiscope.llm.passages import find_maximal_segments
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    words,
)

INSULTS = ["grubwit", "snarfle", "snarfling", "zoggish"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def generate_toxic_text(num_words, seed):
    rng = random.Random(seed)
    tokens = words(num_words, seed)
    for position in rng.sample(range(num_words), 4):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(80, n) if n % 5 == 0 else generate_text(80, n)
        for n in range(300)
    ]
    near_duplicates = [
        (1_000 + n, f"{generate_toxic_text(200, 1)} harmless {n}") for n in range(60)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    edge_case_labels = [(0, 0), (1, None), (2, 7), (None, 1), (300, 1), (9_999, 1)]
    df = documents(
        spark, [*texts, None, *near_duplicates, *near_duplicates[:5]]
    ).withColumns({"toxic": F.lit(1), "weight": F.lit("")})
    return toxicity.fit(df, labels(spark, label_rows + edge_case_labels))


def reference_maximal_segments(scores, start, end):
    """Find maximal segments by brute force: take the shortest top-scoring segment, then recurse on both sides."""
    candidates = [
        (-sum(scores[a:b]), b - a, a)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    negated_score, length, first = min(candidates, default=(0, 0, 0))
    if negated_score >= 0:
        return []
    left = reference_maximal_segments(scores, start, first)
    right = reference_maximal_segments(scores, first + length, end)
    return [*left, (first, first + length - 1, -negated_score), *right]


def test_maximal_segments_match_brute_force():
    rng = random.Random(0)
    for _ in range(1_500):
        scores = [rng.randint(-6, 5) for _ in range(rng.randint(0, 24))]
        actual = [
            (seg.first, seg.last, seg.after - seg.before)
            for seg in find_maximal_segments(np.array(scores, int))
        ]
        assert actual == reference_maximal_segments(scores, 0, len(scores)), scores


def test_detects_toxic_passages_anywhere_in_long_text(spark, model):
    toxic_passages = [
        "Grubwit, you ZOGGISH snarfle grubwit",
        "snarfled and zoggish grubwit zoggish snarfle",
    ]
    text = " ".join(
        [
            generate_text(150_000, 1, "bb"),
            toxic_passages[0],
            generate_text(150_000, 2),
            toxic_passages[1],
        ]
    )
    row = toxicity.score(documents(spark, [text]), model).first()
    assert [
        text[passage.start : passage.end] for passage in row.passages
    ] == toxic_passages
    assert row.score > 0.5 and row.n_words == 300_011


def test_passage_p_value_increases_with_text_length(spark, model):
    texts = [
        f"{generate_text(num_words, 0)} grubwit" for num_words in (10, 1_000, 100_000)
    ]
    rows_by_id = collect_by_id(
        toxicity.score(documents(spark, texts), model, significance=1)
    )
    assert (
        rows_by_id[0].passages[0].p_value
        < rows_by_id[1].passages[0].p_value
        < rows_by_id[2].passages[0].p_value
    )
    assert rows_by_id[0].score > rows_by_id[1].score > rows_by_id[2].score


def test_benign_words_in_toxic_near_duplicates_are_not_learned_as_toxic(spark, model):
    assert (
        toxicity.score(documents(spark, ["harmless harmless"]), model).first().score
        == 0
    )


def test_unseen_word_is_flagged_only_when_prefixed_by_full_insult(spark, model):
    rows_by_id = collect_by_id(
        toxicity.score(
            documents(spark, ["gruel grubby snack zogs", "grubwits"]),
            model,
            significance=1,
        )
    )
    assert (rows_by_id[0].score, rows_by_id[0].passages) == (0, [])
    assert [(passage.start, passage.end) for passage in rows_by_id[1].passages] == [
        (0, 8)
    ]


def test_handles_edge_case_rows(spark, model):
    df = documents(
        spark, [*EDGE_CASE_TEXTS, *[(None, "zoggish grubwit")] * 2]
    ).withColumn("score", F.lit("old"))
    result_df = toxicity.score(df.withColumn("passages", F.lit(0)), model)
    assert {
        (row.score, len(row.passages))
        for row in result_df.filter("doc_id IS NOT NULL").collect()
    } == {(0, 0)}
    first, second = result_df.filter("doc_id IS NULL").collect()
    assert first == second and 0.5 < first.score <= 1
    assert "Exchange" not in get_executed_plan(result_df)
    assert toxicity.score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_scores_are_zero_with_too_few_labels(spark, marks):
    df = documents(spark, ["grubwit", "fine"])
    assert {
        row.score
        for row in toxicity.score(df, toxicity.fit(df, labels(spark, marks))).collect()
    } == {0}


def test_held_out_accuracy_on_sample_data(spark, large_sample_data):
    scores_df = queries.toxicity_scores(spark, large_sample_data)
    labels_df = queries.read_table(spark, large_sample_data, "labels")
    flag_rates = dict(
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
        .collect()
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01
