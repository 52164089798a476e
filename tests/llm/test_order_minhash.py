import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from morbiscope import InputError
from morbiscope.llm.order_minhash import (
    fingerprint,
    signature_similarity,
    signature,
    to_hex,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    words,
)


def estimate_similarities(spark, pairs, **options):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    signatures_df = pairs_df.select(
        *(
            signature(F.col(column), **options).alias(column)
            for column in pairs_df.columns
        )
    )
    return [
        row[0]
        for row in signatures_df.select(
            signature_similarity(F.col("one"), F.col("other"))
        ).collect()
    ]


def exact_collision_probability(text_a, text_b):
    """Return the fraction of all pairs of (word, occurrence) keys that appear in both texts in the same order."""

    def get_word_positions(text):
        occurrences, positions = Counter(), {}
        for position, word in enumerate(text.split()):
            occurrences[word] += 1
            positions[word, occurrences[word]] = position
        return positions

    a = get_word_positions(text_a)
    b = get_word_positions(text_b)
    num_concordant = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    return num_concordant / len(list(combinations(a.keys() | b.keys(), 2)))


def test_similarity_matches_exact_collision_probability(spark):
    pairs = [
        ("a b c d e f", "a b c f e d"),
        ("x x x x y", "x y"),
        ("a b a b c", "b a b a c"),
        ("a b c", "c b a"),
    ]
    estimates = estimate_similarities(spark, pairs, k=1, components=2_000)
    assert estimates == pytest.approx(
        [exact_collision_probability(*pair) for pair in pairs], abs=0.04
    )


def test_similarity_estimate_is_unbiased_on_long_texts(spark):
    token_lists = [words(150, seed) for seed in range(100)]
    pairs = [
        (" ".join(tokens), " ".join(tokens[40:120] + tokens[:40]))
        for tokens in token_lists
    ]
    estimates = estimate_similarities(spark, pairs, k=1, components=16)
    assert sum(estimates) / 100 == pytest.approx(
        sum(exact_collision_probability(*pair) for pair in pairs) / 100, abs=0.05
    )


def test_similarity_decreases_with_edits_and_reordered_passages(spark):
    tokens = words(2_000, 0)

    def mutate_tokens(edit_rate):
        rng = random.Random(0)
        return [
            f"new{n}" if rng.random() < edit_rate else token
            for n, token in enumerate(tokens)
        ]

    variants = [
        tokens,
        mutate_tokens(0.02),
        mutate_tokens(0.1),
        mutate_tokens(0.4),
        tokens[1_000:] + tokens[:1_000],
    ]
    *edited_scores, reordered_score = estimate_similarities(
        spark,
        [(" ".join(tokens), " ".join(variant)) for variant in variants],
        components=256,
    )
    assert edited_scores[0] == 1 and edited_scores == sorted(
        set(edited_scores), reverse=True
    )
    assert 0.35 < reordered_score < 0.7


def test_character_shingles_support_text_without_spaces(spark):
    text = generate_text(200, 0, "cc").replace(" ", "")
    assert (
        estimate_similarities(spark, [(text, text + "x")], unit="character", k=4)[0]
        > 0.9
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, 0)
    df = documents(
        spark, [*EDGE_CASE_TEXTS, long_text, long_text[: len(long_text) // 2]]
    ).withColumn("signature", F.lit("old"))
    rows_by_id = collect_by_id(
        fingerprint(df).withColumn("hex", to_hex(F.col("signature")))
    )
    fingerprints = [rows_by_id[doc_id].hex for doc_id in sorted(rows_by_id)]
    assert {len(hex_string) for hex_string in fingerprints} == {256}
    assert len(set(fingerprints[:4])) == 1 and fingerprints[4] == fingerprints[5]
    assert len(set(fingerprints)) == len(fingerprints) - 4


def test_handles_duplicate_rows_and_empty_input(spark):
    first, second = fingerprint(
        documents(spark, [(None, "a b"), (None, "a b")])
    ).collect()
    assert first == second
    assert fingerprint(documents(spark, [])).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, sample_data):
    plan = get_executed_plan(
        fingerprint(spark.read.parquet(f"{sample_data}/documents.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_rejects_invalid_options(spark):
    with pytest.raises(InputError):
        signature(F.lit("a"), unit="line")
