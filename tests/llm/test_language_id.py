from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from morbiscope import InputError
from morbiscope.llm import gru, language_id, queries
from morbiscope.llm.groups import balanced_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
)

TRAINING_ROWS = [
    (n, generate_text(60, n, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [(100, None, "dd"), (101, "123", "dd"), (102, "unlabelled", None)]
    return language_id.fit(
        documents(spark, TRAINING_ROWS + unusable_rows).withColumn(
            "weight", F.lit("old")
        ),
        steps=60,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.Network.random(3, 4, 3, rng))
    )
    windows = rng.integers(5, size=(7, 6)).astype(np.uint8)
    labels = rng.integers(3, size=6)
    windows[4:, 0] = gru.PADDING
    for name, gradient in (
        gru.loss_and_gradients(network, windows, labels)[1]._asdict().items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        perturbed = [
            network._replace(**{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        ]
        loss_plus, loss_minus = (
            gru.loss_and_gradients(net, windows, labels)[0] for net in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        ), name


def test_spans_cover_text_and_prediction_uses_full_text(spark, model):
    prefix = generate_text(20_000, 1, "aa") + " "
    suffix = generate_text(40_000, 2, "bb")
    row = language_id.identify_languages(
        documents(spark, [prefix + suffix]), model, with_spans=True
    ).first()
    num_bytes = len((prefix + suffix).encode())
    boundary = len(prefix)
    assert row.lang_pred == "bb" and row.score == pytest.approx(
        1 - boundary / num_bytes, abs=0.02
    )
    assert [span.start for span in row.spans] + [num_bytes] == [0] + [
        span.end for span in row.spans
    ]
    assert sum(
        span.end - span.start for span in row.spans if span.lang == "aa"
    ) == pytest.approx(boundary, rel=0.01)


def test_handles_edge_case_rows(spark, model):
    df = documents(spark, [*EDGE_CASE_TEXTS, (None, "kalo")]).withColumns(
        {"score": F.lit("old"), "lang": F.lit("cc")}
    )
    result_df = language_id.identify_languages(df, model, with_spans=True)
    rows_by_id = collect_by_id(result_df)
    for row in rows_by_id.values():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert rows_by_id[4][1:] == rows_by_id[5][1:] and rows_by_id[None].lang_pred == "aa"
    assert "Exchange" not in get_executed_plan(result_df)


def test_ties_resolve_to_first_language(spark, model):
    zero_model = language_id.LanguageModel(
        model.languages, gru.Network(*map(np.zeros_like, model.network))
    )
    assert (
        language_id.identify_languages(documents(spark, ["x"]), zero_model)
        .first()
        .lang_pred
        == "aa"
    )


def test_handles_empty_training_and_inference_input(spark, model):
    untrained_model = language_id.fit(documents(spark, []))
    assert language_id.identify_languages(
        documents(spark, ["word"]), untrained_model
    ).first()[-2:] == ("und", 0)
    assert language_id.identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "option", ["max_rows", "excerpt_characters", "hidden", "steps"]
)
def test_training_options_must_be_positive(spark, option):
    with pytest.raises(InputError, match=option):
        language_id.fit(documents(spark, TRAINING_ROWS), **{option: 0})


def test_training_is_independent_of_row_order_and_partitioning(spark):
    dfs = documents(spark, TRAINING_ROWS), documents(
        spark, TRAINING_ROWS[::-1]
    ).repartition(3)
    first, second = (language_id.fit(df, max_rows=30, steps=3) for df in dfs)
    assert all(map(np.array_equal, first.network, second.network))


def test_balanced_sample_respects_row_limit_and_keeps_rare_labels(spark):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "IF(id < 10, 'rare', IF(id < 2000, 'some', 'most')) AS lang"
    )
    counts = Counter(row.lang for row in balanced_sample(df, "lang", 400).collect())
    assert (
        counts.total() <= 400
        and counts["rare"] == 10
        and min(counts["some"], counts["most"]) > 150
    )


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    labelled_df = queries.read_table(spark, sample_data, "documents")
    predictions_df = queries.document_languages(spark, sample_data).join(
        labelled_df, "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
