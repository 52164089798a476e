from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from morbiscope.llm.queries import read_table
from morbiscope.sources.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def run_stages(spark, df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = df = materialize(stage(spark, df, data_dir))
    return results


def test_all_stages_apply_with_edge_case_rows_and_conflicting_columns(
    spark, sample_data
):
    sample_df = read_table(spark, sample_data, "documents")
    labelled_rows = sample_df.join(
        read_table(spark, sample_data, "labels"), "doc_id"
    ).collect()
    toxic_ids, clean_ids = (
        {row.doc_id for row in labelled_rows if row.toxic == label} for label in (1, 0)
    )
    english = " ".join(
        row.text for row in labelled_rows if row.lang == "en" and row.toxic == 0
    )
    edge_cases = [
        *((-1 - n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (-50, english),
        (-50, english),
        (None, english[:900]),
    ]
    input_df = sample_df.unionByName(
        documents(spark, edge_cases), allowMissingColumns=True
    )
    input_df = input_df.withColumns(
        {name: F.lit("mine") for name in ("score", "row", "kept", "shard", "token_ids")}
    )

    results = run_stages(spark, input_df, sample_data)
    for result_df in list(results.values())[:-1]:
        assert result_df.dtypes == input_df.dtypes
        assert result_df.subtract(input_df).isEmpty()
    id_counts = {
        name: Counter(row.doc_id for row in df.select("doc_id").collect())
        for name, df in results.items()
    }
    assert len(toxic_ids & id_counts["toxicity"].keys()) < 0.15 * len(toxic_ids)
    assert len(clean_ids & id_counts["language_id"].keys()) > 0.97 * len(clean_ids)
    assert {-1, -2, -3} <= id_counts["toxicity"].keys() - id_counts[
        "language_id"
    ].keys()
    assert (
        id_counts["language_id"][-50],
        id_counts["near_duplicates"][-50],
        id_counts["near_duplicates"][None],
    ) == (2, 1, 1)
    assert (
        results["near_duplicates"].select("text").distinct().count()
        == id_counts["near_duplicates"].total()
    )
    assert (
        id_counts["mixing"].keys() < id_counts["near_duplicates"].keys()
        and 1 < max(id_counts["mixing"].values()) <= 3
    )
    assert (
        id_counts["bpe"] == id_counts["mixing"]
        and results["bpe"].filter("NOT round_trips OR n_tokens = 0").isEmpty()
    )


def test_handles_empty_input(spark, sample_data, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_data, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("text", [None, "123"])
def test_drops_only_non_alphabetic_texts_when_language_labels_are_missing(spark, text):
    filtered_df = corpus_pipeline.drop_unidentified(
        spark, documents(spark, ["word", text]), "unused"
    )
    assert [row.text for row in filtered_df.collect()] == ["word"]
