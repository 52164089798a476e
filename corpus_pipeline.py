"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents for training.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input schema. Every stage accepts an empty DataFrame and processes full texts without truncation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from morbiscope.llm import bpe, language_id, mixing, near_duplicates, toxicity
from morbiscope.llm.queries import (
    BYTE_TOKENIZER,
    TOXICITY_THRESHOLD,
    read_table,
    repeating_weights,
    resolve_tokenizer_path,
)
from morbiscope.sources.workspace import materialize, scratch_folder

MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table in `sf_dir`.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Nothing is dropped unless the
    labels contain both classes.
    """
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return _filter_by_annotation(
        docs, lambda df: toxicity.score(df, model), F.col("score") < TOXICITY_THRESHOLD
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not mostly written in one of the languages found in the `lang` column.

    Null texts and texts with no letters are dropped. The filter uses the detected language rather than the row's own
    `lang`, which may be null, and duplicate rows are kept or dropped together. If no row has a language label, every
    text containing a letter is kept.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.filter(language_id.has_letter(F.col("text")))
    return _filter_by_annotation(
        docs,
        lambda df: language_id.identify_languages(df, model),
        F.col("score") >= MIN_LANGUAGE_SCORE,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the smallest `doc_id` in each cluster.

    Identical rows are deduplicated. Texts with no words and rows with a null `doc_id` are kept without clustering.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and interleave the sources at their target weights, using each document up to three times.

    Null is treated as a separate source, duplicate rows count once, and texts with no words are excluded.
    """
    return mixing.plan_mix(docs, repeating_weights).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, adding `token_ids`, `n_tokens` and `round_trips` (whether decoding restores the text).

    Null text is treated as empty and duplicate rows are kept. Only `doc_id` and `source` are passed through.
    """
    encoded_df = bpe.encode_and_decode(
        docs, bpe.Vocabulary.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    )
    n_tokens = F.size("token_ids").cast("bigint")
    round_trips = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return encoded_df.select(
        "doc_id",
        "source",
        "token_ids",
        n_tokens.alias("n_tokens"),
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir`, materializing each output as Parquet on shared storage.

    Intermediate outputs are deleted on return.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_folder(spark, "pipeline") as scratch_dir:
        for stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))


def _filter_by_annotation(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the rows whose text annotations satisfy `condition`.

    Input columns are nested in a struct so that annotation columns cannot overwrite them.
    """
    return (
        annotate(docs.select("text", F.struct("*").alias("row")))
        .filter(condition)
        .select("row.*")
    )
