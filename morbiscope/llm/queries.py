"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from morbiscope.errors import InputError
from morbiscope.llm import (
    bpe,
    exact_search,
    language_id,
    mixing,
    sharding,
    token_store,
    toxicity,
    url_filter,
)
from morbiscope.llm.near_duplicates import find_near_duplicates
from morbiscope.llm.shingles import MinHash
from morbiscope.sources.workspace import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def repeating_weights(source: Column, number: Column) -> Column:
    """Assign each source a weight by cycling through `SOURCE_WEIGHTS`."""
    return F.get(
        F.lit(list(SOURCE_WEIGHTS)), (number % len(SOURCE_WEIGHTS)).cast("int")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def url_verdicts(
    spark: SparkSession, data_dir: str, *, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply `URL_RULES` to every page and propagate verdicts to aliases. `redirects` supplements the pages' own links.

    Columns: page_id, host, path, rule, verdict, alias_class, alias_rule.
    """
    pages = read_table(spark, data_dir, "pages")
    return url_filter.apply_url_rules(
        pages, url_filter.create_rule_table(spark, URL_RULES), redirects
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier, holding out a third of the documents for evaluation, and classify every document.

    Columns: doc_id, held_out, lang_pred, score.
    """
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    model = language_id.fit(documents.filter("NOT held_out"))
    return language_id.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to a new compressed store, then read it back and return per-document metadata.

    Columns: doc_id, start, n_tokens, ids_crc32.
    """
    documents = read_table(spark, data_dir, "documents")
    folder = resolve_output_folder(spark, output_dir, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_store.write_tokens(
        documents, folder, tokenizer_path, end_id=END_OF_DOCUMENT_ID, word_by_word=True
    )
    return token_store.read_tokens(spark, folder).drop("token_ids")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of both results for comparison with another tokenizer.

    Columns: doc_id, n_tokens, ids_sha256 (of the comma-separated decimal ids), decoded_sha256.
    """
    vocabulary = bpe.Vocabulary.from_file(
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    round_trip_df = bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return round_trip_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top `k` other vectors by inner product for each vector whose id is divisible by `query_every`.

    Columns: query_id, rank, vec_id, score.
    """
    vectors = exact_search.quantize(read_table(spark, data_dir, "embeddings"))
    return exact_search.search(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    shard_count: int = 64,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the documents to shards using consistent hashing, and return the stored shard assignments.

    Columns: doc_id, shard, slot, n_bytes (of the stored text).
    """
    folder = resolve_output_folder(spark, output_dir, "shards")
    stored_df = sharding.write_shards(
        read_table(spark, data_dir, "documents"), folder, range(shard_count)
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return stored_df.select("doc_id", "shard", "slot", n_bytes.alias("n_bytes"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model, holding out a quarter of the labels for evaluation, and score every document.

    Columns: doc_id, held_out, score, predicted, n_passages (significant passages only).
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = toxicity.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix with the corpus's total word count using `repeating_weights`, and report sampling per document.

    Columns: doc_id, size, source_size, target, taken, source, first_shard (null if the document is not sampled).
    """
    report = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), repeating_weights
    ).report()
    return report.withColumn("first_shard", F.get("shards", 0)).drop("shards")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by Jaccard similarity >= 0.8 on four-word shingles, marking the first of each as kept.

    Columns: doc_id, n_shingles, component_id, kept.
    """
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )
