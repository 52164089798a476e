import hashlib
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from morbiscope import InputError
from morbiscope.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER))


def assert_matches_reference_tokenizer(spark, texts, vocabulary, tokenizer):
    rows_by_id = collect_by_id(
        bpe.encode_and_decode(documents(spark, texts), vocabulary)
    )
    for doc_id, text in enumerate(texts):
        assert (
            rows_by_id[doc_id].token_ids
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        ), repr(text)
        assert rows_by_id[doc_id].decoded_text == (text or "")


def test_edge_case_texts_match_reference(spark, vocabulary, library):
    assert_matches_reference_tokenizer(spark, EDGE_CASE_TEXTS, vocabulary, library)


def test_fuzzed_texts_match_reference(spark, vocabulary, library):
    rng = random.Random(1)
    fragments = [
        *"  \n\t''stmdaZ7.!",
        "re",
        "ll",
        "ve",
        "\u00a0",
        "\u00e9",
        "\u3042",
        "<|endoftext|>",
        "<|",
        "aaa",
        "==",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(6_000)
    ]
    code_points = [
        code_point
        for code_point in range(0, 0x32400, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts.append(
        "".join(
            f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points
        )
    )
    assert_matches_reference_tokenizer(spark, texts, vocabulary, library)


def test_long_text_and_long_word_match_reference(spark, vocabulary, library):
    assert_matches_reference_tokenizer(
        spark,
        [generate_text(500_000, 1), generate_text(20_000, 2).replace(" ", "")],
        vocabulary,
        library,
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, vocabulary, library):
    partial_char_ids = library.encode("\U0001f600").ids[:1]
    rows = [(0, None), (1, [64, None, -1, 10**6, 65]), (2, partial_char_ids)]
    df = spark.createDataFrame(rows, "n int, token_ids array<int>")
    decoded_rows = bpe.decode(df, vocabulary).orderBy("n").collect()
    assert [row.decoded_text for row in decoded_rows] == [
        "",
        "ab",
        library.decode(partial_char_ids),
    ]


def test_encode_handles_duplicates_null_ids_and_column_name_collisions(
    spark, vocabulary
):
    df = documents(spark, [(None, "a")] * 2).withColumns(
        {"TOKEN_IDS": F.lit("old"), "a.b": F.lit(1)}
    )
    encoded_df = bpe.encode(df, vocabulary)
    assert encoded_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "a.b",
        "token_ids",
    ]
    assert [row.token_ids for row in encoded_df.collect()] == [[64], [64]]
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert (
        get_executed_plan(encoded_df.filter("size(token_ids) > 0")).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_empty_table(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InputError, match="byte-level"):
        bpe.Vocabulary.from_file(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER))


def test_sample_data_digests_match_reference(spark, sample_data, library):
    rows_by_id = collect_by_id(queries.bpe_round_trip(spark, sample_data))
    for row in pq.read_table(f"{sample_data}/documents.parquet").to_pylist():
        token_ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        texts = ",".join(map(str, token_ids)), library.decode(
            token_ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        assert rows_by_id.pop(row["doc_id"])[1:] == (len(token_ids), *digests)
    assert not rows_by_id
