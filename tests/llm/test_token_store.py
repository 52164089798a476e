import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from morbiscope import InputError
from morbiscope.llm import queries, rans
from morbiscope.llm.token_store import read_tokens, write_tokens
from morbiscope.session import get_shuffle_partitions
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def expected_rows(rows, tokenizer_name=queries.WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(tokenizer_name))
    offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(ids), zlib.crc32(
            struct.pack(f"<{len(ids)}I", *ids)
        ), ids
        offset += len(ids)


def round_trip_tokens(df, folder, tokenizer_name=queries.WORD_TOKENIZER, **options):
    write_tokens(
        df,
        str(folder / "store"),
        queries.resolve_tokenizer_path(tokenizer_name),
        end_id=2,
        **options,
    )
    return sorted(
        map(tuple, read_tokens(df.sparkSession, str(folder / "store")).collect()),
        key=lambda row: row[1],
    )


@pytest.mark.parametrize("count", [1, 31, 32, 33, 1_024, 1_025, 50_000])
@pytest.mark.parametrize("symbols", [1, 2, 70_000])
def test_blocks_round_trip(count, symbols):
    ids = np.random.default_rng(count).integers(symbols, size=count)
    freq_table = rans.FrequencyTable.of(ids)
    assert (
        rans.decode_blocks(rans.encode_blocks(ids, freq_table, 1_024), freq_table)
        == ids
    ).all()


def test_blocks_compress_near_entropy_limit_and_decode_independently():
    ids = np.random.default_rng(0).geometric(0.02, 200_000)
    freq_table = rans.FrequencyTable.of(ids)
    blocks = rans.encode_blocks(ids, freq_table)
    counts = np.unique(ids, return_counts=True)[1]
    entropy = -counts @ np.log2(counts / len(ids))
    assert (
        8 * sum(len(block.words + block.checkpoint) for block in blocks)
        < 1.03 * entropy
    )
    chunks = np.split(ids, range(rans.BLOCK_TOKENS, len(ids), rans.BLOCK_TOKENS))
    assert (
        rans.decode_blocks([blocks[-1], blocks[3]], freq_table)
        == np.concatenate([chunks[-1], chunks[3]])
    ).all()


def test_detects_corrupt_block():
    ids = np.arange(5_000) % 300
    freq_table = rans.FrequencyTable.of(ids)
    (block,) = rans.encode_blocks(ids, freq_table)
    # Flip one bit in a copy of the block to simulate corruption.
    corrupt_block = block._replace(
        words=bytes([block.words[0] ^ 0x80]) + block.words[1:]
    )
    with pytest.raises(rans.CorruptBlockError):
        rans.decode_blocks([corrupt_block], freq_table)


@pytest.mark.parametrize(
    ("tokenizer", "word_by_word"),
    [(queries.WORD_TOKENIZER, True), (queries.BYTE_TOKENIZER, False)],
)
def test_edge_case_texts_round_trip_across_segments(
    spark, tmp_path, tokenizer, word_by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100_000, 0),
        *(generate_text(40, seed) for seed in range(150)),
    ]
    rows = [(7 * index - 50, text) for index, text in enumerate(texts)]
    options = {
        "word_by_word": word_by_word,
        "block_tokens": 100,
        "segment_text_bytes": 1_000,
    }
    assert round_trip_tokens(
        documents(spark, rows[::-1]), tmp_path, tokenizer, **options
    ) == list(expected_rows(rows, tokenizer))


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark, tmp_path):
    rows = [(None, "first"), (1, "a"), (1, "a"), (1, "b")]
    df = documents(spark, rows[::-1]).withColumns(
        {"part": F.lit(9), "start": F.lit("x")}
    )
    assert round_trip_tokens(df, tmp_path, word_by_word=True) == list(
        expected_rows(rows)
    )


@pytest.mark.parametrize("joined", [False, True])
def test_part_count_scales_with_input_size_beyond_shuffle_partitions(
    spark, tmp_path, joined
):
    rows = [(n, generate_text(40, n)) for n in range(400)]
    input_path = tmp_path / "texts.parquet"
    pq.write_table(documents(spark, rows).toArrow(), input_path)
    df = spark.read.parquet(str(input_path))
    df = df.join(spark.range(400).toDF("doc_id"), "doc_id") if joined else df
    expected_parts = 3 * max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    actual = round_trip_tokens(
        df,
        tmp_path,
        word_by_word=True,
        part_bytes=input_path.stat().st_size // expected_parts,
    )
    assert actual == list(expected_rows(rows))
    assert len(pq.read_table(tmp_path / "store" / "manifest")) == pytest.approx(
        expected_parts, rel=0.15
    )


def test_handles_empty_input(spark, tmp_path):
    assert round_trip_tokens(documents(spark, []), tmp_path) == []


def test_rejects_incomplete_store(spark, tmp_path):
    with pytest.raises(InputError, match="complete"):
        read_tokens(spark, str(tmp_path))


def test_matches_reference_tokenizer_on_sample_data(spark, sample_data):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_data}/documents.parquet").to_pylist()
    )
    assert sorted(queries.stored_tokens(spark, sample_data).collect()) == [
        row[:4] for row in expected_rows(rows)
    ]
