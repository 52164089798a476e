"""A compressed store of token ids, in ascending `doc_id` order.

A store is a directory with two Parquet tables, so that Spark commits its files exactly once on any file system:

- `segments` has one row per run of whole documents, about two million tokens each. A row holds the document ids and
  lengths, a frequency table, and the `rans` blocks that share it, each with its checkpoint and checksum. Rows decode
  independently. Each `part` is a range partition of the documents, written to one file by one task.
- `manifest` has one row per part with its global token offset. It is written last and marks the store complete.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from morbiscope.errors import InputError, require_columns
from morbiscope.llm import rans
from morbiscope.llm.batches import Ragged, iter_slices, split_words, sanitized_text
from morbiscope.operators.skew import estimate_size_in_bytes, join_lookup
from morbiscope.session import get_shuffle_partitions
from morbiscope.sources import files

BLOCK_TYPE = pa.struct(
    {
        "n_tokens": pa.int32(),
        "checkpoint": pa.binary(),
        "words": pa.binary(),
        "crc32": pa.int64(),
    }
)
SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int32()),
        "symbols": pa.list_(pa.int32()),
        "frequencies": pa.list_(pa.int32()),
        "blocks": pa.list_(BLOCK_TYPE),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids_crc32": pa.int64(),
        "token_ids": pa.list_(pa.int32()),
    }
)
PART_BYTES = 128 << 20
# Spark's default size estimate for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1
SEGMENT_TEXT_BYTES = 6 << 20
WORD_CACHE_SIZE = 2_000_000
# By default Parquet checks the row group size only every 100 rows, and these rows are megabytes each.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    word_by_word: bool = False,
    block_tokens: int = rans.BLOCK_TOKENS,
    segment_text_bytes: int = SEGMENT_TEXT_BYTES,
    part_bytes: int = PART_BYTES,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write a store to a new `folder`. Texts are shuffled once.

    Null and empty texts produce only `end_id`. A null `doc_id` sorts first; rows with duplicate ids are all stored,
    ordered by text. Other columns are ignored, and an empty table produces an empty store. Each task writes one part
    from about `part_bytes` of input.

    `word_by_word` tokenizes each distinct word once per task, which is several times faster. Enable it only for a
    tokenizer that drops whitespace, so that a word's token ids do not depend on adjacent words.
    """
    require_columns(documents, "documents", ["doc_id", "text"])
    if end_id < 0 or min(block_tokens, part_bytes) < 1:
        raise InputError(
            "end_id must not be negative, and block_tokens and part_bytes must be positive"
        )
    spark = documents.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _CachingTokenizer(tokenizer_json.value)
        token_offset = 0
        encode = tokenizer.encode_by_word if word_by_word else tokenizer.encode
        for batch in batches:
            for rows in iter_slices(batch["text"], segment_text_bytes):
                raw_ids = encode(batch["text"][rows])
                ids = Ragged.from_lengths(
                    np.insert(raw_ids.values, raw_ids.offsets[1:], end_id),
                    raw_ids.lengths + 1,
                )
                yield _encode_segment(
                    batch["doc_id"][rows], ids, token_offset, block_tokens
                )
                token_offset += len(ids.values)

    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitized_text().alias("text")
    )
    partitioned_df = texts.repartitionByRange(
        _estimate_partition_count(documents, part_bytes), "doc_id"
    )
    segments = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode_part, from_arrow_schema(SEGMENT_SCHEMA)
    )
    segments.write.options(**LARGE_ROW_OPTIONS).parquet(f"{folder}/segments")

    part_sizes = (
        _read_segments(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    files.write_with_marker(
        part_sizes.select("part", part_start.alias("part_start")), f"{folder}/manifest"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a store into `doc_id`, `start` (the global token offset), `n_tokens`, `ids_crc32` and `token_ids`.

    A checksum mismatch in any block fails the job.
    """
    if not files.is_complete(spark, f"{folder}/manifest"):
        raise InputError(f"{folder} is not a complete token store")
    manifest = spark.read.schema("part int, part_start bigint").parquet(
        f"{folder}/manifest"
    )
    segments = join_lookup(_read_segments(spark, folder), manifest, "part")
    return segments.mapInArrow(_decode_segments, from_arrow_schema(DOCUMENT_SCHEMA))


def _estimate_partition_count(documents: DataFrame, part_bytes: int) -> int:
    """Return a partition count of one per `part_bytes` of input, with at least one per core.

    Falls back to the shuffle partition count if the input size is unknown. Spark's size estimate multiplies across
    joins, so it is capped at the total size of the sources.
    """
    spark = documents.sparkSession
    sources = documents._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    if source_bytes >= UNKNOWN_BYTES:
        return get_shuffle_partitions(spark)
    return max(
        min(source_bytes, estimate_size_in_bytes(documents)) // part_bytes,
        spark.sparkContext.defaultParallelism,
    )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(SEGMENT_SCHEMA)).parquet(
        f"{folder}/segments"
    )


class _CachingTokenizer:
    """A tokenizer that caches token ids per word and does not truncate, pad or add special tokens."""

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self._forget_words()

    def encode(self, texts: pa.Array) -> Ragged:
        encodings = (
            self.library.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return Ragged.from_lists(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )

    def encode_by_word(self, texts: pa.Array) -> Ragged:
        if len(self.words) > WORD_CACHE_SIZE:
            self._forget_words()
        occurrences, vocabulary = split_words(texts)
        vocab_indices = pc.index_in(self.words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        self._learn_words(vocabulary.take(cache_misses).cast(pa.string()))
        return (
            self.word_ids.take(cache_indices)
            .take(occurrences.values)
            .join_rows(occurrences.offsets)
        )

    def _forget_words(self) -> None:
        self.words, self.word_ids = pa.array([], pa.string()), Ragged.from_lengths(
            np.empty(0, np.int32), []
        )

    def _learn_words(self, words: pa.Array) -> None:
        ids = [self.word_ids.values]
        lengths = [self.word_ids.lengths]
        for rows in iter_slices(words, 4_096):
            encoding = self.library.encode(
                words[rows].to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.intp),
                    minlength=rows.stop - rows.start,
                )
            )
        self.words = pa.concat_arrays([self.words, words])
        self.word_ids = Ragged.from_lengths(
            np.concatenate(ids), np.concatenate(lengths)
        )


def _encode_segment(
    doc_ids: pa.Array, ids: Ragged, token_offset: int, block_tokens: int
) -> pa.RecordBatch:
    table = rans.FrequencyTable.of(ids.values)
    row = {
        "part": TaskContext.get().partitionId(),
        "start_in_part": token_offset,
        "n_tokens": len(ids.values),
        "doc_ids": doc_ids.to_pylist(),
        "doc_lengths": ids.lengths.astype(np.int32),
        "symbols": table.symbols,
        "frequencies": table.frequencies,
        "blocks": [
            block._asdict()
            for block in rans.encode_blocks(ids.values, table, block_tokens)
        ],
    }
    return pa.RecordBatch.from_pylist([row], SEGMENT_SCHEMA)


def _decode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_struct_array():
            table = rans.FrequencyTable(
                segment["symbols"].values.to_numpy(),
                segment["frequencies"].values.to_numpy(),
            )
            blocks = [rans.Block(**block) for block in segment["blocks"].as_py()]
            ids = Ragged.from_lengths(
                rans.decode_blocks(blocks, table),
                segment["doc_lengths"].values.to_numpy(),
            )
            starts = (
                segment["part_start"].as_py()
                + segment["start_in_part"].as_py()
                + ids.offsets[:-1]
            )
            checksums = [rans.checksum(ids[row]) for row in range(len(ids))]
            yield pa.record_batch(
                [
                    segment["doc_ids"].values,
                    starts,
                    ids.lengths,
                    checksums,
                    ids.to_lists(),
                ],
                DOCUMENT_SCHEMA,
            )
