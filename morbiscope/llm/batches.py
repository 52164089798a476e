"""Utilities for running NumPy code on Arrow batches of text, a few megabytes at a time."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_SIZE = 2 << 20


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_texts(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged array from the UTF-8 bytes of each text. Nulls become empty rows."""
        _, offsets_buffer, data = (
            binary := texts.cast(pa.large_binary()).fill_null(b"")
        ).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array. Null lists become empty rows."""
        return cls.from_lengths(
            lists.flatten().to_numpy(zero_copy_only=False), row_sizes(lists)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged.from_lengths(
            self.values[index_ranges(self.offsets[indices], lengths)], lengths
        )

    def join_rows(self, bounds: np.ndarray) -> "Ragged":
        """Concatenate rows `bounds[i]` to `bounds[i + 1]` (exclusive) into row i."""
        return Ragged(self.values, self.offsets[bounds])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets, np.int64)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths, dtype=np.int64)
    return offsets


def index_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def row_sizes(column: pa.Array) -> np.ndarray:
    """Return the byte length of each text or the element count of each list, with 0 for nulls."""
    sizes = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    return sizes.fill_null(0).to_numpy()


def iter_slices(column: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_size` bytes or elements. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(row_sizes(column))
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def decode_code_points(utf8: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each text's code points and their starting byte offsets, followed by the final end offset."""
    code_points = np.frombuffer(
        utf8.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_offsets = np.flatnonzero(np.append((utf8.values & 0xC0) != 0x80, True))
    return (
        Ragged(code_points, np.searchsorted(byte_offsets, utf8.offsets)),
        byte_offsets,
    )


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Return the class of each code point, calling `classify` once per distinct character."""
    code_points = code_points.astype(np.intp)
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = 1
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        classify(chr(code_point)) for code_point in distinct_code_points
    ]
    return class_lookup[code_points]


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split on ASCII whitespace and dictionary-encode. Return each text's word indices and the distinct words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = row_sizes(tokens) > 0
    words = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[lengths_to_offsets(row_sizes(token_lists))]
    return Ragged(words.indices.to_numpy(), offsets), words.dictionary


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], list],
    output_schema: dict[str, str],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add or replace the columns in `output_schema` (name to type) using an Arrow UDF, without a shuffle.

    `compute` maps a slice of `input_col` to one array per output column. Only `input_col` is sent to Python workers.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size):
                yield pa.StructArray.from_arrays(
                    compute(batch[row_slice]), list(output_schema)
                )

    udf = F.arrow_udf(
        evaluate,
        ", ".join(f"{name} {data_type}" for name, data_type in output_schema.items()),
    )
    # Emit the columns through a generator so the UDF is evaluated once, even if a downstream filter uses them.
    return df.drop(*output_schema).select("*", F.inline(F.array(udf(input_col))))
