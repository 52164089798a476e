"""Byte-level BPE encoding and decoding, using vectorised merge rounds in NumPy.

Each task splits a few megabytes of text into words and concatenates the symbols of the distinct words into one array.
In each round, every unfinished word merges its lowest-ranked pair; ranks come from a binary search over the sorted
pair keys. The token ids match those produced by the tokenizers library for the same tokenizer file.
"""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from morbiscope.errors import InputError, require_columns
from morbiscope.llm.batches import (
    Ragged,
    classify_code_points,
    decode_code_points,
    lengths_to_offsets,
    sanitized_text,
    with_computed_columns,
)

NO_MERGE = np.iinfo(np.int32).max
OTHER, LETTER, NUMBER, WHITE_SPACE = range(4)
CHARACTER_CLASSES = {LETTER: r"\p{L}", NUMBER: r"\p{N}", WHITE_SPACE: r"\s"}
# Suffixes that are split off as a separate word, together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to their own code point in a vocabulary file. The rest map to consecutive code points from 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer. Their size depends only on the tokenizer file."""

    token_bytes: Ragged
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    joinable_bytes: np.ndarray
    added_tokens: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a tokenizers JSON file. The file only needs to exist on the machine that submits the job."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise InputError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        unprintable = [b for b in range(256) if b not in PRINTABLE_BYTES]
        char_to_byte = {chr(b): b for b in PRINTABLE_BYTES} | {
            chr(256 + i): b for i, b in enumerate(unprintable)
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in added_tokens.items()}
        token_bytes = Ragged.from_texts(
            pa.array([id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)])
        )

        joinable = np.zeros((256, 256), bool)
        pair_starts = np.flatnonzero(np.diff(token_bytes.owners) == 0)
        joinable[
            token_bytes.values[pair_starts], token_bytes.values[pair_starts + 1]
        ] = True
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
            + [np.iinfo(np.int64).max]
        )
        ranks = np.argsort(keys).astype(np.int32)
        return cls(
            token_bytes=token_bytes,
            byte_ids=np.array(
                [
                    vocab[symbol]
                    for symbol in sorted(char_to_byte, key=char_to_byte.get)
                ],
                np.int32,
            ),
            pair_keys=keys[ranks],
            pair_ranks=ranks,
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            joinable_bytes=joinable,
            added_tokens=added_tokens,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token id pair, or `NO_MERGE` if the pair has no merge rule."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_MERGE
        )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode the full `text` into a `token_ids` column.

    Null and empty texts produce an empty list. Special tokens in the text map to their token ids. Rows are encoded
    independently, so duplicates are preserved. Other columns pass through, but an existing `token_ids` is replaced.
    """
    require_columns(documents, "documents", ["text"])
    return with_computed_columns(
        documents,
        sanitized_text(),
        lambda texts: [_encode(texts, vocabulary).to_lists()],
        {"token_ids": "array<int>"},
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded_text` by decoding `token_ids`, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    require_columns(df, "rows", ["token_ids"])
    valid_ids = F.filter(
        "token_ids",
        lambda token_id: token_id.between(0, len(vocabulary.token_bytes) - 1),
    )
    schema = {"decoded_text": "string"}
    return with_computed_columns(
        df, valid_ids, lambda ids: [_decode(Ragged.from_lists(ids), vocabulary)], schema
    )


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the result of `encode` followed by `decode`, computed in a single Python UDF."""
    require_columns(documents, "documents", ["text"])

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = _encode(texts, vocabulary)
        return [ids.to_lists(), _decode(ids, vocabulary)]

    schema = {"token_ids": "array<int>", "decoded_text": "string"}
    return with_computed_columns(documents, sanitized_text(), round_trip, schema)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    options += [
        token.get(name)
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(options)
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> Ragged:
    utf8 = Ragged.from_texts(texts)
    boundaries = _find_word_boundaries(utf8, _added_token_spans(utf8, vocabulary))
    words = Ragged(utf8.values, boundaries).to_binary().dictionary_encode()
    encoded_words = _encode_words(words.dictionary, vocabulary)
    return encoded_words.take(words.indices.to_numpy()).join_rows(
        np.searchsorted(boundaries, utf8.offsets)
    )


def _decode(ids: Ragged, vocabulary: Vocabulary) -> pa.Array:
    utf8 = vocabulary.token_bytes.take(ids.values).join_rows(ids.offsets)
    return pa.array(
        [text.decode(errors="replace") for text in utf8.to_binary().to_pylist()],
        pa.string(),
    )


def _added_token_spans(utf8: Ragged, vocabulary: Vocabulary) -> np.ndarray:
    """Return the [start, end) byte offsets of each added token found in the texts."""
    spans = []
    if vocabulary.added_tokens:
        pattern = re.compile(
            b"|".join(
                map(re.escape, sorted(vocabulary.added_tokens, key=len, reverse=True))
            )
        )
        data = utf8.values.tobytes()
        bounds = utf8.offsets.tolist()
        spans = [
            match.span()
            for start, end in zip(bounds, bounds[1:])
            for match in pattern.finditer(data, start, end)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Classify code points using the tokenizers library's Unicode tables, which may differ from Python's."""
    removers = {
        class_id: normalizers.Replace(Regex(pattern), "")
        for class_id, pattern in CHARACTER_CLASSES.items()
    }

    def classify(character: str) -> int:
        return next(
            (
                class_id
                for class_id, remover in removers.items()
                if not remover.normalize_str(character)
            ),
            OTHER,
        )

    return classify_code_points(code_points, classify)


def _find_word_boundaries(utf8: Ragged, added_spans: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the final end offset.

    A word is a run of letters, numbers, whitespace or other characters. The last whitespace character before a word
    is split from its run and, if it is a space, prepended to the word. Contractions and added tokens are separate
    words.
    """
    characters, byte_offsets = decode_code_points(utf8)
    code_points = characters.values
    classes = _classify_characters(characters.values)
    added_spans = np.searchsorted(byte_offsets, added_spans)
    is_hard_boundary = np.zeros(len(code_points) + 1, bool)
    is_hard_boundary[characters.offsets] = is_hard_boundary[added_spans.ravel()] = True

    is_last_whitespace = (
        (classes[:-1] == WHITE_SPACE)
        & (classes[1:] != WHITE_SPACE)
        & ~is_hard_boundary[1:-1]
    )
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= (classes[:-1] != classes[1:]) & ~(
        is_last_whitespace & (code_points[:-1] == ord(" "))
    )
    is_boundary[:-2] |= is_last_whitespace

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    for start, end in added_spans:
        is_boundary[start + 1 : end] = False
    return byte_offsets[np.flatnonzero(is_boundary)]


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> Ragged:
    """Return the token ids of each word.

    A merge cannot span two bytes that are never adjacent in any token, so words are first split at those positions.
    This keeps the number of merge rounds low, even for a million-character word.
    """
    utf8 = Ragged.from_texts(words)
    is_boundary = np.zeros(len(utf8.values) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable_bytes[utf8.values[:-1], utf8.values[1:]]
    is_boundary[utf8.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    merged = _apply_merges(
        Ragged(vocabulary.byte_ids[utf8.values], boundaries), vocabulary
    )
    ids = merged.join_rows(np.searchsorted(boundaries, utf8.offsets))

    added_ids = np.array(list(vocabulary.added_tokens.values()), np.int32)
    added_indices = (
        pc.index_in(words, pa.array(list(vocabulary.added_tokens), words.type))
        .fill_null(-1)
        .to_numpy()
    )
    encodings = Ragged.from_lengths(
        np.append(ids.values, added_ids),
        np.append(ids.lengths, np.ones_like(added_ids)),
    )
    return encodings.take(
        np.where(added_indices < 0, np.arange(len(ids)), len(ids) + added_indices)
    )


def _apply_merges(words: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Apply BPE merges to all words until no mergeable pair remains. Words must be non-empty.

    `ranks[i]` is the rank of the pair starting at symbol i, and is recomputed only next to a merge. Finished words
    are removed from the working arrays, and their symbols are written to the output at their original positions.
    """
    symbols = words.values.copy()
    lengths = words.lengths
    positions = np.arange(len(words.values))
    output = np.full_like(symbols, -1)
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    while len(symbols):
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = NO_MERGE
        min_ranks = np.repeat(np.minimum.reduceat(ranks, offsets[:-1]), lengths)
        is_active = min_ranks != NO_MERGE
        finished = np.flatnonzero(~is_active)
        output[positions[finished]] = symbols[finished]

        merge_indices = _select_non_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        symbols[merge_indices] = vocabulary.merged_ids[ranks[merge_indices]]
        ranks[merge_indices] = ranks[merge_indices - 1] = -1
        is_active[merge_indices + 1] = False

        lengths = np.add.reduceat(is_active, offsets[:-1], dtype=np.int64)
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        ranks = ranks[active]
        positions = positions[active]
        lengths = lengths[lengths > 0]
        stale = np.flatnonzero(ranks < 0)
        ranks[stale] = vocabulary.ranks(
            symbols[stale], symbols.take(stale + 1, mode="clip")
        )
    token_positions = np.flatnonzero(output >= 0)
    return Ragged(
        output[token_positions], np.searchsorted(token_positions, words.offsets)
    )


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in "aaaa", by selecting greedily from left to right."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) != 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]
