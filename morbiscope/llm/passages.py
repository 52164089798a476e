"""Find all maximal-scoring word segments in a batch of texts (Ruzzo and Tompa 1999)."""

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from morbiscope.llm.batches import Ragged, classify_code_points, decode_code_points

# A stem is a word prefix followed by a marker. Stems group inflected forms, including out-of-vocabulary ones.
STEM_LENGTHS = (3, 4, 5, 6, 7)
STEM_MARK = "-"
# Fixed-point unit. Scores are summed as integers so that sums are exact regardless of a text's position in its batch.
SCORE_UNIT = 2.0**-16
PASSAGE = pa.struct({"start": pa.int32(), "end": pa.int32(), "log_odds": pa.float64()})


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words, defined as runs of Unicode letters, marks and digits.

    `numbers` holds each text's words as indices into `forms`, the lowercase vocabulary. `starts` and `ends` are
    code point offsets within the text.
    """

    numbers: Ragged
    starts: np.ndarray
    ends: np.ndarray
    forms: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        utf8 = Ragged.from_texts(texts)
        code_points, byte_offsets = decode_code_points(utf8)
        is_word_char = classify_code_points(
            code_points.values, lambda char: unicodedata.category(char)[0] in "LMN"
        )
        is_boundary = np.zeros(len(is_word_char) + 1, bool)
        is_boundary[1:-1] = is_word_char[1:] != is_word_char[:-1]
        is_boundary[code_points.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(is_word_char[bounds[:-1]])

        raw_words = (
            Ragged(utf8.values, byte_offsets[bounds])
            .to_binary()
            .take(word_runs)
            .dictionary_encode()
        )
        forms = pc.utf8_lower(
            raw_words.dictionary.cast(pa.string())
        ).dictionary_encode()
        word_offsets = np.searchsorted(bounds[word_runs], code_points.offsets)
        word_ids = Ragged(
            forms.indices.take(raw_words.indices).to_numpy(), word_offsets
        )
        text_starts = np.repeat(code_points.offsets[:-1], word_ids.lengths)
        return cls(
            word_ids,
            bounds[word_runs] - text_starts,
            bounds[word_runs + 1] - text_starts,
            forms.dictionary,
        )

    @property
    def terms(self) -> list[pa.Array]:
        """The word forms, followed by one array of stems per stem length."""
        stems = (
            pc.utf8_slice_codeunits(self.forms, 0, length) for length in STEM_LENGTHS
        )
        return [
            self.forms,
            *(pc.binary_join_element_wise(stem, "", STEM_MARK) for stem in stems),
        ]


@dataclass(frozen=True)
class Lexicon:
    """Word forms and stems with positive log-odds. All other words get the negative log-odds `background`."""

    terms: pa.Array
    log_odds: np.ndarray
    background: float

    def scores(self, words: Words) -> Ragged:
        """Score each word as the maximum over its form and stems, in multiples of `SCORE_UNIT`."""
        term_scores = np.floor(
            np.append(self.log_odds, self.background) / SCORE_UNIT
        ).astype(np.int64)
        term_indices = np.array(
            [pc.index_in(terms, self.terms).fill_null(-1) for terms in words.terms]
        )
        return Ragged(
            term_scores[term_indices].max(axis=0)[words.numbers.values],
            words.numbers.offsets,
        )


class Segment(NamedTuple):
    """The span of words from `first` to `last` inclusive, with the cumulative score before and after it.

    `lower` is the index of the nearest earlier segment that starts at a lower cumulative score, or -1. Following
    these back pointers keeps the scan linear.
    """

    first: int
    last: int
    before: int
    after: int
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments (the best one and, recursively, the best on either side) in text order."""
    totals = np.cumsum(scores)
    positive_indices = np.flatnonzero(scores > 0)
    segments = []
    for last, score, after in zip(
        positive_indices.tolist(),
        scores[positive_indices].tolist(),
        totals[positive_indices].tolist(),
    ):
        first = last
        before = after - score
        lower = len(segments) - 1
        while lower >= 0 and segments[lower].before >= before:
            lower = segments[lower].lower
        while lower >= 0 and segments[lower].after < after:
            merged = segments[lower]
            del segments[lower:]
            first = merged.first
            before = merged.before
            lower = merged.lower
        segments.append(Segment(first, last, before, after, lower))
    return segments


def find_passages(texts: pa.Array, lexicon: Lexicon) -> list[pa.Array]:
    """Return each text's word count and its maximal segments as a list of `PASSAGE` structs."""
    words = Words.of(texts)
    scores = lexicon.scores(words)
    passages = [()] * len(scores)
    for row in np.unique(
        np.searchsorted(scores.offsets, np.flatnonzero(scores.values > 0), "right") - 1
    ):
        passages[row] = _segments_to_passages(
            find_maximal_segments(scores[row]), words, scores.offsets[row]
        )
    return [pa.array(scores.lengths), pa.array(passages, pa.list_(PASSAGE))]


def _segments_to_passages(
    segments: Iterable[Segment], words: Words, word_offset: int
) -> list[tuple[int, int, float]]:
    return [
        (
            words.starts[word_offset + first],
            words.ends[word_offset + last],
            (after - before) * SCORE_UNIT,
        )
        for first, last, before, after, _ in segments
    ]
