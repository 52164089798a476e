"""Language identification with a byte-level bidirectional GRU.

Each text is split into windows of the length used in training, and windows from many texts are batched for inference.
The network predicts language probabilities for every byte, which are then mean-pooled per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.errors import InputError, require_columns
from morbiscope.llm import gru
from morbiscope.llm.batches import (
    Ragged,
    lengths_to_offsets,
    sanitized_text,
    with_computed_columns,
)
from morbiscope.llm.groups import balanced_sample

UNDETERMINED = "und"
WINDOW_BYTES = 64
INFERENCE_BATCH_SIZE = 1_024
TRAINING_BATCH_SIZE = 96
UPPERCASE_AUGMENTATION_RATE = 0.05
EMBEDDING_DIM = 8
LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and a trained network of a few thousand weights.

    If there was no usable training data, `languages` is empty and `network` is None.
    """

    languages: tuple[str, ...]
    network: gru.Network | None


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def fit(
    documents: DataFrame,
    *,
    max_rows: int = 8_000,
    excerpt_characters: int = 512,
    hidden: int = 12,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`.

    Training samples at most `max_rows` documents, balanced by language, and takes at most `excerpt_characters` from
    each at a random offset. `doc_id` is used only for sampling. Rows with a null `lang` or no letters are ignored.
    The model does not depend on row order or partitioning. Increase `hidden` and `steps` when training on many
    languages.
    """
    require_columns(documents, "documents", ["doc_id", "text", "lang"])
    if min(excerpt_characters, hidden, steps) < 1:
        raise InputError("excerpt_characters, hidden and steps must be positive")
    text = sanitized_text()
    start = 1 + F.pmod(
        F.hash(text), F.greatest(F.length(text) - (excerpt_characters - 1), F.lit(1))
    )
    excerpts = documents.select(
        "doc_id", "lang", F.substring(text, start, excerpt_characters).alias("text")
    )
    sample = (
        balanced_sample(excerpts, "lang", max_rows)
        .filter(has_letter(F.col("text")))
        .toArrow()
    )
    if not len(sample):
        return LanguageModel((), None)
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)

    rng = np.random.default_rng(seed)
    network = gru.Network.random(len(languages), hidden, EMBEDDING_DIM, rng)
    batches = _generate_training_batches(
        Ragged.from_texts(sample["text"].combine_chunks()), labels, rng
    )
    gru.train(network, batches, np.linspace(LEARNING_RATE, 0, steps, endpoint=False))
    return LanguageModel(tuple(languages), network)


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, with_spans: bool = False
) -> DataFrame:
    """Add `lang_pred` and its probability `score`, using only the full `text`. Requires no shuffle.

    `with_spans` also adds `spans`: runs of consecutive bytes with the same predicted language, as (start, end, lang).

    Null texts and texts without letters get "und", a score of 0 and no spans, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Duplicate rows are preserved, and other columns pass through
    unless an output column overwrites them.
    """
    require_columns(documents, "documents", ["text"])
    label_names = pa.array([*model.languages, UNDETERMINED], pa.string())

    def predict_batch(texts: pa.Array) -> list[pa.Array]:
        utf8 = Ragged.from_texts(texts)
        mean_probs, byte_labels = _run_inference(utf8, model, with_spans)
        # The last column represents "und" and is selected only for empty inputs, which have no probabilities.
        predictions = np.column_stack([mean_probs, utf8.lengths == 0]).argmax(axis=1)
        outputs = [
            label_names.take(predictions),
            pa.array(mean_probs.max(axis=1, initial=0).round(6).clip(0, 1)),
        ]
        return (
            [
                *outputs,
                _build_language_spans(Ragged(byte_labels, utf8.offsets), label_names),
            ]
            if with_spans
            else outputs
        )

    output_types = {"lang_pred": "string", "score": "double"}
    if with_spans:
        output_types["spans"] = "array<struct<start:bigint,end:bigint,lang:string>>"
    input_text = F.when(
        has_letter(F.col("text")) & F.lit(bool(model.languages)), sanitized_text()
    )
    return with_computed_columns(documents, input_text, predict_batch, output_types)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one byte window per start offset, shaped (time, window) and padded from its end offset onward."""
    indices = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        indices < ends, data.take(indices, mode="clip"), np.uint8(gru.PADDING)
    )


def _generate_training_batches(
    utf8: Ragged, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and their labels.

    Some windows are uppercased as data augmentation, since uppercase text is usually underrepresented in samples.
    """
    uppercase_lookup = np.frombuffer(bytes(range(256)).upper(), np.uint8)
    while True:
        rows = rng.integers(len(utf8), size=TRAINING_BATCH_SIZE)
        ends = utf8.offsets[rows + 1]
        windows = _extract_windows(
            utf8.values, rng.integers(utf8.offsets[rows], ends), ends
        )
        yield np.where(
            rng.random(TRAINING_BATCH_SIZE) < UPPERCASE_AUGMENTATION_RATE,
            uppercase_lookup[windows],
            windows,
        ), labels[rows]


def _run_inference(
    utf8: Ragged, model: LanguageModel, with_byte_labels: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean probabilities for each text and, optionally, the predicted language of every byte."""
    window_counts = -(-utf8.lengths // WINDOW_BYTES)
    rows = np.repeat(np.arange(len(utf8)), window_counts)
    starts = utf8.offsets[rows] + WINDOW_BYTES * (
        np.arange(len(rows)) - lengths_to_offsets(window_counts)[rows]
    )
    prob_sums = np.zeros((len(utf8), len(model.languages)))
    byte_labels = [np.empty(0, np.intp)]
    for batch_start in range(0, len(rows), INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
        windows = _extract_windows(
            utf8.values, starts[batch], utf8.offsets[rows[batch] + 1]
        )
        is_text = windows != gru.PADDING
        num_windows = windows.shape[1]
        # Pad to a fixed shape for consistent floating-point rounding, so a text's score is independent of its batch.
        padded = np.pad(windows, ((0, 0), (0, INFERENCE_BATCH_SIZE - num_windows)))
        probabilities = gru.predict(model.network, padded)[:, :, :num_windows]
        np.add.at(
            prob_sums, rows[batch], (probabilities * is_text[:, None]).sum(axis=0).T
        )
        if with_byte_labels:
            byte_labels.append(probabilities.argmax(axis=1).T[is_text.T])
    return prob_sums / np.maximum(utf8.lengths, 1)[:, None], np.concatenate(byte_labels)


def _build_language_spans(labels: Ragged, label_names: pa.Array) -> pa.Array:
    boundaries = np.union1d(1 + np.flatnonzero(np.diff(labels.values)), labels.offsets)
    runs = Ragged(boundaries[:-1], np.searchsorted(boundaries, labels.offsets))
    text_starts = labels.offsets[runs.owners]
    fields = [
        boundaries[:-1] - text_starts,
        boundaries[1:] - text_starts,
        label_names.take(labels.values[runs.values]),
    ]
    return Ragged(
        pa.StructArray.from_arrays(fields, ["start", "end", "lang"]), runs.offsets
    ).to_lists()
