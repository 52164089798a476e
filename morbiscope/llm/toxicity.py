"""Toxicity scoring by maximum-scoring segments.

Each word is scored by its log-odds of occurring in toxic versus clean text, estimated under a Dirichlet prior. A linear
scan finds all maximal-scoring passages, so a short toxic span in a long text is not averaged out. In clean text of n
words, the expected number of passages scoring at least s is K * n * exp(-lambda * s), and the maximum score follows an
extreme-value distribution (Karlin and Altschul 1990). This gives each passage a p-value. A document's evidence is the
sum of its negative log p-values, which logistic calibration maps to a probability.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from morbiscope.errors import require_columns
from morbiscope.llm.batches import iter_slices, sanitized_text, with_computed_columns
from morbiscope.llm.groups import balanced_sample
from morbiscope.llm.passages import (
    PASSAGE,
    SCORE_UNIT,
    STEM_LENGTHS,
    STEM_MARK,
    Lexicon,
    Words,
    find_passages,
)
from morbiscope.llm.shingles import MinHash
from morbiscope.sources.workspace import materialize, scratch_folder

# Pseudocount added to every term, split between the classes in proportion to their sizes.
PRIOR_COUNT = 1.0
# Minimum effect size and significance for a term to enter the lexicon. The z-score threshold exceeds what any of
# a million terms would be expected to reach by chance.
MIN_LOG_ODDS = 1.0
MIN_Z_SCORE = 5.0
# The (toxic, clean) counts subtracted from each term: none, or one to hold out the example being scored.
LEAVE_ONE_OUT_VARIANTS = {"whole": (0, 0), "less_clean": (0, 1), "less_toxic": (1, 0)}


@dataclass(frozen=True)
class BackgroundModel:
    """Null model for clean text: `rate` (K) passages per word, with exponential score `decay` (lambda)."""

    rate: float
    decay: float

    def surprise(self, log_odds: Column, n_words: Column) -> Column:
        """Return the negative log probability that clean text of this length has a passage scoring this high."""
        log_expected = F.log(self.rate * n_words) - self.decay * log_odds
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )

    def evidence(self, passages: Column, n_words: Column) -> Column:
        return F.aggregate(
            passages,
            F.lit(0.0),
            lambda acc, passage: acc + self.surprise(passage["log_odds"], n_words),
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: BackgroundModel
    intercept: float
    slope: float


def fit(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 40_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the full text of up to `max_rows` labelled documents, keeping up to `max_terms` terms.

    `labels` maps `doc_id` to `toxic` (0 or 1). Other values and nulls are ignored, conflicting labels resolve to 1, and
    texts are deduplicated. If either class has no examples, the model flags nothing as toxic. Calibration uses
    leave-one-out scores, which exclude each example from the term counts.
    """
    require_columns(documents, "documents", ["doc_id", "text"])
    require_columns(labels, "labels", ["doc_id", "toxic"])
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    ).where("toxic IN (0, 1)")
    sampled = balanced_sample(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        "toxic",
        max_rows,
    )
    labelled = documents.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )

    with scratch_folder(documents.sparkSession, "toxicity") as scratch:
        examples = _deduplicate_examples(
            labelled.dropDuplicates(["doc_id"]), scratch
        ).select("text", "toxic", "weight")
        lexicon, *loo_lexicons = _fit_lexicons(
            materialize(_count_forms(examples), scratch), max_terms
        )
        clean, toxic = (
            _scan(examples.where(F.col("toxic") == label), loo_lexicons[label])
            for label in (0, 1)
        )
        scanned = materialize(clean.union(toxic).drop("text"), scratch)
        background = _fit_background_model(scanned.where("toxic = 0"))
        evidence = background.evidence(F.col("passages"), F.col("n_words")).alias(
            "evidence"
        )
        points = (
            scanned.where(F.size("passages") > 0)
            .groupBy(evidence, "toxic", "weight")
            .count()
            .collect()
        )
    return ToxicityModel(
        lexicon,
        background,
        *_fit_calibration_curve(np.array(sorted(points), float).reshape(-1, 4)),
    )


def score(
    documents: DataFrame, model: ToxicityModel, *, significance: float = 0.01
) -> DataFrame:
    """Add `score` (the probability that the full `text` is toxic), `n_words` and `passages`, without a shuffle.

    `passages` holds (start, end, log_odds, p_value) for each passage with a p-value of at most `significance`. Offsets
    are zero-based code points, and ties go to the shorter passage. Text with no lexicon match, including null or empty
    text, scores 0. Duplicate rows and other columns are preserved; columns with an output name are overwritten.
    """
    require_columns(documents, "documents", ["text"])
    n_words = F.col("n_words")
    evidence = model.chance.evidence(F.col("passages"), n_words)
    probability = 1 / (1 + F.exp(-model.intercept - model.slope * F.log1p(evidence)))

    def add_p_value(passage: Column) -> Column:
        return passage.withField(
            "p_value", F.exp(-model.chance.surprise(passage["log_odds"], n_words))
        )

    significant = F.filter(
        F.transform("passages", add_p_value),
        lambda passage: passage["p_value"] <= significance,
    )
    results = {
        "score": F.when(F.size("passages") > 0, probability).otherwise(0),
        "passages": significant,
    }
    return _scan(documents, model.lexicon).withColumns(results)


def _scan(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    columns = {
        "n_words": "bigint",
        "passages": from_arrow_type(pa.list_(PASSAGE)).simpleString(),
    }
    return with_computed_columns(
        documents,
        sanitized_text(),
        lambda texts: find_passages(texts, lexicon),
        columns,
    )


def _deduplicate_examples(labelled: DataFrame, scratch: str) -> DataFrame:
    """Keep the examples that have the lowest `doc_id` of their class in all of their MinHash buckets.

    Near-duplicates of a toxic text would make all its rare words look toxic. The sample size bounds the broadcast.
    """
    minhash = MinHash(bands=4, band_size=1)

    def hash_texts(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                list(
                    minhash.buckets(minhash.signatures(minhash.sets(texts))).view(
                        np.int64
                    )
                )
            )
        ]

    hashed = materialize(
        with_computed_columns(
            labelled, F.col("text"), hash_texts, {"buckets": "array<bigint>"}
        ),
        scratch,
    )
    buckets = hashed.select("doc_id", "toxic", F.explode("buckets").alias("bucket"))
    min_id_counts = (
        buckets.groupBy("toxic", "bucket")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    return hashed.join(
        F.broadcast(min_id_counts.where(F.col("count") == minhash.bands)),
        "doc_id",
        "left_semi",
    )


def _count_forms(examples: DataFrame) -> DataFrame:
    """Compute the document frequency of each word `form` in the `toxic` and `clean` examples."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                words = Words.of(batch["text"][rows])
                labels = batch["toxic"][rows].to_numpy()
                form_doc_pairs = np.sort(
                    words.numbers.values.astype(np.int64) << 32 | words.numbers.owners
                )
                unique = form_doc_pairs[np.diff(form_doc_pairs, prepend=-1) != 0]
                counts = np.bincount(
                    2 * (unique >> 32) + labels[unique & 0xFFFFFFFF],
                    minlength=2 * len(words.forms),
                )
                yield pa.record_batch(
                    [words.forms, counts[1::2], counts[::2]], ["form", "toxic", "clean"]
                )

    partial = examples.select("text", "toxic").mapInArrow(
        count_batches, "form string, toxic bigint, clean bigint"
    )
    return partial.groupBy("form").agg(*_class_sums())


def _class_sums() -> list[Column]:
    return [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]


def _fit_lexicons(forms: DataFrame, max_terms: int) -> list[Lexicon]:
    """Fit the full lexicon and two leave-one-out variants, with each term's clean or toxic count reduced by one."""
    totals = np.array([total or 0 for total in forms.select(_class_sums()).first()])
    if not totals.all():
        return [Lexicon(pa.array([], pa.string()), np.empty(0), -SCORE_UNIT)] * len(
            LEAVE_ONE_OUT_VARIANTS
        )
    class_priors = totals / totals.sum()
    table = (
        _select_significant_terms(forms, float(class_priors[0]))
        .orderBy(F.desc("toxic"), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = table["term"].to_pylist()
    counts = np.column_stack([table["toxic"], table["clean"]])
    exclusive = _compute_exclusive_counts(terms, counts)
    is_redundant = _flag_redundant_stems(terms, counts[:, 0])
    background = min(
        float(_log_odds(totals - exclusive.sum(axis=0), class_priors)), -SCORE_UNIT
    )
    # Smooth stems that have nested terms with one pseudocount, split by the stem's overall class ratio.
    smoothing = (
        (exclusive < counts).any(axis=1, keepdims=True)
        * counts
        / counts.sum(axis=1, keepdims=True)
    )

    def build_lexicon(variant: str) -> Lexicon:
        log_odds = _log_odds(
            np.maximum(exclusive - LEAVE_ONE_OUT_VARIANTS[variant], 0) + smoothing,
            class_priors,
        )
        is_selected = (
            table[variant].to_numpy() & (log_odds >= MIN_LOG_ODDS) & ~is_redundant
        )
        return Lexicon(
            pa.array(terms, pa.string()).filter(is_selected),
            log_odds[is_selected],
            background,
        )

    return [build_lexicon(variant) for variant in LEAVE_ONE_OUT_VARIANTS]


def _select_significant_terms(forms: DataFrame, toxic_prior: float) -> DataFrame:
    """Select forms and stems whose toxic proportion exceeds `toxic_prior` by a likelihood-ratio test in any variant."""

    def is_significant(toxic: Column, clean: Column) -> Column:
        deviance = sum(
            F.when(
                observed > 0,
                2 * observed * F.log(F.try_divide(observed, prior * (toxic + clean))),
            ).otherwise(0)
            for observed, prior in ((toxic, toxic_prior), (clean, 1 - toxic_prior))
        )
        meets_min_odds = toxic / toxic_prior >= math.exp(MIN_LOG_ODDS) * clean / (
            1 - toxic_prior
        )
        return (meets_min_odds & (deviance >= MIN_Z_SCORE**2)).eqNullSafe(True)

    stems = [
        F.when(
            F.length("form") >= n, F.concat(F.left("form", F.lit(n)), F.lit(STEM_MARK))
        )
        for n in STEM_LENGTHS
    ]
    terms = (
        forms.withColumn("term", F.explode(F.array("form", *stems)))
        .dropna()
        .groupBy("term")
        .agg(*_class_sums())
    )
    tests = {
        name: is_significant(F.col("toxic") - held_out[0], F.col("clean") - held_out[1])
        for name, held_out in LEAVE_ONE_OUT_VARIANTS.items()
    }
    return terms.withColumns(tests).where(F.greatest(*tests))


def _find_nested_terms(terms: list[str]) -> Iterator[tuple[int, int]]:
    """Yield (term index, parent index) pairs, where the parent is the longest other stem that prefixes the term."""
    term_to_index = {term: index for index, term in enumerate(terms)}
    for index, term in enumerate(terms):
        stems = (term[:length] + STEM_MARK for length in reversed(STEM_LENGTHS))
        parent = next(
            (
                term_to_index[stem]
                for stem in stems
                if stem in term_to_index and stem != term
            ),
            None,
        )
        if parent is not None:
            yield index, parent


def _compute_exclusive_counts(terms: list[str], counts: np.ndarray) -> np.ndarray:
    """Return each term's counts minus those of its nested terms."""
    exclusive = counts.copy()
    for child, parent in _find_nested_terms(terms):
        exclusive[parent] -= counts[child]
    return exclusive


def _flag_redundant_stems(terms: list[str], toxic_counts: np.ndarray) -> np.ndarray:
    """Flag stems whose toxic count comes mostly from a single longer stem.

    For example, "wor-" is significant only because of "worthless", and including it would penalise "work".
    """
    is_redundant = np.zeros(len(terms), bool)
    for child, parent in _find_nested_terms(terms):
        is_redundant[parent] |= (
            terms[child].endswith(STEM_MARK)
            and 2 * toxic_counts[child] > toxic_counts[parent]
        )
    return is_redundant


def _log_odds(counts: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    """Return the posterior log-odds for (toxic, clean) counts."""
    return np.log(counts / class_priors + PRIOR_COUNT) @ [1, -1]


def _fit_background_model(clean: DataFrame) -> BackgroundModel:
    """Fit clean-text passages by maximum likelihood, adding one pseudo-passage with the theoretical mean score."""
    total = F.aggregate(
        "passages.log_odds", F.lit(0.0), lambda acc, log_odds: acc + log_odds
    )
    sums = clean.select(
        F.sum(F.size("passages")), F.sum(total), F.sum("n_words")
    ).first()
    n_passages, total_log_odds, n_words = (1 + (value or 0) for value in sums)
    return BackgroundModel(rate=n_passages / n_words, decay=n_passages / total_log_odds)


def _fit_calibration_curve(points: np.ndarray) -> tuple[float, float]:
    """Fit a logistic intercept and slope on ln(1 + evidence), using Newton's method with a weak ridge penalty."""
    evidence, toxic, weight, count = points.T
    design = np.column_stack([np.ones(len(points)), np.log1p(evidence)])
    weights = weight * count
    ridge = 0.1

    def loss(params: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * toxic) * (design @ params))
            + ridge * params @ params / 2
        )

    beta, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        fitted = (1 + np.tanh(design @ beta / 2)) / 2
        hessian = design.T * (
            weights * fitted * (1 - fitted)
        ) @ design + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (weights * (toxic - fitted)) - ridge * beta
        )
        while np.abs(step).max() > 1e-9 and loss(beta + step) >= loss(beta):
            step /= 2
        beta += step
    return float(beta[0]), float(beta[1])
