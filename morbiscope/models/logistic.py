"""Logistic regression on age and category flags. `entries` is the output of `build_entry_features`."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.codesets import CodeSet
from morbiscope.functions.vectors import dot
from morbiscope.models.features import RIDGE_PENALTY, build_ratio_table
from morbiscope.models.newton import (
    Loss,
    count_patterns,
    linear_predictor,
    minimise,
    outer_products,
)
from morbiscope.operators.cohorts import TREATED
from morbiscope.sources.workspace import materialize, scratch_folder

# A pattern's log loss and its first two derivatives with respect to the log-odds, written to avoid overflow.
LOG_LOSS = (
    "entries * (greatest(log_odds, 0) + log1p(exp(-abs(log_odds)))) - events * log_odds",
    "entries / (1 + exp(-log_odds)) - events",
    "entries / (2 + 2 * cosh(log_odds))",
)


def fit_logistic(
    entries: DataFrame,
    label: Column,
    category_count: int,
    penalty: float = RIDGE_PENALTY,
) -> np.ndarray | None:
    """Fit intercept, age and category coefficients for a boolean `label`. Return None if either class is missing."""
    penalties = np.array([0, *[penalty] * (category_count + 1)])
    with scratch_folder(entries.sparkSession, "logistic") as scratch:
        patterns = materialize(count_patterns(entries, label), scratch)
        entry_count, event_count = patterns.agg(
            F.sum("entries"), F.sum("events")
        ).first()
        if not event_count or event_count == entry_count:
            return None

        def compute_loss(beta: np.ndarray) -> Loss:
            predicted = patterns.withColumn("log_odds", linear_predictor(beta))
            loss_sums, gradient_sums, hessian_sums = outer_products(
                predicted, len(beta), *map(F.expr, LOG_LOSS)
            )
            return Loss(
                loss_sums[0, 0] / entry_count,
                gradient_sums[0] / entry_count,
                hessian_sums / entry_count,
            )

        return minimise(compute_loss, penalties)


def odds_ratios(entries: DataFrame, code_set: CodeSet) -> DataFrame:
    """Return odds ratios of `died` for the intercept, age and each category, or no rows if either class is missing."""
    beta = fit_logistic(entries, F.col("died"), len(code_set.category_ids))
    return build_ratio_table(
        entries.sparkSession,
        ["intercept", "age", *code_set.category_ids],
        beta,
        "odds_ratio",
    )


def propensities(arm_entries: DataFrame, code_set: CodeSet) -> DataFrame:
    """Return each entry's treatment `propensity` and untrimmed `inverse_weight`, or no rows if either arm is empty."""
    features = materialize(
        arm_entries.select("entry_id", "cohort_name", "age", "flags")
    )
    is_treated = F.col("cohort_name") == TREATED
    beta = fit_logistic(features, is_treated, len(code_set.category_ids))
    if beta is None:
        features, beta = features.limit(0), np.zeros(2)
    intercept, age_coef, *category_coefs = beta.tolist()
    log_odds = intercept + age_coef * F.col("age") + dot("flags", category_coefs)
    inverse_arm_odds = F.exp(F.when(is_treated, -1).otherwise(1) * log_odds)
    return features.withColumns(
        {
            "propensity": 1 / (1 + F.exp(-log_odds)),
            "inverse_weight": 1 + inverse_arm_odds,
        }
    )
