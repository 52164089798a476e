"""Newton's method for ridge-penalised models whose coefficients are reported directly.

With a few dozen terms, the full Hessian is one small aggregation and a few passes converge to the exact optimum.
L-BFGS needs dozens of passes and stalls on floating-point noise before reaching the same precision.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.functions.literals import literal_array

MAX_EVALUATIONS = 200
# Convergence is quadratic, so the remaining error is negligible once the step is this small.
STEP_TOLERANCE = 1e-5


class Loss(NamedTuple):
    """An unpenalised mean loss and its derivatives, which may be None if the value is not finite."""

    value: float
    gradient: np.ndarray | None = None
    hessian: np.ndarray | None = None


def minimise(
    loss_fn: Callable[[np.ndarray], Loss], penalties: np.ndarray
) -> np.ndarray:
    """Return the coefficients that minimise the loss with L2 `penalties`, using Newton's method with step halving."""
    beta = step = np.zeros(len(penalties))
    best_objective = np.inf
    for _ in range(MAX_EVALUATIONS):
        candidate = beta + step
        loss = loss_fn(candidate)
        objective = loss.value + penalties @ candidate**2
        if np.isfinite(objective) and objective <= best_objective:
            beta, best_objective = candidate, objective
            step = -np.linalg.solve(
                loss.hessian + np.diag(2 * penalties),
                loss.gradient + 2 * penalties * beta,
            )
        else:
            step = step / 2
        if np.abs(step).max() < STEP_TOLERANCE:
            return beta + step
    raise ArithmeticError(
        f"the model did not converge in {MAX_EVALUATIONS} evaluations"
    )


def count_patterns(entries: DataFrame, event: Column, *extra_keys: str) -> DataFrame:
    """Count `entries` and `events`, grouped by the features and `extra_keys`.

    Features are returned as a sparse vector in `terms`: slot 0 is the constant 1, slot 1 is age and the rest are flags.
    """
    values = F.concat(F.array(F.lit(1.0), "age"), F.col("flags").cast("array<double>"))
    terms = F.transform(
        values, lambda value, slot: F.struct(slot.alias("slot"), value.alias("value"))
    )
    non_zero = F.filter(terms, lambda term: term["value"] != 0)
    grouped = entries.groupBy(*extra_keys, "age", "flags")
    counts = grouped.agg(
        F.count("*").alias("entries"), F.count_if(event).alias("events")
    )
    return counts.select(*extra_keys, "entries", "events", non_zero.alias("terms"))


def linear_predictor(beta: Sequence[float]) -> Column:
    """Return the dot product of a pattern's terms and the coefficients `beta`, indexed by slot."""
    coefficients = literal_array(map(float, beta), "double")
    return F.aggregate(
        "terms",
        F.lit(0.0),
        lambda acc, term: acc + coefficients[term["slot"]] * term["value"],
    )


def outer_products(
    patterns: DataFrame, slot_count: int, *weights: Column
) -> list[np.ndarray]:
    """Return the weighted sum of the terms' outer products for each weight. Row 0 is the weighted sum of the terms."""
    weight_cols = [f"weight_{index}" for index in range(len(weights))]
    totals = (
        patterns.withColumns(dict(zip(weight_cols, weights, strict=True)))
        .select(*weight_cols, "terms", F.inline("terms").alias("i", "x"))
        .select(*weight_cols, "i", "x", F.inline("terms").alias("j", "y"))
        .groupBy("i", "j")
        .agg(*[F.expr(f"sum({name} * x * y) AS {name}") for name in weight_cols])
        .toArrow()
    )
    sums = np.zeros((len(weight_cols), slot_count, slot_count))
    sums[:, totals["i"].to_numpy(), totals["j"].to_numpy()] = [
        totals[name].to_numpy() for name in weight_cols
    ]
    return list(sums)
