"""Cox proportional hazards model with Breslow's method for ties.

Risk sets are never materialized. The likelihood and its derivatives need only sums per follow-up day, so each iteration
runs two Spark aggregations, which collect one row per day and term, and one row per pair of terms.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.codesets import CodeSet
from morbiscope.models.features import RIDGE_PENALTY, build_ratio_table
from morbiscope.models.newton import (
    Loss,
    count_patterns,
    linear_predictor,
    minimise,
    outer_products,
)
from morbiscope.sources.workspace import materialize, scratch_folder


def hazard_ratios(entries: DataFrame, code_set: CodeSet) -> DataFrame:
    """Return mortality hazard ratios for age and each category, or no rows if there are no deaths."""
    beta = fit_hazards(entries, len(code_set.category_ids))
    return build_ratio_table(
        entries.sparkSession, ["age", *code_set.category_ids], beta, "hazard_ratio"
    )


def fit_hazards(
    entries: DataFrame, category_count: int, penalty: float = RIDGE_PENALTY
) -> np.ndarray | None:
    """Fit the age and category coefficients on the output of `add_follow_up`. Return None if there are no deaths."""
    with scratch_folder(entries.sparkSession, "hazards") as scratch:
        patterns = materialize(
            count_patterns(entries, F.col("died"), "day_number"), scratch
        )
        likelihood = _PartialLikelihood(patterns, slots=category_count + 2)
        return (
            minimise(likelihood.loss, np.full(category_count + 1, penalty))
            if likelihood.deaths.any()
            else None
        )


class _PartialLikelihood:
    """Cox partial likelihood. The model has no intercept; slot 0 is used only to sum the weights."""

    def __init__(self, patterns: DataFrame, slots: int):
        self.patterns = patterns
        self.slots = slots
        self.entry_count = patterns.agg(F.sum("entries")).first()[0]
        self.death_days, sums = self._sums_by_day(
            patterns.filter("events > 0"), F.col("events")
        )
        self.deaths = sums[:, 0]
        self.features_of_dead = sums[:, 1:].sum(axis=0)

    def loss(self, beta: np.ndarray) -> Loss:
        """Return the negative log partial likelihood per entry."""
        risk = F.col("entries") * F.exp(linear_predictor([0, *beta]))
        days, daily_sums = self._sums_by_day(self.patterns, risk)
        risk_set_sums = np.cumsum(daily_sums[::-1], axis=0)[::-1][
            np.searchsorted(days, self.death_days)
        ]
        total_risk = risk_set_sums[:, 0]
        mean_features = risk_set_sums[:, 1:] / risk_set_sums[:, :1]
        value = self.deaths @ np.log(total_risk) - self.features_of_dead @ beta
        if not np.isfinite(value):
            return Loss(value)

        hazard = np.bincount(
            np.searchsorted(days, self.death_days), self.deaths / total_risk, len(days)
        )
        # One row per distinct follow-up day, so this table is small enough to broadcast.
        by_day = pa.table({"day_number": days, "cumulative_hazard": np.cumsum(hazard)})
        with_hazard = self.patterns.join(
            F.broadcast(self.patterns.sparkSession.createDataFrame(by_day)),
            "day_number",
        )
        [moments] = outer_products(
            with_hazard, self.slots, risk * F.col("cumulative_hazard")
        )
        gradient = self.deaths @ mean_features - self.features_of_dead
        hessian = moments[1:, 1:] - (mean_features.T * self.deaths) @ mean_features
        return Loss(
            value / self.entry_count,
            gradient / self.entry_count,
            hessian / self.entry_count,
        )

    def _sums_by_day(
        self, patterns: DataFrame, weight: Column
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct days in ascending order and the weighted sum of each slot per day."""
        totals = (
            patterns.select("day_number", "terms", weight.alias("weight"))
            .select("day_number", "weight", F.inline("terms"))
            .groupBy("day_number", "slot")
            .agg(F.expr("sum(weight * value) AS total"))
            .toArrow()
        )
        days, day_indices = np.unique(
            totals["day_number"].to_numpy(), return_inverse=True
        )
        sums = np.zeros((len(days), self.slots))
        sums[day_indices, totals["slot"].to_numpy()] = totals["total"].to_numpy()
        return days, sums
