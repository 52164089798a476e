"""Outcomes of cohort entries after their index date.

`baseline` is the output of `cohorts.baseline`, with `get_death_dates` included in its person facts. Survival curves
and rank statistics are exact. They are computed from histograms, so their windows hold one row per day or per score.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from morbiscope.codesets import CodeSet
from morbiscope.functions.literals import literal_array
from morbiscope.functions.scores import Weights, score_band
from morbiscope.functions.vectors import explode_vector, score_flags
from morbiscope.operators.timelines import DAYS_PER_YEAR

DAYS_PER_THOUSAND_YEARS = 365_250.0


def get_death_dates(deaths: DataFrame) -> DataFrame:
    """Return the earliest reported `death_date` for each person."""
    return deaths.groupBy("person_id").agg(F.min("death_date").alias("death_date"))


def add_one_year_mortality(baseline: DataFrame) -> DataFrame:
    """Drop entries with a death before the index date and add a `died` flag for deaths within 365 days."""
    days_to_death = F.datediff("death_date", "index_date")
    alive_at_entry = baseline.filter(days_to_death.isNull() | (days_to_death >= 0))
    return alive_at_entry.withColumn(
        "died", (days_to_death <= DAYS_PER_YEAR).eqNullSafe(True)
    )


def add_follow_up(baseline: DataFrame) -> DataFrame:
    """Add `exit_date`, its `day_number` and a `died` event flag; drop entries that exit before their index date.

    The exit date is the earlier of the death date and the planned end of follow-up.
    """
    exit_date = F.least("follow_up_end_date", "death_date")
    with_follow_up = baseline.withColumns(
        {
            "exit_date": exit_date,
            "day_number": F.datediff(exit_date, "index_date"),
            "died": exit_date.eqNullSafe(F.col("death_date")),
        }
    )
    return with_follow_up.filter(F.col("day_number") >= 0)


def mortality(baseline: DataFrame, weights: Weights) -> DataFrame:
    """Compute one-year mortality per cohort and baseline score."""
    scored = add_one_year_mortality(baseline).withColumn(
        "baseline_score", score_flags("flags", weights)
    )
    counts = scored.groupBy("cohort_name", "baseline_score").agg(
        F.count("*").alias("entry_count"), F.count_if("died").alias("death_count")
    )
    return counts.withColumn("mortality", F.col("death_count") / F.col("entry_count"))


def estimate_survival_curves(baseline: DataFrame, weights: Weights) -> DataFrame:
    """Compute the Kaplan-Meier estimate per baseline score band, with one row for each day with a death."""
    scored = add_follow_up(baseline).withColumn("score", score_flags("flags", weights))
    daily_counts = scored.groupBy(
        score_band(F.col("score")).alias("score_band"), "day_number"
    ).agg(F.count("*").alias("exits"), F.count_if("died").alias("death_count"))
    band_window = Window.partitionBy("score_band")
    event_days = daily_counts.withColumn(
        "at_risk", F.sum("exits").over(band_window.orderBy(F.desc("day_number")))
    ).filter("death_count > 0")
    survival = F.product(1 - F.col("death_count") / F.col("at_risk")).over(
        band_window.orderBy("day_number")
    )
    return event_days.select(
        "score_band", "day_number", "at_risk", "death_count", survival.alias("survival")
    )


def compute_c_statistics(
    baseline: DataFrame, code_set: CodeSet, weight_columns: Sequence[str]
) -> DataFrame:
    """Compute the c-statistic per cohort and weight column: P(decedent score > survivor score), ties counting half."""
    scores = F.map_from_arrays(
        literal_array(weight_columns, "string"),
        F.array(
            *[
                score_flags("flags", code_set.weights(column))
                for column in weight_columns
            ]
        ),
    )
    histogram = (
        add_one_year_mortality(baseline)
        .select(
            "cohort_name", "died", F.explode(scores).alias("weight_column", "score")
        )
        .groupBy("cohort_name", "weight_column", "score")
        .agg(
            F.count_if("died").alias("deaths"),
            F.count_if(~F.col("died")).alias("survivors"),
        )
    )
    cumulative_window = Window.partitionBy("cohort_name", "weight_column").orderBy(
        "score"
    )
    ranked = histogram.withColumn(
        "outscored", F.sum("survivors").over(cumulative_window) - F.col("survivors") / 2
    )
    pair_count = F.sum("deaths").cast("double") * F.sum("survivors")
    return ranked.groupBy("cohort_name", "weight_column").agg(
        F.sum("deaths").alias("death_count"),
        F.sum("survivors").alias("survivor_count"),
        F.try_divide(F.sum(F.col("deaths") * F.col("outscored")), pair_count).alias(
            "c_statistic"
        ),
    )


def compute_incidence_rates(baseline: DataFrame, code_set: CodeSet) -> DataFrame:
    """Compute incident cases per 1,000 person-years at risk for each cohort and category.

    An entry is at risk for each category absent at baseline until onset or exit, inclusive of both endpoints.
    """
    per_category = (
        add_follow_up(baseline)
        .select(
            "cohort_name",
            "index_date",
            "day_number",
            explode_vector("onsets", code_set.category_ids, "onset"),
        )
        .withColumn("onset_day", F.datediff("onset", "index_date"))
    )
    at_risk = per_category.filter("onset_day IS NULL OR onset_day >= 0")
    totals = at_risk.groupBy("cohort_name", "category_id").agg(
        F.count("*").alias("entry_count"),
        F.count_if(F.col("onset_day") <= F.col("day_number")).alias("case_count"),
        F.sum(F.least("onset_day", "day_number") + 1).alias("days_at_risk"),
    )
    return totals.withColumn(
        "rate", DAYS_PER_THOUSAND_YEARS * F.col("case_count") / F.col("days_at_risk")
    )
