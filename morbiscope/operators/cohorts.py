"""Cohort analysis at study entry: baseline categories, age adjustment, covariate balance and matching.

A *baseline* is a table of cohort entries, each enriched with the person's history before its `index_date`.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.codesets import CodeSet
from morbiscope.functions.dates import age_in_years, decade
from morbiscope.functions.scores import Weights, age_points
from morbiscope.functions.vectors import explode_vector, flags_before, score_flags
from morbiscope.operators.population import get_person_attributes
from morbiscope.operators.skew import KeySalter, join_lookup, add_row_number
from morbiscope.operators.timelines import (
    build_first_day_vectors,
    build_onset_vectors,
    score_as_of,
    score_before,
)

TREATED = "treated"
COMPARATOR = "comparator"


def baseline(
    entries: DataFrame, hits: DataFrame, code_set: CodeSet, *person_lookups: DataFrame
) -> DataFrame:
    """Add two category vectors to each entry: the person's `onsets`, and `flags` for onsets before `index_date`.

    Each table in `person_lookups` has one row per person and is left-joined, so unmatched persons get nulls.
    """
    enriched = entries
    salter = KeySalter(entries, "person_id")
    for lookup in (*person_lookups, build_onset_vectors(hits, code_set.category_ids)):
        enriched = join_lookup(
            enriched,
            lookup,
            "person_id",
            "left",
            keys_from=salter,
            spread_by=["index_date"],
        )
    return enriched.withColumn(
        "flags", flags_before("onsets", "index_date", code_set.category_ids)
    )


def filter_study_arms(entries: DataFrame) -> DataFrame:
    """Keep the entries in the treated and comparator cohorts."""
    return entries.filter(F.col("cohort_name").isin(TREATED, COMPARATOR))


def age_adjusted_scores(baseline_with_births: DataFrame, weights: Weights) -> DataFrame:
    """Add age points to the baseline score, keeping only entries with a birth date on or before `index_date`."""
    valid_entries = baseline_with_births.filter(
        F.col("birth_date") <= F.col("index_date")
    )
    with_age = valid_entries.withColumn("age", age_in_years("birth_date", "index_date"))
    adjusted_score = F.col("age_points") + score_flags("flags", weights)
    return with_age.withColumn("age_points", age_points(F.col("age"))).select(
        "entry_id", "age", "age_points", adjusted_score.alias("adjusted_score")
    )


def compare_lookbacks(
    entries: DataFrame, hits: DataFrame, weights: Weights, lookback_days: Iterable[int]
) -> DataFrame:
    """Compute the mean score, share of zero scores and share of baseline points per cohort and lookback window."""
    lookbacks = {str(days): days for days in lookback_days}
    scored = score_as_of(
        entries, "index_date", hits, weights, lookbacks | {"baseline_score": None}
    )
    unpivoted = scored.unpivot(
        ["cohort_name", "baseline_score"], list(lookbacks), "days", "score"
    )
    return unpivoted.groupBy(
        "cohort_name", F.col("days").cast("int").alias("lookback_days")
    ).agg(
        F.count("*").alias("entry_count"),
        F.avg("score").alias("mean_score"),
        F.avg((F.col("score") == 0).cast("int")).alias("zero_share"),
        F.try_divide(F.sum("score"), F.sum("baseline_score")).alias("captured_share"),
    )


def known_scores(entries: DataFrame, hits: DataFrame, weights: Weights) -> DataFrame:
    """Compute each entry's `baseline_score`, and a `known_score` limited to hits also recorded before `index_date`."""
    known_date_sql = "IF(recorded_at IS NULL, NULL, greatest(condition_start_date, CAST(recorded_at AS date)))"
    first_dates = build_first_day_vectors(
        hits, weights, baseline="condition_start_date", known=known_date_sql
    )
    vector_columns = ("baseline", "known")
    joined = join_lookup(
        entries, first_dates, "person_id", "left", spread_by=["index_date"]
    )
    flagged = joined.withColumns(
        {name: flags_before(name, "index_date", weights) for name in vector_columns}
    )
    return flagged.select(
        "entry_id",
        *[score_flags(name, weights).alias(f"{name}_score") for name in vector_columns],
    )


def compute_covariate_balance(
    arms_baseline: DataFrame, code_set: CodeSet, entry_weight: Column | None = None
) -> DataFrame:
    """Compute each category's baseline prevalence in both arms and the standardized difference between them.

    If `entry_weight` is given, such as an inverse-probability weight, the prevalences are weighted.
    """
    total_weight = F.count("*") if entry_weight is None else F.sum(entry_weight)
    profiles = arms_baseline.groupBy("cohort_name", "flags").agg(
        total_weight.alias("amount")
    )

    def compute_prevalence(cohort: str) -> Column:
        cohort_weight = F.when(F.col("cohort_name") == cohort, F.col("amount"))
        return F.sum(cohort_weight * F.col("flag")) / F.sum(cohort_weight)

    shares = (
        profiles.select("*", explode_vector("flags", code_set.category_ids, "flag"))
        .groupBy("category_id")
        .agg(
            compute_prevalence(TREATED).alias("treated_share"),
            compute_prevalence(COMPARATOR).alias("comparator_share"),
        )
    )
    p = F.col("treated_share")
    q = F.col("comparator_share")
    difference = F.try_divide(p - q, F.sqrt((p * (1 - p) + q * (1 - q)) / 2))
    all_categories = code_set.to_table(arms_baseline.sparkSession).select("category_id")
    return all_categories.join(shares, "category_id", "left").withColumn(
        "standardized_difference", difference
    )


def match_comparators(
    entries: DataFrame, persons: DataFrame, hits: DataFrame, weights: Weights
) -> DataFrame:
    """Match treated and comparator entries 1:1 within strata of gender, birth decade and baseline score.

    Only each known person's first entry into either arm is used. Within a stratum, each arm is ordered by index date
    and entry id, then paired by row number, which avoids generating candidate pairs. Unmatched treated entries have
    a null `comparator_entry_id`.
    """
    first_entry = F.min(F.struct("index_date", "entry_id", "cohort_name")).alias(
        "first"
    )
    candidates = (
        filter_study_arms(entries)
        .groupBy("person_id")
        .agg(first_entry)
        .join(
            get_person_attributes(persons, "gender_concept_id", "year_of_birth"),
            "person_id",
        )
        .select(
            "person_id",
            "first.*",
            "gender_concept_id",
            decade(F.col("year_of_birth")).alias("birth_decade"),
        )
    )
    scored = score_before(
        candidates, "index_date", hits, weights, "baseline_score"
    ).drop("person_id")
    stratum_keys = ["gender_concept_id", "birth_decade", "baseline_score"]
    ranked = add_row_number(
        scored, [*stratum_keys, "cohort_name"], ["index_date", "entry_id"], "place"
    )

    def get_entry_id(cohort: str) -> Column:
        return F.max(F.when(F.col("cohort_name") == cohort, F.col("entry_id")))

    pairs = ranked.groupBy(*stratum_keys, "place").agg(
        get_entry_id(TREATED).alias("treated_entry_id"),
        get_entry_id(COMPARATOR).alias("comparator_entry_id"),
    )
    treated = pairs.filter(F.isnotnull("treated_entry_id"))
    return treated.select("treated_entry_id", "comparator_entry_id", "baseline_score")
