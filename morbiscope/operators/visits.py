"""Scores and rates that involve visits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morbiscope.codesets import CodeSet
from morbiscope.functions.dates import decade
from morbiscope.functions.scores import Weights, score_categories, get_category_weight
from morbiscope.operators.matching import match_categories_with_guard
from morbiscope.operators.skew import join_lookup
from morbiscope.operators.timelines import score_as_of, score_before

# OMOP concept ID for an inpatient visit.
INPATIENT = 9201


def filter_inpatient_visits(visits: DataFrame) -> DataFrame:
    return visits.filter(F.col("visit_concept_id") == INPATIENT)


def score_code_lists(
    df: DataFrame, code_set: CodeSet, *, key: str, codes: str, vocabulary: str
) -> DataFrame:
    """Score an array column of raw codes, returning one row per `key` with the retained `prefixes` and the score.

    Only matching codes are shuffled. A key with no matches gets an empty list and a score of 0.
    """
    exploded_codes = df.select(
        key, F.explode(codes).alias("code"), F.col(vocabulary).alias("vocabulary")
    )
    matched = (
        match_categories_with_guard(exploded_codes, code_set)
        .groupBy(key)
        .agg(
            F.collect_set("prefix").alias("prefixes"),
            F.collect_set("category_id").alias("category_ids"),
        )
    )
    joined = df.select(key).distinct().join(matched, key, "left")
    return joined.select(
        key,
        F.coalesce(F.sort_array("prefixes"), F.array()).alias("prefixes"),
        score_categories("category_ids", code_set.weights()).alias("comorbidity_score"),
    )


def score_confirmed(
    hits: DataFrame, visits: DataFrame, weights: Weights, min_gap_days: int = 30
) -> DataFrame:
    """Score only the categories diagnosed during an inpatient stay, or twice more than `min_gap_days` apart."""
    per_visit = hits.groupBy("person_id", "visit_occurrence_id", "category_id").agg(
        F.min("condition_start_date").alias("first_date"),
        F.max("condition_start_date").alias("last_date"),
    )
    stays = (
        filter_inpatient_visits(visits)
        .select("person_id", "visit_occurrence_id")
        .distinct()
    )
    is_repeated = F.datediff(F.max("last_date"), F.min("first_date")) > min_gap_days
    categories = (
        per_visit.join(
            stays.withColumn("in_hospital", F.lit(True)),
            ["person_id", "visit_occurrence_id"],
            "left",
        )
        .groupBy("person_id", "category_id")
        .agg((is_repeated | (F.count("in_hospital") > 0)).alias("confirmed"))
    )
    return categories.groupBy("person_id").agg(
        F.sum(
            F.when(
                F.col("confirmed"), get_category_weight("category_id", weights)
            ).otherwise(0)
        ).alias("comorbidity_score"),
        F.count_if(~F.col("confirmed")).alias("unconfirmed_count"),
    )


def compute_case_mix(visits: DataFrame, hits: DataFrame, weights: Weights) -> DataFrame:
    """Compute the person count and the mean, median and 90th percentile of year-end scores per site and year.

    The percentiles are exact and computed from a histogram of scores.
    """
    year_start = F.trunc("visit_start_date", "year").alias("year_start")
    site_year_persons = visits.select(
        "care_site_id", year_start, "person_id"
    ).distinct()
    histogram = (
        score_before(
            site_year_persons, "add_months(year_start, 12)", hits, weights, "score"
        )
        .groupBy("care_site_id", F.year("year_start").alias("visit_year"), "score")
        .agg(F.count("*").alias("persons"))
    )
    window = Window.partitionBy("care_site_id", "visit_year")
    cumulative = histogram.withColumns(
        {
            "at_or_below": F.sum("persons").over(window.orderBy("score")),
            "total": F.sum("persons").over(window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("at_or_below") * 100 >= F.col("total") * percent, F.col("score")
            )
        )

    return cumulative.groupBy("care_site_id", "visit_year").agg(
        F.sum("persons").alias("person_count"),
        (F.sum(F.col("score") * F.col("persons")) / F.sum("persons")).alias(
            "mean_score"
        ),
        compute_percentile(50).alias("median_score"),
        compute_percentile(90).alias("p90_score"),
    )


def compute_readmission_rates(
    visits: DataFrame, hits: DataFrame, weights: Weights, within_days: int = 30
) -> DataFrame:
    """Count completed stays, and those followed by an admission 1 to `within_days` days later, per discharge score.

    To avoid a self-join, stays are aggregated per person and day, and a forward range window detects readmissions.
    """
    admission = F.struct(
        F.col("visit_start_date").alias("day"),
        F.lit(None).cast("bigint").alias("discharged_stay"),
    )
    discharge = F.struct(
        F.col("visit_end_date").alias("day"),
        F.col("visit_occurrence_id").alias("discharged_stay"),
    )
    is_completed = F.col("visit_end_date") >= F.col("visit_start_date")
    events = F.when(is_completed, F.array(admission, discharge)).otherwise(
        F.array(admission)
    )
    per_day = (
        filter_inpatient_visits(visits)
        .select("person_id", F.inline(events))
        .groupBy("person_id", "day")
        .agg(
            F.count_distinct("discharged_stay").alias("stays"),
            F.some(F.isnull("discharged_stay")).alias("admitted"),
        )
    )
    follow_up_window = (
        Window.partitionBy("person_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1, within_days)
    )
    discharges = per_day.withColumn(
        "readmitted", F.max("admitted").over(follow_up_window)
    ).filter(F.col("stays") > 0)
    counts = (
        score_before(discharges, "date_add(day, 1)", hits, weights, "discharge_score")
        .groupBy("discharge_score")
        .agg(
            F.sum("stays").alias("stay_count"),
            F.sum(F.when(F.col("readmitted"), F.col("stays")).otherwise(0)).alias(
                "readmitted_count"
            ),
        )
    )
    return counts.withColumn(
        "readmission_rate", F.col("readmitted_count") / F.col("stay_count")
    )


def compute_adjusted_mortality(
    visits: DataFrame,
    persons: DataFrame,
    hits: DataFrame,
    weights: Weights,
    within_days: int = 30,
) -> DataFrame:
    """Compute each site's stay count and its observed and expected deaths within `within_days` of admission.

    `persons` has one row per known person, with `year_of_birth` and `death_date`. Case mix is adjusted by indirect
    standardisation: a stay's expected mortality is the rate across all sites for its prior score and decade of age.
    """
    admissions = filter_inpatient_visits(visits)
    stays = admissions.select(
        "visit_occurrence_id", "person_id", "visit_start_date", "care_site_id"
    ).distinct()
    scored = score_as_of(
        stays, "visit_start_date", hits, weights, {"prior_score": None}
    )
    enriched = join_lookup(
        scored,
        persons,
        "person_id",
        keys_from=admissions,
        spread_by=["visit_occurrence_id"],
    )
    days_to_death = F.datediff("death_date", "visit_start_date")
    age_group = decade(
        F.year("visit_start_date") - F.col("year_of_birth").cast("bigint")
    ).alias("age_group")
    counts = (
        enriched.filter(days_to_death.isNull() | (days_to_death >= 0))
        .groupBy("care_site_id", "prior_score", age_group)
        .agg(
            F.count("*").alias("stays"),
            F.count_if(days_to_death <= within_days).alias("deaths"),
        )
    )
    stratum_window = Window.partitionBy("prior_score", "age_group")
    with_rates = counts.withColumn(
        "rate",
        F.sum("deaths").over(stratum_window) / F.sum("stays").over(stratum_window),
    )
    site_totals = with_rates.groupBy("care_site_id").agg(
        F.sum("stays").alias("stay_count"),
        F.sum("deaths").alias("observed_deaths"),
        F.sum(F.col("stays") * F.col("rate")).alias("expected_deaths"),
    )
    return site_totals.withColumn(
        "mortality_ratio", F.try_divide("observed_deaths", "expected_deaths")
    )
