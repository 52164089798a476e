"""Disease burden over time.

Hits are pre-aggregated to one row per person, category and date bucket before any window function runs, so a
person's rows in a window partition are bounded by the code set and the date range, not by their diagnosis count.
`hits` may be the result of `find_hit_dates`, except in functions that count diagnoses, which require `find_hits`.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morbiscope.errors import InputError
from morbiscope.functions.literals import literal_array
from morbiscope.functions.scores import Weights
from morbiscope.functions.vectors import (
    earliest_by_category,
    explode_vector,
    flags_before,
    is_wide,
    score_flags,
    map_to_vector,
)
from morbiscope.operators.scoring import assign_weights, sum_weights
from morbiscope.operators.skew import KeySalter

DAYS_PER_YEAR = 365


def get_first_hits(hits: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the onset (earliest hit start date) per person and category, as `first_date`."""
    return hits.groupBy("person_id", "category_id", *extra_keys).agg(
        F.min("condition_start_date").alias("first_date")
    )


def build_first_day_vectors(
    hits: DataFrame, category_ids: Collection[int], **date_exprs: str
) -> DataFrame:
    """Return one row per person, with a category vector of earliest dates for each SQL expression in `date_exprs`."""
    if not is_wide(category_ids):
        vectors = (
            earliest_by_category(expr, "date", category_ids).alias(name)
            for name, expr in date_exprs.items()
        )
        return hits.groupBy("person_id").agg(*vectors)
    min_dates = (F.min(F.expr(expr)).alias(name) for name, expr in date_exprs.items())
    maps = (
        F.map_from_entries(F.collect_list(F.struct("category_id", name))).alias(name)
        for name in date_exprs
    )
    persons = (
        hits.groupBy("person_id", "category_id")
        .agg(*min_dates)
        .groupBy("person_id")
        .agg(*maps)
    )
    return persons.withColumns(
        {name: map_to_vector(name, category_ids) for name in date_exprs}
    )


def build_onset_vectors(hits: DataFrame, category_ids: Collection[int]) -> DataFrame:
    """Return one row per person with `onsets`, a category vector of first hit dates."""
    return build_first_day_vectors(hits, category_ids, onsets="condition_start_date")


def score_before(
    df: DataFrame,
    cutoff_expr: str,
    hits: DataFrame,
    weights: Weights,
    output_column: str,
) -> DataFrame:
    """Add `output_column`, the person's score over the hits before the SQL date expression `cutoff_expr`.

    The join has no skew handling, so `df` must have a bounded number of rows per person; otherwise use `score_as_of`.
    """
    joined = df.join(build_onset_vectors(hits, weights), "person_id", "left")
    flagged = joined.withColumn("flags", flags_before("onsets", cutoff_expr, weights))
    return flagged.select(
        *df.columns, score_flags("flags", weights).alias(output_column)
    )


def build_disease_register(hits: DataFrame) -> DataFrame:
    """Return the first and last start date, diagnosis count and age at onset in days per person and category."""
    register = hits.groupBy("person_id", "category_id", "birth_date").agg(
        F.min("condition_start_date").alias("first_date"),
        F.max("condition_start_date").alias("last_date"),
        F.count_distinct("condition_occurrence_id").alias("diagnosis_count"),
    )
    return register.withColumn(
        "onset_age_days", F.datediff("first_date", "birth_date")
    ).drop("birth_date")


def build_score_periods(hits: DataFrame, weights: Weights) -> DataFrame:
    """Return the lifetime score as contiguous [`valid_from`, `valid_to`) periods; `valid_to` is null if current."""
    increments = sum_weights(
        get_first_hits(hits).repartition("person_id"), weights, "first_date"
    )
    person_window = Window.partitionBy("person_id").orderBy("first_date")
    return increments.select(
        "person_id",
        F.col("first_date").alias("valid_from"),
        F.lead("first_date").over(person_window).alias("valid_to"),
        F.sum("comorbidity_score").over(person_window).alias("comorbidity_score"),
    )


def compute_rolling_scores(
    monthly_categories: DataFrame, weights: Weights, months: int = 12
) -> DataFrame:
    """From distinct (person_id, category_id, hit_month): the score over each month and the `months - 1` before it.

    A hit carries its category forward only until the category's next hit, so no month gets a category twice.
    """
    next_hit = F.lead("hit_month").over(
        Window.partitionBy("person_id", "category_id").orderBy("hit_month")
    )
    months_covered = F.least(
        F.months_between(next_hit, "hit_month").cast("int"), F.lit(months)
    )
    forward_filled = (
        monthly_categories.repartition("person_id")
        .withColumn("reach", months_covered)
        .withColumn("months_later", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
        .withColumn("score_month", F.add_months("hit_month", "months_later"))
    )
    return sum_weights(forward_filled, weights, "score_month")


def _merge_hit_intervals(
    hits: DataFrame, end_date: Column, gap_days: int, **counts: Column
) -> DataFrame:
    """Merge hits per person and category into periods (first_date, last_date) more than `gap_days` apart.

    Hits that start in the same bucket of `gap_days + 1` calendar days always share a period, so they are
    pre-aggregated. Each of `counts` is an aggregate expression evaluated per bucket, then summed per period.
    """
    bucket = F.floor(F.unix_date("condition_start_date") / (gap_days + 1)).alias(
        "block"
    )
    buckets = hits.groupBy("person_id", "category_id", bucket).agg(
        F.min("condition_start_date").alias("first_date"),
        F.max(end_date).alias("last_date"),
        *[count.alias(name) for name, count in counts.items()],
    )
    window = Window.partitionBy("person_id", "category_id").orderBy("first_date")
    latest_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.repartition("person_id")
        .withColumn("follows_gap", F.datediff("first_date", latest_end) > gap_days)
        .withColumn("period", F.count_if("follows_gap").over(window))
        .groupBy("person_id", "category_id", "period")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *[F.sum(name).alias(name) for name in counts],
        )
        .drop("period")
    )


def build_episodes(hits: DataFrame, gap_days: int = 30) -> DataFrame:
    """Merge hits that overlap or lie within `gap_days` of each other into episodes.

    A hit whose end date is null or before its start date is treated as lasting one day.
    """
    end_date = F.greatest("condition_start_date", "condition_end_date")
    merged = _merge_hit_intervals(
        hits,
        end_date,
        gap_days,
        diagnosis_count=F.count_distinct("condition_occurrence_id"),
    )
    return merged.withColumnsRenamed(
        {"first_date": "episode_start", "last_date": "episode_end"}
    )


def score_as_of(
    events: DataFrame,
    date_column: str,
    hits: DataFrame,
    weights: Weights,
    lookbacks: Mapping[str, int | None],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a point-in-time score column to `events` for each entry of `lookbacks`, named by its key.

    A look-back of n covers the hits that start 1 to n days before the event; None covers all earlier hits. Instead of
    being joined to hits, events are unioned with score deltas and scored by a running sum per person in date order.
    Persons with very many events are salted, and their deltas are replicated to every salt. See `join_lookup`
    for `keys_from`.
    """
    if any(days is not None and days < 1 for days in lookbacks.values()):
        raise InputError("a look-back must be at least one day long")
    salter = KeySalter(events if keys_from is None else keys_from, "person_id")
    salted = salter.scatter(events, [date_column]).withColumns(
        {"_day": F.col(date_column), "_is_event": F.lit(True)}
    )
    deltas = salter.replicate(_compute_score_deltas(hits, weights, lookbacks))
    deltas_first_window = Window.partitionBy(*salter.columns).orderBy(
        "_day", F.asc_nulls_first("_is_event")
    )
    running_window = deltas_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.sum(F.zeroifnull(name)).over(running_window) for name in lookbacks
    }
    scored = salted.unionByName(deltas, allowMissingColumns=True).withColumns(
        running_totals
    )
    return scored.filter("_is_event").select(*events.columns, *lookbacks)


def _compute_score_deltas(
    hits: DataFrame, weights: Weights, lookbacks: Mapping[str, int | None]
) -> DataFrame:
    """Return each person's score deltas, effective on `_day`, with one column per look-back.

    A category's weight is added the day after a hit, unless an earlier hit is still within the look-back. It is
    subtracted when the hit expires, unless there is a later hit by then. Hits closer together than the shortest
    look-back are merged.
    """
    gap_days = min(filter(None, lookbacks.values()), default=DAYS_PER_YEAR)
    window = Window.partitionBy("person_id", "category_id").orderBy("first_date")
    periods = assign_weights(
        _merge_hit_intervals(hits, F.col("condition_start_date"), gap_days), weights
    ).withColumns(
        {
            "gap_before": F.datediff("first_date", F.lag("last_date").over(window)),
            "gap_after": F.datediff(F.lead("first_date").over(window), "last_date"),
        }
    )

    def get_weight_delta(gap_column: str, days: int | None) -> Column:
        return F.when(
            F.isnotnull(gap_column) if days is None else F.col(gap_column) <= days, 0
        ).otherwise(F.col("weight"))

    def build_delta(day: Column, amounts: Mapping[str, Column]) -> Column:
        return F.struct(
            day.alias("_day"),
            *[F.lit(amounts.get(name, 0)).alias(name) for name in lookbacks],
        )

    increments = {
        name: get_weight_delta("gap_before", days) for name, days in lookbacks.items()
    }
    decrements = [
        build_delta(
            F.date_add("last_date", days + 1),
            {name: -get_weight_delta("gap_after", days)},
        )
        for name, days in lookbacks.items()
        if days is not None
    ]
    deltas = periods.select(
        "person_id",
        F.inline(
            F.array(build_delta(F.date_add("first_date", 1), increments), *decrements)
        ),
    )
    return deltas.filter(sum(F.abs(name) for name in lookbacks) > 0)


def compute_progressions(hits: DataFrame, category_ids: Sequence[int]) -> DataFrame:
    """Count persons with a later onset of the second category, and the median days between onsets, per ordered pair.

    Pairs are generated from each person's onset vector, whose size is bounded by the code set. The median is exact
    and computed from a histogram of days, so group size is bounded by the date range.
    """
    pairs = (
        build_onset_vectors(hits, category_ids)
        .select("onsets", explode_vector("onsets", category_ids, "from_date"))
        .withColumnRenamed("category_id", "from_category")
        .select(
            "from_category",
            "from_date",
            explode_vector("onsets", category_ids, "to_date"),
        )
        .withColumnRenamed("category_id", "to_category")
        .filter(F.col("from_date") < F.col("to_date"))
    )
    histogram = pairs.groupBy(
        "from_category", "to_category", F.datediff("to_date", "from_date").alias("days")
    ).count()
    return histogram.groupBy("from_category", "to_category").agg(
        F.sum("count").alias("person_count"),
        F.percentile("days", 0.5, F.col("count")).alias("median_days"),
    )


def estimate_onset_age_quantiles(
    hits: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of age at onset in days per category, with a rank error of at most 0.1 percentage points."""
    fractions = [percentile / 100 for percentile in percentiles]
    ages = F.percentile_approx(
        F.datediff("first_date", "birth_date"), fractions, accuracy=1_000
    )
    summaries = (
        get_first_hits(hits, "birth_date")
        .groupBy("category_id")
        .agg(ages.alias("ages"))
    )
    age_by_percentile = F.map_from_arrays(literal_array(percentiles, "int"), "ages")
    return summaries.select(
        "category_id", F.explode(age_by_percentile).alias("percentile", "age_days")
    )
