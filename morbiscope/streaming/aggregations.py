"""Streaming aggregations over new diagnoses.

`hits` is the output of `find_hits` on a stream; `folder` holds the target table and its checkpoint.
The jobs use no watermark, because a diagnosis can be entered years late and must still be counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.codesets import CodeSet
from morbiscope.functions.literals import literal_array
from morbiscope.functions.scores import Weights, score_categories
from morbiscope.functions.vectors import (
    earliest_by_category,
    flags_since,
    latest_by_category,
    score_flags,
)
from morbiscope.operators.eligibility import get_birth_dates
from morbiscope.operators.hits import find_candidate_hits
from morbiscope.sources.schemas import SCORE_COLUMNS
from morbiscope.sources.upsert_table import UpsertTable
from morbiscope.streaming.job import StreamingJob

ALERT_COLUMNS = {
    "person_id": "bigint",
    "reached_at": "timestamp_ntz",
    "score_reached": "bigint",
}
DAILY_COUNT_COLUMNS = {
    "recorded_date": "date",
    "category_id": "bigint",
    "diagnosis_count": "bigint",
}
VISIT_SCORE_COLUMNS = {"visit_occurrence_id": "bigint", **SCORE_COLUMNS}


def build_lifetime_scores_job(
    diagnoses: DataFrame, persons: DataFrame, code_set: CodeSet, folder: str
) -> StreamingJob:
    """Build a job that maintains each person's lifetime score from a stream of diagnoses.

    The state is the latest start date per person and category. That is enough to apply the birth date filter, so the
    person table is joined to one row per updated person instead of to every diagnosis.
    """
    latest_start_dates = latest_by_category(
        "condition_start_date", "date", code_set.category_ids
    )
    scores = (
        find_candidate_hits(diagnoses, code_set)
        .groupBy("person_id")
        .agg(latest_start_dates.alias("latest"))
        .join(get_birth_dates(persons), "person_id")
        .withColumn("flags", flags_since("latest", "birth_date", code_set.category_ids))
        .filter(F.array_contains("flags", 1))
        .withColumn("comorbidity_score", score_flags("flags", code_set.weights()))
    )
    return StreamingJob(
        scores,
        UpsertTable(
            scores.sparkSession, f"{folder}/scores", SCORE_COLUMNS, ["person_id"]
        ),
    )


def build_high_score_alerts_job(
    hits: DataFrame, weights: Weights, folder: str, threshold: int = 5
) -> StreamingJob:
    """Build a job that maintains one alert per person: when their score first reached `threshold`, and that score.

    The state is the earliest `recorded_at` per person and category. The alert is recomputed from it whenever the
    person has a hit, so a late-arriving row backdates the alert instead of raising a second one.
    """
    earliest_times = earliest_by_category("recorded_at", "timestamp_ntz", weights)
    times_with_weights = F.arrays_zip(
        earliest_times, literal_array(weights.values(), "int")
    )
    first_hits = times_with_weights.cast("array<struct<at timestamp_ntz, weight int>>")
    first_hits_by_person = (
        hits.filter(F.isnotnull("recorded_at"))
        .groupBy("person_id")
        .agg(F.filter(first_hits, lambda hit: hit["at"].isNotNull()).alias("firsts"))
    )

    def sum_weights(hit_array: Column) -> Column:
        return F.aggregate(
            hit_array, F.lit(0).cast("bigint"), lambda acc, hit: acc + hit["weight"]
        )

    def score_as_of(time: Column) -> Column:
        return sum_weights(F.filter("firsts", lambda hit: hit["at"] <= time))

    # With negative weights a late row can retract an alert, so emit every person who could ever have had one.
    can_reach_threshold = (
        sum_weights(F.filter("firsts", lambda hit: hit["weight"] > 0)) >= threshold
    )
    alerts = (
        first_hits_by_person.filter(can_reach_threshold)
        .withColumn(
            "reached_at",
            F.array_min(
                F.filter("firsts.at", lambda time: score_as_of(time) >= threshold)
            ),
        )
        .withColumn("score_reached", score_as_of(F.col("reached_at")))
    )
    table = UpsertTable(
        hits.sparkSession, f"{folder}/alerts", ALERT_COLUMNS, ["person_id"]
    )
    return StreamingJob(alerts, table, delete_when=F.isnull("reached_at"))


def build_daily_category_counts_job(hits: DataFrame, folder: str) -> StreamingJob:
    """Build a job that maintains the count of distinct diagnoses per recorded date and category.

    The state tracks the first and last batch of each diagnosis, and only those first seen in the current batch are
    added to the stored counts. Unlike `dropDuplicates`, an aggregation deduplicates before the shuffle, so a heavily
    duplicated row causes no skew. In a stream, `current_timestamp` is the batch timestamp, even on replay.
    """
    keys = ["recorded_date", "category_id"]
    new_diagnoses = (
        hits.filter(F.isnotnull("recorded_at"))
        .withColumns(
            {
                "recorded_date": F.col("recorded_at").cast("date"),
                "batch_time": F.current_timestamp(),
            }
        )
        .groupBy("condition_occurrence_id", *keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
    return _IncrementalCountJob(
        new_diagnoses,
        UpsertTable(
            hits.sparkSession, f"{folder}/daily_counts", DAILY_COUNT_COLUMNS, keys
        ),
    )


class _IncrementalCountJob(StreamingJob):
    """Increments the stored `diagnosis_count` by each batch's row count per key."""

    def apply(self, batch_df: DataFrame, version: int) -> None:
        counts = (
            batch_df.groupBy(self.table.keys)
            .count()
            .join(self.table.read(), self.table.keys, "left")
        )
        super().apply(
            counts.withColumn(
                "diagnosis_count", F.zeroifnull("diagnosis_count") + F.col("count")
            ),
            version,
        )


def visit_scores(
    hits: DataFrame,
    visits: DataFrame,
    weights: Weights,
    folder: str,
    within_days: int = 30,
) -> StreamingJob:
    """Build a job that scores each visit from its hits recorded 0 to `within_days` days after the visit start.

    The two streams are unioned and aggregated per visit instead of using a stream-stream join. Either side may arrive
    first, duplicates are removed before the shuffle instead of fanning out, and the state is one row per visit with
    at most one element per category and recorded date.
    """
    keys = ["visit_occurrence_id", "person_id"]
    hit_struct = F.struct(
        "category_id", F.col("recorded_at").cast("date").alias("recorded_date")
    )
    visit_hits = hits.dropna(subset=["visit_occurrence_id", "recorded_at"]).select(
        *keys, hit_struct.alias("mention")
    )
    hits_by_visit = (
        visit_hits.unionByName(
            visits.select(*keys, "visit_start_date"), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(
            F.min("visit_start_date").alias("began"),
            F.collect_set("mention").alias("mentions"),
        )
    )
    hits_in_window = F.filter(
        "mentions",
        lambda hit: F.datediff(hit["recorded_date"], "began").between(0, within_days),
    )
    scores = (
        hits_by_visit.withColumn(
            "category_ids", F.array_distinct(hits_in_window["category_id"])
        )
        .filter(F.size("category_ids") > 0)
        .withColumn("comorbidity_score", score_categories("category_ids", weights))
    )
    table = UpsertTable(
        hits.sparkSession,
        f"{folder}/visit_scores",
        VISIT_SCORE_COLUMNS,
        ["visit_occurrence_id"],
    )
    return StreamingJob(scores, table)
