"""Streaming jobs that incrementally maintain a stored table.

Each job processes the available input, stops and returns its table. When rerun with the same `output_dir`, it resumes
from its checkpoint and reads only new files. Birth dates are snapshotted on the first run, and resuming with a
different code set raises an error. To run a job continuously, see `StreamingJob.start`.
"""

from pyspark.sql import DataFrame, SparkSession

from morbiscope.codesets import CodeSet
from morbiscope.incremental.corrections import CorrectedScores
from morbiscope.incremental.links import LinkedScores
from morbiscope.operators.eligibility import get_birth_dates
from morbiscope.operators.hits import find_hits
from morbiscope.sources import pinned
from morbiscope.sources.tables import Tables
from morbiscope.sources.workspace import resolve_output_folder
from morbiscope.streaming import aggregations
from morbiscope.streaming.arrivals import read_table_stream
from morbiscope.streaming.job import MaintenanceJob


def stream_lifetime_scores(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update each patient's lifetime score as diagnoses arrive.

    One row per patient with a hit: person_id, comorbidity_score.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream")
    return aggregations.build_lifetime_scores_job(
        *_read_scoring_inputs(tables, folder), folder
    ).catch_up()


def stream_high_score_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: int = 5,
) -> DataFrame:
    """Maintain one alert for each patient whose score over recorded diagnoses has reached `threshold`.

    One row per alerted patient: person_id, reached_at, score_reached.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream")
    hits = _read_hit_stream(tables, folder)
    return aggregations.build_high_score_alerts_job(
        hits, tables.code_set.weights(), folder, threshold
    ).catch_up()


def stream_daily_category_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count diagnoses by recorded date and category, handling late-arriving and duplicate rows.

    One row per day and category with a hit: recorded_date, category_id, diagnosis_count.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream")
    return aggregations.build_daily_category_counts_job(
        _read_hit_stream(tables, folder), folder
    ).catch_up()


def stream_visit_scores(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join the visit and diagnosis streams and score each visit on its own diagnoses.

    One row per visit with a hit recorded within 30 days: visit_occurrence_id, person_id, comorbidity_score.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream")
    hits = _read_hit_stream(tables, folder)
    visits = read_table_stream(tables, "visits", folder)
    return aggregations.visit_scores(
        hits, visits, tables.code_set.weights(), folder
    ).catch_up()


def stream_score_corrections(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update scores from a change feed of corrections and deletions, which can lower or remove a score.

    One row per patient who still has a hit: person_id, comorbidity_score.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream")
    state = CorrectedScores(tables, folder, "corrected_scores")
    return MaintenanceJob(
        read_table_stream(tables, "diagnosis_changes", folder), state
    ).catch_up()


def stream_linked_scores(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update the scores of linked patient records from separate link and diagnosis streams.

    A link merges two groups of records, including diagnoses that arrive before and after the link.

    One row per patient record: person_id, master_person_id, record_count, comorbidity_score.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream")
    state = LinkedScores(tables, folder)
    events = state.events(
        read_table_stream(tables, "person_links", folder),
        read_table_stream(tables, "diagnoses", folder),
    )
    return MaintenanceJob(events, state).catch_up()


def _read_scoring_inputs(
    tables: Tables, folder: str
) -> tuple[DataFrame, DataFrame, CodeSet]:
    code_set = pinned.code_set(tables, folder)
    birth_dates = pinned.table(get_birth_dates(tables.persons), f"{folder}/births")
    return read_table_stream(tables, "diagnoses", folder), birth_dates, code_set


def _read_hit_stream(tables: Tables, folder: str) -> DataFrame:
    return find_hits(*_read_scoring_inputs(tables, folder), keys_from=tables.diagnoses)
