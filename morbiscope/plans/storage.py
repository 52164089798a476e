"""Jobs that write results to tables and exports.

Each job writes to `output_dir` and returns the rows as read back. Without `output_dir`, a catalog table uses a fixed
warehouse location, and any other result goes to a new shared directory.
Jobs are idempotent: rerunning with the same `output_dir` completes an interrupted run without creating duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morbiscope.codesets import DATABASE_RULES, Rules
from morbiscope.errors import InputError
from morbiscope.functions.dates import DateLike, outside_years
from morbiscope.incremental.corrections import CorrectedScores
from morbiscope.incremental.merges import MergedScores
from morbiscope.incremental.state import MaintainedScores
from morbiscope.operators import changes, scoring
from morbiscope.operators.hits import person_categories
from morbiscope.plans.scores import score_lifetime
from morbiscope.sources import exports
from morbiscope.sources.schemas import DIAGNOSIS_VALUE_COLUMNS, SCORE_COLUMNS
from morbiscope.sources.tables import Tables
from morbiscope.sources.upsert_table import UpsertTable
from morbiscope.sources.workspace import (
    materialize,
    resolve_output_folder,
    scratch_folder,
)
from morbiscope.sources.yearly_table import YearlyScoreTable


def score_table_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    table_name: str = "comorbidity_scores",
    output_dir: str | None = None,
    since: DateLike | None = None,
    until: DateLike | None = None,
    rules: Rules = DATABASE_RULES,
) -> DataFrame:
    """Overwrite a catalog table with all patient scores, using the database rules by default.

    One row per patient with a hit: person_id, comorbidity_score.
    """
    scores = score_lifetime(spark, data_dir, since=since, until=until, rules=rules)
    return exports.write_catalog_table(scores, table_name, output_dir)


def score_database_date_window(
    spark: SparkSession,
    data_dir: str,
    *,
    table_name: str = "window_comorbidity_scores",
    output_dir: str | None = None,
    since: DateLike | None = "2015-01-03",
    until: DateLike | None = "2016-01-03",
) -> DataFrame:
    """Overwrite a catalog table with scores under the database rules, from `since` (inclusive) to `until` (exclusive).

    One row per patient with a hit in the window: person_id, comorbidity_score.
    """
    return score_table_rebuild(
        spark,
        data_dir,
        table_name=table_name,
        output_dir=output_dir,
        since=since,
        until=until,
    )


def score_from_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    diagnosis_table: str | None = None,
    person_table: str | None = None,
    code_set_table: str | None = None,
    score_table: str = "catalog_comorbidity_scores",
    output_dir: str | None = None,
    since: DateLike | None = None,
    until: DateLike | None = None,
) -> DataFrame:
    """Score patients from the named catalog tables or views, and write the scores to a catalog table.

    Any input without a table name is first registered from `data_dir`.

    One row per patient with a hit: person_id, comorbidity_score.
    """
    tables = Tables(spark, data_dir)
    table_overrides = {
        "diagnoses": diagnosis_table,
        "persons": person_table,
        "code_set": code_set_table,
    }
    table_names = {
        name: table or tables.register(name, as_view=name == "diagnoses")
        for name, table in table_overrides.items()
    }
    if exports.full_name(spark, score_table) in [
        exports.full_name(spark, table) for table in table_names.values()
    ]:
        raise InputError(f"the score table {score_table} is one of the inputs")
    scores = scoring.score(
        *Tables(spark, data_dir, table_names).scoring_inputs, since=since, until=until
    )
    return exports.write_catalog_table(scores, score_table, output_dir)


def score_csv_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export all patient scores as CSV files sorted by `person_id`, overwriting any previous export.

    One row per exported line: person_id, comorbidity_score, line_position.
    """
    csv_dir = f"{resolve_output_folder(spark, output_dir, 'export')}/scores_csv"
    exports.write_csv(score_lifetime(spark, data_dir), csv_dir, order_by="person_id")
    return exports.read_csv_in_order(spark, csv_dir, SCORE_COLUMNS)


def score_yearly_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    redo_years: Sequence[int] = (),
    years_per_commit: int = 50,
) -> DataFrame:
    """Backfill a table of scores per calendar year, writing only the years that are missing or in `redo_years`.

    The missing years are scored in one pass over the diagnoses, then written and committed in batches.

    One row per patient and year with a hit: person_id, score_year, comorbidity_score.
    """
    diagnoses, persons, code_set = Tables(spark, data_dir).scoring_inputs
    table = YearlyScoreTable(
        spark, resolve_output_folder(spark, output_dir, "backfill")
    )
    if redo_years:
        table.reopen(redo_years)
    start_date = F.col("condition_start_date")
    pending_diagnoses = diagnoses.filter(
        outside_years(start_date, table.complete_years())
    )
    categories = person_categories(
        pending_diagnoses,
        persons,
        code_set,
        by=[F.year(start_date).alias("score_year")],
    )
    with scratch_folder(spark, "yearly-scores") as scratch_dir:
        scores = materialize(
            scoring.sum_weights(categories, code_set.weights(), "score_year"),
            scratch_dir,
        )
        years = sorted(
            row.score_year for row in scores.select("score_year").distinct().collect()
        )
        for offset in range(0, len(years), years_per_commit):
            table.write_years(scores, years[offset : offset + years_per_commit])
    return table.read()


def diagnoses_merge_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed of inserts, updates and deletes into a stored copy of the diagnoses.

    The first run stores a snapshot of the diagnoses. Every run then writes only the diagnoses that the feed changes;
    the feed holds all changes since the snapshot was taken.

    One row per diagnosis after the merge: condition_occurrence_id, person_id, condition_type_concept_id,
    condition_start_date, condition_end_date, condition_source_value, condition_source_concept_vocabulary_id.
    """
    tables = Tables(spark, data_dir)
    columns = {changes.DIAGNOSIS_ID: "bigint", **DIAGNOSIS_VALUE_COLUMNS}
    target_dir = resolve_output_folder(spark, output_dir, "merge")
    target_table = UpsertTable(
        spark, f"{target_dir}/merged_diagnoses", columns, [changes.DIAGNOSIS_ID]
    )
    if not target_table.exists():
        target_table.replace(tables.diagnoses.select(*columns).distinct())
    target_table.merge(
        changes.last_changes(tables.read("diagnosis_changes")),
        delete_when=changes.is_deletion(),
    )
    return target_table.read()


def score_incremental_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update a stored score table from diagnosis changes, rescoring only the affected patients.

    The first run stores the scores and their supporting state; later runs never read the source diagnoses. A feed may
    hold only new changes or replay earlier ones. The result compares the stored scores before and after this update.

    One row per patient scored before or after: person_id, old_score, new_score, action.
    """
    tables = Tables(spark, data_dir)
    state = CorrectedScores(
        tables, resolve_output_folder(spark, output_dir, "upsert"), "updated_scores"
    )
    return _apply_change_feed(state, tables.read("diagnosis_changes"))


def score_after_person_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update a stored score table after birth date corrections and record merges, rescoring only affected patients.

    A merged record's diagnoses are reassigned to the surviving record, and only the survivor's birth date is used.
    Runs and change feeds behave as in `score_incremental_upsert`.

    One row per patient scored before or after: person_id, survivor_id, old_score, new_score.
    """
    tables = Tables(spark, data_dir)
    state = MergedScores(tables, resolve_output_folder(spark, output_dir, "merges"))
    score_diff = _apply_change_feed(state, tables.read("person_changes"))
    return state.with_survivor(score_diff).select(
        "person_id", "survivor_id", "old_score", "new_score"
    )


def _apply_change_feed(state: MaintainedScores, change_feed: DataFrame) -> DataFrame:
    state.initialise()
    old_scores = state.scores.read()
    state.apply_feed(change_feed)
    return changes.diff_scores(old_scores, state.scores.read())
