"""Jobs that score patients."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from morbiscope.codesets import MAIN_RULES, Rules
from morbiscope.errors import require_columns
from morbiscope.functions.dates import DateLike
from morbiscope.functions.scores import score_code_array
from morbiscope.operators import scoring, study_sets, visits
from morbiscope.operators.concepts import attach_vocabulary, filter_icd10_concepts
from morbiscope.operators.eligibility import filter_date_window, filter_problem_list
from morbiscope.operators.hits import find_hits, matched_codes, person_categories
from morbiscope.sources.exports import write_csv
from morbiscope.sources.tables import Tables
from morbiscope.sources.workspace import materialize

log = logging.getLogger(__name__)


def score_lifetime(
    spark: SparkSession,
    data_dir: str,
    *,
    since: DateLike | None = None,
    until: DateLike | None = None,
    weight_column: str = "weight",
    rules: Rules = MAIN_RULES,
) -> DataFrame:
    """Score every patient's disease burden from the problem list, since birth unless date bounds are given.

    One row per patient with a hit: person_id, comorbidity_score.
    """
    inputs = Tables(spark, data_dir).scoring_inputs
    return scoring.score(
        *inputs, since=since, until=until, weight_column=weight_column, rules=rules
    )


def score_date_window(
    spark: SparkSession,
    data_dir: str,
    *,
    since: DateLike | None = "2015-01-03",
    until: DateLike | None = "2016-01-03",
) -> DataFrame:
    """Score every patient on the diagnoses that start between `since` (inclusive) and `until` (exclusive).

    Filters on the start date only: a condition that began earlier is excluded even if it is still active.

    One row per patient with a hit in the window: person_id, comorbidity_score.
    """
    return score_lifetime(spark, data_dir, since=since, until=until)


def score_published_code_set(
    spark: SparkSession,
    data_dir: str,
    *,
    since: DateLike | None = None,
    until: DateLike | None = None,
    weight_column: str = "weight",
    rules: Rules = MAIN_RULES,
) -> DataFrame:
    """Score every patient with the built-in 17-category code set, ignoring any code set in `data_dir`.

    One row per patient with a hit: person_id, comorbidity_score.
    """
    tables = Tables(spark, data_dir)
    return scoring.score(
        tables.diagnoses,
        tables.persons,
        since=since,
        until=until,
        weight_column=weight_column,
        rules=rules,
    )


def score_with_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    since: DateLike | None = None,
    until: DateLike | None = None,
    weight_column: str = "weight",
    export_dir: str | None = None,
) -> DataFrame:
    """Score each patient and list the matched code prefixes that explain the score.

    Logs how many codes matched and how many patients were scored. With `export_dir`, also writes the rows as CSV.

    One row per patient with a hit: person_id, codes, comorbidity_score.
    """
    diagnoses, persons, code_set = Tables(spark, data_dir).scoring_inputs
    code_matches = matched_codes(
        filter_date_window(diagnoses, since, until), persons, code_set
    )
    code_lists = scoring.collect_person_codes(
        code_matches, code_set, code_set.weights(weight_column)
    )
    is_scored = F.size("codes") > 0
    observation = Observation()
    observed = code_lists.observe(
        observation,
        F.sum("matched_count").alias("matched"),
        F.count_if(is_scored).alias("scored"),
    )
    scores = materialize(observed.filter(is_scored).drop("matched_count"))
    totals = [observation.get.get(name) or 0 for name in ("matched", "scored")]
    log.info(
        "%d distinct (person, prefix, vocabulary) matched; %d persons scored", *totals
    )
    if export_dir:
        write_csv(scores, f"{export_dir}/score_codes_csv", order_by="person_id")
    return scores


def score_stored_code_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    lists_dir: str | None = None,
    weight_column: str = "revised_weight",
) -> DataFrame:
    """Rescore patients from their stored code lists with different weights, without rereading the diagnoses.

    `lists_dir` is a Parquet copy of the result of `score_with_codes`; without it, that job runs first.

    One row per stored list: person_id, stored_score, new_score.
    """
    new_score = score_code_array(
        "codes", Tables(spark, data_dir).code_set, weight_column
    )
    code_lists = (
        spark.read.parquet(lists_dir)
        if lists_dir
        else score_with_codes(spark, data_dir)
    )
    require_columns(
        code_lists,
        "the table of code lists",
        ["person_id", "codes", "comorbidity_score"],
    )
    return code_lists.select(
        "person_id",
        F.col("comorbidity_score").alias("stored_score"),
        new_score.alias("new_score"),
    )


def score_stock_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a standard OMOP diagnosis table, looking up its missing vocabulary column in `concepts`.

    One row per patient with a hit: person_id, comorbidity_score.
    """
    tables = Tables(spark, data_dir)
    diagnoses = attach_vocabulary(
        filter_problem_list(tables.diagnoses),
        filter_icd10_concepts(tables.read("concepts")),
    )
    return scoring.score(diagnoses, tables.persons, tables.code_set)


def score_revised_weights(
    spark: SparkSession, data_dir: str, *, weight_column: str = "revised_weight"
) -> DataFrame:
    """Score each patient with both the default weights and those in `weight_column`.

    One row per patient with a hit: person_id, comorbidity_score, revised_score.
    """
    tables = Tables(spark, data_dir)
    default_weights = tables.code_set.weights()
    revised_weights = tables.code_set.weights(weight_column)
    categories = person_categories(*tables.scoring_inputs)
    return scoring.score_with_weight_sets(
        categories, comorbidity_score=default_weights, revised_score=revised_weights
    )


def score_severity_hierarchy(
    spark: SparkSession, data_dir: str, *, weight_column: str = "weight"
) -> DataFrame:
    """Score patients so that the severe form of a disease supersedes its milder form instead of adding to it.

    One row per patient with a hit: person_id, comorbidity_score, superseded_count.
    """
    tables = Tables(spark, data_dir)
    return scoring.score_with_hierarchy(
        person_categories(*tables.scoring_inputs), tables.code_set, weight_column
    )


def score_study_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all patients against every set in `study_code_sets`, reading the diagnoses once.

    One row per set and patient with a hit in it: code_set_name, person_id, category_count, comorbidity_score.
    """
    tables = Tables(spark, data_dir)
    return study_sets.score_code_sets(
        tables.diagnoses, tables.persons, tables.read("study_code_sets")
    )


def score_claim_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each visit on its list of billing codes. No eligibility rule applies.

    One row per visit: visit_occurrence_id, prefixes, comorbidity_score.
    """
    tables = Tables(spark, data_dir)
    return visits.score_code_lists(
        tables.read("visits"),
        tables.code_set,
        key="visit_occurrence_id",
        codes="claim_codes",
        vocabulary="claim_vocabulary_id",
    )


def score_by_diagnosis_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each patient by diagnosis source: problem list, encounter, billing or claim.

    One row per patient and source with a hit: person_id, condition_type_concept_id, source_score,
    all_sources_score.
    """
    tables = Tables(spark, data_dir)
    categories = person_categories(
        *tables.scoring_inputs, by=["condition_type_concept_id"], all_sources=True
    )
    return scoring.score_by_source(categories, tables.code_set.weights())


def score_confirmed_diagnoses(
    spark: SparkSession, data_dir: str, *, min_gap_days: int = 30
) -> DataFrame:
    """Score patients from all sources, counting only categories confirmed by an inpatient stay or a repeat diagnosis.

    Billing codes often record suspected conditions that were later ruled out; requiring confirmation excludes those.

    One row per patient with a hit from any source: person_id, comorbidity_score, unconfirmed_count.
    """
    tables = Tables(spark, data_dir)
    hits = find_hits(*tables.scoring_inputs, all_sources=True)
    return visits.score_confirmed(
        hits, tables.read("visits"), tables.code_set.weights(), min_gap_days
    )


def person_category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the covariate table for studies: every patient, with a flag per category and missing scores set to zero.

    One row per patient: person_id, scorable, flags, comorbidity_score.
    """
    tables = Tables(spark, data_dir)
    return scoring.build_category_flags(
        person_categories(*tables.scoring_inputs), tables.persons, tables.code_set
    )
