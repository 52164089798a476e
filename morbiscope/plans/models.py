"""Jobs that train models on local data."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morbiscope.functions.dates import DateLike, parse_date
from morbiscope.models import clusters, hazards, logistic, risk
from morbiscope.models.features import build_entry_features
from morbiscope.operators import outcomes
from morbiscope.operators.cohorts import compute_covariate_balance, filter_study_arms
from morbiscope.operators.hits import find_hit_dates, person_categories
from morbiscope.sources.tables import Tables
from morbiscope.sources.workspace import (
    materialize,
    new_folder_path,
    resolve_output_folder,
)


def learned_mortality_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's age-adjusted odds ratio for one-year mortality, to recalibrate the weights.

    One row per category id, and for `intercept` and `age`: term, odds_ratio.
    """
    tables = Tables(spark, data_dir)
    return logistic.odds_ratios(
        outcomes.add_one_year_mortality(_load_entries_with_deaths(tables)),
        tables.code_set,
    )


def learned_hazard_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's age-adjusted hazard ratio for death from variable-length follow-up.

    One row per category id, and for `age`: term, hazard_ratio.
    """
    tables = Tables(spark, data_dir)
    return hazards.hazard_ratios(
        outcomes.add_follow_up(_load_entries_with_deaths(tables)), tables.code_set
    )


def learned_mortality_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    train_until: DateLike = "2018-01-01"
) -> DataFrame:
    """Train a one-year mortality model on the cohort entries before `train_until`, save it, and apply it to the rest.

    Each run saves its model to a new directory, so earlier predictions stay reproducible.

    One row per later entry of a known, living patient: entry_id, risk.
    """
    is_training = F.col("index_date") < parse_date(train_until, "train_until")
    tables = Tables(spark, data_dir)
    columns = ["entry_id", "index_date", "age", "gender_concept_id", "flags", "died"]
    entries = materialize(
        outcomes.add_one_year_mortality(_load_entries_with_deaths(tables)).select(
            columns
        )
    )
    model_dir = new_folder_path(
        spark, "mortality_model", resolve_output_folder(spark, output_dir, "models")
    )
    risk.train_risk_model(entries.filter(is_training), tables.code_set).save(model_dir)
    holdout_entries = entries.filter(~is_training).drop("died")
    return risk.predict_risk(
        LogisticRegressionModel.load(model_dir), holdout_entries, tables.code_set
    )


def learned_treatment_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entry's propensity score and the inverse probability weight that adjusts for confounding.

    One row per treated or comparator entry of a known patient: entry_id, propensity, inverse_weight.
    """
    return _estimate_propensities(Tables(spark, data_dir)).select(
        "entry_id", "propensity", "inverse_weight"
    )


def learned_weighted_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted baseline covariate balance of the two study arms, to validate the propensity weights.

    One row per category: category_id, treated_share, comparator_share, standardized_difference.
    """
    tables = Tables(spark, data_dir)
    return compute_covariate_balance(
        _estimate_propensities(tables),
        tables.code_set,
        entry_weight=F.col("inverse_weight"),
    )


def learned_morbidity_clusters(
    spark: SparkSession, data_dir: str, *, cluster_count: int = 6
) -> DataFrame:
    """Cluster patients with multiple diseases by multimorbidity pattern.

    One row per patient with two or more categories: person_id, cluster_id, squared_distance.
    """
    tables = Tables(spark, data_dir)
    categories = person_categories(*tables.scoring_inputs)
    return clusters.morbidity_clusters(
        categories, tables.code_set.category_ids, cluster_count
    )


def _add_features(
    tables: Tables, entries: DataFrame, *person_attributes: DataFrame
) -> DataFrame:
    hits = find_hit_dates(*tables.scoring_inputs, needed_for=entries)
    return build_entry_features(
        entries, hits, tables.persons, tables.code_set, *person_attributes
    )


def _load_entries_with_deaths(tables: Tables) -> DataFrame:
    return _add_features(
        tables,
        tables.read("cohort_entries"),
        outcomes.get_death_dates(tables.read("deaths")),
    )


def _estimate_propensities(tables: Tables) -> DataFrame:
    return logistic.propensities(
        _add_features(tables, filter_study_arms(tables.read("cohort_entries"))),
        tables.code_set,
    )
