"""Validate trained models against brute-force fits on SQL-derived features and on held-out entries."""

import datetime

import numpy as np
import pytest

from morbiscope.plans import models
from morbiscope.plans.cohorts_sql import ENTRIES_CTES
from morbiscope.plans.scores_sql import PERSON_CATEGORY_FLAGS
from tests.support import (
    as_dict,
    make_diagnosis,
    make_cohort_entry,
    make_person,
    to_sorted_rows,
    run_sql,
    write_tables,
)

PENALTY = 0.0005

FEATURES_SQL = f"""
WITH {ENTRIES_CTES}
SELECT entry_id, cohort_name, index_date, baseline_score, death_date - index_date AS days_to_death,
    exit_date - index_date AS days_followed, (year(index_date) - year_of_birth - 60) / 10 AS age,
    list(IF(onset < index_date, 1, 0) ORDER BY category_id) AS flags
FROM entry_categories JOIN (SELECT DISTINCT person_id, year_of_birth FROM persons) USING (person_id)
GROUP BY ALL
ORDER BY entry_id"""


@pytest.fixture(params=["sample_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def load_entries_and_features(data, condition):
    entries = run_sql(data, f"SELECT * FROM ({FEATURES_SQL}) WHERE {condition}").df()
    entries["days_to_death"] = entries["days_to_death"].astype(float)
    return entries, np.column_stack([entries["age"], np.stack(entries["flags"])])


def get_category_terms(data):
    return [
        str(category_id)
        for (category_id,) in run_sql(
            data, "SELECT category_id FROM code_set ORDER BY 1"
        ).fetchall()
    ]


def fit_logistic_regression(features, labels):
    """Fit an L2-regularized model and return its coefficients (intercept first) and fitted probabilities."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([0.0] + [2 * PENALTY * len(design)] * features.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        fitted = 1 / (1 + np.exp(-design @ beta))
        hessian = (design.T * fitted * (1 - fitted)) @ design + ridge
        beta -= np.linalg.solve(
            hessian, design.T @ (fitted - np.asarray(labels)) + ridge @ beta
        )
    return beta, fitted


def compute_auc(scores, died):
    return np.mean((np.sign(np.subtract.outer(scores[died], scores[~died])) + 1) / 2)


def test_odds_ratios(spark, data):
    entries, features = load_entries_and_features(
        data, "coalesce(days_to_death, 0) >= 0"
    )
    beta, _ = fit_logistic_regression(features, entries["days_to_death"] <= 365)
    expected = dict(
        zip(["intercept", "age", *get_category_terms(data)], np.exp(beta), strict=True)
    )
    assert as_dict(models.learned_mortality_weights(spark, data)) == pytest.approx(
        expected, rel=1e-8
    )


def test_propensity_scores_and_weights(spark, data):
    entries, features = load_entries_and_features(
        data, "cohort_name IN ('treated', 'comparator')"
    )
    treated = entries["cohort_name"] == "treated"
    _, fitted = fit_logistic_regression(features, treated)
    ids, propensities, weights = zip(
        *to_sorted_rows(models.learned_treatment_propensity(spark, data)), strict=True
    )
    assert list(ids) == list(entries["entry_id"])
    assert propensities == pytest.approx(fitted, rel=1e-8)
    assert weights == pytest.approx(
        np.where(treated, 1 / fitted, 1 / (1 - fitted)), rel=1e-8
    )


def test_propensity_weighting_improves_covariate_balance(spark, large_sample_data):
    entries, features = load_entries_and_features(
        large_sample_data, "cohort_name IN ('treated', 'comparator')"
    )
    treated = (entries["cohort_name"] == "treated").to_numpy()
    flags = features[:, 1:]
    _, fitted = fit_logistic_regression(features, treated)
    _, treated_means, comparator_means, _ = np.array(
        to_sorted_rows(models.learned_weighted_balance(spark, large_sample_data))
    ).T
    assert treated_means == pytest.approx(
        np.average(flags[treated], axis=0, weights=1 / fitted[treated]), rel=1e-8
    )
    assert comparator_means == pytest.approx(
        np.average(flags[~treated], axis=0, weights=1 / (1 - fitted[~treated])),
        rel=1e-8,
    )
    assert (
        np.abs(treated_means - comparator_means).sum()
        < np.abs(flags[treated].mean(axis=0) - flags[~treated].mean(axis=0)).sum() / 2
    )


def test_cox_gradient_is_zero_at_fitted_hazard_ratios(spark, data):
    entries, features = load_entries_and_features(data, "days_followed >= 0")
    ratios = as_dict(models.learned_hazard_weights(spark, data))
    beta = np.log([ratios.pop(term) for term in ["age", *get_category_terms(data)]])
    assert not ratios

    days = entries["days_followed"].to_numpy()
    risk = np.exp(features @ beta)
    gradient = 2 * PENALTY * beta
    for event_idx in np.flatnonzero(entries["days_to_death"] == days):
        at_risk = days >= days[event_idx]
        gradient += (
            np.average(features[at_risk], axis=0, weights=risk[at_risk])
            - features[event_idx]
        ) / len(days)
    assert np.abs(gradient).max() < 1e-9


def test_hazard_ratios_depend_on_event_order_not_elapsed_time(spark, tmp_path):
    def fit_hazard_ratios(end_date):
        data = write_tables(
            tmp_path,
            persons=[make_person(key, f"{1940 + 5 * key}-01-01") for key in range(5)],
            diagnoses=[make_diagnosis(1, "B20")],
            cohort_entries=[
                make_cohort_entry(key, key, "2016-01-01", end=end_date)
                for key in range(5)
            ],
            deaths=[
                {"person_id": 1, "death_date": "2017-01-01"},
                {"person_id": 2, "death_date": end_date},
            ],
        )
        return as_dict(models.learned_hazard_weights(spark, data))

    assert fit_hazard_ratios("9999-12-31") == pytest.approx(
        fit_hazard_ratios("2020-01-01")
    )


def test_risk_model_generalizes_to_temporal_holdout(spark, large_sample_data, tmp_path):
    entries, _ = load_entries_and_features(
        large_sample_data,
        "coalesce(days_to_death, 0) >= 0 AND index_date >= '2018-01-01'",
    )
    predicted = as_dict(
        models.learned_mortality_risk(
            spark, large_sample_data, output_dir=str(tmp_path)
        )
    )
    assert sorted(predicted) == list(entries["entry_id"])
    assert list(tmp_path.glob("mortality_model-*/metadata"))

    risk = entries["entry_id"].map(predicted).to_numpy()
    died = (entries["days_to_death"] <= 365).to_numpy()
    assert abs(risk.mean() - died.mean()) < 0.05
    assert compute_auc(risk, died) > compute_auc(
        entries["baseline_score"].to_numpy(), died
    )


def test_holdout_outcomes_do_not_leak_into_risk_model(spark, tmp_path):
    tables = {
        "persons": [make_person(key, f"19{key}0-01-01") for key in (3, 4, 5)],
        "cohort_entries": [
            make_cohort_entry(1, 3, "2017-12-31"),
            make_cohort_entry(2, 4, "2018-01-01"),
            make_cohort_entry(3, 5, "2019-01-01"),
        ],
    }
    holdout_deaths = [{"person_id": 4, "death_date": datetime.date(2018, 2, 1)}]
    baseline_risks = as_dict(
        models.learned_mortality_risk(spark, write_tables(tmp_path / "a", **tables))
    )
    data_with_death = write_tables(tmp_path / "b", deaths=holdout_deaths, **tables)
    risks_with_death = as_dict(models.learned_mortality_risk(spark, data_with_death))
    assert risks_with_death == pytest.approx(baseline_risks)
    assert sorted(baseline_risks) == [2, 3]
    assert all(0 < risk < 1 for risk in baseline_risks.values())


@pytest.mark.parametrize(
    "job",
    [
        models.learned_mortality_weights,
        models.learned_hazard_weights,
        models.learned_mortality_risk,
        models.learned_treatment_propensity,
        models.learned_morbidity_clusters,
    ],
)
def test_insufficient_training_data_returns_empty_result(
    spark, empty_data, tmp_path, job
):
    single_survivor_data = write_tables(
        tmp_path,
        persons=[make_person(1)],
        cohort_entries=[make_cohort_entry(1, 1, "2015-01-01")],
    )
    for data in (empty_data, single_survivor_data):
        result_df = job(spark, data)
        assert result_df.dtypes[-1][1] == "double"
        assert result_df.isEmpty()


def within_cluster_sum_of_squares(vectors, labels):
    return sum(
        ((vectors[labels == label] - vectors[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_clusters_converge_and_outperform_top_two_category_baseline(spark, data):
    persons = run_sql(
        data,
        f"SELECT * FROM ({PERSON_CATEGORY_FLAGS}) WHERE list_sum(flags) >= 2 ORDER BY 1",
    ).df()
    vectors = np.stack(persons["flags"])
    ids, clusters, distances = map(
        np.array,
        zip(
            *to_sorted_rows(models.learned_morbidity_clusters(spark, data)), strict=True
        ),
    )
    assert list(ids) == list(persons["person_id"])
    assert set(clusters) == set(range(6))
    assert len(set(zip(map(tuple, vectors), clusters, strict=True))) == len(
        set(map(tuple, vectors))
    )

    centroid_distances = np.stack(
        [
            ((vectors - vectors[clusters == c].mean(axis=0)) ** 2).sum(axis=1)
            for c in range(6)
        ],
        axis=1,
    )
    assert distances == pytest.approx(centroid_distances[np.arange(len(ids)), clusters])
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    first, second = np.argsort(-vectors.sum(axis=0), kind="stable")[:2]
    assert distances.sum() <= within_cluster_sum_of_squares(
        vectors, 2 * vectors[:, first] + vectors[:, second]
    )


def test_handles_fewer_distinct_vectors_than_clusters(spark, tmp_path):
    codes_by_person = {1: "I21 B20", 2: "I21 B20", 3: "I21 B20 N18", 4: "I21"}
    diagnoses = [
        make_diagnosis(key, code)
        for key, codes in codes_by_person.items()
        for code in codes.split()
    ]
    data = write_tables(
        tmp_path,
        diagnoses=diagnoses,
        persons=[make_person(key) for key in codes_by_person],
    )
    ids, clusters, distances = zip(
        *to_sorted_rows(models.learned_morbidity_clusters(spark, data)), strict=True
    )
    assert (ids, distances) == ((1, 2, 3), (0, 0, 0))
    assert clusters[0] == clusters[1] != clusters[2]
