"""Test physical plan properties that affect job scalability."""

import re

import pytest

from morbiscope import Tables
from morbiscope.operators.hits import find_hit_dates
from morbiscope.plans import (
    audit_trail,
    cohorts,
    population,
    quality,
    scores,
    timelines,
)
from morbiscope.plans.catalog import JOBS
from morbiscope.plans.terms_sql import COMMON_CTES
from tests.support import to_sorted_rows, run_sql, session_settings, make_df_from_tuples

BATCH_MODULES = {
    module.__name__
    for module in (audit_trail, cohorts, population, quality, scores, timelines)
}


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(job):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            job(spark, sample_data).explain()
        return capsys.readouterr().out

    return explain


def find_diagnosis_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "diagnoses.parquet" in line
    ]


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if job.__module__ in BATCH_MODULES]
)
def test_no_python_udfs_or_nested_loop_joins(plan_of, name):
    assert not re.search(
        "Python|InPandas|InArrow|NestedLoop|Cartesian", plan_of(JOBS[name])
    )


def test_scoring_scans_once_with_column_pruning_and_predicate_pushdown(plan_of):
    [scan] = find_diagnosis_scans(plan_of(scores.score_date_window))
    pushed_filters, columns = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", scan
    ).groups()
    assert "EqualTo(condition_type_concept_id,32840)" in pushed_filters
    assert "GreaterThanOrEqual(condition_start_date,2015-01-03)" in pushed_filters
    assert "LessThan(condition_start_date,2016-01-03)" in pushed_filters
    assert len(columns.split(",")) == 5


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("job", "first_keys"),
    [
        (scores.score_lifetime, "person_id, category_id"),
        (timelines.score_history, "person_id, category_id, condition_start_date"),
    ],
)
def test_hits_are_aggregated_before_shuffle_by_person(plan_of, job, first_keys):
    plan = plan_of(job)
    shuffle_keys = [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]
    assert shuffle_keys == ["person_id", first_keys, "person_id"]
    assert plan.count("BroadcastExchange") == 1


@pytest.mark.usefixtures("without_broadcasts")
def test_salting_preserves_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(timelines.category_onsets)
    [scan] = find_diagnosis_scans(plan)
    assert re.search(r"hashpartitioning\(person_id#\d+L, _salt", plan)
    assert "EqualTo(condition_type_concept_id,32840)" in scan
    assert "recorded_at" not in scan


def test_small_cohort_is_broadcast_to_avoid_shuffling_full_population(
    spark, large_sample_data, capsys
):
    tables = Tables(spark, large_sample_data)
    cohort_df = make_df_from_tuples(
        spark, tables.persons.select("person_id").take(50), person_id="bigint"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        hits_df = find_hit_dates(*tables.scoring_inputs, needed_for=cohort_df)
        hits_df.explain()
        expected_df = find_hit_dates(*tables.scoring_inputs).join(
            cohort_df, "person_id", "left_semi"
        )
        assert to_sorted_rows(hits_df) == to_sorted_rows(expected_df) != []
    plan = capsys.readouterr().out
    assert (
        "Exchange"
        not in plan[plan.index("BroadcastHashJoin [person_id") : plan.index("FileScan")]
    )
    assert "condition_source_value" in plan[plan.index("FileScan") :].splitlines()[0]


@pytest.mark.parametrize(
    "job",
    [
        scores.score_study_code_sets,
        quality.score_rules_reconciliation,
        quality.score_code_set_revision,
    ],
)
def test_comparison_jobs_scan_diagnoses_once(plan_of, job):
    assert len(find_diagnosis_scans(plan_of(job))) == 1


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("job", [quality.stage_counts, quality.input_quality_report])
def test_count_reports_scan_diagnoses_once(plan_of, job):
    assert len(find_diagnosis_scans(plan_of(job))) == 1


@pytest.mark.parametrize("threshold", ["-1", "2000", "10000000"])
def test_hit_dates_are_independent_of_broadcast_threshold(
    spark, sample_data, threshold
):
    cohort_df = make_df_from_tuples(
        spark,
        Tables(spark, sample_data).persons.select("person_id").take(60),
        person_id="bigint",
    )
    person_ids_sql = ", ".join(str(row.person_id) for row in cohort_df.collect())
    hit_dates_sql = "SELECT DISTINCT person_id, category_id, condition_start_date, birth_date FROM hits"
    expected = run_sql(
        sample_data,
        f"WITH {COMMON_CTES} {hit_dates_sql} WHERE person_id IN ({person_ids_sql})",
    ).fetchall()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        actual = to_sorted_rows(
            find_hit_dates(
                *Tables(spark, sample_data).scoring_inputs, needed_for=cohort_df
            )
        )
    assert actual == to_sorted_rows(expected) != []


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "job",
    [
        quality.stage_counts,
        quality.input_quality_report,
        audit_trail.eligible_diagnoses,
        audit_trail.classified_diagnoses,
        audit_trail.expanded_diagnoses,
    ],
)
def test_person_join_and_deduplication_share_one_salted_shuffle(plan_of, job):
    shuffle_keys = [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan_of(job))
    ]
    assert "person_id, _salt" in shuffle_keys
    assert not [keys for keys in shuffle_keys if "condition_" in keys]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "job", [quality.top_codes_per_category, audit_trail.category_evidence]
)
def test_free_text_aggregations_use_salted_person_join(plan_of, job):
    assert re.search(r"hashpartitioning\(person_id#\d+L, _salt", plan_of(job))
