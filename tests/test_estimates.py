"""Validate approximate aggregations and samples against exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from morbiscope import published_code_set
from morbiscope.operators import coding
from morbiscope.operators.population import estimate_distinct_persons, person_sketches
from morbiscope.plans import population, quality, timelines
from morbiscope.plans.population_sql import PERSONS_PER_CATEGORY
from morbiscope.plans.quality_sql import UNLISTED_CODE_COUNTS
from morbiscope.plans.timelines_sql import CATEGORY_ONSETS
from tests.support import (
    as_dict,
    make_diagnosis,
    make_input_df,
    make_person,
    to_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["large_sample_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def get_values_by_category(data, column):
    values = defaultdict(list)
    for category, value in run_sql(
        data, f"SELECT category_id, {column} FROM ({CATEGORY_ONSETS})"
    ).fetchall():
        values[category].append(value)
    return values


def test_approx_person_counts_are_within_five_percent(spark, data):
    exact_counts = {
        row[:2]: row[2] for row in run_sql(data, PERSONS_PER_CATEGORY).fetchall()
    }
    estimates = to_sorted_rows(population.approx_persons_per_category(spark, data))
    assert [row[:2] for row in estimates] == sorted(exact_counts)
    assert all(
        abs(row[2] - exact_counts[row[:2]]) <= max(2, 0.05 * exact_counts[row[:2]])
        for row in estimates
    )


def test_sketches_are_compact_and_mergeable(spark):
    overlapping_years_df = spark.range(600_000).selectExpr(
        "id % 400000 AS person_id", "1 AS category_id", "id div 300000 AS year"
    )
    sketches_df = person_sketches(overlapping_years_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    expected = {"0": 300_000, "1": 300_000, "all": 400_000}
    assert as_dict(
        estimate_distinct_persons(sketches_df).drop("category_id")
    ) == pytest.approx(expected, rel=0.03)


def test_onset_age_quantiles_are_within_one_percent_rank_error(spark, data):
    ages = get_values_by_category(data, "onset_age_days")
    estimates = to_sorted_rows(timelines.approx_onset_age_quantiles(spark, data))
    assert [row[:2] for row in estimates] == [
        (category, p) for category in sorted(ages) for p in (5, 25, 50, 75, 95)
    ]
    for category, percentile, age in estimates:
        assert age in ages[category]
        assert 100 * sum(other <= age for other in ages[category]) >= (
            percentile - 1
        ) * len(ages[category])
        assert 100 * sum(other < age for other in ages[category]) <= (
            percentile + 1
        ) * len(ages[category])


def assert_frequent_codes(approx_counts, exact_counts):
    total = sum(exact_counts.values())
    assert all(
        code in approx_counts
        for code, count in exact_counts.items()
        if count >= 0.002 * total
    )
    assert all(
        exact_counts[code] >= 0.001 * total >= abs(estimate - exact_counts[code])
        for code, estimate in approx_counts.items()
    )


def test_frequent_unlisted_codes(spark, data):
    approx_counts = as_dict(quality.approx_frequent_unlisted_codes(spark, data))
    assert_frequent_codes(
        approx_counts, dict(run_sql(data, UNLISTED_CODE_COUNTS).fetchall())
    )


def test_finds_frequent_codes_when_cardinality_exceeds_sketch_capacity(spark):
    codes = [f"note {number}" for number in range(90_000)]
    codes += [f"R{number}" for number in range(40) for _ in range(10 * number)]
    diagnoses_df = make_input_df(
        spark, "diagnoses", [make_diagnosis(1, code) for code in codes]
    )
    persons_df = make_input_df(spark, "persons", [make_person(1)])
    approx_counts = as_dict(
        coding.frequent_unlisted_codes(diagnoses_df, persons_df, published_code_set())
    )
    assert len(approx_counts) >= 20
    assert_frequent_codes(approx_counts, Counter(codes))


def test_samples_each_category_without_replacement(spark, data):
    members = get_values_by_category(data, "person_id")
    sample = to_sorted_rows(quality.chart_review_sample(spark, data))
    expected_draws = [
        (category, draw + 1)
        for category in sorted(members)
        for draw in range(min(25, len(members[category])))
    ]
    assert [row[:2] for row in sample] == expected_draws
    assert len({(category, person_id) for category, _, person_id, _ in sample}) == len(
        sample
    )
    assert all(
        person_id in members[category] and size == len(members[category])
        for category, _, person_id, size in sample
    )


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    categories_df = spark.range(20_000).selectExpr(
        "id % 10 AS person_id", "id div 10 AS category_id"
    )
    sample = to_sorted_rows(coding.sample_persons(categories_df, size=2, seed=7))
    assert sample == to_sorted_rows(
        coding.sample_persons(categories_df.repartition(3), size=2, seed=7)
    )
    assert sample != to_sorted_rows(
        coding.sample_persons(categories_df, size=2, seed=8)
    )
    draw_counts = Counter(row[2] for row in sample)
    assert draw_counts == pytest.approx(dict.fromkeys(range(10), 400), abs=70)
