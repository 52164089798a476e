"""Date boundary tests for time-based jobs, with manually calculated expected values."""

from datetime import date

import pytest

from morbiscope.plans import cohorts, population, scores, timelines
from tests.support import (
    as_dict,
    make_diagnosis,
    make_cohort_entry,
    make_person,
    to_sorted_rows,
    make_visit,
    write_tables,
)


def test_lookback_covers_days_1_to_365_before_index_date(spark, tmp_path):
    diagnoses = [
        make_diagnosis(1, code, f"{year}-03-01")
        for year, code in {2013: "B20", 2014: "I21", 2015: "B20"}.items()
    ]
    index_dates = [
        "2013-03-01",
        "2013-03-02",
        "2014-03-01",
        "2014-03-02",
        "2015-03-01",
        "2015-03-02",
        "2016-03-01",
    ]
    entries = [
        make_cohort_entry(entry_id, 1, day) for entry_id, day in enumerate(index_dates)
    ] + [make_cohort_entry(9, 404, "2020-01-01")]
    data = write_tables(
        tmp_path, diagnoses=diagnoses, persons=[make_person(1)], cohort_entries=entries
    )
    result = [
        row[2:] for row in to_sorted_rows(cohorts.score_cohort_lookback(spark, data))
    ]
    assert result == [(0, 0), (6, 6), (6, 6), (1, 7), (1, 7), (6, 7), (0, 7), (0, 0)]


def test_episode_allows_gap_of_30_days_but_not_31(spark, tmp_path):
    diagnoses = [
        make_diagnosis(1, "I21", "2015-01-01", condition_end_date="2015-06-01"),
        make_diagnosis(1, "I21", "2015-02-01", condition_end_date="2014-01-01"),
        make_diagnosis(1, "I22", "2015-07-01"),
        make_diagnosis(1, "I21", "2015-08-01"),
    ]
    result = timelines.category_episodes(
        spark, write_tables(tmp_path, diagnoses=diagnoses * 2, persons=[make_person(1)])
    )
    assert to_sorted_rows(result) == [
        (1, 1, date(2015, 1, 1), date(2015, 7, 1), 3),
        (1, 1, date(2015, 8, 1), date(2015, 8, 1), 1),
    ]


def test_onset_is_first_matching_diagnosis_after_birth(spark, tmp_path):
    diagnoses = [
        make_diagnosis(1, code, f"{year}-01-01")
        for year, code in {1900: "I21", 2011: "B20", 2012: "I21"}.items()
    ]
    result = timelines.score_history(
        spark, write_tables(tmp_path, diagnoses=diagnoses, persons=[make_person(1)])
    )
    assert to_sorted_rows(result) == [
        (1, date(2011, 1, 1), date(2012, 1, 1), 6),
        (1, date(2012, 1, 1), None, 7),
    ]


def test_single_diagnosis_stays_in_rolling_window_for_12_months(spark, tmp_path):
    data = write_tables(
        tmp_path,
        diagnoses=[make_diagnosis(1, "N18", "2015-01-31")],
        persons=[make_person(1)],
    )
    expected = [(1, date(2015, month, 1), 2) for month in range(1, 13)]
    assert to_sorted_rows(timelines.score_rolling_year(spark, data)) == expected


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years(spark, tmp_path):
    index_dates = ["2010-02-28", "2010-03-01", "2020-02-29", "1960-02-28"]
    entries = [
        make_cohort_entry(entry_id, 1, day)
        for entry_id, day in enumerate(index_dates, start=1)
    ]
    data = write_tables(
        tmp_path, persons=[make_person(1, "1960-02-29")], cohort_entries=entries
    )
    assert to_sorted_rows(cohorts.score_age_adjusted(spark, data)) == [
        (1, 49, 0, 0),
        (2, 50, 1, 1),
        (3, 60, 2, 2),
    ]


def test_readmission_window_covers_days_1_to_30_after_discharge(spark, tmp_path):
    readmission_dates = {
        1: "2015-06-01",
        2: "2015-06-02",
        3: "2015-07-01",
        4: "2015-07-02",
    }
    visits = [
        make_visit(person_id, person_id, "2015-05-20", "2015-06-01", 9201)
        for person_id in readmission_dates
    ]
    visits += [
        make_visit(10 + person_id, person_id, day, None, 9201)
        for person_id, day in readmission_dates.items()
    ]
    data = write_tables(
        tmp_path,
        visits=visits,
        diagnoses=[make_diagnosis(3, "B20", "2015-06-01")],
        persons=[make_person(3)],
    )
    assert to_sorted_rows(population.readmission_by_score(spark, data)) == [
        (0, 3, 1, pytest.approx(1 / 3)),
        (6, 1, 1, 1.0),
    ]


def test_confirmation_requires_31_day_gap_or_inpatient_visit_of_same_person(
    spark, tmp_path
):
    diagnoses = [
        make_diagnosis(
            person_id, "I21", visit_occurrence_id=7, condition_type_concept_id=None
        )
        for person_id in (1, 2, 3)
    ]
    diagnoses += [
        make_diagnosis(1, "I21", "2015-07-01"),
        make_diagnosis(2, "I21", "2015-07-02"),
    ]
    persons = [make_person(person_id) for person_id in (1, 2, 3)]
    visits = [make_visit(7, 3, "2015-06-01", kind=9201)]
    data = write_tables(tmp_path, diagnoses=diagnoses, persons=persons, visits=visits)
    assert to_sorted_rows(scores.score_confirmed_diagnoses(spark, data)) == [
        (1, 0, 1),
        (2, 1, 0),
        (3, 1, 0),
    ]


def test_survival_accounts_for_censoring(spark, tmp_path):
    entries = [
        make_cohort_entry(
            person_id,
            person_id,
            "2015-01-01",
            end="2015-01-06" if person_id == 2 else "2016-01-01",
        )
        for person_id in range(1, 5)
    ]
    death_records = [
        (1, "2015-01-03"),
        (1, "2015-09-09"),
        (2, "2015-01-07"),
        (3, "2015-01-11"),
        (4, "2015-01-21"),
        (4, None),
    ]
    deaths = [
        {"person_id": person_id, "death_date": death_date}
        for person_id, death_date in death_records
    ]
    survival_df = cohorts.survival_by_score_band(
        spark, write_tables(tmp_path, cohort_entries=entries, deaths=deaths)
    )
    assert as_dict(survival_df.select("day_number", "survival")) == {
        2: 0.75,
        10: 0.375,
        20: 0.0,
    }
