"""Test each job against hand-calculated results for a synthetic clinic with four patients.

Patient 1 has heart and kidney disease (score 7), patient 2 has one code that maps to both heart and brain (score 3),
patient 3 has a graft code with a null vocabulary (score 1), and patient 4 has a null birth date.
"""

import math
from datetime import date

import pytest

from morbiscope.plans.catalog import JOBS
from tests.support import (
    assert_same_rows,
    make_diagnosis,
    make_cohort_entry,
    make_person,
    make_visit,
    write_tables,
)

ICD9 = "ICD9CM"
ICD10 = "ICD10CM"
BILLING = 32821
FEMALE = 8532
MALE = 8507
STAY = 9201
JAN_1, JAN_11, JAN_20, JAN_21 = (date(2015, 1, day) for day in (1, 11, 20, 21))
DEC_2 = date(2015, 12, 2)
NEXT_JAN_11 = date(2016, 1, 11)


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


PERSONS = [
    make_person(1, "1960-01-01", gender_concept_id=FEMALE, care_site_id=10),
    make_person(2, "1965-01-01", gender_concept_id=FEMALE, care_site_id=10),
    make_person(3, "1970-01-01", gender_concept_id=MALE, care_site_id=20),
    make_person(4, None, gender_concept_id=FEMALE),
]
BASE_DIAGNOSES = [
    make_diagnosis(
        1, "I21.4", JAN_1, recorded_at="2015-01-01", condition_concept_id=102
    ),
    make_diagnosis(1, "I21.4", JAN_1, recorded_at="2015-01-01"),
    make_diagnosis(1, "N18", DEC_2, recorded_at="2016-03-01"),
    make_diagnosis(2, "437.3", JAN_11, ICD9, recorded_at="2015-01-11"),
    make_diagnosis(
        2, "n18", JAN_21, condition_end_date=JAN_20, condition_concept_id=200
    ),
    make_diagnosis(3, "V43.4", NEXT_JAN_11, None),
    make_diagnosis(3, "N18", JAN_1, condition_type_concept_id=BILLING),
    make_diagnosis(3, "N18", "1969-12-31"),
    make_diagnosis(4, "I21", JAN_1),
    make_diagnosis(9, "", None, condition_type_concept_id=None),
]
DIAGNOSES = [
    row | {"condition_occurrence_id": diagnosis_id}
    for diagnosis_id, row in enumerate(BASE_DIAGNOSES, start=1)
]
CLINIC = {
    "persons": [*PERSONS, PERSONS[0]],
    "diagnoses": [*DIAGNOSES, DIAGNOSES[0]],
    "code_set": records(
        "category_id category prefixes weight revised_weight",
        (1, "Heart", ["I21", "4373", "V434"], 1, 4),
        (2, "Brain", ["437"], 2, 0),
        (3, "Kidney", ["N18", "K7"], 6, 1),
    ),
    "study_code_sets": records(
        "code_set_name category prefix weight",
        ("revision", "Heart", "I21", 1),
        ("revision", "Heart", "i21", 1),
        ("revision", "Renal", "N18", None),
        ("revision", "Renal", "N18", 2),
        ("other", "A", "437", -1),
        ("other", "B", "437", 1),
        ("other", "B", "4373", 1),
        ("other", "B", "4", 1),
    ),
    "visits": [
        make_visit(
            1, 1, "2016-01-02", kind=STAY, care_site_id=10, claim_codes=["437.3", None]
        ),
        make_visit(2, 2, "2015-01-11", kind=STAY, care_site_id=10),
        make_visit(
            3,
            4,
            "2016-12-01",
            kind=STAY,
            care_site_id=20,
            claim_codes=["N18", "V43.4"],
            claim_vocabulary_id=ICD10,
        ),
        make_visit(4, 3, "2016-01-05", care_site_id=10, claim_codes=[]),
    ],
    "cohort_entries": [
        make_cohort_entry(1, 1, "2016-01-01", "treated", "2016-01-20"),
        make_cohort_entry(2, 2, "2015-01-11", "treated", "2015-01-20"),
        make_cohort_entry(3, 3, "2016-01-01", "comparator", "2016-01-20"),
        make_cohort_entry(4, 4, "2016-01-01", "comparator", "2016-01-20"),
        make_cohort_entry(5, 2, "2016-01-01", "comparator", "2016-01-20"),
    ],
    "deaths": records(
        "person_id death_date",
        (1, "2016-06-01"),
        (1, "2016-01-10"),
        (2, None),
        (4, "2016-12-31"),
    ),
    "person_links": records(
        "person_id other_person_id", (2, 0), (0, 3), (4, None), (1, 1)
    ),
    "person_changes": records(
        "change_id changed_at operation person_id birth_datetime merged_into_id",
        (1, "2022-01-01", "M", 1, None, 3),
        (2, "2022-01-01", "B", 4, "1960-01-01", None),
    ),
    "concepts": records(
        "concept_id vocabulary_id concept_code", (1, ICD10, "I21.4"), (2, ICD10, "N18")
    ),
    "concept_links": records(
        "concept_id_1 relationship_id concept_id_2 invalid_reason",
        (1, "Maps to", 100, None),
        (2, "Maps to", 200, None),
        (101, "Is a", 100, None),
        (102, "Is a", 101, None),
        (102, "Is a", 200, "D"),
    ),
}

CASES_BY_GROUP = {
    **dict.fromkeys(
        [("female", "1960"), ("female", "all"), ("all", "1960")], (3, [2, 1, 1])
    ),
    **dict.fromkeys(
        [("male", "1970"), ("male", "all"), ("all", "1970")], (1, [1, 0, 0])
    ),
    ("all", "all"): (4, [3, 1, 1]),
}
QUALITY_CHECK_NAMES = """repeated_diagnosis repeated_person unknown_person null_birth null_type null_start before_birth
    end_before_start empty_code null_vocabulary"""
OPTIONS = {"score_lookback_sensitivity": {"lookback_days": [30, 365]}}
EXPECTED = {
    "score_published_code_set": [(1, 3), (2, 2), (3, 1)],
    "score_database_date_window": [(1, 6), (2, 3)],
    "score_stored_code_lists": [(1, 7, 5), (2, 3, 4), (3, 1, 4)],
    "score_study_code_sets": [("other", 2, 2, 0), ("revision", 1, 2, 3)],
    "score_claim_code_lists": [
        (1, ["437", "4373"], 3),
        (2, [], 0),
        (3, ["N18"], 6),
        (4, [], 0),
    ],
    "score_by_diagnosis_source": [
        (1, 32840, 7, 7),
        (2, 32840, 3, 3),
        (3, 32840, 1, 7),
        (3, BILLING, 6, 7),
    ],
    "person_category_flags": [
        (1, True, [1, 0, 1], 7),
        (2, True, [1, 1, 0], 3),
        (3, True, [1, 0, 0], 1),
        (4, False, [0, 0, 0], 0),
    ],
    "eligible_diagnoses": [
        (1, 1, date(1960, 1, 1), JAN_1, None, "I21.4", ICD10),
        (2, 1, date(1960, 1, 1), JAN_1, None, "I21.4", ICD10),
        (3, 1, date(1960, 1, 1), DEC_2, None, "N18", ICD10),
        (4, 2, date(1965, 1, 1), JAN_11, None, "437.3", ICD9),
        (5, 2, date(1965, 1, 1), JAN_21, JAN_20, "n18", ICD10),
        (6, 3, date(1970, 1, 1), NEXT_JAN_11, None, "V43.4", None),
    ],
    "diagnosis_prefixes": [
        *((diagnosis_id, "I214", "I21") for diagnosis_id in (1, 2)),
        *((diagnosis_id, "N18", "N18") for diagnosis_id in (3, 7, 8)),
        (4, "4373", "4373"),
        (5, "n18", None),
        (6, "V434", "V434"),
        (9, "I21", "I21"),
        (10, "", None),
    ],
    "classified_diagnoses": [
        (1, JAN_1, None, "I21.4", ICD10, 1),
        (1, DEC_2, None, "N18", ICD10, 3),
        (2, JAN_11, None, "437.3", ICD9, 1),
        (2, JAN_21, JAN_20, "n18", ICD10, 0),
        (3, NEXT_JAN_11, None, "V43.4", None, 1),
    ],
    "expanded_diagnoses": [
        (1, JAN_1, None, "I21.4", ICD10, 1, 1),
        (1, DEC_2, None, "N18", ICD10, 3, 6),
        (2, JAN_11, None, "437.3", ICD9, 1, 1),
        (2, JAN_11, None, "437.3", ICD9, 2, 2),
    ],
    "matched_codes_with_parents": [
        (1, "I21", ICD10, True, 1),
        (1, "N18", ICD10, True, 1),
        (2, "437", ICD9, False, 1),
        (2, "4373", ICD9, True, 1),
        (3, "V434", None, True, 1),
    ],
    "ambiguous_v_codes": [(6, "V434", 3, "V43.4", None, True, False)],
    "matched_code_categories": [
        (1, "I21", ICD10, 1, "Heart", 1),
        (1, "N18", ICD10, 3, "Kidney", 6),
        (2, "437", ICD9, 2, "Brain", 2),
        (2, "4373", ICD9, 1, "Heart", 1),
        (3, "V434", None, 1, "Heart", 1),
    ],
    "category_evidence": [
        (1, 1, 1, "I21", ICD10),
        (1, 3, 6, "N18", ICD10),
        (2, 1, 1, "4373", ICD9),
        (2, 2, 2, "437", ICD9),
        (3, 1, 1, "V434", None),
    ],
    "flat_code_set": [
        *((1, "Heart", prefix, 1) for prefix in ("4373", "I21", "V434")),
        (2, "Brain", "437", 2),
        *((3, "Kidney", prefix, 6) for prefix in ("K7", "N18")),
    ],
    "prefixes_by_length": [
        (2, ["K7"], False),
        (3, ["437", "I21", "N18"], True),
        (4, ["4373", "V434"], True),
    ],
    "input_quality_report": [
        (check_name, 1) for check_name in QUALITY_CHECK_NAMES.split()
    ],
    "stage_counts": [
        ("input_rows", 11),
        ("distinct_diagnoses", 10),
        ("problem_list", 8),
        ("eligible", 6),
        ("matched", 5),
        ("matched_codes", 4),
        ("person_categories", 5),
        ("scored_persons", 3),
    ],
    "code_set_audit": [
        ("revision", "Heart", "i21", "bad_character"),
        ("revision", "Renal", "N18", "repeated"),
        ("revision", "Renal", "N18", "bad_weight"),
        ("other", "A", "437", "shared"),
        ("other", "B", "437", "shared"),
        ("other", "B", "4373", "nested"),
        ("other", "B", "4", "bad_length"),
    ],
    "near_miss_codes": [("n18", "N18", 1, 1)],
    "top_codes_per_category": [
        (1, 1, "4373", 1),
        (1, 2, "I214", 1),
        (1, 3, "V434", 1),
        (2, 1, "4373", 1),
        (3, 1, "N18", 1),
    ],
    "problem_list_gaps": [(3, 3, 1, JAN_1, JAN_1)],
    "category_source_agreement": [
        (1, 0, 3, 0, 0.0),
        (2, 0, 1, 0, 0.0),
        (3, 0, 1, 1, -0.5),
    ],
    "vocabulary_transition": [
        (1, JAN_1, 1, 2, 0, 0.75),
        (2, JAN_1, 1, 0, 0, 0.25),
        (3, date(2015, 12, 1), 0, 1, 0, 1.0),
        (1, date(2016, 1, 1), 0, 0, 1, 1.0),
    ],
    "score_rules_reconciliation": [(3, 1, None, [1], [])],
    "score_code_set_revision": [(1, 7, 3, 1, 1), (2, 3, 0, 0, 2), (3, 1, 0, 0, 1)],
    "score_after_person_changes": [
        (1, 3, 7, None),
        (2, 2, 3, 3),
        (3, 3, 1, 7),
        (4, 4, None, 1),
    ],
    "score_at_visit": [(1, 1, 7, 6), (2, 2, 0, 0), (3, 4, 0, 0), (4, 3, 0, 0)],
    "category_onsets": [
        (1, 1, JAN_1, JAN_1, 2, 20_089),
        (1, 3, DEC_2, DEC_2, 1, 20_424),
        (2, 1, JAN_11, JAN_11, 1, 18_272),
        (2, 2, JAN_11, JAN_11, 1, 18_272),
        (3, 1, NEXT_JAN_11, NEXT_JAN_11, 1, 16_811),
    ],
    "category_progression": [(1, 3, 1, 335.0)],
    "category_prevalence": [
        (*group, category, group_size, case_count, case_count / group_size)
        for group, (group_size, case_counts) in CASES_BY_GROUP.items()
        for category, case_count in enumerate(case_counts, start=1)
    ],
    "score_distribution": [
        (0, 1, 0.25, 0.25),
        (1, 1, 0.25, 0.5),
        (3, 1, 0.25, 0.75),
        (7, 1, 0.25, 1.0),
    ],
    "highest_scores_per_site": [(10, 1, 1, 7), (10, 2, 2, 3), (20, 1, 3, 1)],
    "site_case_mix": [
        (10, 2015, 1, 3.0, 3, 3),
        (10, 2016, 2, 4.0, 1, 7),
        (20, 2016, 1, 0.0, 0, 0),
    ],
    "site_adjusted_mortality": [(10, 2, 1, 1.5, 2 / 3), (20, 1, 1, 0.5, 2.0)],
    "category_cooccurrence": [(1, 2, 1, 3, 1, 4 / 3), (1, 3, 1, 3, 1, 4 / 3)],
    "score_lookback_sensitivity": [
        ("treated", 30, 2, 3.0, 0.5, 6 / 7),
        ("treated", 365, 2, 3.5, 0.5, 1.0),
        ("comparator", 30, 3, 0.0, 1.0, 0.0),
        ("comparator", 365, 3, 1.0, 2 / 3, 1.0),
    ],
    "score_known_at_entry": [(1, 7, 1), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 3, 3)],
    "cohort_baseline_balance": [
        (1, 0.5, 1 / 3, math.sqrt(2 / 17)),
        (2, 0.0, 1 / 3, -1.0),
        (3, 0.5, 0.0, math.sqrt(2)),
    ],
    "matched_comparators": [(1, None, 7), (2, 4, 0)],
    "cohort_category_incidence": [
        ("treated", 1, 1, 1, 1, 365_250.0),
        ("treated", 2, 2, 1, 11, 365_250 / 11),
        ("treated", 3, 1, 0, 10, 0.0),
        ("comparator", 1, 2, 1, 31, 365_250 / 31),
        ("comparator", 2, 2, 0, 40, 0.0),
        ("comparator", 3, 3, 0, 60, 0.0),
    ],
    "mortality_by_score": [
        ("treated", 0, 1, 0, 0.0),
        ("treated", 7, 1, 1, 1.0),
        ("comparator", 0, 2, 1, 0.5),
        ("comparator", 3, 1, 0, 0.0),
    ],
    "score_discrimination": [
        *(
            ("treated", weight_column, 1, 1, 1.0)
            for weight_column in ("weight", "revised_weight")
        ),
        *(
            ("comparator", weight_column, 1, 2, 0.25)
            for weight_column in ("weight", "revised_weight")
        ),
    ],
    "concept_ancestors": [(101, 100, 1), (102, 100, 2), (102, 101, 1)],
    "score_mapped_concepts": [(1, 7, 1), (2, 3, 6), (3, 1, 0)],
    "score_linked_persons": [(1, 1, 1, 7), (2, 0, 3, 3), (3, 0, 3, 3), (4, 4, 1, 0)],
}


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("clinic"), **CLINIC)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, clinic, name):
    assert_same_rows(JOBS[name](spark, clinic, **OPTIONS.get(name, {})), EXPECTED[name])


def test_category_set_shared_by_two_patients_is_frequent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **CLINIC | {"diagnoses": [*DIAGNOSES, make_diagnosis(2, "N18")]}
    )
    assert_same_rows(
        JOBS["frequent_category_sets"](spark, data_dir), [([1, 3], 2, 2 / 3)]
    )
