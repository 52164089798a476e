import logging
from collections import Counter

import pytest
from pyspark.sql import functions as F

from morbiscope import Category, CodeSet, InputError, published_code_set
from morbiscope.codesets import model
from morbiscope.codesets.published import expand_ranges
from morbiscope.functions import vectors
from morbiscope.plans.catalog import JOBS
from tests.support import make_diagnosis, make_person, to_sorted_rows, write_tables

PUBLISHED_CODE_SET = published_code_set()
ALL_PREFIXES = [
    prefix for category in PUBLISHED_CODE_SET.categories for prefix in category.prefixes
]


def test_published_set_has_expected_prefix_counts():
    sizes = [len(category.prefixes) for category in PUBLISHED_CODE_SET.categories]
    assert sizes == [5, 31, 30, 23, 11, 39, 20, 8, 34, 31, 29, 23, 44, 142, 18, 8, 7]
    assert Counter(map(len, ALL_PREFIXES)) == {3: 252, 4: 223, 5: 28}


def test_published_set_overlaps_only_in_four_codes():
    assert sorted(
        prefix for prefix, count in Counter(ALL_PREFIXES).items() if count > 1
    ) == ["40403", "40413", "40493"]
    assert [
        (a, b) for a in ALL_PREFIXES for b in ALL_PREFIXES if a != b and a.startswith(b)
    ] == [("4373", "437")]


def test_published_weights_sum_to_known_maxima():
    assert sum(PUBLISHED_CODE_SET.weights().values()) == 33
    assert (
        sum(
            c.weights["revised_weight"]
            for c in PUBLISHED_CODE_SET.categories
            if c.superseded_by is None
        )
        == 24
    )


def test_expand_ranges_preserves_letters_and_leading_zeros():
    assert expand_ranges("042-044 E108-E111 V56") == [
        "042",
        "043",
        "044",
        "E108",
        "E109",
        "E110",
        "E111",
        "V56",
    ]


@pytest.mark.parametrize("item", ["044-042", "A10-B12", "42-420", "ABC-ABD", "A10-112"])
def test_rejects_malformed_ranges(item):
    with pytest.raises(InputError, match="range"):
        expand_ranges(item)


def test_code_set_round_trips_through_table(spark):
    code_set_df = PUBLISHED_CODE_SET.to_table(spark)
    assert code_set_df.count() == 17
    assert (
        CodeSet.from_table(code_set_df).to_table(spark).collect()
        == code_set_df.collect()
    )


def test_extra_integer_column_is_treated_as_weight_column(spark):
    code_set = CodeSet.from_table(
        PUBLISHED_CODE_SET.to_table(spark).withColumn("flat", F.lit(1))
    )
    assert set(code_set.weights("flat").values()) == {1}
    for name in ("missing", "category_id", "category", "superseded_by"):
        with pytest.raises(InputError, match=f"no weight column '{name}'"):
            code_set.weights(name)


def test_warns_on_unmatchable_prefixes(caplog):
    with caplog.at_level(logging.WARNING):
        CodeSet([Category(1, "Example", ["42", "428", "428000", None], {"weight": 1})])
    assert [record.args[0] for record in caplog.records] == ["42", "428000", None]


def test_category_supports_large_prefix_list(spark, tmp_path):
    large_category = {
        "category_id": 1,
        "category": "Wide",
        "prefixes": [f"{n:05d}" for n in range(10_001)],
        "weight": 3,
    }
    data = write_tables(
        tmp_path,
        code_set=[large_category],
        persons=[make_person(1)],
        diagnoses=[make_diagnosis(1, "100.00")],
    )
    assert to_sorted_rows(JOBS["score_lifetime"](spark, data)) == [(1, 3)]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "score_with_codes",
        "classified_diagnoses",
        "near_miss_codes",
        "score_rules_reconciliation",
    ],
)
def test_results_unchanged_when_code_set_exceeds_broadcast_limit(
    spark, awkward_data, monkeypatch, capsys, name
):
    expected = to_sorted_rows(JOBS[name](spark, awkward_data))
    monkeypatch.setattr(model, "BROADCAST_ENTRIES", 0)
    shuffled_df = JOBS[name](spark, awkward_data)
    shuffled_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert to_sorted_rows(shuffled_df) == expected


def test_rejects_duplicate_category_ids():
    with pytest.raises(InputError, match="twice"):
        CodeSet([Category(1, name, ["428"], {"weight": 1}) for name in "ab"])


@pytest.mark.parametrize(
    "name",
    [
        "score_known_at_entry",
        "matched_comparators",
        "cohort_category_incidence",
        "category_progression",
        "stream_lifetime_scores",
    ],
)
def test_results_unchanged_when_code_set_exceeds_unroll_limit(
    spark, awkward_data, monkeypatch, name
):
    expected = to_sorted_rows(JOBS[name](spark, awkward_data))
    monkeypatch.setattr(vectors, "MAX_SPELLED_OUT", 0)
    assert to_sorted_rows(JOBS[name](spark, awkward_data)) == expected != []


def test_cohort_scoring_supports_1000_categories(spark, tmp_path):
    code_set = [
        {"category_id": n, "category": f"C{n}", "prefixes": [f"{n:04d}"], "weight": n}
        for n in range(1_000)
    ]
    dates = {"index_date": "2018-01-01", "follow_up_end_date": "2019-01-01"}
    entries = [{"entry_id": 1, "cohort_name": "treated", "person_id": 1, **dates}]
    diagnoses = [
        make_diagnosis(1, "0007"),
        make_diagnosis(1, "0999"),
        make_diagnosis(1, "0500", "2018-01-01"),
    ]
    data = write_tables(
        tmp_path,
        code_set=code_set,
        persons=[make_person(1)],
        diagnoses=diagnoses,
        cohort_entries=entries,
    )
    assert to_sorted_rows(JOBS["score_age_adjusted"](spark, data)) == [
        (1, 58, 1, 1_007)
    ]


def test_dot_product_supports_high_dimensional_vectors(spark):
    df = spark.range(1).select(F.sequence(F.lit(1), F.lit(1_000)).alias("vector"))
    assert df.select(vectors.dot("vector", [0.5] * 1_000)).first()[0] == 250_250
