import datetime
import logging

import pytest
from pyspark.sql import functions as F

from morbiscope import (
    DATABASE_RULES,
    MAIN_RULES,
    Category,
    CodeSet,
    InputError,
    Tables,
    published_code_set,
    score,
)
from morbiscope.functions.scores import score_code_array
from morbiscope.operators import audit_trail, scoring
from morbiscope.operators.hits import person_categories
from morbiscope.plans import scores
from morbiscope.sources.tables import USE_PUBLISHED_CODE_SET
from tests.support import (
    as_dict,
    make_diagnosis,
    make_input_df,
    make_person,
    to_sorted_rows,
    session_settings,
    make_df_from_tuples,
    write_tables,
)

ALL_CATEGORY_CODES = (
    "I21 I50 I70 I63 F03 J44 M05 K25 K74 E11.9 E11.2 G81 N18 C50 K70.4 C78 B20"
)
CODES_BY_PERSON = {
    1: "I50.9 I50.22 428.0",
    2: "E11.9 E11.21",
    3: "K70.30 K70.40",
    4: "C50.911 C78.00",
    5: "404.03",
    6: "404.03 I50.9 N18.3",
    7: "437.3 437.0",
    8: "43.73",
    9: "R51",
    **dict.fromkeys(range(13, 18), "I21.4"),
    21: ALL_CATEGORY_CODES,
}
DIAGNOSES = [
    *[
        make_diagnosis(person_id, code)
        for person_id, codes in CODES_BY_PERSON.items()
        for code in codes.split()
    ],
    make_diagnosis(11, "I21.4", condition_type_concept_id=0),
    make_diagnosis(12, "I21.4", condition_type_concept_id=None),
    make_diagnosis(18, "I21.4", start=None),
    make_diagnosis(19, "I21.4", "2015-01-02"),
    make_diagnosis(19, "N18.3", "2015-01-03"),
    make_diagnosis(19, "K70.40", "2016-01-02"),
    make_diagnosis(19, "B20", "2016-01-03"),
    make_diagnosis(20, "I21.4", "2010-01-01", condition_end_date="2015-06-01"),
    make_diagnosis(22, "V43.4XXA"),
]
PERSONS = [
    *[make_person(person_id) for person_id in (*range(1, 13), 17, *range(17, 23))],
    make_person(13, "2015-06-01 23:59"),
    make_person(14, "2015-06-02 00:00"),
    make_person(15, None),
]
EXPECTED_LIFETIME_SCORES = {
    1: 1,
    2: 3,
    3: 4,
    4: 8,
    5: 3,
    6: 3,
    7: 2,
    8: 2,
    13: 1,
    17: 1,
    19: 12,
    20: 1,
    21: 33,
}
EXPECTED_2015_SCORES = {
    1: 1,
    2: 3,
    3: 4,
    4: 8,
    5: 3,
    6: 3,
    7: 2,
    8: 2,
    13: 1,
    17: 1,
    19: 5,
    21: 33,
}


@pytest.fixture
def inputs(spark):
    return make_input_df(spark, "diagnoses", DIAGNOSES), make_input_df(
        spark, "persons", PERSONS
    )


@pytest.fixture
def data(tmp_path):
    return write_tables(tmp_path / "data", diagnoses=DIAGNOSES, persons=PERSONS)


@pytest.mark.parametrize("rules", [MAIN_RULES, DATABASE_RULES])
def test_computes_lifetime_and_date_window_scores(inputs, rules):
    assert as_dict(score(*inputs, rules=rules)) == EXPECTED_LIFETIME_SCORES
    assert (
        as_dict(score(*inputs, rules=rules, since="2015-01-03", until="2016-01-03"))
        == EXPECTED_2015_SCORES
    )


def test_date_bounds_are_optional(inputs):
    assert as_dict(score(*inputs, since=datetime.date(2016, 1, 2))) == {19: 9}
    assert as_dict(score(*inputs, until="2015-01-03")) == {19: 1, 20: 1}


@pytest.mark.parametrize(
    "bound",
    [
        "2015-02-30",
        "20150103",
        "2015-1-3",
        "2015-01-03\n",
        "",
        2015,
        datetime.datetime.max,
    ],
)
def test_rejects_invalid_date_bound(inputs, bound):
    with pytest.raises(InputError, match="until must be a date"):
        score(*inputs, until=bound)


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "Pacific/Pago_Pago"])
def test_session_time_zone_does_not_shift_birth_dates(spark, data, zone):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert as_dict(scores.score_lifetime(spark, data)) == EXPECTED_LIFETIME_SCORES


def test_scores_are_unaffected_by_duplicates_and_repartitioning(inputs):
    diagnoses, persons = (df.union(df).repartition(5) for df in inputs)
    assert as_dict(score(diagnoses, persons)) == EXPECTED_LIFETIME_SCORES


def test_accepts_uppercase_column_names_and_extra_columns(inputs):
    extra_columns = dict.fromkeys(
        ["code", "prefix", "category_id", "birth_date"], F.lit("local")
    )
    diagnoses, persons = (
        df.toDF(*map(str.upper, df.columns)).withColumns(extra_columns) for df in inputs
    )
    assert as_dict(score(diagnoses, persons)) == EXPECTED_LIFETIME_SCORES


def test_widening_date_window_never_lowers_scores(spark, sample_data):
    narrow_scores = as_dict(scores.score_date_window(spark, sample_data))
    wide_scores = as_dict(
        scores.score_date_window(spark, sample_data, since="2012-01-01", until=None)
    )
    assert len(narrow_scores) < len(wide_scores)
    assert all(
        1 <= value <= wide_scores[person_id] <= 33
        for person_id, value in narrow_scores.items()
    )


def test_applies_alternative_weights_and_severity_hierarchy(spark, data):
    revised_scores = as_dict(
        scores.score_lifetime(spark, data, weight_column="revised_weight")
    )
    assert (revised_scores[1], revised_scores[13], revised_scores[21]) == (2, 0, 28)
    hierarchy_scores = {
        row[0]: row[1:]
        for row in to_sorted_rows(scores.score_severity_hierarchy(spark, data))
    }
    assert (hierarchy_scores[1], hierarchy_scores[2], hierarchy_scores[21]) == (
        (1, 0),
        (2, 1),
        (29, 3),
    )
    with pytest.raises(InputError, match="no weight column 'frailty'"):
        scores.score_revised_weights(spark, data, weight_column="frailty")


def test_code_lists_are_reported_and_exported(spark, data, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "morbiscope"):
        result = scores.score_with_codes(
            spark, data, export_dir=str(tmp_path / "export")
        )
    assert as_dict(result.drop("codes")) == EXPECTED_LIFETIME_SCORES
    assert as_dict(result.drop("comorbidity_score"))[7] == ["437", "437", "4373"]
    assert (
        "40 distinct (person, prefix, vocabulary) matched; 13 persons scored"
        in caplog.text
    )
    lines = [
        line
        for file in sorted((tmp_path / "export").rglob("*.csv"))
        for line in file.read_text().splitlines()
    ]
    assert lines[0] == "person_id,codes,comorbidity_score"
    assert "7,437;437;4373,2" in lines


def test_scores_prefix_array_column(spark):
    rows = [
        (0, None),
        (1, []),
        (2, ["40403", "428", None]),
        (3, ["4373"]),
        (4, ["428.0", "42"]),
    ]
    df = make_df_from_tuples(spark, rows, key="int", codes="array<string>")
    scored_df = df.select("key", score_code_array("codes", published_code_set()))
    assert as_dict(scored_df) == {0: 0, 1: 0, 2: 3, 3: 1, 4: 0}


def test_classification_returns_only_first_matching_category(inputs):
    classified_df = audit_trail.classify_diagnoses(
        *inputs, published_code_set()
    ).filter("person_id IN (5, 9)")
    assert as_dict(classified_df.select("code", "category_id")) == {
        "404.03": 2,
        "R51": 0,
    }
    assert as_dict(
        audit_trail.drop_uncategorized(classified_df).select("code", "category_id")
    ) == {"404.03": 2}
    weighted_df = scoring.assign_weights(classified_df, published_code_set().weights())
    assert as_dict(weighted_df.select("code", "weight")) == {"404.03": 1, "R51": 0}


@pytest.mark.parametrize("size", [0, 300, 1_200])
def test_handles_empty_and_large_code_sets(spark, size):
    code_set = CodeSet(
        Category(i, str(i), [f"{i:04d}"], {"weight": i}) for i in range(size)
    )
    persons = make_input_df(spark, "persons", [make_person(1)])
    diagnoses = make_input_df(
        spark,
        "diagnoses",
        [make_diagnosis(1, f"{i:04d}.9") for i in range(0, 1_200, 3)],
    )
    [row] = scoring.build_category_flags(
        person_categories(diagnoses, persons, code_set), persons, code_set
    ).collect()
    assert row.flags == [1, 0, 0] * (size // 3)
    assert row.comorbidity_score == sum(range(0, size, 3))


def test_missing_column_fails_only_jobs_that_require_it(spark, data, inputs):
    stock_schema_df = inputs[0].drop(
        "condition_source_concept_vocabulary_id",
        "recorded_at",
        "condition_occurrence_id",
    )
    stock_schema_df.write.mode("overwrite").parquet(
        Tables(spark, data).path("diagnoses")
    )
    with pytest.raises(
        InputError,
        match=r"diagnoses lacks the column\(s\) condition_source_concept_vocabulary_id",
    ):
        scores.score_lifetime(spark, data)
    assert as_dict(
        scores.score_stock_schema(spark, data)
    ) == EXPECTED_LIFETIME_SCORES | {22: 1}


def test_falls_back_to_published_code_set_only_when_enabled(spark, inputs, tmp_path):
    with pytest.raises(InputError, match="the table diagnoses is missing"):
        scores.score_lifetime(spark, str(tmp_path))
    for name, df in zip(("diagnoses", "persons"), inputs, strict=True):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(InputError, match="the table code_set is missing"):
        scores.score_lifetime(spark, str(tmp_path))
    with session_settings(spark, {USE_PUBLISHED_CODE_SET: "true"}):
        assert (
            as_dict(scores.score_lifetime(spark, str(tmp_path)))
            == EXPECTED_LIFETIME_SCORES
        )


def test_inputs_are_read_with_declared_types(spark, data, inputs):
    int_id_df = inputs[0].withColumn("person_id", F.col("person_id").cast("int"))
    writer = int_id_df.write.mode("overwrite").partitionBy("condition_type_concept_id")
    writer.parquet(Tables(spark, data).path("diagnoses"))
    result = scores.score_lifetime(spark, data)
    assert result.dtypes == [("person_id", "bigint"), ("comorbidity_score", "bigint")]
    assert as_dict(result) == EXPECTED_LIFETIME_SCORES
