import pytest
from pyspark.sql import functions as F

from morbiscope import DATABASE_RULES, MAIN_RULES, published_code_set
from morbiscope.operators import matching
from tests.support import as_dict, to_sorted_rows, make_df_from_tuples

CODE_SET = published_code_set()

# (code, vocabulary, expected categories under MAIN_RULES, expected categories under DATABASE_RULES)
CASES = [
    ("410.01", "ICD9CM", {1}, {1}),
    ("I21.4", "ICD10CM", {1}, {1}),
    ("I25.2", "ICD10CM", {1}, {1}),
    ("I25.10", "ICD10CM", set(), set()),
    ("398.91", "ICD9CM", {2}, {2}),
    ("398.90", "ICD9CM", set(), set()),
    ("404.03", "ICD9CM", {2, 13}, {2, 13}),
    ("404.13", "ICD9CM", {2, 13}, {2, 13}),
    ("404.93", "ICD9CM", {2, 13}, {2, 13}),
    ("404.01", "ICD9CM", {2}, {2}),
    ("404.02", "ICD9CM", {13}, {13}),
    ("437.3", "ICD9CM", {3, 4}, {3, 4}),
    ("43.73", "ICD9CM", {3, 4}, {3, 4}),
    ("437.0", "ICD9CM", {4}, {4}),
    ("43.70", "ICD9CM", set(), {4}),
    ("I13.2", "ICD10CM", {2}, {2}),
    ("V43.4", "ICD9CM", {3}, {3}),
    ("V43.4XXA", "ICD10CM", set(), set()),
    ("V42.0", "ICD9CM", {13}, {13}),
    ("V42.0XXA", "ICD10CM", set(), set()),
    ("V45.11", "ICD9CM", {13}, {13}),
    ("V45.1XXA", "ICD10CM", set(), set()),
    ("V56.0", "ICD9CM", {13}, {13}),
    ("V56.0XXA", "ICD10CM", set(), set()),
    ("V42.7", "ICD9CM", {9}, {9}),
    ("V42.7XXA", "ICD10CM", set(), {9}),
    ("V42.76", "ICD10CM", set(), set()),
    ("V43.4", None, {3}, set()),
    ("V42.7", None, {9}, {9}),
    ("V43.4", "ICD10", {3}, {3}),
    ("V43.4", "ICD10CM ", {3}, {3}),
    ("362.34", "ICD9CM", {4}, {4}),
    ("362.341", "ICD9CM", {4}, set()),
    ("42.8", "ICD9CM", set(), {2}),
    ("25.00", "ICD9CM", {10}, {10}),
    ("..2.5.0.0", "ICD9CM", {10}, {10}),
    ("E119", "ICD10CM", {10}, {10}),
    ("i21.4", "ICD10CM", set(), set()),
    (" I21.4", "ICD10CM", set(), set()),
    ("042", "ICD9CM", {17}, {17}),
    ("42", "ICD9CM", set(), set()),
    ("294.1", "ICD9CM", set(), set()),
    ("294.10", "ICD9CM", {5}, {5}),
    ("", "ICD10CM", set(), set()),
    (None, None, set(), set()),
    ("C44.90", "ICD10CM", set(), set()),
    ("4101234", "SNOMED", {1}, {1}),
]


@pytest.fixture
def cases(spark):
    rows = [
        (case_id, code, vocabulary)
        for case_id, (code, vocabulary, _, _) in enumerate(CASES)
    ]
    return make_df_from_tuples(
        spark, rows, number="int", code="string", vocabulary="string"
    )


def collect_categories_by_case(matched_df):
    categories_by_case = as_dict(
        matched_df.groupBy("number").agg(F.collect_set("category_id"))
    )
    return [set(categories_by_case.get(case_id, [])) for case_id in range(len(CASES))]


@pytest.mark.parametrize(("rules", "column"), [(MAIN_RULES, 2), (DATABASE_RULES, 3)])
def test_codes_match_expected_categories(cases, rules, column):
    expected = [case[column] for case in CASES]
    assert (
        collect_categories_by_case(
            matching.match_categories_with_guard(cases, CODE_SET, rules)
        )
        == expected
    )
    combined_df = matching.match_rule_sets(cases, CODE_SET, MAIN_RULES, DATABASE_RULES)
    assert collect_categories_by_case(combined_df.filter(F.col(rules.name))) == expected


def test_matches_longest_prefix(spark):
    expected = {"437.31": "4373", "43.73": "4373", "437.0": "437", "404.03": "40403"}
    expected |= dict.fromkeys(["43.70", ".", None])
    codes_df = make_df_from_tuples(spark, [(code,) for code in expected], code="string")
    assert as_dict(matching.match_prefix(codes_df, CODE_SET, how="left")) == expected


def test_listed_and_unlisted_filters_are_complementary_for_non_null_codes(cases):
    listed_df = matching.filter_listed_codes(cases, CODE_SET)
    unlisted_df = matching.filter_unlisted_codes(cases, CODE_SET)
    assert to_sorted_rows(listed_df) == to_sorted_rows(
        matching.match_prefix(cases, CODE_SET).drop("prefix")
    )
    assert to_sorted_rows(listed_df.union(unlisted_df)) == to_sorted_rows(
        cases.dropna(subset="code")
    )


def test_parent_prefixes_with_and_without_duplicates(spark):
    matched_df = make_df_from_tuples(
        spark, [("4373",), ("437",), ("428",)], prefix="string"
    )
    expected_appended = [("428", True), ("437", False), ("437", True), ("4373", True)]
    assert (
        to_sorted_rows(matching.append_parent_prefixes(matched_df, CODE_SET))
        == expected_appended
    )
    expected_deduplicated = [("428", True, 1), ("437", True, 2), ("4373", True, 1)]
    assert (
        to_sorted_rows(matching.union_parent_prefixes(matched_df, CODE_SET))
        == expected_deduplicated
    )


def test_lookup_returns_one_row_per_category_for_shared_prefix(spark):
    matched_df = make_df_from_tuples(spark, [("40403",)], prefix="string")
    expected = [
        ("40403", 2, "Congestive heart failure"),
        ("40403", 13, "Renal disease"),
    ]
    assert to_sorted_rows(matching.lookup_categories(matched_df, CODE_SET)) == expected
