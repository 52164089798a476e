"""Hit detection, the first step of every score and report.

A *hit* pairs an eligible diagnosis with a category through a prefix that matches its code and passes the guard.
Hits are available at three grains; use the coarsest that suffices, as it is the cheapest: `person_categories` (per
person and category), `find_hit_dates` (per date) and `find_hits` (per diagnosis).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.codesets import MAIN_RULES, CodeSet, Rules
from morbiscope.operators.eligibility import (
    days_on_or_after_birth,
    filter_on_or_after_birth,
    filter_problem_list,
    groups_on_or_after_birth,
    with_column_aliases,
)
from morbiscope.operators.matching import match_categories_with_guard, match_prefix


def find_candidate_hits(
    diagnoses: DataFrame,
    code_set: CodeSet,
    rules: Rules = MAIN_RULES,
    all_sources: bool = False,
) -> DataFrame:
    """Return candidate hits, before the birth date filter is applied. Requires no shuffle."""
    aliased = with_column_aliases(diagnoses)
    return match_categories_with_guard(
        aliased if all_sources else filter_problem_list(aliased), code_set, rules
    )


def find_hits(
    diagnoses: DataFrame,
    persons: DataFrame,
    code_set: CodeSet,
    *,
    rules: Rules = MAIN_RULES,
    all_sources: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return one or more rows per hit: the diagnosis with `prefix`, `category_id` and `birth_date`.

    `all_sources` includes diagnoses from outside the problem list. Streaming diagnoses require `keys_from`, a
    static table used to detect skewed person ids.
    """
    matched = find_candidate_hits(diagnoses, code_set, rules, all_sources)
    return filter_on_or_after_birth(
        matched, persons, diagnoses if keys_from is None else keys_from
    )


def find_hit_dates(
    diagnoses: DataFrame,
    persons: DataFrame,
    code_set: CodeSet,
    *,
    rules: Rules = MAIN_RULES,
    needed_for: DataFrame | None = None,
) -> DataFrame:
    """One row per (person_id, category_id, condition_start_date) with a hit, with `birth_date`.

    `needed_for` limits the result to the persons of a table, such as a cohort. If it is small, the hits of everyone
    else are dropped during the scan instead of being shuffled.
    """
    matched = find_candidate_hits(diagnoses, code_set, rules)
    return days_on_or_after_birth(
        matched, persons, "category_id", needed_for=needed_for
    )


def person_categories(
    diagnoses: DataFrame,
    persons: DataFrame,
    code_set: CodeSet,
    *,
    by: Sequence[Column | str] = (),
    rules: Rules = MAIN_RULES,
    all_sources: bool = False,
    free_text: bool = False,
) -> DataFrame:
    """The distinct (person_id, category_id, *by) with a hit. Set `free_text` if `by` can take any number of values."""
    matched = find_candidate_hits(diagnoses, code_set, rules, all_sources)
    return groups_on_or_after_birth(
        matched, persons, "category_id", *by, keys_from=diagnoses if free_text else None
    )


def matched_codes(
    diagnoses: DataFrame, persons: DataFrame, code_set: CodeSet
) -> DataFrame:
    """Return the distinct (person_id, longest matched prefix, vocabulary) of eligible diagnoses, before the guard."""
    matched = match_prefix(
        filter_problem_list(with_column_aliases(diagnoses)), code_set
    )
    return groups_on_or_after_birth(
        matched, persons, "prefix", "vocabulary", keys_from=diagnoses
    )


def find_hit_prefixes(
    diagnoses: DataFrame, persons: DataFrame, code_set: CodeSet
) -> DataFrame:
    """Return the distinct (person_id, prefix, vocabulary) of hits, for every matched prefix that passes the guard."""
    matched = find_candidate_hits(diagnoses, code_set)
    return groups_on_or_after_birth(
        matched, persons, "prefix", "vocabulary", keys_from=diagnoses
    )


def collect_category_ids(categories: DataFrame) -> DataFrame:
    """Collect each person's distinct `category_ids` in ascending order. The array size is bounded by the code set."""
    return categories.groupBy("person_id").agg(
        F.sort_array(F.collect_set("category_id")).alias("category_ids")
    )
