"""Score against multiple code sets in one pass over the diagnoses.

The code sets are given as one flat table with `code_set_name`, `prefix` and `weight`; its other columns identify a
category. A category includes the prefixes of all its rows and takes their maximum weight, defaulting to 0. The table
can be any size: it stays a DataFrame and is broadcast only if it is small.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from morbiscope.codesets import MAIN_RULES
from morbiscope.codesets.rules import ICD10
from morbiscope.errors import require_columns
from morbiscope.functions.codes import (
    PREFIX_LENGTHS,
    STEM_LENGTHS,
    has_matchable_length,
    extract_prefixes,
    stem_key,
)
from morbiscope.operators.eligibility import (
    filter_problem_list,
    groups_on_or_after_birth,
    with_column_aliases,
)
from morbiscope.operators.matching import drop_ambiguous_v_codes
from morbiscope.operators.skew import join_lookup
from morbiscope.sources.workspace import materialize

log = logging.getLogger(__name__)


def warn_of_unmatchable_prefixes(study_sets: DataFrame) -> None:
    """Log the number of rows whose prefix can never match, with an example."""
    unmatchable = study_sets.filter(~has_matchable_length("prefix"))
    count, example = unmatchable.agg(
        F.count("*"), F.max(F.struct("prefix", "code_set_name"))
    ).first()
    if count:
        log.warning(
            "%d listed prefixes are not 3 to 5 characters and never match, such as %r in %s",
            count,
            *example
        )


def match_categories_by_set(
    diagnoses: DataFrame, persons: DataFrame, study_sets: DataFrame
) -> DataFrame:
    """Return one row per person, code set and category matched under the main rules, with the category's `weight`."""
    require_columns(
        study_sets, "study_code_sets", ["code_set_name", "category", "prefix", "weight"]
    )
    category_keys = [
        column for column in study_sets.columns if column not in ("prefix", "weight")
    ]
    lookup = materialize(_build_prefix_lookup(study_sets, category_keys))
    # Reduce diagnoses to listed prefixes before fanning out to the code sets, to limit the size of the main shuffle.
    person_prefixes = _match_prefixes_by_person(
        diagnoses, persons, lookup.select("listed").distinct()
    )
    hits = drop_ambiguous_v_codes(
        join_lookup(person_prefixes.repartition("person_id"), lookup, "listed")
    )
    return hits.select("person_id", *category_keys, "weight").distinct()


def score_code_sets(
    diagnoses: DataFrame, persons: DataFrame, study_sets: DataFrame
) -> DataFrame:
    """Return the matched category count and score for each (code set, person) pair with a hit."""
    categories = match_categories_by_set(diagnoses, persons, study_sets)
    warn_of_unmatchable_prefixes(study_sets)
    return categories.groupBy("code_set_name", "person_id").agg(
        F.count("*").alias("category_count"), F.sum("weight").alias("comorbidity_score")
    )


def _build_prefix_lookup(study_sets: DataFrame, category_keys: list[str]) -> DataFrame:
    """Map each `listed` prefix to itself and its parents in the same code set, as `prefix`, with their categories."""
    entries = study_sets.groupBy(*category_keys, "prefix").agg(
        F.max("weight").alias("weight")
    )
    category_weight = F.coalesce(
        F.max("weight").over(Window.partitionBy(*category_keys)), F.lit(0)
    )
    entries = entries.withColumn("weight", category_weight).filter(
        has_matchable_length("prefix")
    )
    listed_prefixes = study_sets.filter(has_matchable_length("prefix")).select(
        "code_set_name", F.col("prefix").alias("listed")
    )
    expanded = listed_prefixes.distinct().withColumn(
        "prefix", F.explode(extract_prefixes(F.col("listed"), PREFIX_LENGTHS))
    )
    return expanded.join(entries, ["code_set_name", "prefix"])


def _match_prefixes_by_person(
    diagnoses: DataFrame, persons: DataFrame, listed_prefixes: DataFrame
) -> DataFrame:
    stems = listed_prefixes.withColumn(
        "stem", F.explode(extract_prefixes(F.col("listed"), STEM_LENGTHS))
    )
    stem_lookup = stems.select("listed", F.xxhash64("stem").alias("stem_key"))
    problem_list = filter_problem_list(with_column_aliases(diagnoses)).withColumn(
        "stem_key", stem_key("code")
    )
    matched = join_lookup(problem_list, stem_lookup, "stem_key").filter(
        MAIN_RULES.matches(F.col("code"), F.col("listed"))
    )
    guarded_vocabulary = F.when(F.col("vocabulary") == ICD10, ICD10).alias("vocabulary")
    return groups_on_or_after_birth(matched, persons, "listed", guarded_vocabulary)
