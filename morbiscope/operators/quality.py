"""Data quality metrics for the input tables and row counts for each stage of the scoring pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morbiscope.codesets import CodeSet
from morbiscope.operators import matching
from morbiscope.operators.eligibility import (
    get_birth_dates,
    on_or_after_birth,
    on_problem_list,
    with_column_aliases,
)
from morbiscope.operators.skew import (
    AggregateSpec,
    join_for_grouping,
    aggregate_across_salts,
    aggregate_groups,
)

# Data quality issues that scoring silently ignores, mapped to the SQL predicate that detects each one.
DIAGNOSIS_QUALITY_CHECKS = {
    "unknown_person": "is_known IS NULL",
    "null_birth": "is_known AND birth_date IS NULL",
    "null_type": "condition_type_concept_id IS NULL",
    "null_start": "condition_start_date IS NULL",
    "before_birth": "condition_start_date < birth_date",
    "end_before_start": "condition_end_date < condition_start_date",
    "empty_code": "code IS NULL OR code = ''",
    "null_vocabulary": "vocabulary IS NULL",
}
# Diagnosis-level stages, mapped to the SQL expression for one distinct diagnosis's contribution to the count.
DIAGNOSIS_STAGES = {
    "input_rows": "copies",
    "distinct_diagnoses": "1",
    "problem_list": "int(problem_list)",
    "eligible": "int(eligible)",
    "matched": "int(matched)",
}


def count_quality_issues(diagnoses: DataFrame, persons: DataFrame) -> DataFrame:
    """Count duplicates in both tables and distinct diagnoses failing each check, as (check_name, row_count) rows."""
    # The checks only test for null or empty strings, so truncate to one character to reduce shuffle size.
    rows = with_column_aliases(diagnoses).withColumns(
        {column: F.left(column, F.lit(1)) for column in ("code", "vocabulary")}
    )
    issue_bitmask = sum(
        F.when(F.expr(predicate), 1 << bit).otherwise(0)
        for bit, predicate in enumerate(DIAGNOSIS_QUALITY_CHECKS.values())
    )
    deduplicated = _deduplicate_diagnoses(
        rows, persons, diagnoses, faults=(F.bit_or, issue_bitmask)
    )
    diagnosis_counts = deduplicated.agg(
        F.zeroifnull(F.sum(F.col("copies") - 1)).alias("repeated_diagnosis"),
        *[
            F.count_if(F.getbit("faults", F.lit(bit)) == 1).alias(name)
            for bit, name in enumerate(DIAGNOSIS_QUALITY_CHECKS)
        ],
    )
    person_counts = persons.agg(
        (F.count("*") - F.count_distinct("person_id")).alias("repeated_person")
    )
    return _as_rows(diagnosis_counts, "check_name").unionByName(
        _as_rows(person_counts, "check_name")
    )


def count_stages(
    diagnoses: DataFrame, persons: DataFrame, code_set: CodeSet
) -> DataFrame:
    """Return (stage, row_count) for each stage from input rows to scored persons, in one pass over the diagnoses."""
    # Each diagnosis is counted on a row with a null code. Matched diagnoses get a second row for the category join.
    codes = F.explode_outer(F.when(F.col("matched"), F.array(F.lit(None), "code")))
    flagged = _flag_stages(diagnoses, persons, code_set).withColumn("code", codes)
    counts = _deduplicate_matches(
        matching.match_categories(flagged, code_set, how="left")
    ).agg(
        *[F.zeroifnull(F.sum(stage)).alias(stage) for stage in DIAGNOSIS_STAGES],
        F.count("longest").alias("matched_codes"),
        F.count("hit").alias("person_categories"),
        F.count_if(F.isnull("hit") & F.col("scored")).alias("scored_persons"),
    )
    return _as_rows(counts, "stage")


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Aggregate each person to one row per (`longest`, `vocabulary`), one per category `hit` and one with neither.

    The row with neither holds the person's `scored` flag. Summing a person's rows gives their `DIAGNOSIS_STAGES` counts.
    """
    is_count_row = F.isnull("code")
    category_id = matching.guarded_category_id()
    match_columns = {
        column: F.when(is_count_row & F.col("matched"), F.col(column))
        for column in ("longest", "vocabulary")
    }
    annotated = matches.withColumn("kept", category_id).withColumns(match_columns)
    rows = annotated.withColumn(
        "hit",
        F.explode_outer(F.when(F.isnotnull("kept"), F.array(F.lit(None), "kept"))),
    )
    stage_aggs = {
        stage: (F.sum, F.when(is_count_row, F.expr(count_expr)))
        for stage, count_expr in DIAGNOSIS_STAGES.items()
    }
    return aggregate_across_salts(
        rows,
        "person_id",
        ["longest", "vocabulary", "hit"],
        scored=(F.some, F.isnotnull("kept")),
        **stage_aggs,
    )


def _flag_stages(
    diagnoses: DataFrame, persons: DataFrame, code_set: CodeSet
) -> DataFrame:
    """Return one row per diagnosis with its `copies` count, a flag for each stage and its `longest` matched prefix.

    To reduce shuffle size, `code` and `vocabulary` are nulled out except for listed codes on the problem list.
    """
    rows = with_column_aliases(diagnoses).withColumn(
        "code", F.when(on_problem_list(), F.col("code"))
    )
    with_prefix = matching.match_prefix(rows, code_set, how="left").withColumnRenamed(
        "prefix", "longest"
    )
    is_listed = F.isnotnull("longest")
    is_eligible = on_problem_list() & on_or_after_birth()
    pruned = with_prefix.withColumns(
        {column: F.when(is_listed, F.col(column)) for column in ("code", "vocabulary")}
    )
    aggs = {
        "problem_list": (F.some, on_problem_list()),
        "eligible": (F.some, is_eligible),
        "matched": (F.some, is_eligible & is_listed),
    }
    return _deduplicate_diagnoses(
        pruned, persons, diagnoses, "longest", "code", "vocabulary", **aggs
    )


def _deduplicate_diagnoses(
    rows: DataFrame,
    persons: DataFrame,
    keys_from: DataFrame,
    *extra_keys: str,
    **aggs: AggregateSpec
) -> DataFrame:
    """Return one row per diagnosis with its `copies` count and `aggs`, which may use `is_known` and `birth_date`.

    Duplicates share a `person_id`, so the join and the aggregation need only one shuffle.
    """
    known_persons = get_birth_dates(persons).withColumn("is_known", F.lit(True))
    joined = join_for_grouping(
        rows, known_persons, "person_id", ["condition_occurrence_id"], keys_from
    )
    return aggregate_groups(
        joined,
        "person_id",
        ["condition_occurrence_id", *extra_keys],
        copies=(F.sum, F.lit(1)),
        **aggs,
    )


def _as_rows(counts: DataFrame, label_column: str) -> DataFrame:
    return counts.unpivot([], counts.columns, label_column, "row_count")
