"""Eligibility filters for diagnoses.

A diagnosis is *eligible* if it is on the problem list and starts on or after the person's birth date.
Diagnoses with a null type, start date or birth date, or with no match in the person table, are ineligible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.errors import require_columns
from morbiscope.functions.dates import DateLike, parse_date
from morbiscope.operators.skew import (
    fits_broadcast,
    join_for_grouping,
    join_lookup,
    aggregate_groups,
)

# The OMOP type concept of the problem list.
PROBLEM_LIST_TYPE_ID = 32840

COLUMN_ALIASES = {
    "condition_source_value": "code",
    "condition_source_concept_vocabulary_id": "vocabulary",
}
# Columns added by matching and the birth date filter. Input columns with these names are ignored.
WORKING_COLUMNS = (
    *COLUMN_ALIASES.values(),
    "stem",
    "listed",
    "longer",
    "prefix",
    "category_id",
    "birth_date",
)


def with_column_aliases(diagnoses: DataFrame) -> DataFrame:
    """Validate the columns required for scoring and apply the short aliases `code` and `vocabulary`."""
    required_columns = [
        "person_id",
        "condition_type_concept_id",
        "condition_start_date",
        *COLUMN_ALIASES,
    ]
    require_columns(diagnoses, "diagnoses", required_columns)
    return diagnoses.drop(*WORKING_COLUMNS).withColumnsRenamed(COLUMN_ALIASES)


def on_problem_list() -> Column:
    return F.col("condition_type_concept_id").eqNullSafe(PROBLEM_LIST_TYPE_ID)


def on_or_after_birth() -> Column:
    return F.col("condition_start_date") >= F.col("birth_date")


def filter_problem_list(
    diagnoses: DataFrame, type_id: int = PROBLEM_LIST_TYPE_ID
) -> DataFrame:
    """Keep the diagnoses of one source, by default the problem list."""
    return diagnoses.filter(F.col("condition_type_concept_id") == type_id)


def filter_date_window(
    diagnoses: DataFrame, since: DateLike | None = None, until: DateLike | None = None
) -> DataFrame:
    """Keep the diagnoses with `since <= condition_start_date < until`. Both bounds are optional."""
    require_columns(diagnoses, "diagnoses", ["condition_start_date"])
    if since is not None:
        diagnoses = diagnoses.filter(
            F.col("condition_start_date") >= parse_date(since, "since")
        )
    if until is not None:
        diagnoses = diagnoses.filter(
            F.col("condition_start_date") < parse_date(until, "until")
        )
    return diagnoses


def get_birth_dates(persons: DataFrame) -> DataFrame:
    """Return one row per person with a nullable `birth_date`. A precomputed result is returned unchanged."""
    if persons.columns == ["person_id", "birth_date"]:
        return persons
    require_columns(persons, "persons", ["person_id", "birth_datetime"])
    return persons.groupBy("person_id").agg(
        F.min(F.col("birth_datetime").cast("date")).alias("birth_date")
    )


def attach_birth_date(
    df: DataFrame, persons: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add `birth_date` to every row, null for unknown persons. See `join_lookup` for `keys_from`."""
    salt_columns = [
        name
        for name in ("condition_occurrence_id", "condition_start_date")
        if name in df.columns
    ]
    return join_lookup(
        df,
        get_birth_dates(persons),
        "person_id",
        "left",
        keys_from=keys_from,
        spread_by=salt_columns,
    )


def filter_on_or_after_birth(
    df: DataFrame, persons: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add `birth_date` and keep the rows that start on or after it."""
    return attach_birth_date(df, persons, keys_from).filter(on_or_after_birth())


def distinct_on_or_after_birth(
    df: DataFrame,
    persons: DataFrame,
    columns: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct `columns` (including `person_id`) of rows starting on or after birth, using one shuffle."""
    salt_columns = [
        name
        for name in ("condition_occurrence_id", "condition_start_date")
        if name in columns
    ]
    joined = join_for_grouping(
        df, get_birth_dates(persons), "person_id", salt_columns, keys_from
    )
    other_columns = [name for name in columns if name != "person_id"]
    return aggregate_groups(
        joined.filter(on_or_after_birth()), "person_id", other_columns
    ).select(*columns)


def groups_on_or_after_birth(
    df: DataFrame,
    persons: DataFrame,
    *keys: Column | str,
    keys_from: DataFrame | None = None
) -> DataFrame:
    """Return the distinct (person_id, *keys) with at least one row starting on or after birth.

    A group qualifies if and only if its latest start date does. Rows are therefore pre-aggregated to one per group
    before the shuffle by person, so even a heavily skewed person contributes few rows to the join. If `keys` contain
    free text with unbounded cardinality, pass `keys_from` (see `join_lookup`) to salt the skewed person ids.
    """
    latest_starts = df.groupBy("person_id", *keys).agg(
        F.max("condition_start_date").alias("condition_start_date")
    )
    if keys_from is None:
        valid_groups = latest_starts.join(get_birth_dates(persons), "person_id").filter(
            on_or_after_birth()
        )
    else:
        valid_groups = filter_on_or_after_birth(latest_starts, persons, keys_from)
    return valid_groups.drop("condition_start_date", "birth_date")


def days_on_or_after_birth(
    df: DataFrame, persons: DataFrame, *keys: str, needed_for: DataFrame | None = None
) -> DataFrame:
    """Return the distinct (person_id, *keys, condition_start_date, birth_date) of rows starting on or after birth.

    `needed_for` limits the result to the persons in that table. A small birth date lookup is broadcast to filter rows
    during the scan. Otherwise rows are deduplicated before the join, limiting each person to one row per key and day.
    """
    start_dates = df.select("person_id", *keys, "condition_start_date")
    birth_dates = get_birth_dates(persons)
    can_broadcast = fits_broadcast(birth_dates)
    if needed_for is not None:
        person_ids = needed_for.select("person_id").distinct()
        birth_dates = birth_dates.join(person_ids, "person_id", "left_semi")
        can_broadcast = can_broadcast or fits_broadcast(person_ids)
    if can_broadcast:
        return (
            start_dates.join(F.broadcast(birth_dates), "person_id")
            .filter(on_or_after_birth())
            .distinct()
        )
    return (
        start_dates.distinct()
        .join(birth_dates, "person_id")
        .filter(on_or_after_birth())
    )


def select_eligible_diagnoses(
    diagnoses: DataFrame, persons: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct `columns` of eligible diagnoses. `columns` uses the aliases and may include `birth_date`."""
    return distinct_on_or_after_birth(
        filter_problem_list(with_column_aliases(diagnoses)), persons, columns
    )
