"""Change data capture (CDC) for diagnoses.

Changes are last-write-wins per `condition_occurrence_id`, ordered by `changed_at` and then `change_id`.
Operation D is a delete and any other operation is a full-row upsert, so out-of-order and duplicate changes are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.sources.schemas import DIAGNOSIS_VALUE_COLUMNS

DIAGNOSIS_ID = "condition_occurrence_id"
CHANGE_ORDER = ("changed_at", "change_id")


def is_deletion() -> Column:
    return F.col("operation").eqNullSafe("D")


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each diagnosis."""
    change = F.struct(*CHANGE_ORDER, "operation", *DIAGNOSIS_VALUE_COLUMNS)
    return (
        changes.groupBy(DIAGNOSIS_ID)
        .agg(F.max(change).alias("last"))
        .select(DIAGNOSIS_ID, "last.*")
    )


def filter_newer_changes(
    latest: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return changes in `latest` that are newer than the matching `stored` row, if any, with that row's other columns.

    Both inputs must have one row per key. A null `changed_at` in `stored` means the row has never been changed.
    """
    existing = stored.withColumn("_stored_order", F.struct(*CHANGE_ORDER)).drop(
        *CHANGE_ORDER
    )
    is_stale = F.struct(*CHANGE_ORDER) <= F.col("_stored_order")
    return (
        latest.join(existing, list(keys), "left")
        .filter(~is_stale.eqNullSafe(True))
        .drop("_stored_order")
    )


def diff_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two score tables and return each person's `old_score`, `new_score` and change type (`action`)."""
    old, new = F.col("old_score"), F.col("new_score")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old != new, "updated")
    )
    joined = before.withColumnRenamed("comorbidity_score", "old_score").join(
        after.withColumnRenamed("comorbidity_score", "new_score"), "person_id", "full"
    )
    return joined.withColumn("action", action.otherwise("unchanged"))
