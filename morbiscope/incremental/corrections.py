"""Incremental score updates for corrected and deleted diagnoses.

Delete events do not identify the person, so a ledger keyed by diagnosis id stores each diagnosis's contribution in
`claim`: its person, start date and matched categories. Deletes are retained as tombstones so that an older change
cannot undo them. A score decreases only when no other diagnosis supports the category, so a table keyed by person
tracks diagnosis counts per category. Each change therefore reads one ledger row and at most two person rows,
regardless of how many diagnoses those persons have.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morbiscope.functions.scores import score_categories
from morbiscope.incremental.state import MaintainedScores
from morbiscope.operators.changes import (
    CHANGE_ORDER,
    DIAGNOSIS_ID,
    is_deletion,
    last_changes,
    filter_newer_changes,
)
from morbiscope.operators.eligibility import get_birth_dates, on_or_after_birth
from morbiscope.operators.hits import find_candidate_hits
from morbiscope.sources.schemas import SCORE_COLUMNS
from morbiscope.sources.tables import Tables
from morbiscope.sources.workspace import materialize, scratch_folder

CLAIM = (
    "struct<person_id: bigint, condition_start_date: date, category_ids: array<bigint>>"
)
LEDGER_COLUMNS = {
    DIAGNOSIS_ID: "bigint",
    "changed_at": "timestamp_ntz",
    "change_id": "bigint",
    "claim": CLAIM,
    "replaced_claim": CLAIM,
}
SUPPORT_COLUMNS = {
    "person_id": "bigint",
    "birth_date": "date",
    "support": "map<bigint, bigint>",
}


class CorrectedScores(MaintainedScores):
    """Maintains lifetime scores in the table `name` as diagnoses change. Birth dates are fixed at the initial load."""

    def __init__(self, tables: Tables, folder: str, name: str):
        super().__init__(tables, folder)
        self.ledger = self._table(f"{name}_ledger", LEDGER_COLUMNS, DIAGNOSIS_ID)
        self.support = self._table(f"{name}_support", SUPPORT_COLUMNS, "person_id")
        self.scores = self._table(name, SCORE_COLUMNS, "person_id")

    def initialise(self) -> None:
        if not self.ledger.exists():
            null_change_columns = dict.fromkeys(
                [*CHANGE_ORDER, "replaced_claim"], F.lit(None)
            )
            self.ledger.replace(
                self._claims(self.tables.diagnoses).withColumns(null_change_columns)
            )
        if not self.support.exists():
            null_support = F.lit(None).cast(SUPPORT_COLUMNS["support"])
            persons = get_birth_dates(self.tables.persons).withColumn(
                "support", null_support
            )
            self.support.replace(
                _apply_count_deltas(persons, _compute_count_deltas(self.ledger.read()))
            )
        if not self.scores.exists():
            self.scores.replace(
                self._scored(self.support.read()).filter(F.size("support") > 0)
            )

    def apply(self, changes: DataFrame, version: int) -> None:
        stored_entries = (
            self.ledger.read_keys(changes)
            .drop("replaced_claim")
            .withColumnRenamed("claim", "replaced_claim")
        )
        latest_changes = last_changes(changes)
        incoming_entries = latest_changes.select(DIAGNOSIS_ID, *CHANGE_ORDER).join(
            self._claims(latest_changes.filter(~is_deletion())), DIAGNOSIS_ID, "left"
        )
        self.ledger.merge(
            filter_newer_changes(incoming_entries, stored_entries, [DIAGNOSIS_ID]),
            version=version,
        )

        with scratch_folder(self.spark, "corrections") as scratch_dir:
            deltas = _compute_count_deltas(self.ledger.upserted_at(version))
            affected_persons = materialize(self.support.read_keys(deltas), scratch_dir)
            self.support.merge(
                _apply_count_deltas(affected_persons, deltas), version=version
            )
        updated_scores = self._scored(self.support.upserted_at(version))
        self.scores.merge(
            updated_scores, delete_when=F.size("support") == 0, version=version
        )

    def _claims(self, diagnoses: DataFrame) -> DataFrame:
        claim = F.struct(
            "person_id", "condition_start_date", F.collect_set("category_id")
        ).alias("claim")
        hits = find_candidate_hits(diagnoses, self.code_set)
        return (
            hits.groupBy(DIAGNOSIS_ID, "person_id", "condition_start_date")
            .agg(claim)
            .select(DIAGNOSIS_ID, "claim")
        )

    def _scored(self, persons: DataFrame) -> DataFrame:
        return persons.withColumn(
            "comorbidity_score",
            score_categories(F.map_keys("support"), self.code_set.weights()),
        )


def _compute_count_deltas(entries: DataFrame) -> DataFrame:
    """Compute the net change in diagnosis count per person, category and start date from ledger entries."""
    signed_df = entries.selectExpr(
        "stack(2, claim, 1, replaced_claim, -1) AS (claim, sign)"
    ).select("claim.*", "sign")
    exploded_df = signed_df.withColumn("category_id", F.explode("category_ids"))
    return exploded_df.groupBy("person_id", "category_id", "condition_start_date").agg(
        F.sum("sign").alias("diagnoses")
    )


def _apply_count_deltas(persons: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add the deltas that satisfy `on_or_after_birth` to each person's `support` counts."""
    current_counts = persons.select(
        "person_id",
        "birth_date",
        F.explode_outer("support").alias("category_id", "diagnoses"),
    )
    eligible_deltas = (
        deltas.join(persons, "person_id")
        .filter(on_or_after_birth())
        .select(current_counts.columns)
    )
    total = F.sum("diagnoses").alias("total")
    totals = (
        current_counts.union(eligible_deltas)
        .groupBy("person_id", "birth_date", "category_id")
        .agg(total)
    )
    positive_counts = F.collect_list(
        F.when(F.col("total") > 0, F.struct("category_id", "total"))
    )
    return totals.groupBy("person_id", "birth_date").agg(
        F.map_from_entries(positive_counts).alias("support")
    )
