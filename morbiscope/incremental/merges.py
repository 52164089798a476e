"""Incrementally maintain scores as birth dates are corrected and patient records are merged.

The birth date filter only needs the latest start date per category, so that date is stored once per record, whether
or not it passes the filter. A survivor is rescored from the records that resolve to it, without re-reading diagnoses.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morbiscope.incremental.state import MaintainedScores
from morbiscope.operators.changes import CHANGE_ORDER, filter_newer_changes
from morbiscope.operators.eligibility import get_birth_dates, groups_on_or_after_birth
from morbiscope.operators.graphs import find_terminal_nodes
from morbiscope.operators.hits import find_candidate_hits
from morbiscope.operators.scoring import sum_weights
from morbiscope.operators.skew import join_lookup
from morbiscope.sources.schemas import SCHEMAS, SCORE_COLUMNS
from morbiscope.sources.tables import Tables
from morbiscope.sources.upsert_table import UpsertTable
from morbiscope.sources.workspace import materialize, scratch_folder

BIRTH_CORRECTED, RECORD_MERGED = "B", "M"
CHANGE_KEY = ["person_id", "operation"]
RECORD_COLUMNS = {
    "person_id": "bigint",
    "birth_date": "date",
    "latest_starts": "map<bigint, date>",
}
SURVIVOR_COLUMNS = {
    "person_id": "bigint",
    "survivor_id": "bigint",
    "former_survivor_id": "bigint",
}


class MergedScores(MaintainedScores):
    """Maintain lifetime scores from a person change feed. Only the latest change per id and operation applies.

    A merge maps an id to a target id; a null target clears the mapping. Diagnoses are attributed to the *survivor*:
    the last id in the merge chain, or the smallest id in a cycle. Only the survivor's birth date is used.
    """

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        self.ledger = UpsertTable(
            self.spark,
            f"{folder}/merged_scores_ledger",
            SCHEMAS["person_changes"],
            CHANGE_KEY,
        )
        self.survivors = UpsertTable(
            self.spark,
            f"{folder}/merged_scores_survivors",
            SURVIVOR_COLUMNS,
            ["person_id"],
        )
        self.records = self._table("merged_scores_records", RECORD_COLUMNS, "person_id")
        self.scores = self._table("merged_scores", SCORE_COLUMNS, "person_id")

    def initialise(self) -> None:
        if not self.records.exists():
            hits = find_candidate_hits(self.tables.diagnoses, self.code_set)
            latest_hits = hits.groupBy("person_id", "category_id").agg(
                F.max("condition_start_date").alias("start")
            )
            start_dates = F.map_from_entries(
                F.collect_list(F.struct("category_id", "start"))
            ).alias("latest_starts")
            births = get_birth_dates(self.tables.persons)
            self.records.replace(
                latest_hits.groupBy("person_id")
                .agg(start_dates)
                .join(births, "person_id", "full")
            )
        if not self.scores.exists():
            records = self.records.read()
            self.scores.replace(self._score(records, records))

    def apply(self, changes: DataFrame, version: int) -> None:
        latest_struct = F.max(
            F.struct(*CHANGE_ORDER, "birth_datetime", "merged_into_id")
        ).alias("last")
        supported_changes = changes.filter(
            F.col("operation").isin(BIRTH_CORRECTED, RECORD_MERGED)
        )
        latest_changes = (
            supported_changes.groupBy(CHANGE_KEY)
            .agg(latest_struct)
            .select(*CHANGE_KEY, "last.*")
        )
        stored_changes = self.ledger.read().select(*CHANGE_KEY, *CHANGE_ORDER)
        self.ledger.merge(
            filter_newer_changes(latest_changes, stored_changes, CHANGE_KEY),
            version=version,
        )
        with scratch_folder(self.spark, "merges") as scratch_dir:
            self.survivors.merge(self._changed_survivors(scratch_dir), version=version)
            remapped = self.survivors.upserted_at(version).select(
                F.explode(F.array(*SURVIVOR_COLUMNS))
            )
            corrected = (
                self.ledger.upserted_at(version)
                .filter(F.col("operation") == BIRTH_CORRECTED)
                .select("person_id")
            )
            affected_ids = materialize(
                corrected.union(remapped).distinct(), scratch_dir
            )
            rescored = affected_ids.join(
                self._rescore(affected_ids, scratch_dir), "person_id", "left"
            )
            self.scores.merge(
                rescored, delete_when=F.isnull("comorbidity_score"), version=version
            )

    def with_survivor(self, persons: DataFrame) -> DataFrame:
        """Add `survivor_id` to a DataFrame with one row per `person_id`."""
        joined = persons.join(
            self.survivors.read().drop("former_survivor_id"), "person_id", "left"
        )
        return joined.withColumn("survivor_id", F.coalesce("survivor_id", "person_id"))

    def _in_force(self, operation: str) -> DataFrame:
        return self.ledger.read().filter(F.col("operation") == operation)

    def _changed_survivors(self, scratch_dir: str) -> DataFrame:
        edges = self._in_force(RECORD_MERGED).selectExpr(
            "person_id AS source", "merged_into_id AS target"
        )
        resolved = self.with_survivor(
            find_terminal_nodes(edges, scratch_dir).withColumnRenamed(
                "node", "person_id"
            )
        )
        return (
            resolved.filter("end != survivor_id")
            .select("person_id", "end", "survivor_id")
            .toDF(*SURVIVOR_COLUMNS)
        )

    def _rescore(self, ids: DataFrame, scratch_dir: str) -> DataFrame:
        """Recompute scores for the `ids` that are survivors and have at least one hit."""
        survivors = self.with_survivor(ids).filter("survivor_id = person_id")
        all_merged = self.survivors.read().filter("survivor_id != person_id")
        merged = join_lookup(
            all_merged,
            ids.toDF("survivor_id"),
            "survivor_id",
            "left_semi",
            spread_by=["person_id"],
        )
        members = materialize(
            survivors.union(merged.select(survivors.columns)), scratch_dir
        )
        records = materialize(
            members.join(self.records.read_keys(members), "person_id", "left"),
            scratch_dir,
        )

        births = records.filter("survivor_id = person_id").join(
            self._in_force(BIRTH_CORRECTED), "person_id", "left"
        )
        birth_date = F.when(F.isnull("operation"), F.col("birth_date")).otherwise(
            F.col("birth_datetime").cast("date")
        )
        return self._score(
            records.withColumn("person_id", F.col("survivor_id")),
            births.withColumn("birth_date", birth_date),
        )

    def _score(self, records: DataFrame, births: DataFrame) -> DataFrame:
        hits = records.select(
            "person_id",
            F.explode("latest_starts").alias("category_id", "condition_start_date"),
        )
        categories = groups_on_or_after_birth(
            hits, births.select("person_id", "birth_date"), "category_id"
        )
        return sum_weights(categories, self.code_set.weights())
