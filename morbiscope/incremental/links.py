"""Incrementally maintain scores for linked patient records as new links and diagnoses arrive.

Each id's row stores its group's master id (the smallest id in the group), record count and categories. An update
runs on the graph of affected master ids, so previous links are never re-read. Once merged into another group, a
master never becomes a master again, so the members-by-master table is append-only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morbiscope.functions.scores import score_categories
from morbiscope.incremental.state import MaintainedScores
from morbiscope.operators.eligibility import get_birth_dates, on_or_after_birth
from morbiscope.operators.graphs import connected_components
from morbiscope.operators.hits import find_candidate_hits
from morbiscope.operators.skew import join_lookup
from morbiscope.sources.tables import Tables
from morbiscope.sources.workspace import materialize, scoped_workspace

MEMBER_COLUMNS = {
    "person_id": "bigint",
    "master_person_id": "bigint",
    "is_known": "boolean",
    "birth_date": "date",
}
RECORD_COLUMNS = {
    **MEMBER_COLUMNS,
    "record_count": "bigint",
    "category_ids": "array<bigint>",
}
LINKED_SCORE_COLUMNS = dict.fromkeys(
    ["person_id", "master_person_id", "record_count", "comorbidity_score"], "bigint"
)


class LinkedScores(MaintainedScores):
    """Maintain each known person's score across all linked ids. Birth dates are fixed at the initial load."""

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        self.ledger = self._table("linked_scores_records", RECORD_COLUMNS, "person_id")
        self.members = self._table(
            "linked_scores_members", MEMBER_COLUMNS, "master_person_id", "person_id"
        )
        self.scores = self._table("linked_scores", LINKED_SCORE_COLUMNS, "person_id")

    def events(self, links: DataFrame, diagnoses: DataFrame) -> DataFrame:
        """Union batch or streaming links and diagnoses into the event DataFrame expected by `apply`."""
        hits = find_candidate_hits(diagnoses, self.code_set).select(
            "person_id", "category_id", "condition_start_date"
        )
        valid_links = links.select("person_id", "other_person_id").filter(
            "person_id != other_person_id"
        )
        return hits.unionByName(valid_links, allowMissingColumns=True)

    def initialise(self) -> None:
        if not self.ledger.exists():
            self.ledger.replace(
                _init_singleton_groups(
                    get_birth_dates(self.tables.persons), is_known=True
                )
            )
        if not self.scores.exists():
            self.scores.replace(self._scored(self.ledger.read()))

    def apply(self, changes: DataFrame, version: int) -> None:
        with scoped_workspace(self.spark):
            self.ledger.merge(self._changed_records(changes), version=version)
        upserted = self.ledger.upserted_at(version)
        self.members.merge(
            upserted.filter("person_id != master_person_id"), version=version
        )
        self.scores.merge(self._scored(upserted), version=version)

    def _changed_records(self, changes: DataFrame) -> DataFrame:
        """Return updated rows for all members of groups that gain a record or a category."""
        latest_start = F.max("condition_start_date").alias("condition_start_date")
        events = materialize(
            changes.groupBy("person_id", "other_person_id", "category_id").agg(
                latest_start
            )
        )
        ids = (
            events.select(
                F.explode(F.array("person_id", "other_person_id")).alias("person_id")
            )
            .dropna()
            .distinct()
        )
        records = materialize(self._records(ids))
        groups = self._records(
            records.select(F.col("master_person_id").alias("person_id")).distinct()
        )
        components = connected_components(
            _build_master_edges(events, records)
        ).selectExpr("node AS person_id", "smallest_node")
        new_master = F.coalesce("smallest_node", "person_id")
        masters = materialize(
            groups.join(components, "person_id", "left").withColumn(
                "new_master", new_master
            )
        )
        master_mapping = masters.select("master_person_id", "new_master")

        hits = (
            events.dropna(subset="category_id")
            .join(records, "person_id")
            .filter(on_or_after_birth())
        )
        new_categories = hits.groupBy("master_person_id").agg(
            F.collect_set("category_id").alias("gained")
        )
        group_states = materialize(
            _merge_groups(masters.join(new_categories, "master_person_id", "left"))
        )
        updates = materialize(
            join_lookup(
                master_mapping,
                group_states,
                "new_master",
                spread_by=["master_person_id"],
            )
        )

        members = materialize(
            self.members.read_keys(updates).unionByName(masters.select(*MEMBER_COLUMNS))
        )
        updated_members = join_lookup(
            members, updates, "master_person_id", spread_by=["person_id"]
        )
        return updated_members.withColumn("master_person_id", F.col("new_master"))

    def _records(self, ids: DataFrame) -> DataFrame:
        """Look up the rows for `ids`, which must be distinct. Unseen ids become unknown persons in singleton groups."""
        stored = self.ledger.read_keys(ids)
        unseen_ids = ids.join(stored.select("person_id"), "person_id", "left_anti")
        return stored.unionByName(
            _init_singleton_groups(unseen_ids, is_known=False), allowMissingColumns=True
        )

    def _scored(self, records: DataFrame) -> DataFrame:
        score = score_categories("category_ids", self.code_set.weights())
        return records.filter("is_known").withColumn("comorbidity_score", score)


def _init_singleton_groups(persons: DataFrame, is_known: bool) -> DataFrame:
    state = {
        "is_known": F.lit(is_known),
        "record_count": F.lit(1),
        "category_ids": F.array().cast("array<bigint>"),
    }
    return persons.withColumns({"master_person_id": F.col("person_id"), **state})


def _build_master_edges(events: DataFrame, records: DataFrame) -> DataFrame:
    links = edges = events.dropna(subset="other_person_id")
    for join_key, endpoint_col in (
        ("person_id", "source"),
        ("other_person_id", "target"),
    ):
        masters = records.select("person_id", "master_person_id").toDF(
            join_key, endpoint_col
        )
        edges = join_lookup(
            edges,
            masters,
            join_key,
            keys_from=links,
            spread_by=["person_id", "other_person_id"],
        )
    return edges


def _merge_groups(masters: DataFrame) -> DataFrame:
    """Aggregate record counts and categories by `new_master`, returning only the groups that changed."""
    categories = F.array_union("category_ids", F.coalesce("gained", F.array()))
    has_changed = (F.size(categories) > F.size("category_ids")) | (
        F.col("new_master") != F.col("master_person_id")
    )
    exploded = masters.select(
        "*", has_changed.alias("has_changed"), F.posexplode_outer(categories)
    )
    merged = exploded.groupBy("new_master").agg(
        F.sum(F.when(F.zeroifnull("pos") == 0, F.col("record_count"))).alias(
            "record_count"
        ),
        F.collect_set("col").alias("category_ids"),
        F.some("has_changed").alias("has_changed"),
    )
    return merged.filter("has_changed").drop("has_changed")
