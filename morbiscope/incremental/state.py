"""Base class for incrementally maintained scores, which are derived through a chain of persisted state tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame

from morbiscope.operators.skew import estimate_size_in_bytes
from morbiscope.sources import pinned
from morbiscope.sources.tables import Tables
from morbiscope.sources.upsert_table import BucketedTable, UpsertTable

MIN_BUCKETS = 8
DIAGNOSIS_BYTES_PER_BUCKET = 16 << 30


class MaintainedScores(ABC):
    """Score state persisted in `folder`. The first run initialises it from `tables`; later runs open only the code set.

    Each update has a version. It is merged into `ledger` first and `scores` last, and every downstream table is
    computed from the rows stored at that version. An interrupted update can therefore be completed by reapplying it.
    """

    ledger: UpsertTable
    scores: BucketedTable

    def __init__(self, tables: Tables, folder: str):
        self.spark = tables.spark
        self.tables = tables
        self.folder = folder
        self.code_set = pinned.code_set(tables, folder)
        self.buckets = int(
            pinned.get_or_pin_value(
                self.spark, folder, "buckets", self._suitable_buckets
            )
        )

    @abstractmethod
    def initialise(self) -> None:
        """Write version 0 of each table that has not been initialised yet."""

    @abstractmethod
    def apply(self, changes: DataFrame, version: int) -> None:
        """Merge one update into every table that has not reached `version`."""

    def apply_feed(self, changes: DataFrame) -> None:
        """Complete any interrupted update, then apply `changes` as the next version."""
        if self.ledger.version() > self.scores.version():
            self.apply(changes.limit(0), self.ledger.version())
        self.apply(changes, self.scores.version() + 1)

    def _table(self, name: str, schema: Mapping[str, str], *keys: str) -> BucketedTable:
        return BucketedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, self.buckets
        )

    def _suitable_buckets(self) -> int:
        return MIN_BUCKETS + min(
            estimate_size_in_bytes(self.tables.diagnoses) // DIAGNOSIS_BYTES_PER_BUCKET,
            8_192,
        )
