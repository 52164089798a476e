"""Code set model: disease categories with their code prefixes and weights."""

from __future__ import annotations

import hashlib
import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from morbiscope.errors import InputError, require_columns
from morbiscope.functions.codes import PREFIX_LENGTHS, MIN_PREFIX_LENGTH, STEM_LENGTHS

log = logging.getLogger(__name__)

# Broadcast threshold in (prefix, category) pairs. Lookup tables for larger code sets use a shuffle join.
BROADCAST_ENTRIES = 200_000

COLUMN_TYPES = {
    "category_id": pa.int64(),
    "category_ids": pa.list_(pa.int64()),
    "category": pa.string(),
    "superseded_by": pa.int64(),
    "stem": pa.string(),
    "listed": pa.string(),
    "prefix": pa.string(),
    "prefixes": pa.list_(pa.string()),
    "longer": pa.list_(pa.string()),
}


@dataclass(frozen=True)
class Category:
    """A disease category. `superseded_by` is the category id of its more severe form, if any."""

    category_id: int
    name: str
    prefixes: Sequence[str | None]
    weights: Mapping[str, int]
    superseded_by: int | None = None


class CodeSet:
    """A collection of any number of disease categories that builds the lookup tables for code matching."""

    def __init__(
        self,
        categories: Iterable[Category],
        weight_columns: Sequence[str] = ("weight",),
    ):
        self.categories = sorted(categories, key=lambda category: category.category_id)
        self.category_ids = [category.category_id for category in self.categories]
        self.weight_columns = tuple(weight_columns)
        if len(set(self.category_ids)) < len(self.category_ids):
            raise InputError("the code set uses a category_id twice")
        self._owners: dict[str, list[Category]] = {}
        for category in self.categories:
            for prefix in dict.fromkeys(category.prefixes):
                if prefix is not None and len(prefix) in PREFIX_LENGTHS:
                    self._owners.setdefault(prefix, []).append(category)
                else:
                    log.warning(
                        "Prefix %r of %s never matches: it is not 3 to 5 characters",
                        prefix,
                        category.name,
                    )

    @property
    def matchable_prefixes(self) -> list[str]:
        return list(self._owners)

    @property
    def fits_broadcast(self) -> bool:
        return sum(map(len, self._owners.values())) <= BROADCAST_ENTRIES

    @property
    def fingerprint(self) -> str:
        """A hash of the prefix-to-category mapping and default weights, which determine hits and scores."""
        mapping = sorted(
            (prefix, [c.category_id for c in categories])
            for prefix, categories in self._owners.items()
        )
        return hashlib.sha256(
            json.dumps([mapping, self.weights()]).encode()
        ).hexdigest()[:16]

    @classmethod
    def from_table(cls, df: DataFrame) -> CodeSet:
        """Load one category per row. All integer columns except `category_id` and `superseded_by` are weights."""
        require_columns(df, "code_set", ["category_id", "category", "prefixes"])
        weight_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
            and field.name not in ("category_id", "superseded_by")
        ]
        rows = [row.asDict() for row in df.collect()]
        if any(row["category_id"] is None for row in rows):
            raise InputError("the code set has a row without a category_id")
        categories = [
            Category(
                category_id=row["category_id"],
                name=row["category"],
                prefixes=row["prefixes"] or [],
                weights={column: row[column] or 0 for column in weight_columns},
                superseded_by=row.get("superseded_by"),
            )
            for row in rows
        ]
        return cls(categories, weight_columns)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the code set to a DataFrame. This is the inverse of `from_table`."""
        rows = [
            (
                c.category_id,
                c.name,
                list(c.prefixes),
                *(c.weights[w] for w in self.weight_columns),
                c.superseded_by,
            )
            for c in self.categories
        ]
        return _create_local_dataframe(
            spark,
            rows,
            "category_id",
            "category",
            "prefixes",
            *self.weight_columns,
            "superseded_by",
        )

    def weights(self, weight_column: str = "weight") -> dict[int, int]:
        """Return the weights in `weight_column`, keyed by category id."""
        if weight_column not in self.weight_columns:
            raise InputError(
                f"the code set has no weight column {weight_column!r}; choose from {list(self.weight_columns)}"
            )
        return {
            category.category_id: category.weights[weight_column]
            for category in self.categories
        }

    def hit_lookup(self, spark: SparkSession) -> DataFrame:
        """Build a lookup keyed by stem, where a code matching `listed` is a hit for `prefix` in `category_id`."""
        rows = [
            (stem, listed, prefix, category.category_id)
            for listed in self._owners
            for prefix in self._brought_by(listed)
            for category in self._owners[prefix]
            for stem in _get_matching_stems(listed)
        ]
        return _create_local_dataframe(
            spark, rows, "stem", "listed", "prefix", "category_id"
        )

    def prefix_lookup(self, spark: SparkSession) -> DataFrame:
        """Build a lookup keyed by stem, pairing each `prefix` with the `longer` prefixes a code could also match."""
        longer_prefixes = defaultdict(list)
        for prefix in self._owners:
            for length in range(len(prefix)):
                longer_prefixes[prefix[:length]].append(prefix)
        rows = [
            (
                stem,
                prefix,
                [
                    other
                    for other in longer_prefixes[prefix.replace(".", "")]
                    if len(other) > len(prefix)
                ],
            )
            for prefix in self._owners
            for stem in _get_matching_stems(prefix)
        ]
        return _create_local_dataframe(spark, rows, "stem", "prefix", "longer")

    def parent_lookup(self, spark: SparkSession) -> DataFrame:
        """Build a lookup from each `listed` prefix to every code set `prefix` it starts with, including itself."""
        rows = [
            (listed, prefix)
            for listed in self._owners
            for prefix in self._brought_by(listed)
        ]
        return _create_local_dataframe(spark, rows, "listed", "prefix")

    def category_lookup(self, spark: SparkSession) -> DataFrame:
        """Build a lookup with one row per `prefix`, holding the distinct `category_ids` it belongs to."""
        rows = [
            (prefix, [c.category_id for c in categories])
            for prefix, categories in self._owners.items()
        ]
        return _create_local_dataframe(spark, rows, "prefix", "category_ids")

    def _brought_by(self, listed: str) -> list[str]:
        candidate_prefixes = (
            listed[:length] for length in range(MIN_PREFIX_LENGTH, len(listed) + 1)
        )
        return [prefix for prefix in candidate_prefixes if prefix in self._owners]


def _get_matching_stems(prefix: str) -> list[str]:
    """Return the stems of the codes that can match `prefix`."""
    return [prefix[:length] for length in STEM_LENGTHS]


def _create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], *names: str
) -> DataFrame:
    """Create a local relation from `rows`. Uses Arrow because passing a plain list would start Python workers."""
    columns = {
        name: pa.array([row[index] for row in rows], COLUMN_TYPES.get(name, pa.int32()))
        for index, name in enumerate(names)
    }
    return spark.createDataFrame(pa.table(columns))
