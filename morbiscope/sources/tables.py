"""Read a job's input tables from Parquet files in a data folder, or from tables and views in the session catalog."""

import hashlib
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morbiscope.codesets import CodeSet, published_code_set
from morbiscope.errors import InputError
from morbiscope.sources import files
from morbiscope.sources.schemas import SCHEMAS, to_ddl

CATALOG_PREFIX = "catalog:"
# Session config keys, both disabled unless set to "true".
USE_PUBLISHED_CODE_SET = "spark.morbiscope.publishedCodeSet"
CHECK_EVERY_FILE = "spark.morbiscope.checkEveryFile"

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "decimal", "double")
DATETIME_TYPES = ("date", "timestamp", "timestamp_ntz")
# Source types that Spark's Parquet reader implicitly converts to each declared type.
COMPATIBLE_SOURCE_TYPES = {
    "int": NUMERIC_TYPES[:2],
    "bigint": NUMERIC_TYPES[:3],
    "timestamp_ntz": ("timestamp",),
}


def resolve_read_schema(spark: SparkSession, path: str, name: str) -> str:
    """Return the Parquet read schema for table `name`; `cast_to_declared_types` applies any remaining casts.

    Declared columns missing from the files are omitted. Otherwise Spark would fill them with nulls, and a job that
    needs them would silently produce no scores instead of failing. All files are assumed to share one schema unless
    `CHECK_EVERY_FILE` is set, which costs one footer read per file.
    """
    declared, stored = SCHEMAS[name], files.read_parquet_types(spark, path)
    if stored.keys() != declared.keys():
        if not files.exists(spark, path):
            raise InputError(f"the table {name} is missing: there is no {path}")
        stored = {
            column.lower(): data_type
            for column, data_type in spark.read.parquet(path).dtypes
        }
    schema = to_ddl(
        {
            c: (
                declared[c]
                if t in COMPATIBLE_SOURCE_TYPES.get(declared.get(c), ())
                else t
            )
            for c, t in stored.items()
        }
    )
    if spark.conf.get(CHECK_EVERY_FILE, None) == "true":
        _require_same_columns(
            spark, name, spark.read.schema(schema).parquet(path).inputFiles()
        )
    return schema


def _require_same_columns(spark: SparkSession, name: str, uris: list[str]) -> None:
    columns_by_uri = {
        uri: {
            column.lower()
            for column in files.read_parquet_types(spark, files.uri_to_path(uri))
        }
        for uri in uris
    }
    expected = set().union(*columns_by_uri.values()) & SCHEMAS[name].keys()
    for uri, columns in columns_by_uri.items():
        if missing := sorted(expected - columns):
            raise InputError(
                f"{uri} lacks the column(s) {', '.join(missing)}, which other files of {name} have"
            )


def cast_to_declared_types(df: DataFrame, name: str) -> DataFrame:
    """Cast numeric and datetime columns to the types declared for table `name`. Other mismatches raise `InputError`."""
    casts = {}
    for column, stored in df.dtypes:
        declared, base_type = (
            SCHEMAS[name].get(column.lower()),
            stored.partition("(")[0],
        )
        if declared is None or (column, stored) == (column.lower(), declared):
            continue
        if stored not in (declared, "void") and not any(
            {base_type, declared} <= set(type_family)
            for type_family in (NUMERIC_TYPES, DATETIME_TYPES)
        ):
            raise InputError(
                f"the column {column} of {name} holds {stored}, but must hold {declared}"
            )
        casts[column.lower()] = F.col(column).cast(declared)
    return df.withColumns(casts) if casts else df


class Tables:
    """Lazily loaded input tables.

    `data_dir` is either a folder containing each table as `<name>.parquet` (a file or folder), or `catalog:<schema>`
    to read the tables and views of a catalog schema. `names` overrides the catalog name of individual tables.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, names: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.names = dict(names or {})

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def catalog_name(self, name: str) -> str | None:
        """Return the table's name in the catalog, or None if it is read from files."""
        schema = self.data_dir.removeprefix(CATALOG_PREFIX)
        return self.names.get(name) or (
            f"{schema}.{name}" if schema != self.data_dir else None
        )

    def read(self, name: str) -> DataFrame:
        if not (qualified_name := self.catalog_name(name)):
            schema = resolve_read_schema(self.spark, self.path(name), name)
            return cast_to_declared_types(
                self.spark.read.schema(schema).parquet(self.path(name)), name
            )
        if not self.spark.catalog.tableExists(qualified_name):
            raise InputError(
                f"the table {name} is missing: the catalog has no {qualified_name}"
            )
        self.spark.catalog.refreshTable(qualified_name)
        return cast_to_declared_types(self.spark.table(qualified_name), name)

    def register(self, name: str, *, as_view: bool = False) -> str:
        """Register an external table in a catalog schema specific to the data folder and return its qualified name."""
        if qualified_name := self.catalog_name(name):
            return qualified_name
        read_schema = resolve_read_schema(self.spark, self.path(name), name)
        path = files.qualify_path(self.spark, self.path(name))
        schema_name = (
            f"morbiscope_{_digest(files.qualify_path(self.spark, self.data_dir))}"
        )
        table = f"{schema_name}.{name}_{_digest(read_schema)}"
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema_name}")
        if not self.spark.catalog.tableExists(table):
            self.spark.catalog.createTable(
                table,
                path,
                "parquet",
                self.spark.read.schema(read_schema).parquet(path).schema,
            )
        if any(column.isPartition for column in self.spark.catalog.listColumns(table)):
            self.spark.catalog.recoverPartitions(table)
        if not as_view:
            return table
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {table}_view AS SELECT * FROM {table}"
        )
        return f"{table}_view"

    @cached_property
    def diagnoses(self) -> DataFrame:
        return self.read("diagnoses")

    @cached_property
    def persons(self) -> DataFrame:
        return self.read("persons")

    @cached_property
    def code_set_table(self) -> DataFrame:
        """The `code_set` table, or the published code set if `USE_PUBLISHED_CODE_SET` is enabled."""
        if self.spark.conf.get(USE_PUBLISHED_CODE_SET, None) == "true":
            return published_code_set().to_table(self.spark)
        return self.read("code_set")

    @cached_property
    def code_set(self) -> CodeSet:
        return CodeSet.from_table(self.code_set_table)

    @property
    def scoring_inputs(self) -> tuple[DataFrame, DataFrame, CodeSet]:
        """Diagnoses, persons and the code set: the first three arguments of most operators."""
        return self.diagnoses, self.persons, self.code_set


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]
