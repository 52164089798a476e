"""Values and snapshots that a job's state depends on, persisted with it so later runs can reuse them or detect changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from morbiscope.codesets import CodeSet
from morbiscope.errors import InputError
from morbiscope.sources import files, workspace
from morbiscope.sources.tables import Tables


def get_or_pin_value(
    spark: SparkSession, folder: str, name: str, compute_value: Callable[[], object]
) -> str:
    """Return the value pinned for `folder` and `name`. On first use, compute it and store it as an empty file's name."""
    pin_folder = f"{folder}/_pinned/{name}"
    if not files.list_names(spark, pin_folder):
        files.touch(spark, f"{pin_folder}/{compute_value()}")
    return files.list_names(spark, pin_folder)[-1]


def require_unchanged(
    spark: SparkSession, folder: str, name: str, fingerprint: str
) -> None:
    if get_or_pin_value(spark, folder, name, lambda: fingerprint) != fingerprint:
        raise InputError(
            f"{name} has changed since the results in {folder} were begun; use a new output folder"
        )


def code_set(tables: Tables, folder: str) -> CodeSet:
    """Return the code set, raising `InputError` if the state in `folder` was built with a different one."""
    require_unchanged(tables.spark, folder, "code_set", tables.code_set.fingerprint)
    return tables.code_set


def get_or_create_snapshot(
    spark: SparkSession, parent_folder: str, write_snapshot: Callable[[str], None]
) -> str:
    """Return the path of the first complete snapshot in `parent_folder`, calling `write_snapshot` if there is none."""
    for snapshot_name in files.list_names(spark, parent_folder):
        if files.is_complete(spark, f"{parent_folder}/{snapshot_name}"):
            return f"{parent_folder}/{snapshot_name}"
    write_snapshot(folder := workspace.new_folder_path(spark, "files", parent_folder))
    return folder


def table(df: DataFrame, parent_folder: str) -> DataFrame:
    """Read the snapshot stored in `parent_folder`, creating it from `df` on first use."""
    folder = get_or_create_snapshot(
        df.sparkSession, parent_folder, lambda path: files.write_with_marker(df, path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)
