"""Read input tables as streaming Parquet file sources."""

import math

from pyspark.sql import DataFrame

from morbiscope.sources import files, pinned
from morbiscope.sources.tables import (
    Tables,
    resolve_read_schema,
    cast_to_declared_types,
)

DEFAULT_NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 2_000
# By default Spark skips a new file whose modification time is a week older than the latest it has read.
MAX_FILE_AGE = "36500d"


def read_table_stream(
    tables: Tables, name: str, job_folder: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream table `name` with its declared schema, processing the backlog in roughly `num_batches` or more batches.

    A folder or catalog table is monitored in place, and new files are picked up by later batches. A single-file table
    is first split into several files under `job_folder`, once, with its rows unchanged. New rows cannot be detected
    within a single file, so a resumed job fails if that file has changed.
    """
    spark = tables.spark
    reader = spark.readStream.options(
        maxFilesPerTrigger=MAX_FILES_PER_BATCH, maxFileAge=MAX_FILE_AGE
    )
    if qualified_name := tables.catalog_name(name):
        return cast_to_declared_types(reader.table(qualified_name), name)
    path = tables.path(name)
    schema = resolve_read_schema(spark, path, name)
    if not files.is_folder(spark, path):
        pinned.require_unchanged(
            spark, job_folder, name, files.fingerprint(spark, path)
        )
        path = _split_into_files(
            spark.read.schema(schema).parquet(path),
            f"{job_folder}/arrivals/{name}",
            num_batches,
        )
    files_per_batch = min(
        max(files.count_files(spark, path) // num_batches, 1), MAX_FILES_PER_BATCH
    )
    stream_df = (
        reader.option("maxFilesPerTrigger", files_per_batch)
        .schema(schema)
        .parquet(path)
    )
    return cast_to_declared_types(stream_df, name)


def _split_into_files(df: DataFrame, parent: str, num_files: int) -> str:
    """Split `df` into files and return their folder. A resumed job reuses it, as its checkpoint lists the files."""

    def write(folder: str) -> None:
        files.write_with_marker(
            df, folder, maxRecordsPerFile=math.ceil(df.count() / num_files)
        )

    return pinned.get_or_create_snapshot(df.sparkSession, parent, write)
