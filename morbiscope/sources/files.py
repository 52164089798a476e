"""File utilities built on the Hadoop FileSystem API, so they work with any storage that Spark supports."""

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def get_file_system_and_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    file_system, path = get_file_system_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def uri_to_path(uri: str) -> str:
    """Decode a percent-encoded file URI returned by Spark into a path."""
    return unquote(uri)


def fingerprint(spark: SparkSession, file_path: str) -> str:
    """Return a fingerprint based on the file's size and modification time."""
    file_system, path = get_file_system_and_path(spark, file_path)
    status = file_system.getFileStatus(path)
    return f"{status.getLen()}-{status.getModificationTime()}"


def touch(spark: SparkSession, file_path: str) -> None:
    file_system, path = get_file_system_and_path(spark, file_path)
    file_system.createNewFile(path)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = get_file_system_and_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = get_file_system_and_path(spark, location)
    return file_system.isDirectory(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, path = get_file_system_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files in `folder` recursively, including marker files."""
    file_system, path = get_file_system_and_path(spark, folder)
    return file_system.getContentSummary(path).getFileCount()


def write_with_marker(
    df: DataFrame, folder: str, partition_by: str | None = None, **options: object
) -> None:
    """Write a new Parquet folder with the `_SUCCESS` marker `is_complete` needs, even if the cluster disables markers."""
    writer = df.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.parquet(folder, partitionBy=partition_by)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has a `_SUCCESS` marker, indicating a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def read_parquet_types(spark: SparkSession, location: str) -> dict[str, str]:
    """Return the column types of a Parquet file, or of one directly inside a folder; empty if no file is found.

    Reads a single footer, since Spark's schema inference would list all of the table's files and run a job.
    """
    file_system, path = get_file_system_and_path(spark, location)
    if not file_system.exists(path):
        return {}
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if entry.isFile() and entry.getLen() and not name.startswith(("_", ".")):
            parquet = spark._jvm.org.apache.parquet.hadoop
            input_file = parquet.util.HadoopInputFile.fromStatus(
                entry, file_system.getConf()
            )
            reader = parquet.ParquetFileReader.open(input_file)
            try:
                parquet_schema = reader.getFileMetaData().getSchema()
            finally:
                reader.close()
            datasources_package = "org.apache.spark.sql.execution.datasources"
            converter = getattr(
                spark._jvm,
                f"{datasources_package}.parquet.ParquetToSparkSchemaConverter",
            )
            schema_json = (
                converter(spark._jsparkSession.sessionState().conf())
                .convert(parquet_schema)
                .json()
            )
            return {
                field.name: field.dataType.simpleString()
                for field in StructType.fromJson(json.loads(schema_json))
            }
    return {}
