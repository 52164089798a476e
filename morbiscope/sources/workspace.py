"""Working folders on shared storage, for intermediate tables and for outputs with no explicit location."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from morbiscope.errors import InputError
from morbiscope.session import is_local_mode
from morbiscope.sources.files import get_file_system_and_path

log = logging.getLogger(__name__)

_scope: ContextVar[str | None] = ContextVar("workspace", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def has_shared_folder(spark: SparkSession) -> bool:
    return bool(_get_checkpoint_dir(spark)) or is_local_mode(spark)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may do without that setting."""
    if checkpoint_dir := _get_checkpoint_dir(spark):
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise InputError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="morbiscope-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under `parent`, which defaults to the shared folder."""
    return f"{parent or get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder."""
    folder = (
        str(output_dir).rstrip("/") if output_dir else new_folder_path(spark, label)
    )
    log.info("Storing results in %s", folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it on exit."""
    folder = new_folder_path(spark, label)
    file_system, path = get_file_system_and_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


@contextmanager
def scoped_workspace(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread wrote inside the `with` block.

    The tables contain patient data. Results may depend on them, so write or collect results before the block exits.
    """
    with scratch_folder(spark, "workspace") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Write `rows` to shared storage and read them back.

    This truncates the lineage. The result survives executor loss and has accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    folder = new_folder_path(spark, "table", parent or _scope.get())
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
