"""Exception types and input validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when a table, parameter or setting is invalid for the job."""


class DatabaseError(RuntimeError):
    """Raised when a database query fails or a table transfer is incomplete."""


def require_columns(df: DataFrame, table_name: str, columns: Iterable[str]) -> None:
    """Raise an `InputError` listing all required `columns` that are missing from `df`, if any."""
    present = {column.lower() for column in df.columns}
    missing = [column for column in columns if column not in present]
    if missing:
        raise InputError(
            f"{table_name} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )
