"""Aggregation and sampling over groups that may be heavily skewed."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morbiscope.errors import InputError
from morbiscope.session import get_shuffle_partitions


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: str,
    **aggs: tuple[Callable[[Column | str], Column], Column | str]
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Each aggregate is a (function, column) pair, where the function is `F.min`, `F.max` or `F.sum`. Groups are salted
    by `spread_by`, and only the partial aggregates are combined per key. Rows with a null key are dropped.
    """
    salted = rows.withColumn(
        "_piece",
        F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(rows.sparkSession))),
    )
    partials = salted.groupBy(key, "_piece").agg(
        *(func(column).alias(name) for name, (func, column) in aggs.items())
    )
    combined = partials.withColumns(
        {
            name: func(name).over(Window.partitionBy(key))
            for name, (func, _) in aggs.items()
        }
    )
    return salted.join(combined, [key, "_piece"]).drop("_piece")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudo-random number in [0, 1), so that retried tasks produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def balanced_sample(rows: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by hashing `doc_id`, balanced across `label` values as far as class sizes allow.

    Rows with a null label are dropped. The added `weight` is the number of input rows each sampled row represents.
    """
    if max_rows < 1:
        raise InputError("max_rows must be positive")
    class_counts = (
        rows.dropna(subset=label).groupBy(label).agg(F.count("*").alias("size"))
    )
    classes = class_counts.orderBy(F.desc("size"), label).limit(max_rows).toArrow()
    class_sizes = classes["size"].to_pylist()
    class_cap = _compute_class_cap(class_sizes, max_rows)
    weights = pa.array(
        [max(1.0, size / class_cap) for size in class_sizes], pa.float64()
    )
    weights_df = rows.sparkSession.createDataFrame(
        pa.table({label: classes[label], "weight": weights})
    )
    priority = deterministic_uniform("doc_id") * F.col("weight")
    return (
        rows.join(F.broadcast(weights_df), label)
        .filter(priority < 1)
        .orderBy(priority, *rows.columns)
        .limit(max_rows)
    )


def _compute_class_cap(class_sizes: Sequence[int], row_budget: int) -> float:
    """Return the per-class row cap: small classes are kept in full and the others split the remaining budget evenly."""
    for i, size in enumerate(sorted(class_sizes)):
        if size * (len(class_sizes) - i) > row_budget:
            return row_budget / (len(class_sizes) - i)
        row_budget -= size
    return float("inf")
