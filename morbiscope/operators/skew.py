"""Skew-resistant joins, aggregations and rankings for data where one key holds a large share of the rows."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from morbiscope.session import get_shuffle_partitions
from morbiscope.sources.workspace import materialize

# Keys outside the top 1,000 each hold under 0.1% of the rows and are joined without salting.
MAX_HOT_KEYS = 1_000
# More partitions lower the hot key threshold, so the sample size must scale with the partition count.
PROFILE_BYTES_PER_PARTITION = 1 << 12
PROFILE_BYTES = 1 << 20
PROFILE_FILES = 2_000
SALTS_PER_PARTITION = 4
# An aggregation task holds its rows in a sort buffer and two hash tables, which take about 30x their stored size.
GROUPING_BYTES_PER_PARTITION = 8 << 20
# Upper limit on shuffle partitions, unless the session is configured with more.
MAX_GROUPING_PARTITIONS = 1 << 15

# An (aggregate function, input column) pair. The function must be able to merge its own partial results, as `F.sum`
# and `F.min` can.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the size estimate Catalyst uses to plan broadcast joins. Does not trigger a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_grouping_partitions(*dfs: DataFrame) -> int:
    """Return the session's shuffle partition count, increased as needed to bound the data per task for `dfs`.

    Sizes come from the plans' leaf nodes, because estimates multiply across joins. Leaves of unknown size are ignored.
    """
    spark = dfs[0].sparkSession
    default_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    plan_leaves = [
        df._jdf.queryExecution().optimizedPlan().collectLeaves() for df in dfs
    ]
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes()))
        for leaves in plan_leaves
        for i in range(leaves.size())
    ]
    required_partitions = (
        sum(size for size in sizes if size < default_size)
        // GROUPING_BYTES_PER_PARTITION
    )
    return max(
        get_shuffle_partitions(spark), min(required_partitions, MAX_GROUPING_PARTITIONS)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is estimated to fit the broadcast threshold. Used before broadcasting any unbounded table."""
    return estimate_size_in_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def materialize_if_large(lookup: DataFrame) -> DataFrame:
    """Materialize `lookup` if its estimate exceeds the broadcast threshold, so joins are planned on its actual size.

    Estimates ignore filters and multiply across joins, so relying on one could shuffle a huge table for a tiny lookup.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup)


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the values of `key`, including null, that would each fill at least half an average shuffle partition.

    Frequencies are estimated from a sample of fixed expected size. The estimate affects only partitioning, never
    results. Tables well under the broadcast threshold are skipped because they cannot overload a task, and
    streaming DataFrames because they cannot be profiled.
    """
    return _profile_skew(rows, get_shuffle_partitions(rows.sparkSession), key)[0]


def _profile_skew(
    rows: DataFrame, partitions: int, key: str, *group_columns: str
) -> tuple[list, bool]:
    """Return the hot keys (see `find_hot_keys`) and whether any (key, *group_columns) group is hot, from one sample."""
    spark = rows.sparkSession
    if rows.isStreaming or 4 * estimate_size_in_bytes(rows) <= get_broadcast_threshold(
        spark
    ):
        return [], False
    grouped = _sample_keys(rows, key, *group_columns, partitions=partitions).rollup(
        key, *group_columns
    )
    counts = grouped.agg(
        F.bit_count(F.grouping_id()).alias("level"), F.count("*").alias("size")
    )
    top_groups = counts.orderBy(F.desc("size"), F.desc("level")).take(
        MAX_HOT_KEYS * (1 + len(group_columns)) + 1
    )
    hot_groups = [
        row
        for row in top_groups[1:]
        if 2 * partitions * row["size"] >= top_groups[0]["size"]
    ]
    return [row[key] for row in hot_groups if row["level"] == len(group_columns)], any(
        row["level"] == 0 for row in hot_groups
    )


def _sample_keys(
    rows: DataFrame, *keys: str, partitions: int | None = None
) -> DataFrame:
    """Sample up to about `PROFILE_BYTES` of keys, reading only about `PROFILE_FILES` files if there are many more."""
    target_bytes = min(
        PROFILE_BYTES,
        PROFILE_BYTES_PER_PARTITION
        * (partitions or get_shuffle_partitions(rows.sparkSession)),
    )
    size = estimate_size_in_bytes(rows.select(*keys))
    file_buckets = len(rows._jdf.inputFiles()) // PROFILE_FILES
    if file_buckets > 1:
        # File metadata is unavailable after an aggregate or a union, so fall back to sampling the full input.
        with suppress(AnalysisException):
            file_path = rows.metadataColumn("_metadata")["file_path"]
            rows, size = (
                rows.filter(F.pmod(F.xxhash64(file_path), file_buckets) == 0),
                size // file_buckets,
            )
    return rows.select(*keys).sample(min(1.0, target_bytes / max(size, 1)), seed=0)


class KeySalter:
    """Splits the hot keys of `profile` into salt buckets, identified by a `_salt` column. Other keys get one bucket.

    Hot keys are detected lazily and cached. Pass `partitions` if the shuffle uses more than the session default.
    """

    def __init__(self, profile: DataFrame, key: str, partitions: int | None = None):
        self.profile = profile
        self.key = key
        self.partitions = partitions
        self.columns = [key, "_salt"]

    @cached_property
    def hot(self) -> list:
        return find_hot_keys(self.profile, self.key)

    @cached_property
    def _pieces(self) -> Column:
        is_hot = F.isnull(self.key) | F.col(self.key).isin(
            [value for value in self.hot if value is not None]
        )
        partitions = self.partitions or get_shuffle_partitions(
            self.profile.sparkSession
        )
        return F.when(is_hot, SALTS_PER_PARTITION * partitions).otherwise(1)

    def scatter(self, rows: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
        """Salt each row by hashing its input partition ID and the `spread_by` columns.

        The partition ID spreads even identical rows and, unlike a random salt, is stable across task retries.
        """
        return rows.withColumn(
            "_salt", F.pmod(F.hash(F.spark_partition_id(), *spread_by), self._pieces)
        )

    def scatter_by(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Salt each row by hashing only `columns`, so rows with equal values stay co-located."""
        return rows.withColumn("_salt", F.pmod(F.hash(*columns), self._pieces))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        return rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._pieces - 1))
        )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_from: DataFrame | KeySalter | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `rows`, which may be skewed on the join key, to a `lookup` with few rows per key.

    The lookup is broadcast if it fits the threshold; otherwise hot keys are salted. `how` is inner, left, left_semi
    or left_anti. If given, `keys_from` is used for hot key detection: a table with the same keys as `rows` that is
    cheaper to scan, or static when `rows` is streaming. Pass the same `KeySalter` to reuse its hot keys across joins.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    salter = (
        keys_from
        if isinstance(keys_from, KeySalter)
        else KeySalter(rows if keys_from is None else keys_from, key)
    )
    if not salter.hot:
        return rows.join(lookup, key, how)
    return (
        salter.scatter(rows, spread_by)
        .join(salter.replicate(lookup), salter.columns, how)
        .drop("_salt")
    )


def join_for_grouping(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    group_columns: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join like `join_lookup`, preparing for `aggregate_groups` by `key`, `group_columns` and any other columns.

    Hot keys are salted by `group_columns`, so the aggregation reuses the join's shuffle. That cannot split rows with
    equal `group_columns`; if such a group is itself hot, it is distributed by `_piece` and the aggregation shuffles
    again. Inputs too large for the session's partition count get more partitions and are shuffled even if the lookup
    is small: nearly every row is its own group, so map-side aggregation would hold a whole file split in memory.
    """
    partitions = estimate_grouping_partitions(rows, lookup)
    can_broadcast = fits_broadcast(lookup)
    if can_broadcast and partitions == get_shuffle_partitions(rows.sparkSession):
        return rows.join(F.broadcast(lookup), key, "left").withColumn("_salt", F.lit(0))
    salter = KeySalter(rows if keys_from is None else keys_from, key, partitions)
    salter.hot, has_hot_groups = _profile_skew(
        salter.profile, partitions, key, *group_columns
    )
    salted = (
        salter.scatter(rows, group_columns)
        if has_hot_groups
        else salter.scatter_by(rows, group_columns)
    )
    repartitioned = salted.repartition(partitions, *salter.columns)
    if can_broadcast:
        joined = repartitioned.join(F.broadcast(lookup), key, "left")
    else:
        salted_lookup = salter.replicate(lookup).repartition(
            partitions, *salter.columns
        )
        joined = repartitioned.join(salted_lookup, salter.columns, "left")
    return (
        joined.withColumnRenamed("_salt", "_piece").withColumn("_salt", F.lit(0))
        if has_hot_groups
        else joined
    )


def aggregate_groups(
    joined: DataFrame, key: str, by: Sequence[str], **aggs: AggregateSpec
) -> DataFrame:
    """Aggregate the output of `join_for_grouping` to one row per `key` and `by`, with its `_salt` and `aggs`."""
    if "_piece" in joined.columns:
        return aggregate_across_salts(
            joined.withColumn("_salt", F.col("_piece")), key, by, **aggs
        )
    return _aggregate_by_salt(joined, key, by, aggs)


def aggregate_across_salts(
    salted: DataFrame, key: str, by: Sequence[str], **aggs: AggregateSpec
) -> DataFrame:
    """Like `aggregate_groups`, for groups that may span several `_salt` values. Shuffles only partial aggregates."""
    partials = _aggregate_by_salt(salted, key, by, aggs).withColumn(
        "_salt", F.hash(*by)
    )
    repartitioned = partials.repartition(
        estimate_grouping_partitions(salted), key, "_salt"
    )
    return _aggregate_by_salt(
        repartitioned,
        key,
        by,
        {name: (agg_fn, name) for name, (agg_fn, _) in aggs.items()},
    )


def _aggregate_by_salt(
    rows: DataFrame, key: str, by: Sequence[str], aggs: dict[str, AggregateSpec]
) -> DataFrame:
    if not aggs:
        return rows.select(key, "_salt", *by).distinct()
    return rows.groupBy(key, "_salt", *by).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items())
    )


def add_row_number(
    rows: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add `row_number()` per `partition_by` group, sorted by `order_by`, without sending a whole group to one task.

    Rows are range-partitioned, sorted and numbered within each partition; only the partition row counts go through a
    window. The partitions are materialized first, because range boundaries are sampled and must match in both reads.
    """
    range_partitioned = rows.repartitionByRange(
        *partition_by, *order_by
    ).sortWithinPartitions(*partition_by, *order_by)
    indexed = materialize(
        range_partitioned.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    ).withColumn("_group", F.struct(*partition_by))
    cumulative_window = Window.partitionBy("_group").orderBy("_range")
    offsets = (
        indexed.groupBy("_group", "_range")
        .agg(F.count("*").alias("size"), F.max("_place").alias("last_place"))
        .select(
            "_group",
            "_range",
            (F.sum("size").over(cumulative_window) - F.col("last_place")).alias(
                "_shift"
            ),
        )
    )
    with_offsets = indexed.join(offsets, ["_group", "_range"])
    return with_offsets.select(
        *rows.columns, (F.col("_place") + F.col("_shift")).alias(name)
    )


def get_top_n_per_group(
    rows: DataFrame,
    partition_by: str,
    order_by: Sequence[Column | str],
    size: int,
    name: str,
) -> DataFrame:
    """Return the top `size` rows of each group, with a 1-based rank in column `name`.

    Spark plans a window group limit on both sides of the shuffle, so each task emits at most `size` rows per group.
    If `size` exceeds the threshold for that optimisation, groups are salted first and only the top rows of each salt
    bucket reach the final ranking.
    """
    spark = rows.sparkSession
    if size > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salted_window = Window.partitionBy(
            partition_by,
            F.pmod(F.xxhash64(*rows.columns), F.lit(get_shuffle_partitions(spark))),
        )
        rows = rows.withColumn(
            name, F.row_number().over(salted_window.orderBy(*order_by))
        ).filter(F.col(name) <= size)
    ranked = rows.withColumn(
        name, F.row_number().over(Window.partitionBy(partition_by).orderBy(*order_by))
    )
    return ranked.filter(F.col(name) <= size)
