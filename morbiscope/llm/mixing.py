"""Mix sources by target weight into shuffled shards.

Each source's documents are concatenated in random order, and the resulting stream is repeated up to the source's
target size. The stream is split into blocks of equal word count, which determines the source's exact block quota, and
a splitting tree assigns the blocks to shards. Each document is assigned whole to the block containing its midpoint,
so a source misses its target by at most half a document.

Planning uses only ids and sizes; texts are shuffled only after shard assignment. Sources also stay in a DataFrame, so
this scales to one source per website: each group of `SOURCES_PER_TREE` consecutive sources has its own tree.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morbiscope.errors import InputError, require_columns
from morbiscope.llm.groups import deterministic_uniform
from morbiscope.llm.splitting_tree import MAX_BLOCKS, get_shard_blocks
from morbiscope.operators.skew import join_lookup, add_row_number
from morbiscope.session import get_shuffle_partitions
from morbiscope.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
SOURCES_PER_TREE = 1_024
SHARD_BLOCKS = 1 << 16

Weights = Mapping[str | None, float] | Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Mix:
    """A mixing plan. Both DataFrames identify a document by `doc_id` and `content`, a hash of its source and text.

    `sizes` has each document's `size` in words, `source_size` and `target`. `draws` has one row per sampled copy of a
    document, with its `shard`, its block's `position` in that shard, and its offset (`place`) in the source's stream.
    """

    sizes: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return one row per document: doc_id, size, source_size, target, taken, source, shards.

        `taken` is the number of words sampled, including repeats.
        """
        shard_lists = self.draws.groupBy(_document_key()).agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        joined = self.sizes.select("*", _document_key()).join(
            shard_lists, "identity", "left"
        )
        with_shards = joined.withColumn("shards", F.coalesce("shards", F.array()))
        sampled_words = (F.col("size") * F.size("shards")).alias("taken")
        return with_shards.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "shards"
        )

    def apply(self, documents: DataFrame, *, with_shard: bool = False) -> DataFrame:
        """Apply the plan to the `documents` it was built from, returning one row per sampled copy in mix order.

        `with_shard` adds or replaces the `shard` column, which can be used to partition the output on write.
        """
        rows = documents.drop("shard") if with_shard else documents
        packed = rows.select(
            "doc_id", _content_hash(), F.struct("*").alias("row")
        ).select(_document_key(), "row")
        draws = self.draws.select(_document_key(), "shard", "position", "place")
        sampled = packed.dropDuplicates(["identity"]).join(draws, "identity")
        ordered = sampled.repartitionByRange("shard", "position").sortWithinPartitions(
            "shard", "position", "place"
        )
        return (
            ordered.select("row.*", "shard") if with_shard else ordered.select("row.*")
        )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    percent: int = 100,
    max_repeats: int = 3,
    block_words: int = 2_048,
    min_shards: int = 16,
    seed: int = 0,
) -> Mix:
    """Plan a mix containing `percent` of the total word count, allocated across `source` values by weight.

    `weights` is either a mapping from source to weight (missing sources default to 0) or a function of two columns:
    the source and its zero-based index in code point order, nulls last. Each target is capped at `max_repeats` times
    the source's size, and the excess is redistributed to the other sources by weight. The shard count and block size
    exceed `min_shards` and `block_words` only when the size of the mix requires it.

    A null source is treated as a separate source. Null texts and texts without words have size 0 and are not sampled.
    Rows are deduplicated on `doc_id`, `source` and `text`; other columns are ignored. The plan is deterministic for
    the given rows and seed, regardless of row order or partitioning.
    """
    require_columns(documents, "documents", ["doc_id", "text", "source"])
    if min(max_repeats, block_words, min_shards) < 1 or min(percent, seed) < 0:
        raise InputError(
            "max_repeats, block_words and min_shards must be positive, percent and seed not negative"
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes = materialize(
        documents.select(
            "doc_id", _content_hash(), "source", word_count.alias("size")
        ).distinct()
    )

    sources = materialize(_compute_source_weights(doc_sizes, weights))
    corpus_words = sources.select(F.zeroifnull(F.sum("source_size"))).first()[0]
    target_words = min(percent, 100 * max_repeats) * corpus_words / 100
    targets = allocate_targets(
        sources.withColumn("limit", max_repeats * F.col("source_size")), target_words
    )
    block_words = max(block_words, math.ceil(target_words / MAX_BLOCKS))
    num_shards = max(min_shards, math.ceil(target_words / block_words / SHARD_BLOCKS))
    quotas = targets.select(
        "number", F.ceil(F.col("target") / block_words).alias("quota")
    )

    sizes = join_lookup(
        doc_sizes.select("*", _source_key()),
        targets,
        "source_key",
        spread_by=["doc_id", "content"],
    )
    doc_blocks = _compute_stream_positions(sizes, seed).withColumn(
        "block", F.expr(f"place DIV {block_words}")
    )
    draws = doc_blocks.join(
        _assign_blocks_to_shards(quotas, num_shards, seed), ["number", "block"]
    )
    return Mix(
        sizes.select("doc_id", "content", "source", "size", "source_size", "target"),
        draws.select("doc_id", "content", "shard", "position", "place"),
    )


def allocate_targets(sources: DataFrame, total: float) -> DataFrame:
    """Add `target` by allocating `total` in proportion to `weight` and redistributing any excess over `limit`.

    Each iteration runs one aggregation and raises the allocation of uncapped sources, until no more reach their limit.
    """
    weight, limit = F.col("weight"), F.col("limit")
    is_valid = ((weight >= 0) & (weight < math.inf)).eqNullSafe(True)
    allocation, prev_num_capped = F.lit(0.0), -1
    while True:
        is_capped = limit <= allocation
        sums = F.zeroifnull(F.sum(F.when(is_capped, limit))), F.sum(
            F.when(~is_capped, weight)
        )
        num_invalid, num_capped, capped_total, uncapped_weight = sources.select(
            F.count_if(~is_valid), F.count_if(is_capped), *sums
        ).first()
        if num_invalid:
            raise InputError("every source needs a finite weight that is not negative")
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(limit, allocation))
        allocation = weight * float(total - capped_total) / uncapped_weight
        prev_num_capped = num_capped


def _content_hash() -> Column:
    return F.xxhash64("source", F.isnull("source"), "text").alias("content")


def _document_key() -> Column:
    """Build a single non-null join key, so that deduplication and the join share one shuffle."""
    return F.concat_ws(":", "doc_id", "content").alias("identity")


def _source_key() -> Column:
    """Build a non-null source key that sorts by code point, with the null source last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source_key")


def _compute_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per `source_key` with its index (`number`), `weight`, `source_size` and count of `documents`."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    ranked = add_row_number(
        totals.select("*", _source_key(), F.lit(0).alias("all")),
        ["all"],
        ["source_key"],
        "rank",
    )
    source = F.col("source")
    source_index = F.col("rank") - 1
    weight = (
        weights(source, source_index)
        if callable(weights)
        else _lookup_source_weight(source, weights)
    )
    return ranked.withColumns(
        {"number": source_index, "weight": weight.cast("double")}
    ).drop("source", "all", "rank")


def _lookup_source_weight(
    source: Column, weights: Mapping[str | None, float]
) -> Column:
    names = [name for name in weights if name is not None]
    values = F.lit([float(weights[name]) for name in names]).cast("array<double>")
    mapped_weight = F.try_element_at(
        F.map_from_arrays(F.lit(names).cast("array<string>"), values), source
    )
    return F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
        F.zeroifnull(mapped_weight)
    )


def _compute_stream_positions(sizes: DataFrame, seed: int) -> DataFrame:
    """Return one row per document copy whose midpoint offset (`place`) is below its source's target.

    The cumulative sum is computed in two levels. A source with n documents is split into sqrt(n) buckets (`stretch`),
    so no window partition holds more than about sqrt(n) rows.
    """
    randomized = sizes.filter("size > 0").withColumn(
        "order", deterministic_uniform(F.lit(seed), "doc_id", "content")
    )
    bucketed = randomized.withColumn(
        "stretch", F.floor(F.col("order") * F.sqrt("documents"))
    )
    bucket_sizes = bucketed.groupBy("number", "stretch").agg(
        F.sum("size").alias("words")
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("number").orderBy("stretch")
    ) - F.col("words")
    with_offsets = bucketed.join(
        bucket_sizes.select("number", "stretch", bucket_offset.alias("before")),
        ["number", "stretch"],
    )

    bucket_window = Window.partitionBy("number", "stretch").orderBy(
        "order", "doc_id", "content"
    )
    midpoint = (
        F.col("before") + F.sum("size").over(bucket_window) - F.expr("(size + 1) DIV 2")
    )
    epochs = F.explode(
        F.sequence(F.lit(0), F.floor(F.col("target") / F.col("source_size")))
    )
    repeated = with_offsets.withColumn("middle", midpoint).withColumn("pass", epochs)
    return repeated.withColumn("place", F.expr("pass * source_size + middle")).filter(
        "place < target"
    )


def _assign_blocks_to_shards(
    quotas: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Assign a `shard` and `position` to each `block` of each source `number`.

    Each tree's shards are split into work units (`hands`) of about `SHARD_BLOCKS` blocks. Only the per-tree totals go
    through an unpartitioned window.
    """
    tree_quotas = quotas.withColumn(
        "first_source", F.col("number") - F.col("number") % SOURCES_PER_TREE
    )
    by_tree = tree_quotas.groupBy("first_source")
    first_block = F.sum("blocks").over(Window.orderBy("first_source")) - F.col("blocks")
    totals = (
        by_tree.agg(F.sum("quota").alias("blocks"))
        .withColumn("first_block", first_block)
        .filter("blocks > 0")
    )
    quota_lists = by_tree.agg(
        F.sort_array(F.collect_list(F.struct("number", "quota")))["quota"].alias(
            "quotas"
        )
    )
    trees = quota_lists.join(totals, "first_source").withColumn(
        "hands", F.ceil(F.col("blocks") / SHARD_BLOCKS)
    )
    work_units = trees.withColumn(
        "hand", F.explode(F.sequence(F.lit(0), F.col("hands") - 1))
    )

    def assign_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            source_quotas = np.array(tree["quotas"], np.int64)
            block_offset = tree["first_block"]
            for shard_offset in range(
                tree["hand"], min(tree["blocks"], num_shards), tree["hands"]
            ):
                shard = (block_offset + shard_offset) % num_shards
                sources, blocks = get_shard_blocks(
                    source_quotas, num_shards, shard, seed, block_offset
                )
                # Sorted random positions preserve this tree's shuffled order and interleave it evenly with other trees.
                positions = np.sort(
                    np.random.default_rng([seed, block_offset, shard, shard, 1]).random(
                        len(blocks)
                    )
                )
                columns = [
                    tree["first_source"] + sources,
                    blocks,
                    np.full(len(blocks), shard, np.int32),
                    positions,
                ]
                yield pa.record_batch(columns, ["number", "block", "shard", "position"])

    repartitioned = work_units.repartition(
        min(num_shards, get_shuffle_partitions(quotas.sparkSession)),
        "first_source",
        "hand",
    )
    blocks = repartitioned.mapInArrow(
        assign_blocks, "number bigint, block bigint, shard int, position double"
    )
    # Force a sort-merge join. Spark would estimate this table's size from the few tree rows and broadcast it, even
    # though it grows with the mix.
    return blocks.hint("merge")
