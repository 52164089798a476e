"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

The corpus is partitioned into shards and the queries into blocks, both of bounded size, and every (block, shard) pair
forms a cogroup. Each cogroup builds an inverted index of its shard. For each query, the weighted postings of its terms
are scatter-added into a dense score array and the top k are selected with `np.partition`; Spark then merges the
per-shard results. Nothing is broadcast or collected, so both inputs can scale.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.errors import InputError, require_columns
from morbiscope.llm.batches import Ragged
from morbiscope.operators.skew import get_top_n_per_group

VECTOR_COLUMNS = ("vec_id", "terms", "weights")


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each `embedding` to a sparse integer vector with columns `vec_id`, `terms` and `weights`.

    Component i becomes term i with weight floor(scale * x); zero weights are omitted. Vectors that are null or contain
    a null or non-finite component are dropped. An empty vector has no terms.
    """
    require_columns(embeddings, "embeddings", ["vec_id", "embedding"])
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    dense = embeddings.filter(is_finite).select(
        "vec_id", F.transform(vector, lambda x: F.floor(x * scale)).alias("all")
    )
    terms = F.array_compact(
        F.transform("all", lambda weight, term: F.when(weight != 0, term))
    )
    return dense.select(
        "vec_id", terms.alias("terms"), F.array_remove("all", 0).alias("weights")
    )


def search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    block_queries: int = 4_096,
) -> DataFrame:
    """Return each query's top `k` matches by inner product as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and equal-length integer arrays `terms` and `weights`; other columns are ignored. Rows
    with a null in any of the three are dropped. Rows that share an id must be identical and are deduplicated. Ties are
    broken by ascending `vec_id`. A row that shares no term with the query scores 0 and can still be returned, so a
    query gets fewer than `k` results only if the corpus is too small. The job fails if a score overflows 64 bits.
    """
    if min(k, shard_rows, block_queries) < 1:
        raise InputError("k, shard_rows and block_queries must be positive")
    queries = _prepare_vectors(queries, "queries")
    corpus = _prepare_vectors(corpus, "corpus")
    num_blocks = 1 + queries.count() // block_queries
    num_shards = 1 + corpus.count() // shard_rows
    query_blocks = queries.select(
        "*",
        _hash_partition_id(num_blocks).alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
    )
    corpus_shards = corpus.select(
        "*",
        _explode_partition_ids(num_blocks).alias("block"),
        _hash_partition_id(num_shards).alias("shard"),
    )

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(
            _deduplicate_by_id(block), _deduplicate_by_id(shard), k, skip_own_id
        )

    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        corpus_shards.groupBy("block", "shard")
    )
    candidates = cogrouped.applyInArrow(
        search_cogroup, "query_id bigint, vec_id bigint, score bigint"
    )
    top_k = get_top_n_per_group(
        candidates, "query_id", [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, table_name: str) -> DataFrame:
    require_columns(df, table_name, VECTOR_COLUMNS)
    dtypes = ("bigint", "array<bigint>", "array<bigint>")
    typed = df.select(
        [
            F.col(column).cast(dtype).alias(column)
            for column, dtype in zip(VECTOR_COLUMNS, dtypes)
        ]
    )
    return typed.dropna()


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _deduplicate_by_id(vectors: pa.Table) -> pa.Table:
    """Return one row per `vec_id` in ascending order, so that breaking ties by row index favours the smaller id."""
    return vectors.take(np.unique(vectors["vec_id"].to_numpy(), return_index=True)[1])


def _to_sparse_rows(vectors: pa.Table) -> tuple[Ragged, Ragged]:
    return Ragged.from_lists(vectors["terms"].combine_chunks()), Ragged.from_lists(
        vectors["weights"].combine_chunks()
    )


class _InvertedIndex:
    """Inverted index of a shard, mapping each term to the rows that contain it and their weights."""

    def __init__(self, shard: pa.Table):
        terms, weights = _to_sparse_rows(shard)
        order = np.argsort(terms.values, kind="stable")
        self.terms = terms.values[order]
        self.rows = terms.owners[order]
        self.weights = weights.values[order]
        self.row_count = len(shard)
        self.largest_weight = np.abs(self.weights.astype(float)).max(initial=0)

    def accumulate(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the inner product of a sparse query vector with every row."""
        float_weights = weights.astype(float)
        may_overflow = np.abs(float_weights).sum() * self.largest_weight >= 2.0**63
        if (
            may_overflow
            and np.abs(self._scatter(terms, float_weights)).max() >= 2.0**63
        ):
            raise OverflowError(
                "these weights are too large for 64-bit scores; quantize with a smaller scale"
            )
        return self._scatter(terms, weights)

    def _scatter(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        scores = np.zeros(self.row_count, weights.dtype)
        starts = np.searchsorted(self.terms, terms, "left")
        ends = np.searchsorted(self.terms, terms, "right")
        for start, end, weight in zip(
            starts.tolist(), ends.tolist(), weights.tolist(), strict=True
        ):
            np.add.at(scores, self.rows[start:end], weight * self.weights[start:end])
        return scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the `k` highest scores. Ties at the cutoff go to the lowest indices."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    index = _InvertedIndex(shard)
    ids = shard["vec_id"].to_numpy()
    terms, weights = _to_sparse_rows(block)
    results = [np.empty((3, 0), np.int64)]
    for row, query_id in enumerate(block["vec_id"].to_numpy()):
        scores = index.accumulate(terms[row], weights[row])
        top_indices = _top_k_indices(scores, k + skip_own_id)
        if skip_own_id:
            top_indices = top_indices[ids[top_indices] != query_id]
        results.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )
