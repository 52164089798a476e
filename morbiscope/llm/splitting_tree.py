"""Distribute exact per-source block quotas across output shards, equivalent to a uniform shuffle of all blocks.

The root of a binary tree over the shards holds every source's quota. Each node assigns a multivariate hypergeometric
sample of its blocks to its left child and the rest to its right child. The sample is determined by the seed and the
node's position, so each shard traverses the tree independently and gets consistent results without communication.
"""

import numpy as np

from morbiscope.llm.batches import index_ranges, mix64

# NumPy's hypergeometric sampler requires a population of fewer than a billion items.
MAX_BLOCKS = 900_000_000
FEISTEL_ROUNDS = 6


def get_shard_blocks(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int, first_block: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source index and block index of every block in a shard, in shuffled order.

    Across all shards, each source's blocks in range(quota) occur exactly once. Shard sizes match a round-robin
    assignment continuing after `first_block` blocks, so they differ by at most one, even when summed over trees.
    """
    end_block = first_block + int(quotas.sum())

    def count_blocks_below(stop: int) -> int:
        return _count_round_robin_blocks(
            end_block, n_shards, stop
        ) - _count_round_robin_blocks(first_block, n_shards, stop)

    node_counts = quotas
    source_offsets = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, first_block, low, high])
        left_counts = rng.multivariate_hypergeometric(
            node_counts, count_blocks_below(middle) - count_blocks_below(low)
        )
        if shard < middle:
            node_counts, high = left_counts, middle
        else:
            node_counts = node_counts - left_counts
            source_offsets = source_offsets + left_counts
            low = middle

    sources = np.repeat(np.arange(len(quotas)), node_counts)
    keys = np.random.default_rng([seed, first_block]).integers(
        1 << 64, size=len(quotas), dtype=np.uint64
    )
    blocks = permute(
        index_ranges(source_offsets, node_counts), quotas[sources], keys[sources]
    )
    order = np.random.default_rng([seed, first_block, low, high]).permutation(
        len(blocks)
    )
    return sources[order], blocks[order]


def _count_round_robin_blocks(n_blocks: int, n_shards: int, stop: int) -> int:
    """Count the blocks that round-robin assignment gives to the shards in range(stop)."""
    full_rounds, remainder = divmod(n_blocks, n_shards)
    return full_rounds * stop + min(remainder, stop)


def permute(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each value through a keyed permutation of range(size) without materializing the permutation.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = values.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(keys[pending] + (right << np.uint64(8)) + np.uint64(round_index))
                & mask
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)
