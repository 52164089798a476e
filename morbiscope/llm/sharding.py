"""Sharding with Maglev consistent hashing (Eisenbud et al. 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next free slot
in round-robin order. Slot counts differ by at most one, and adding or removing a shard moves few documents between
the other shards. Assigning a document takes one hash and one lookup in the broadcast table.
"""

import hashlib
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morbiscope.errors import InputError, require_columns

TABLE_SIZE = 65_537
# The table is broadcast. This bound keeps it to tens of megabytes and allows 40,000 shards of 100 slots.
MAX_TABLE_SIZE = 1 << 22


def build_lookup_table(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table. The result does not depend on the order of `shards`."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise InputError(
            f"the table size must be a prime of at most {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(shards) == len(set(shards)) <= size:
        raise InputError(f"there must be 1 to {size} shards, all different")
    sorted_shards = sorted(shards)
    probe_state = {
        shard: _get_offset_and_stride(shard, size) for shard in sorted_shards
    }
    slot_to_shard = [None] * size
    for i in range(size):
        shard = sorted_shards[i % len(sorted_shards)]
        slot, stride = probe_state[shard]
        while slot_to_shard[slot] is not None:
            slot = (slot + stride) % size
        slot_to_shard[slot], probe_state[shard] = shard, (slot, stride)
    return slot_to_shard


def _get_offset_and_stride(shard: int, size: int) -> tuple[int, int]:
    """Return a shard's starting slot and probe stride. Because `size` is prime, every stride visits every slot."""
    digest = int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "little")
    return digest % size, 1 + digest // size % (size - 1)


def assign_shards(
    documents: DataFrame,
    shards: Sequence[int],
    *,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add or replace the `slot` and `shard` columns without a shuffle.

    Assignment depends only on `key`, so rows with the same key, including null, go to the same shard. All rows are
    kept regardless of their text, and other columns pass through.
    """
    require_columns(documents, "documents", [key])
    shard_ids = pa.array(build_lookup_table(shards, table_size), pa.int32())
    lookup_df = documents.sparkSession.createDataFrame(
        pa.table({"slot": range(table_size), "shard": shard_ids})
    )
    hashed_df = documents.withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(table_size))
    ).drop("shard")
    return hashed_df.join(
        F.broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(
    documents: DataFrame, folder: str, shards: Sequence[int], **options: int | str
) -> DataFrame:
    """Write the result of `assign_shards` to a new `folder` as Parquet partitioned by `shard`, and read it back.

    Adaptive query execution splits a large shard across several tasks and files. Empty shards get no directory.
    """
    sharded_df = assign_shards(documents, shards, **options)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(folder)
