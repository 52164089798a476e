"""Near-duplicate detection: MinHash LSH banding, signature and full-set verification, and connected components.

Produces the same components as an all-pairs comparison within each bucket, without enumerating the pairs:

1. Documents with identical shingle sets are linked to the one with the smallest id, which represents them all.
2. Each bucket picks its most central member as leader, and buckets with the same leader form a candidate group.
3. Every member is compared with its leader, which resolves a group of near-duplicates of any size in linear time.
4. Members outside their leader's component are compared with the rest of the group. Members whose unique shingles
   alone rule out any match are pruned first, which eliminates groups that share only boilerplate.

Step 3 stores each member's symmetric difference from the leader, which is small for a near-duplicate. Two members'
sets differ exactly where these differences do, so step 4 is exact without shuffling texts or full sets again.

Comparisons run in tiles of bounded size, which emit only the edges that merge components. Cost is superlinear in
group size only when many members fall just below the similarity threshold.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morbiscope.errors import require_columns
from morbiscope.llm.batches import (
    Ragged,
    row_sizes,
    lengths_to_offsets,
    sanitized_text,
    with_computed_columns,
)
from morbiscope.llm.components import connected_components
from morbiscope.llm.groups import with_group_aggregates
from morbiscope.llm.shingles import MinHash
from morbiscope.operators.skew import join_lookup
from morbiscope.sources.workspace import materialize, scratch_folder

TILE_SHINGLES = 1 << 19
# Fixed per-document cost on top of its shingle count. Limits a tile to a few hundred documents per side.
ROW_OVERHEAD = 2_048
LINK = ("source", "target")
COMPARED = "leader bigint, doc_id bigint, n_shingles bigint, signature binary, is_linked boolean, changes array<bigint>"


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, `component_id` (the smallest reachable id) and `kept`.

    Texts are never truncated. Null texts and texts without words match nothing. Rows with the same integer `doc_id`
    must be duplicates and produce one output row; rows with a null `doc_id` are dropped. Other columns are ignored.
    `tile_shingles` is the expected size of each side of a tile, and does not affect the result.
    """
    require_columns(documents, "documents", ["doc_id", "text"])
    valid_docs = documents.dropna(subset="doc_id")
    texts = valid_docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitized_text().alias("text")
    )
    with scratch_folder(documents.sparkSession, "near-duplicates") as scratch:
        sketches = materialize(
            _compute_sketches(texts, minhash).dropDuplicates(["doc_id"]), scratch
        )
        non_empty = sketches.filter("n_shingles > 0")
        exact_edges = materialize(_link_exact_duplicates(non_empty), scratch)
        candidates = _build_candidate_groups(non_empty, exact_edges, minhash, scratch)
        texts_with_signatures = texts.dropDuplicates(["doc_id"]).join(
            sketches.select("doc_id", "signature"), "doc_id"
        )
        compared = materialize(
            _compare_with_leaders(
                candidates, texts_with_signatures, minhash, tile_shingles
            ),
            scratch,
        )

        initial_components = connected_components(
            compared.filter("is_linked").select("doc_id", "leader").toDF(*LINK), scratch
        )
        unresolved = _open_seats(compared, initial_components, minhash, scratch)
        edges = exact_edges.union(initial_components).union(
            _link_remaining_candidates(unresolved, minhash, tile_shingles)
        )

        labelled = _with_component_id(
            sketches.select("doc_id", "n_shingles"),
            connected_components(edges, scratch),
        )
        return materialize(labelled).withColumn(
            "kept", F.col("doc_id") == F.col("component_id")
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one full row for the smallest `doc_id` in each component. Rows with a null `doc_id` are preserved."""
    duplicate_ids = (
        find_near_duplicates(documents, minhash).filter("NOT kept").select("doc_id")
    )
    deduped = (
        documents.dropna(subset="doc_id")
        .dropDuplicates(["doc_id"])
        .join(duplicate_ids, "doc_id", "left_anti")
    )
    return documents.filter("doc_id IS NULL").unionByName(deduped)


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each text's shingle count, digest, LSH buckets and `signature`.

    The signature stores one byte per MinHash value, which is enough to count matching values.
    """

    def sketch_batch(batch: pa.Array) -> list[pa.Array]:
        shingle_sets = minhash.sets(batch)
        signatures = minhash.signatures(shingle_sets)
        return [
            pa.array(shingle_sets.lengths),
            pa.array(
                [
                    xxhash.xxh3_128_digest(shingle_sets[row].tobytes())
                    for row in range(len(shingle_sets))
                ]
            ),
            pa.array(list(minhash.buckets(signatures).view(np.int64))),
            pa.array([row.tobytes() for row in signatures.astype(np.uint8)]),
        ]

    output_types = {
        "n_shingles": "bigint",
        "digest": "binary",
        "buckets": "array<bigint>",
        "signature": "binary",
    }
    return with_computed_columns(texts, F.col("text"), sketch_batch, output_types).drop(
        "text"
    )


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    with_min_id = with_group_aggregates(
        sketches.select("digest", "doc_id"),
        "digest",
        "doc_id",
        target=(F.min, "doc_id"),
    )
    return with_min_id.filter("doc_id != target").select("doc_id", "target").toDF(*LINK)


def _build_candidate_groups(
    sketches: DataFrame, copies: DataFrame, minhash: MinHash, scratch: str
) -> DataFrame:
    """Return (`leader`, `doc_id`, `n_shingles`) for each member of each group of two or more, including the leader.

    A document's centrality is the total size of its shared buckets. It is highest for the text that the others are
    variants of.
    """
    entries = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"),
        scratch,
    )
    collisions = join_lookup(entries, shared_buckets, "bucket", spread_by=["doc_id"])
    deduped = collisions.join(
        copies.select(F.col("source").alias("doc_id")), "doc_id", "left_anti"
    )
    doc_window = Window.partitionBy("doc_id")
    scored = deduped.withColumns(
        {
            "shared_bands": F.count("*").over(doc_window),
            "centrality": F.sum("size").over(doc_window),
        }
    )
    members = materialize(
        scored.filter(F.col("shared_bands") >= minhash.least_equal_bands), scratch
    )

    ranked = with_group_aggregates(
        members,
        "bucket",
        "doc_id",
        best=(F.min, F.struct(-F.col("centrality"), "doc_id")),
        members=(F.sum, F.lit(1)),
    )
    candidates = ranked.filter("members > 1").select(
        F.col("best.doc_id").alias("leader"), "doc_id", "n_shingles"
    )
    return materialize(candidates.distinct(), scratch)


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.select(
        *rows.columns, F.coalesce("component", "doc_id").alias("component_id")
    )


def _hash_bucket(count: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), count)


def _compare_with_leaders(
    candidates: DataFrame,
    texts_with_signatures: DataFrame,
    minhash: MinHash,
    tile_shingles: int,
) -> DataFrame:
    """Compare each non-leader candidate with its group's leader.

    `is_linked` flags a match, and `changes` holds the symmetric difference of the two shingle sets.
    """
    with_volume = with_group_aggregates(
        candidates,
        "leader",
        "doc_id",
        volume=(F.sum, F.col("n_shingles") + ROW_OVERHEAD),
    )
    num_tiles = F.ceil(F.col("volume") / tile_shingles)
    is_leader = F.col("doc_id") == F.col("leader")
    tiles = F.when(is_leader, F.sequence(F.lit(0), num_tiles - 1)).otherwise(
        F.array(_hash_bucket(num_tiles))
    )
    tiled = with_volume.join(texts_with_signatures, "doc_id").select(
        "leader", "doc_id", "text", "signature", F.explode(tiles).alias("tile")
    )

    def compare_tile(table: pa.Table) -> pa.Table:
        tile = table.combine_chunks().to_batches()[0]
        shingle_sets = minhash.sets(tile["text"])
        signatures = _extract_signatures(tile)
        is_non_leader = tile["doc_id"].to_numpy() != tile["leader"].to_numpy()
        leader_row = is_non_leader.argmin()
        diffs = pa.array(
            [
                np.setxor1d(shingle_sets[row], shingle_sets[leader_row], True).view(
                    np.int64
                )
                for row in range(len(shingle_sets))
            ]
        )
        is_linked = minhash.look_alike(signatures, signatures[leader_row])
        is_linked &= (
            minhash.slack(
                shingle_sets.lengths + shingle_sets.lengths[leader_row],
                row_sizes(diffs),
            )
            >= 0
        )
        columns = {
            "n_shingles": shingle_sets.lengths,
            "is_linked": is_linked,
            "changes": diffs,
        }
        return pa.table(
            {name: tile[name] for name in ("leader", "doc_id", "signature")} | columns
        ).filter(is_non_leader)

    return tiled.groupBy("leader", "tile").applyInArrow(compare_tile, COMPARED)


def _open_seats(
    compared: DataFrame, settled: DataFrame, minhash: MinHash, scratch: str
) -> DataFrame:
    """Return the candidates that could still merge two components.

    `probes` flags those outside their leader's component. A shingle that appears in only one member's `changes` within
    a group is counted as `private`, and is a mismatch in every comparison involving that member.
    """
    leaders = _with_component_id(
        compared.selectExpr("leader AS doc_id").distinct(), settled
    ).toDF("leader", "led")
    labelled = _with_component_id(compared.select("leader", "doc_id"), settled)
    with_leader_component = join_lookup(
        labelled, leaders, "leader", keys_from=compared, spread_by=["doc_id"]
    )
    flagged = with_leader_component.withColumn(
        "probes", F.col("component_id") != F.col("led")
    )
    with_stats = with_group_aggregates(
        flagged,
        "leader",
        "doc_id",
        divided=(F.max, "probes"),
        members=(F.sum, F.lit(1)),
    )
    unresolved_ids = with_stats.filter("divided AND members > 1").select(
        "leader", "doc_id", "component_id", "probes"
    )
    unresolved = materialize(
        compared.join(unresolved_ids, ["leader", "doc_id"]), scratch
    )

    diffs = unresolved.select("leader", "doc_id", F.explode("changes").alias("change"))
    diff_counts = diffs.groupBy("leader", "change").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    unique_counts = (
        diff_counts.filter("holders = 1")
        .groupBy("leader", "doc_id")
        .agg(F.count("*").alias("private"))
    )
    slack = minhash.slack(F.col("n_shingles"), F.zeroifnull("private")).alias("slack")
    with_slack = unresolved.join(unique_counts, ["leader", "doc_id"], "left").select(
        "leader", "doc_id", slack
    )
    eligible = with_group_aggregates(
        with_slack, "leader", "doc_id", most=(F.max, "slack")
    ).filter("slack + most >= 0")
    return materialize(
        unresolved.join(eligible, ["leader", "doc_id"], "left_semi"), scratch
    )


def _link_remaining_candidates(
    candidates: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    """Compare each group's `probes` with all its members, and return edges between matching components.

    Each group is split into a grid of tiles. Each probe is replicated across one row, and each member down one column.
    """
    volume = F.size("changes") + ROW_OVERHEAD
    volume_aggs = {
        "probe_volume": (F.sum, F.when(F.col("probes"), volume)),
        "volume": (F.sum, volume),
    }
    with_volume = with_group_aggregates(
        candidates, "leader", "doc_id", **volume_aggs
    ).dropna(subset="probe_volume")
    num_rows = F.ceil(F.col("probe_volume") / tile_shingles)
    num_cols = F.ceil(F.col("volume") / tile_shingles)

    def assign_tile(row: Column, col: Column, as_probe: bool) -> Column:
        return F.struct(
            (row * num_cols + col).alias("tile"), F.lit(as_probe).alias("as_probe")
        )

    probe_tiles = F.transform(
        F.sequence(F.lit(0), num_cols - 1),
        lambda col: assign_tile(_hash_bucket(num_rows), col, True),
    )
    member_tiles = F.transform(
        F.sequence(F.lit(0), num_rows - 1),
        lambda row: assign_tile(row, _hash_bucket(num_cols), False),
    )
    tiles = F.when(F.col("probes"), F.concat(probe_tiles, member_tiles)).otherwise(
        member_tiles
    )
    tiled = with_volume.select(
        "leader", "component_id", "n_shingles", "signature", "changes", F.inline(tiles)
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(tile.combine_chunks().to_batches()[0], minhash)

    return tiled.groupBy("leader", "tile").applyInArrow(
        find_edges, "source bigint, target bigint"
    )


def _extract_signatures(tile: pa.RecordBatch) -> np.ndarray:
    return Ragged.from_texts(tile["signature"]).values.reshape(len(tile), -1)


def _link_tile(tile: pa.RecordBatch, minhash: MinHash) -> pa.Table:
    """Find a tile's edges: skip already connected pairs, filter by signature, then verify exact set similarity."""
    components = tile["component_id"].to_numpy().copy()
    as_probe = tile["as_probe"].to_numpy(zero_copy_only=False)
    signatures = _extract_signatures(tile)
    sizes = tile["n_shingles"].to_numpy()
    diff_hashes = Ragged.from_lists(tile["changes"])
    unique_hashes, shingle_ids = np.unique(diff_hashes.values, return_inverse=True)
    diffs = Ragged(shingle_ids, diff_hashes.offsets)
    in_probe = np.zeros(len(unique_hashes), bool)
    edges = []
    for probe in np.flatnonzero(as_probe):
        candidates = np.flatnonzero(~as_probe & (components != components[probe]))
        candidates = candidates[
            minhash.look_alike(signatures[candidates], signatures[probe])
        ]
        candidate_diffs = diffs.take(candidates)
        in_probe[diffs[probe]] = True
        overlap_counts = np.diff(
            lengths_to_offsets(in_probe[candidate_diffs.values])[
                candidate_diffs.offsets
            ]
        )
        in_probe[diffs[probe]] = False
        diff_sizes = len(diffs[probe]) + candidate_diffs.lengths - 2 * overlap_counts
        matches = np.unique(
            components[
                candidates[
                    minhash.slack(sizes[probe] + sizes[candidates], diff_sizes) >= 0
                ]
            ]
        )
        edges += [(components[probe], component) for component in matches]
        components[np.isin(components, matches)] = components[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=LINK)
