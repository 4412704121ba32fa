"""Cluster near-duplicate documents using ProbMinHash LSH banding and exact verification.

Identical texts are first deduplicated into one *node*. Nodes that share an LSH bucket are candidates, but
pairs are never enumerated: each bucket is keyed by its smallest node, the *pivot*, and the buckets of one
pivot form a *candidate group*. Its texts are compared within a task, which returns only a spanning forest.

A group too large for one task is split into blocks, and each block is verified together with the pivot.
This merges a large set of true duplicates in linear time. Only *unmatched* nodes, those still outside the
group's main cluster, are then compared with the other blocks, so no candidate edge is lost.

Aggregates are materialized before being joined back, so Spark can split a skewed bucket, pivot or text key.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sha2,
    struct,
    when,
    xxhash64,
)

from queuetally.llm.arrays import lengths_to_offsets, ranges
from queuetally.llm.corpus import doc_id_sort_key, unnest_row, nest_row
from queuetally.llm.probminhash import (
    WeightedShingles,
    compute_band_keys,
    probability_jaccard,
    compute_signatures,
    build_weighted_shingles,
)
from queuetally.llm.texts import Texts, list_array, text_bytes, compute_text_columns
from queuetally.operators.components import connected_components
from queuetally.workspace import materialize

# Added to each text's estimated size, which bounds the number of texts in a block.
_NODE_OVERHEAD_BYTES = 1024
# A similarity equal to the threshold must pass despite floating-point error.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. Case and punctuation are significant; the type of whitespace is not.
        threshold: Minimum probability Jaccard similarity for two texts to be linked.
        bands, band_rows: LSH parameters. A pair at the threshold shares no band with probability
            ``(1 - threshold ** band_rows) ** bands``: three in a million by default. At most 63 bands.
        block_bytes, block_texts: Size limits for one verification block. The byte limit bounds memory, and the
            text limit bounds run time, which can be quadratic in the number of texts. Neither affects results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    block_bytes: int = 4 << 20
    block_texts: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.bands < 64:
            raise ValueError("bands must be between 1 and 63")
        if min(self.block_bytes, self.block_texts) < 1:
            raise ValueError("block_bytes and block_texts must be positive")


def cluster_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Add ``class_id``: the smallest ``doc_id`` in each row's connected component of near duplicates.

    Null texts and texts without words are duplicates of each other. A text shorter than a shingle matches
    only texts with the same words. Rows are clustered by text, so null and duplicate ids are allowed; a cluster
    whose ids are all null has a null ``class_id``. Other columns pass through, an existing ``class_id``
    is replaced, and empty input returns no rows.
    """
    clusters = _classes(docs, config).select("digest", "leader.doc_id")
    return unnest_row(
        nest_row(docs, digest=_text_digest()).join(clusters, "digest"),
        {"class_id": col("doc_id")},
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster, with its columns unchanged.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by a content hash.
    """
    join_keys = ["doc", "digest"]
    representatives = (
        _classes(docs, config)
        .filter("digest = leader.digest")
        .select("leader.doc", "digest")
    )
    rows = nest_row(docs, doc=doc_id_sort_key(), digest=_text_digest()).join(
        representatives, join_keys, "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy(xxhash64(col("row").cast("string")))
    )
    return rows.withColumn("place", row_number).filter("place = 1").select("row.*")


def _text_digest() -> Column:
    return sha2(text_bytes(), 256).substr(1, 32)


def _identity_key() -> Column:
    """Return the vertex key of the similarity graph. The smallest key in a cluster identifies its representative."""
    return struct("doc", "digest", "doc_id")


def _classes(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Map each distinct text's ``digest`` to ``leader``, the identity key of its cluster's representative."""
    nodes = materialize(_build_nodes(docs, config))
    members = materialize(_build_candidate_groups(nodes))
    texts = materialize(
        _join_node_texts(docs, nodes.join(members, "node", "left_semi"))
    )
    roots = _find_verified_components(members, texts, config)
    candidate_roots = nodes.select("digest", _identity_key().alias("root")).union(
        roots.select("node.digest", "root")
    )
    return materialize(
        candidate_roots.groupBy("digest").agg(F.min("root").alias("leader"))
    )


def _build_nodes(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return one node per distinct text, with its smallest ``doc_id``, band keys and estimated bytes (``charge``)."""

    def compute_bands(texts: Texts) -> list[pa.Array]:
        signatures = compute_signatures(
            build_weighted_shingles(texts, config.shingle_words),
            config.bands * config.band_rows,
        )
        return [
            list_array(
                compute_band_keys(signatures, config.bands).ravel(),
                np.arange(len(texts) + 1) * config.bands,
            )
        ]

    estimated_bytes = least(
        octet_length(text_bytes()).cast("long") + _NODE_OVERHEAD_BYTES,
        lit(config.block_bytes),
    )
    sketches = docs.select("doc_id", "text").withColumns(
        {"digest": _text_digest(), "charge": estimated_bytes}
        | compute_text_columns(compute_bands, "bands array<long>")
    )
    first_values = [first(name).alias(name) for name in ("bands", "charge")]
    deduplicated = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *first_values
    )
    return deduplicated.withColumns(
        {"doc": doc_id_sort_key(), "node": monotonically_increasing_id()}
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return ``(pivot, node, charge, buckets)``; ``buckets`` is a bitmask of the bands where the node has this pivot."""
    band_entries = nodes.select(
        "node", "charge", posexplode("bands").alias("band", "key")
    )
    buckets = (
        band_entries.groupBy("key")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    by_member = band_entries.join(materialize(buckets.drop("size")), "key").groupBy(
        "pivot", "node", "charge"
    )
    return by_member.agg(expr("bit_or(shiftleft(1L, band)) AS buckets"))


def _join_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(node, identity, bytes)``. The join key includes the id to avoid skew from duplicate texts."""
    join_keys = ["doc", "digest"]
    texts = docs.select(
        doc_id_sort_key().alias("doc"),
        _text_digest().alias("digest"),
        text_bytes().alias("bytes"),
    )
    return (
        texts.join(
            nodes.select(*join_keys, "node", _identity_key().alias("identity")),
            join_keys,
        )
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )


def _find_verified_components(
    members: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return the ``connected_components`` of the verified edges between identity keys."""
    block_counts = _aggregate_group_sizes(members, "pivot").select(
        "pivot", _n_blocks(config.block_bytes, lit(config.block_texts))
    )
    large_groups = materialize(block_counts.filter("n_blocks > 1"))
    members = members.join(large_groups, "pivot", "left").fillna(1, ["n_blocks"])
    block_ids = when(expr("node = pivot"), _all_block_ids("n_blocks")).otherwise(
        array(_assigned_block_id("n_blocks"))
    )
    tiles = members.withColumn("block", explode(block_ids)).join(texts, "node")
    tiles = tiles.selectExpr(
        "*", "0 AS stray_block", "identity AS root", "true AS asks", "true AS answers"
    )
    roots = connected_components(_verify_candidates(tiles, config))
    if large_groups.isEmpty():
        return roots
    members_with_roots = materialize(
        members.filter("n_blocks > 1")
        .join(texts.drop("bytes"), "node")
        .join(roots.toDF("identity", "root"), "identity", "left")
        .select(
            "pivot",
            "node",
            "charge",
            "buckets",
            coalesce("root", "identity").alias("root"),
        )
    )
    block_plan = materialize(_plan_unmatched_blocks(members_with_roots, config))
    if block_plan.isEmpty():
        return roots
    tiles = _build_unmatched_tiles(members_with_roots.join(block_plan, "pivot")).join(
        texts, "node"
    )
    return connected_components(roots.union(_verify_candidates(tiles, config)))


def _aggregate_group_sizes(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).agg(
        F.sum("charge").alias("charge"), count("*").alias("n_texts")
    )


def _n_blocks(block_bytes: int, block_texts: Column) -> Column:
    """Return the number of blocks needed for a group from ``_aggregate_group_sizes``."""
    return ceil(
        greatest(col("charge") / block_bytes, col("n_texts") / block_texts)
    ).alias("n_blocks")


def _plan_unmatched_blocks(
    members: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return ``(pivot, main_root, n_stray_blocks, n_blocks)`` for the candidate groups with unmatched nodes.

    Unmatched nodes are replicated to every block. Where memory allows, a block therefore holds at least as many
    texts as there are unmatched nodes, so replication adds about as many rows as the group already has.
    """
    totals = (
        _aggregate_group_sizes(members, "pivot", "root")
        .groupBy("pivot")
        .agg(
            F.max(struct("charge", "root", "n_texts")).alias("main"),
            F.sum("charge").alias("charge"),
            F.sum("n_texts").alias("n_texts"),
        )
    )
    n_unmatched = col("n_texts") - col("main.n_texts")
    return totals.filter(n_unmatched > 0).select(
        "pivot",
        col("main.root").alias("main_root"),
        ceil((col("charge") - col("main.charge")) / config.block_bytes).alias(
            "n_stray_blocks"
        ),
        _n_blocks(config.block_bytes, greatest(n_unmatched, lit(config.block_texts))),
    )


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Pair every block of a group's unmatched nodes (probe side) with every block of all its members (target side)."""
    unmatched = members.filter("root != main_root").withColumn(
        "block", explode(_all_block_ids("n_blocks"))
    )
    unmatched = unmatched.withColumns(
        {"stray_block": _assigned_block_id("n_stray_blocks"), "asks": lit(True)}
    )
    targets = members.withColumn(
        "stray_block", explode(_all_block_ids("n_stray_blocks"))
    )
    targets = targets.withColumns(
        {"block": _assigned_block_id("n_blocks"), "asks": lit(False)}
    )
    return unmatched.unionByName(targets).withColumn("answers", ~col("asks"))


def _assigned_block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("pivot", "node"), col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return expr(f"sequence(0L, {n_blocks_col} - 1)")


def _verify_candidates(tiles: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return ``(root, smaller_root)`` edges that connect the similar texts within each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        # Sort by root so that the index of a root's first row can serve as its id and preserves root order.
        tile = tile.sort_by(
            [(pc.field("root", name), "ascending") for name in ("doc", "digest")]
        )
        chunk_shingles = [
            build_weighted_shingles(chunk, config.shingle_words)
            for chunk in Texts.of(tile["bytes"]).chunks(1 << 19)
        ]
        hashes, weights, offsets = zip(*chunk_shingles)
        sizes = np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
        shingles = WeightedShingles(
            np.concatenate(hashes), np.concatenate(weights), lengths_to_offsets(sizes)
        )
        buckets, is_probe, is_target = (
            tile[name].to_numpy() for name in ("buckets", "asks", "answers")
        )
        digests = pc.struct_field(tile["root"], "digest")
        roots = pc.index_in(digests, digests).to_numpy()
        merged_roots = _merge_similar(
            shingles,
            roots,
            buckets * is_probe,
            buckets * is_target,
            config.threshold - _FLOAT_TOLERANCE,
        )
        return pa.table(
            {"root": tile["root"], "smaller_root": tile["root"].take(merged_roots)}
        ).filter(merged_roots != roots)

    tile_key = ["pivot", "block", "stray_block"]
    identity_type = tiles.schema["root"].dataType.simpleString()
    by_tile = tiles.select(
        *tile_key, "root", "buckets", "asks", "answers", "bytes"
    ).groupBy(*tile_key)
    return by_tile.applyInArrow(
        verify_tile, f"root {identity_type}, smaller_root {identity_type}"
    )


def _merge_similar(
    shingles: WeightedShingles,
    roots: np.ndarray,
    probe_buckets: np.ndarray,
    target_buckets: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return the roots after merging every similar pair of a probe text and a target text in the same bucket.

    If the shared shingles have total weights ``a`` and ``b`` in the two texts, their similarity is at most
    ``ab / (a + b - ab)``. This upper bound is computed for all of a text's candidates at once, and is tight
    enough that the exact similarity is needed only about once per edge.
    """
    roots = roots.copy()
    sizes = np.diff(shingles.offsets)
    distinct_hashes, shingle_ids = np.unique(shingles.hashes, return_inverse=True)
    probe_weights = np.zeros(len(distinct_hashes))
    unvisited = np.ones(len(roots), bool)
    for probe in np.flatnonzero(probe_buckets):
        unvisited[probe] = False
        candidates = np.flatnonzero(
            (target_buckets & probe_buckets[probe] != 0)
            & (roots != roots[probe])
            & unvisited
        )
        if not len(candidates):
            continue
        probe_slice = slice(shingles.offsets[probe], shingles.offsets[probe + 1])
        candidate_indices = ranges(shingles.offsets[candidates], sizes[candidates])
        starts = lengths_to_offsets(sizes[candidates])[:-1]
        probe_weights[shingle_ids[probe_slice]] = shingles.weights[probe_slice]
        shared_weights = probe_weights[shingle_ids[candidate_indices]]
        probe_weights[shingle_ids[probe_slice]] = 0
        a = np.add.reduceat(shared_weights, starts)
        b = np.add.reduceat(
            shingles.weights[candidate_indices] * (shared_weights > 0), starts
        )
        for candidate in candidates[(a * b >= threshold * (a + b - a * b)) & (a > 0)]:
            min_root, max_root = sorted((roots[probe], roots[candidate]))
            if (
                min_root != max_root
                and probability_jaccard(
                    shingles.of_text(probe), shingles.of_text(candidate)
                )
                >= threshold
            ):
                roots[roots == max_root] = min_root
    return roots
