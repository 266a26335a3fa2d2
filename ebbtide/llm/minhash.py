"""Near-duplicate detection using MinHash LSH with tensored banding and exact verification.

Each document gets two small collections of *half keys*, each built from a few minhashes. Every pair of half keys, one
from each collection, is the key of one LSH table (Andoni and Indyk, 2006; Christiani, 2019). By default, 120 minhashes
yield 400 tables of six minhashes each; independent tables would require 2,400.

Buckets are never expanded into candidate pairs. Identical shingle sets are deduplicated first. Each remaining set is
then compared with its *leader*, the best-connected set it shares a bucket with, and with one block of that leader's
other followers. This resolves nearly all duplicate clusters in linear time. Sets that still share a bucket without
being connected are compared exhaustively in tiles, after an exact overlap bound has pruned documents that only share
a passage and copies that were edited too heavily.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    max_by,
    row_number,
    xxhash64,
)

from ebbtide.llm.batches import map_chunks
from ebbtide.llm.components import (
    find_connected_components,
    union_roots,
    with_component,
)
from ebbtide.llm.frames import (
    broadcast_if_small,
    materialize,
    unique_column_name,
    sanitize_text,
)
from ebbtide.llm.offsets import seeded_fraction
from ebbtide.llm.shingles import pairwise_intersection_sizes, build_shingle_sets

# Target number of documents per block; blocks of long documents hold fewer. A tile is a pair of blocks.
BLOCK_DOCS = 64
# In exhaustive mode, blocks grow by up to this factor once there are enough of them, which reduces text replication.
_BLOCK_GROWTH, _ENOUGH_BLOCKS = 8, 32
_BLOCK_SHINGLES = 500_000
_HASH_SLAB = 2048


@dataclass(frozen=True)
class MinHashSettings:
    """Shingling, similarity threshold and LSH parameters.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.
    Each of the two collections has ``halves`` half keys of ``hashes_per_half`` minhashes.
    """

    words: int = 5
    percent: int = 75
    halves: int = 20
    hashes_per_half: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.words, self.halves, self.hashes_per_half) < 1
        ):
            raise ValueError(
                "percent must lie from 1 to 100, and the counts must be positive"
            )

    def miss_probability(self, similarity: float) -> float:
        """Return the LSH false negative probability at ``similarity``: by default 4e-5 at 0.75 and 1e-6 at 0.8."""
        return 1 - (1 - (1 - similarity**self.hashes_per_half) ** self.halves) ** 2


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Every link is verified against the full shingle sets. Rows with null text, no words or a null id are never linked.
    A row with a null id has a null component and is kept. Duplicate rows get the same result, and different texts
    with the same id share their links. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    schema = "doc_id bigint, n_shingles bigint, digest binary, halves array<bigint>"
    signatures = materialize(
        map_chunks(
            texts, "text", partial(_compute_signatures, settings=settings), schema
        )
    )
    first_aggs = (first(name).alias(name) for name in ("n_shingles", "halves"))
    unique_sets = materialize(
        signatures.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), *first_aggs)
    )

    candidates = _find_candidate_sets(
        unique_sets.withColumn("component", col("set_id"))
    )
    texts = materialize(
        texts.toDF("set_id", "text").join(
            broadcast_if_small(candidates.select("set_id")), "set_id", "semi"
        )
    )
    links = _verify_candidate_links(
        _group_by_best_leader(candidates), texts, settings, exhaustive=False
    )
    unresolved = _find_candidate_sets(
        with_component(
            candidates.drop("component"), "set_id", find_connected_components(links)
        )
    )
    unresolved = _filter_by_overlap_bound(unresolved, texts, settings)
    links = links.union(
        _verify_candidate_links(
            _group_by_all_leaders(unresolved), texts, settings, exhaustive=True
        )
    )

    members = signatures.drop("halves").join(
        unique_sets.select("digest", "set_id"), "digest", "left"
    )
    component = coalesce("component", "doc_id")
    return with_component(members, "set_id", find_connected_components(links)).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all their columns.

    If several rows share a kept id, only the one whose text sorts first is retained. All rows with a null id are kept.
    """
    results_by_id = find_near_duplicates(docs, settings).groupBy("doc_id")
    duplicate_ids = materialize(
        results_by_id.agg(F.max("kept").alias("kept"), count("*").alias("n")).filter(
            "NOT kept OR n > 1"
        )
    )
    unique_docs = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "anti")
    repeated_id_docs = docs.join(
        broadcast_if_small(duplicate_ids.filter("kept")), "doc_id", "semi"
    )
    row_number_col = unique_column_name(docs, "copy")
    ranked = repeated_id_docs.withColumn(
        row_number_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return unique_docs.union(
        ranked.filter(col(row_number_col) == 1).drop(row_number_col)
    )


def _compute_signatures(
    docs: pa.RecordBatch, settings: MinHashSettings
) -> pa.RecordBatch:
    """Compute each document's shingle count, shingle set digest (null if it cannot be linked) and half keys."""
    shape = (2 * settings.halves, settings.hashes_per_half)
    odd_multipliers = (
        np.random.default_rng(settings.seed).integers(
            2**64, size=(2, *shape), dtype=np.uint64
        )
        | 1
    )
    permutations = odd_multipliers[0].astype(np.uint32).reshape(-1, 1)
    mix_multipliers = odd_multipliers[1]
    shingle_sets = build_shingle_sets(docs["text"], settings.words)
    minhashes = np.full((len(shingle_sets), len(permutations)), 2**32 - 1, np.uint32)
    for doc_minhashes, shingles in zip(minhashes, shingle_sets):
        for start in range(0, len(shingles), _HASH_SLAB):
            permuted = permutations * (
                shingles[start : start + _HASH_SLAB].astype(np.uint32) | 1
            )
            np.minimum(doc_minhashes, permuted.min(axis=1), out=doc_minhashes)
    half_keys = (
        (minhashes.reshape(-1, *shape) * mix_multipliers).sum(axis=2).view(np.int64)
    )
    # The lowest bit encodes which collection a half key belongs to.
    half_keys = half_keys & ~1 | np.arange(shape[0]) % 2
    can_link = [
        len(shingles) and doc_id is not None
        for shingles, doc_id in zip(shingle_sets, docs["doc_id"].to_pylist())
    ]
    signatures = {
        "doc_id": docs["doc_id"],
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "digest": pa.array(
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            pa.binary(),
            mask=~np.array(can_link, bool),
        ),
        "halves": pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1) * shape[0], half_keys.ravel()
        ),
    }
    return pa.record_batch(signatures)


def _filter_cross_component_keys(
    rows: DataFrame, key: str, *agg_exprs: str
) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one component, adding the per-key aggregates ``agg_exprs``.

    The keys are materialized before the join because Spark cannot otherwise split the rows of a skewed key.
    """
    spans_components = expr("min(component) != max(component) AS spans")
    return rows.join(
        materialize(
            rows.groupBy(key)
            .agg(spans_components, *map(expr, agg_exprs))
            .filter("spans")
            .drop("spans")
        ),
        key,
    )


def _find_candidate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return the sets that may collide with another component in an LSH table, along with their shared half keys.

    Two table keys are equal only if both halves match, so table keys need not be generated for any other set.
    The ``pull`` score grows with the number of sets that share a set's half keys, so it is highest for the original
    of many copies.
    """
    half_keys = shingle_sets.select(
        "set_id", "n_shingles", "component", explode("halves").alias("half")
    )
    shared_keys_by_set = _filter_cross_component_keys(
        half_keys, "half", "count(*) AS sharers"
    ).groupBy("set_id", "n_shingles", "component")
    leader_score = F.sum("sharers") + seeded_fraction(0, "set_id")
    candidates = shared_keys_by_set.agg(
        collect_list("half").alias("halves"), leader_score.alias("pull")
    )
    return materialize(
        candidates.filter(
            "exists(halves, half -> half & 1 = 0) AND exists(halves, half -> half & 1 = 1)"
        )
    )


def _explode_bucket_members(candidates: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return one row per set and cross-component bucket, with the bucket's leader and the aggregates ``agg_exprs``."""
    members = candidates.selectExpr(
        "*", "explode(filter(halves, half -> half & 1 = 0)) AS even"
    )
    members = members.selectExpr("*", "explode(halves) AS odd").filter("odd & 1 = 1")
    members = members.withColumn("bucket", xxhash64("even", "odd"))
    return _filter_cross_component_keys(
        members, "bucket", "max_by(set_id, pull) AS leader", *agg_exprs
    )


def _group_by_best_leader(candidates: DataFrame) -> DataFrame:
    """Assign each set to its highest-scoring bucket leader. The leader is the group's only core member."""
    members = _explode_bucket_members(candidates, "max(pull) AS leader_pull")
    followers = members.filter("set_id != leader").groupBy("set_id", "n_shingles")
    followers = materialize(
        followers.agg(
            max_by("leader", "leader_pull").alias("leader"), lit(False).alias("is_core")
        )
    )
    leaders = followers.selectExpr(
        "leader", "leader AS set_id", "0L AS n_shingles", "true AS is_core"
    )
    return followers.unionByName(leaders.distinct()).withColumn(
        "component", col("set_id")
    )


def _group_by_all_leaders(candidates: DataFrame) -> DataFrame:
    """Group the sets that could still link in any of a leader's buckets. Sets in its component form the core."""
    members = _explode_bucket_members(
        candidates, "min(n_shingles) AS smallest", "max(reach) AS farthest"
    )
    members = members.filter(
        "reach >= smallest AND n_shingles <= farthest OR set_id = leader"
    )
    followers = members.select("leader", "set_id", "n_shingles", "component").distinct()
    groups = followers.join(
        candidates.selectExpr("set_id AS leader", "component AS home"), "leader"
    )
    return materialize(
        groups.selectExpr(
            "leader", "set_id", "n_shingles", "component", "component = home AS is_core"
        )
    )


def _filter_by_overlap_bound(
    candidates: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Keep the candidates that share enough shingles with other components to possibly meet the threshold.

    The shared shingle count is an upper bound on any intersection. It determines ``reach``, the size of the largest
    set that a candidate could link with.
    """

    def shingle_batch(docs: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = pa.array(
            build_shingle_sets(docs["text"], settings.words), pa.list_(pa.int64())
        )
        return docs.select(["set_id", "component"]).append_column(
            "shingles", shingle_sets
        )

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("set_id", "component")), "set_id"
    )
    shingles = map_chunks(
        candidate_texts,
        "text",
        shingle_batch,
        "set_id bigint, component bigint, shingles array<bigint>",
    )
    shingles = shingles.select(
        "set_id", "component", explode("shingles").alias("shingle")
    )
    shared_counts = (
        _filter_cross_component_keys(shingles, "shingle")
        .groupBy("set_id")
        .agg(count("*").alias("n_shared"))
    )
    max_size_expr = f"{100 + settings.percent} * n_shared div {settings.percent} - n_shingles AS reach"
    return materialize(
        candidates.join(shared_counts, "set_id")
        .selectExpr("*", max_size_expr)
        .filter("reach >= n_shared")
    )


def _verify_candidate_links(
    groups: DataFrame, texts: DataFrame, settings: MinHashSettings, exhaustive: bool
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return a spanning forest of component links for each tile.

    A group's outer (non-core) sets are hash-partitioned into blocks 0 and up, and its core sets into blocks -1 and
    down. Each outer block is paired in a tile with every core block and, if ``exhaustive``, every other outer block.
    """

    def count_blocks(predicate: str) -> Column:
        blocks_by_docs = f"count_if({predicate}) / {BLOCK_DOCS}"
        max_growth = _BLOCK_GROWTH if exhaustive else 1
        blocks_by_shingles = f"sum(if({predicate}, n_shingles, 0)) / {_BLOCK_SHINGLES}"
        return expr(
            f"ceil(greatest(least({blocks_by_docs}, {_ENOUGH_BLOCKS}), {blocks_by_docs} / {max_growth}, {blocks_by_shingles}))"
        )

    block_counts = groups.groupBy("leader").agg(
        count_blocks("NOT is_core"), count_blocks("is_core")
    )
    block_counts = materialize(
        block_counts.toDF("leader", "n_outer", "n_core").filter("n_outer > 0")
    )
    block_assignments = groups.join(block_counts, "leader").selectExpr(
        "*",
        "if(is_core, -1 - pmod(xxhash64(set_id), n_core), pmod(xxhash64(set_id), n_outer)) AS block",
    )
    last_block = "n_outer - 1" if exhaustive else "-1"
    block_pairs = block_assignments.selectExpr(
        "*",
        f"explode(if(is_core, sequence(0, n_outer - 1), sequence(-n_core, {last_block}))) AS other",
    )
    tiles = block_pairs.filter("other != block").selectExpr(
        "set_id",
        "component",
        "leader",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )
    # Repartition by tile so that Spark can split the skewed join that replicates a frequently compared set's text.
    tiles_with_text = tiles.repartition("leader", "low", "high").join(texts, "set_id")

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(tile["text"], settings.words)
        intersections = pairwise_intersection_sizes(shingle_sets)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        is_linked = (
            100 * intersections
            >= settings.percent * (sizes[:, None] + sizes - intersections)
        ) & (intersections > 0)
        component_ids, component_indices = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        roots = component_ids[
            union_roots(
                np.arange(len(component_ids)),
                *(component_indices[endpoints] for endpoints in np.nonzero(is_linked)),
            )
        ]
        return pa.table(
            {
                "a": component_ids[component_ids != roots],
                "b": roots[component_ids != roots],
            }
        )

    return materialize(
        tiles_with_text.groupBy("leader", "low", "high").applyInArrow(
            verify_tile, "a bigint, b bigint"
        )
    )
