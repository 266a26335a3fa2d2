"""Near-duplicate vector detection using tiled int8 matrix products with rigorous error bounds.

A unit vector ``u`` is quantised to ``s * q`` with int8 codes ``q`` and an error of norm ``e``. By the Cauchy-Schwarz
inequality, ``u . v <= s_u s_v (q_u . q_v) + m_u + m_v``, where ``m = e + e * e / 2`` is the per-vector margin. Only
the codes, a quarter of the bytes, are shuffled to the tiles (pairs of blocks within a group). Full vectors are
fetched and compared only for the candidate pairs that this bound cannot prune, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    size,
    unhex,
    when,
    xxhash64,
)

from ebbtide.llm.batches import to_binary_array
from ebbtide.llm.components import (
    find_connected_components,
    union_roots,
    with_component,
)
from ebbtide.llm.frames import materialize
from ebbtide.operators.arrow import extend_schema, register_pickle_by_value

# Groups are split into blocks of about this many vectors until there are enough blocks for cluster parallelism.
SMALL_BLOCK_VECTORS = 512
_ENOUGH_BLOCKS = 8
# Beyond that, blocks grow up to this many vector components to reduce replication.
_BLOCK_COMPONENTS = 1 << 20
_SLAB_CELLS = 1 << 20
# Covers the floating-point error of the bound itself, which is evaluated in single precision.
_SAFETY_MARGIN = 1e-5
_QUANTISED = "codes binary, scale float, margin float"


class QuantisedVectors(NamedTuple):
    """Vectors as int8 ``codes``. A pair's scaled dot product is within its summed ``margins`` of the true cosine."""

    codes: np.ndarray
    scales: np.ndarray
    margins: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None])
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(
            codes.astype(np.int8),
            scales,
            (errors + errors**2 / 2 + _SAFETY_MARGIN).astype(np.float32),
        )

    def possible_pairs(
        self, other: QuantisedVectors, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of pairs whose cosine may reach the threshold. A self-join yields each pair once."""
        # Dot products of codes are integers, so they are exact in single precision while they stay below 2^24.
        exact_dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        columns = other.codes.astype(exact_dtype).T
        chunk_size = max(_SLAB_CELLS // len(other.codes), 1)
        for start in range(0, len(self.codes), chunk_size):
            rows = slice(start, start + chunk_size)
            products = (
                self.codes[rows].astype(exact_dtype)
                @ columns
                * self.scales[rows, None]
                * other.scales
            )
            left, right = np.nonzero(
                products + other.margins >= threshold - self.margins[rows, None]
            )
            pair_mask = left + start < right if other is self else slice(None)
            yield left[pair_mask] + start, right[pair_mask]


def find_near_duplicate_vectors(
    rows: DataFrame, threshold: float = 0.98, group: str = "label"
) -> DataFrame:
    """Link vectors in the same ``group`` whose double-precision cosine similarity is at least ``threshold``.

    Returns, for each row: ``vec_id``, the number of other rows linked to it as ``n_links``, the smallest id in its
    connected component as ``component_id``, and whether it is ``kept``. The cost is quadratic in the number of
    distinct vectors per group and is distributed over tiles of bounded size.

    A row has no links if its group or id is null, or if its ``embedding`` is null, empty, all zeros or contains a
    null or non-finite value. A row with a null id has a null component and is kept. Vectors of different dimensions
    are never linked. Duplicate rows are linked to each other, and different vectors that share an id have their
    links merged into one component. Other columns are ignored.
    """
    if not -1 < threshold < 1:
        raise ValueError("the threshold must lie strictly between -1 and 1")
    rows = rows.select(
        col("vec_id").cast("bigint"), col(group).alias("label"), "embedding"
    )
    is_valid = expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    hashes = (
        lpad(F.hex(xxhash64(lit(seed), "label", "embedding")), 16, "0")
        for seed in range(2)
    )
    rows = rows.withColumn("digest", when(is_valid, unhex(concat(*hashes))))
    first_values = (first(name).alias(name) for name in ("label", "embedding"))
    distinct_vectors = rows.filter("digest IS NOT NULL").groupBy("digest")
    distinct_vectors = materialize(
        distinct_vectors.agg(
            F.min("vec_id").alias("id"), count("*").alias("copies"), *first_values
        )
    )

    register_pickle_by_value()
    matches = _verify_candidates(
        _screened(_build_vector_blocks(distinct_vectors), threshold),
        distinct_vectors,
        threshold,
    )
    degrees = matches.groupBy("digest").agg(F.sum("links").alias("links"))
    edges = matches.filter("id != root").selectExpr("id AS a", "root AS b")
    vector_stats = distinct_vectors.select("digest", "id", "copies").join(
        degrees, "digest", "left"
    )
    vector_stats = with_component(vector_stats, "id", find_connected_components(edges))
    component = coalesce("component", "vec_id")
    return rows.join(vector_stats, "digest", "left").select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _quantise_embeddings(vectors: DataFrame) -> DataFrame:
    """Replace each row's ``embedding``, of dimension ``width``, with its ``codes``, ``scale`` and ``margin``."""

    def quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in pc.unique(batch["width"]).to_pylist():
                same_width_rows = pa.table(
                    batch.filter(pc.equal(batch["width"], width))
                )
                codes, scales, margins = QuantisedVectors.of(
                    _to_scaled_matrix(same_width_rows)
                )
                codes = to_binary_array(
                    codes.ravel(), width * np.arange(len(codes) + 1)
                )
                quantised = same_width_rows.drop_columns("embedding").append_column(
                    "codes", codes
                )
                yield from quantised.append_column("scale", [scales]).append_column(
                    "margin", [margins]
                ).to_batches()

    return vectors.mapInArrow(
        quantise_batches, extend_schema(vectors.drop("embedding"), _QUANTISED)
    )


def _build_vector_blocks(distinct_vectors: DataFrame) -> DataFrame:
    """Return one row per block of quantised vectors. ``family`` identifies vectors of one group and dimension."""

    def pack_block(block: pa.Table) -> pa.Table:
        arrays = {
            "digests": [b"".join(block["digest"].to_pylist())],
            "codes": [b"".join(block["codes"].to_pylist())],
            "scales": [block["scale"].to_numpy().tobytes()],
            "margins": [block["margin"].to_numpy().tobytes()],
        }
        return pa.table(
            {name: block[name][:1] for name in ("family", "blocks", "block")} | arrays
        )

    vectors = distinct_vectors.select(
        "label", "digest", size("embedding").alias("width"), "embedding"
    )
    num_blocks = greatest(
        least(ceil(count("*") / SMALL_BLOCK_VECTORS), lit(_ENOUGH_BLOCKS)),
        ceil(F.sum("width") / _BLOCK_COMPONENTS),
    )
    families = materialize(
        vectors.groupBy("label", "width").agg(
            F.min("digest").alias("family"), num_blocks.alias("blocks")
        )
    )
    quantised = (
        _quantise_embeddings(vectors)
        .join(families, ["label", "width"])
        .drop("label", "width")
    )
    quantised = quantised.withColumn("block", pmod(xxhash64("digest"), "blocks"))
    schema = "family binary, blocks bigint, block bigint, digests binary, codes binary, scales binary, margins binary"
    return quantised.groupBy("family", "block").applyInArrow(pack_block, schema)


def _screened(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return the vectors in each tile's candidate pairs. ``is_high`` marks those in the higher-numbered block."""

    def unpack_block(block: dict) -> tuple[np.ndarray, QuantisedVectors]:
        digests = np.frombuffer(block["digests"], np.int64).reshape(-1, 2)
        codes = np.frombuffer(block["codes"], np.int8).reshape(len(digests), -1)
        return digests, QuantisedVectors(
            codes,
            *(np.frombuffer(block[name], np.float32) for name in ("scales", "margins")),
        )

    def find_candidates(tile: pa.Table) -> pa.Table:
        blocks_by_id = {
            block["block"]: unpack_block(block) for block in tile.to_pylist()
        }
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        is_candidate = {
            block_id: np.zeros(len(digests), bool)
            for block_id, (digests, _) in blocks_by_id.items()
        }
        if low in blocks_by_id and high in blocks_by_id:
            for left, right in blocks_by_id[low][1].possible_pairs(
                blocks_by_id[high][1], threshold
            ):
                is_candidate[low][left] = is_candidate[high][right] = True
        digests = np.concatenate(
            [blocks_by_id[block_id][0][mask] for block_id, mask in is_candidate.items()]
        )
        is_high = np.concatenate(
            [
                np.full(mask.sum(), block_id > low)
                for block_id, mask in is_candidate.items()
            ]
        )
        tile_keys = tile.select(["family", "low", "high"]).take(
            np.zeros(len(digests), np.int64)
        )
        candidates = tile_keys.append_column(
            "digest", to_binary_array(digests.ravel(), 2 * np.arange(len(digests) + 1))
        )
        return candidates.append_column("is_high", [is_high])

    replicated_blocks = blocks.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS other"
    )
    tiles = replicated_blocks.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )
    schema = "family binary, low bigint, high bigint, digest binary, is_high boolean"
    return _group_by_tile(tiles).applyInArrow(find_candidates, schema)


def _verify_candidates(
    candidates: DataFrame, distinct_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidates in double precision. Return each linked vector's link count and union-find ``root`` per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("is_high")
        vectors = _to_scaled_matrix(tile)
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        high_start = max(pc.index(tile["is_high"], True).as_py(), 0)
        high_block = QuantisedVectors.of(vectors[high_start:])
        low_block = (
            QuantisedVectors.of(vectors[:high_start]) if high_start else high_block
        )
        degrees = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        chunk_size = max(_SLAB_CELLS // vectors.shape[1], 1)
        for left_indices, right_indices in low_block.possible_pairs(
            high_block, threshold
        ):
            for start in range(0, len(left_indices), chunk_size):
                left = left_indices[start : start + chunk_size]
                right = right_indices[start : start + chunk_size] + high_start
                is_match = (vectors[left] * vectors[right]).sum(axis=1) / (
                    norms[left] * norms[right]
                ) >= threshold
                left, right = left[is_match], right[is_match]
                np.add.at(degrees, left, copies[right])
                np.add.at(degrees, right, copies[left])
                roots = union_roots(roots, left, right)
        return pa.table(
            {"digest": tile["digest"], "id": ids, "links": degrees, "root": ids[roots]}
        ).filter(degrees > 0)

    candidate_vectors = candidates.join(
        distinct_vectors.select("digest", "id", "copies", "embedding"), "digest"
    )
    return materialize(
        _group_by_tile(candidate_vectors).applyInArrow(
            verify_tile, "digest binary, id bigint, links bigint, root bigint"
        )
    )


def _group_by_tile(rows: DataFrame) -> GroupedData:
    # Tiles are compute-heavy for their size, so fix the partition count to stop AQE from coalescing partitions.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, "family", "low", "high").groupBy(
        "family", "low", "high"
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the embeddings as float64 rows, each scaled exactly by a power of two so that squaring cannot overflow."""
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(table.num_rows, -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
