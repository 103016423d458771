"""Cluster 64-bit fingerprints within a Hamming radius using exact tile-by-tile comparison.

Fingerprints are bucketed into cells by popcount, and cells are split into tiles of bounded size. Each pair of tiles is
compared exhaustively with XOR and popcount, unless their popcounts differ by more than the radius.

A single popcount over all 64 bits would still leave a third of all pairs to compare. Each differing bit belongs to
exactly one segment of the fingerprint, so the L1 distance between per-segment popcounts is also bounded by the radius.
The number of segments grows with the number of fingerprints, which keeps each cell about the size of a tile.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.operators.components import find_connected_components
from supplymart.operators.joins import skew_aware_join
from supplymart.sources.scratch import materialize

TILE_SIZE = 2048
LINKS_PER_TASK = 1_000_000

_MAX_SEGMENTS = 12
_MAX_NEIGHBOUR_CELLS = 320
_CHUNK_ROWS = 32
_EDGE_SCHEMA = "node bigint, root bigint"


def find_hamming_components(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    edges_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Map each non-root `fingerprint` to its `root`, the smallest fingerprint in its connected component.

    `fingerprints` must have distinct `fingerprint` values and is scanned more than once. `tile_size` and
    `edges_per_task` affect performance only.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be between 0 and 31")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_pairs = zip(batch["ours"], batch["theirs"])
            edge_chunks = [
                _find_near_edges(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                for left, right in tile_pairs
            ]
            yield pa.record_batch(
                list(_contract_to_stars(np.hstack(edge_chunks))), ["node", "root"]
            )

    def contract_edges(edges: pa.Table) -> pa.Table:
        return pa.table(
            list(
                _contract_to_stars(
                    np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()])
                )
            ),
            ["node", "root"],
        )

    edges = materialize(
        build_tile_pairs(fingerprints, radius, tile_size).mapInArrow(
            compare_tiles, _EDGE_SCHEMA
        ),
        "links",
    )
    # Contracting bounded buckets of edges in memory first avoids most of the distributed iterations.
    bucket = F.pmod(F.xxhash64("node"), F.lit(edges.count() // edges_per_task + 1))
    contracted_edges = (
        edges.withColumn("share", bucket)
        .groupBy("share")
        .applyInArrow(contract_edges, _EDGE_SCHEMA)
    )
    return find_connected_components(
        contracted_edges, "node", "root"
    ).withColumnRenamed("node", "fingerprint")


def build_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the fingerprint arrays `ours` and `theirs` for each tile pair that cannot be pruned by popcount."""
    widths = _choose_segment_widths(fingerprints.count(), radius, tile_size)
    base = max(widths) + radius + 1
    offsets = (
        sum(delta * base**i for i, delta in enumerate(deltas))
        for deltas in _enumerate_cell_offsets(len(widths), radius)
    )
    forward_offsets = F.array(
        *(F.lit(offset).cast("bigint") for offset in offsets if offset >= 0)
    )

    bucketed = fingerprints.select("fingerprint", _cell_id(widths, base).alias("cell"))
    cells = materialize(
        bucketed.groupBy("cell").agg(F.ceil(F.count("*") / tile_size).alias("tiles")),
        "cells",
    )
    tiled = skew_aware_join(bucketed, cells, "cell").withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), "tiles")
    )
    tiles = materialize(
        tiled.groupBy("cell", "tile").agg(
            F.collect_list("fingerprint").alias("theirs")
        ),
        "tiles",
    )

    left_tiles = tiles.toDF("cell", "own", "ours").withColumn(
        "step", F.explode(forward_offsets)
    )
    tile_cell_pairs = skew_aware_join(
        left_tiles.withColumn("cell", F.col("cell") + F.col("step")),
        cells,
        "cell",
        salt_by=["own", "step"],
    )
    right_tile_ids = F.sequence(
        F.when(F.col("step") == 0, F.col("own")).otherwise(0), F.col("tiles") - 1
    )
    # This stage is CPU-heavy for its data size, so fix the partition count instead of leaving it to AQE.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    replicated_tiles = tile_cell_pairs.select(
        "cell", F.explode(right_tile_ids).alias("tile"), "ours"
    ).repartition(num_partitions, "cell", "tile")
    return replicated_tiles.join(tiles.hint("shuffle_hash"), ["cell", "tile"]).select(
        "ours", "theirs"
    )


def _choose_segment_widths(
    num_fingerprints: int, radius: int, tile_size: int
) -> list[int]:
    """Choose the fewest segments whose expected cell size fits one tile, subject to the neighbour cell limit."""
    for num_segments in range(1, _MAX_SEGMENTS + 1):
        widths = [(64 + i) // num_segments for i in range(num_segments)]
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if (
            num_fingerprints * collision_prob <= tile_size
            or len(_enumerate_cell_offsets(num_segments + 1, radius))
            > _MAX_NEIGHBOUR_CELLS
        ):
            break
    return widths


def _enumerate_cell_offsets(num_segments: int, radius: int) -> list[tuple[int, ...]]:
    """Return all tuples of per-segment popcount deltas with an L1 norm of at most `radius`."""
    if not num_segments:
        return [()]
    return [
        (delta, *rest)
        for delta in range(-radius, radius + 1)
        for rest in _enumerate_cell_offsets(num_segments - 1, radius - abs(delta))
    ]


def _cell_id(widths: list[int], base: int) -> Column:
    """Encode the per-segment popcounts as the digits of a single integer in the given base."""
    cell = F.lit(0)
    for i, (width, bit_offset) in enumerate(zip(widths, accumulate(widths, initial=0))):
        segment = F.shiftrightunsigned(
            F.shiftleft("fingerprint", bit_offset), 64 - width
        )
        cell += F.bit_count(segment).cast("bigint") * base**i
    return cell


def _find_near_edges(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a 2 x N edge array connecting all cross-tile pairs within `radius`. N is at most the fingerprint count."""
    match_indices = []
    for start in range(0, len(left), _CHUNK_ROWS):
        distances = np.bitwise_count(
            (left[start : start + _CHUNK_ROWS, None] ^ right).view(np.uint64)
        )
        match_indices.append(np.flatnonzero(distances <= radius) + start * len(right))
    rows, columns = np.divmod(np.concatenate(match_indices), len(right))
    edges = np.stack([left[rows], right[columns]])[:, left[rows] != right[columns]]
    return (
        edges if edges.shape[1] <= len(left) + len(right) else _contract_to_stars(edges)
    )


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract each connected component to a star, with one edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
