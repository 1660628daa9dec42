"""Distributed connected components for graphs that need not fit in a single task."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrays import splitmix64
from shelfline.llm.batches import Columns, flat_map
from shelfline.operators.joins import join_lookups
from shelfline.sources.scratch import Scratch

EDGES_PER_BLOCK = 250_000


def find_local_roots(
    a: np.ndarray, b: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of edges ``a``-``b`` and the lowest-hash node in each one's component."""
    node_ids = np.concatenate([a, b])
    _, first_idx, edges = np.unique(
        _hash_priority(node_ids, seed), return_index=True, return_inverse=True
    )
    nodes = node_ids[first_idx]
    roots = np.arange(len(first_idx))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def _hash_priority(nodes: np.ndarray, seed: int) -> np.ndarray:
    return splitmix64(nodes.view(np.uint64), seed).view(np.int64)


def connected_components(
    edges: DataFrame, scratch: Scratch, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` of the bigint edges ``a``-``b`` to a ``root`` identifying its component.

    Edges are hash-partitioned into blocks of about ``block_links``, each solved independently.
    Every node is then contracted into the lowest-hash root found for it in any block, and the
    process repeats on the contracted graph. Each iteration orders the nodes by a new hash, so even
    a long chain converges in a logarithmic number of iterations.
    """
    mappings: list[DataFrame] = []
    while True:
        canonical = edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges = scratch.keep(canonical.filter("a != b").distinct())
        num_blocks = max(1, math.ceil(edges.count() / block_links))
        grouped = edges.groupBy(F.pmod(F.xxhash64("a", "b"), F.lit(num_blocks)))
        packed = grouped.agg(F.collect_list(F.struct("a", "b")).alias("links")).select(
            "links"
        )
        solve = partial(_find_block_components, seed=len(mappings))
        local_roots = scratch.keep(
            flat_map(packed, "node bigint, root bigint, priority bigint", solve)
        )
        if num_blocks == 1:
            break
        mapping = scratch.keep(
            local_roots.groupBy("node").agg(F.min_by("root", "priority").alias("into"))
        )
        mappings.append(mapping)
        edges = join_lookups(
            local_roots, mapping.toDF("node", "a"), mapping.toDF("root", "b")
        )

    roots = local_roots.select("node", "root")
    for mapping in reversed(mappings):
        resolved = join_lookups(mapping, roots.toDF("into", "root"), how="left")
        roots = scratch.keep(
            resolved.select("node", F.coalesce("root", "into").alias("root"))
        )
    return roots


def _find_block_components(blocks: pa.ListArray, seed: int) -> Iterator[Columns]:
    for block in blocks:
        a, b = (endpoints.to_numpy() for endpoints in block.values.flatten())
        nodes, roots = find_local_roots(a, b, seed)
        yield nodes, roots, _hash_priority(roots, seed)
