"""Bagged regression trees, grown level by level from histograms aggregated in Spark.

Binning, splits and the Poisson bootstrap follow Spark ML's random forest. However, bootstrap
weights are derived from each example's key rather than stored, so memory use does not depend on
the number of trees, and each task builds its histograms with vectorized column operations.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A node is (feature, bin, left, mean). Rows at or below that bin go to the child at index ``left``
# and the rest to ``left + 1``. A leaf routes all its rows back to itself.
Tree = list[tuple[int, int, int, float]]

_MAX_TASK_ROWS = 1_000_000
# Sized so that a chunk's arrays fit in the CPU cache.
_CHUNK_ROWS = 32_768
_DRAW_BITS = 16
_CELL = ("tree", "node", "feature", "bin")
_SUMS = ("weight", "total")
_BLOCK_SCHEMA = "bins binary, labels binary, key_hashes binary"
_HISTOGRAM_SCHEMA = (
    "tree int, node int, feature int, bin int, weight double, total double"
)


@dataclass(frozen=True)
class BaggedTrees:
    """A fitted ensemble of ``trees``, with its ``features`` and each feature's bin ``edges``."""

    features: list[str]
    edges: list[list[float]]
    trees: list[Tree]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column with the mean prediction across trees."""
        edges = self.edges
        node_means = [np.array(tree)[:, -1] for tree in self.trees]
        tree_arrays = [_tree_to_arrays(tree) for tree in self.trees]

        @F.arrow_udf("double")
        def predict(*columns: pa.Array) -> pa.Array:
            bins = _bins(edges, columns)
            total = sum(
                means[_find_leaf_indices(arrays, bins)]
                for means, arrays in zip(node_means, tree_arrays)
            )
            return pa.array(total / len(node_means))

        return rows.withColumn("prediction", predict(*self.features))


def fit_bagged_trees(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    key: Sequence[str],
    *,
    trees: int,
    max_depth: int,
    max_bins: int,
    seed: int,
) -> BaggedTrees:
    """Fit on all examples, with one pass for binning and one per level, shared by all trees.

    With integer labels every sum is exact, so the trees do not depend on partitioning or row order.
    """
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * max(
        1, math.ceil(examples.count() / (num_cores * _MAX_TASK_ROWS))
    )
    edges = compute_bin_edges(examples, features, max_bins)
    ensemble = [[(0, max_bins, 0, 0.0)] for _ in range(trees)]
    frontier_starts = dict.fromkeys(range(trees), 0)

    key_hash = F.xxhash64(F.lit(seed), *key).alias("key_hash")
    rows = examples.select(*features, label.cast("double").alias("label"), key_hash)
    blocks = (
        rows.repartition(num_partitions)
        .mapInArrow(partial(_bin_batches, edges), _BLOCK_SCHEMA)
        .persist()
    )
    try:
        for level in range(max(1, max_depth)):
            growing = {
                tree_id: (_tree_to_arrays(ensemble[tree_id]), start)
                for tree_id, start in frontier_starts.items()
            }
            histograms = blocks.mapInArrow(
                partial(_compute_histograms, edges, growing), _HISTOGRAM_SCHEMA
            )
            frontier_starts = {}
            for split in sorted(_find_best_splits(histograms).collect()):
                nodes = ensemble[split.tree]
                if split.gain > 0 and level < max_depth:
                    frontier_starts.setdefault(split.tree, len(nodes))
                    nodes[split.node] = (
                        split.feature,
                        split.bin,
                        len(nodes),
                        split.mean,
                    )
                    for mean in (split.left_mean, split.right_mean):
                        nodes.append((0, max_bins, len(nodes), mean))
                else:
                    nodes[split.node] = (0, max_bins, split.node, split.mean)
            if not frontier_starts:
                break
    finally:
        blocks.unpersist()
    return BaggedTrees(list(features), edges, ensemble)


def compute_bin_edges(
    examples: DataFrame, features: Sequence[str], max_bins: int
) -> list[list[float]]:
    """Compute roughly equal-frequency bin edges per feature, as midpoints between adjacent values.

    Only a feature's distinct values are sorted. A value frequent enough to span several bins gets
    a single bin, and the spare bins go to the values after it.
    """
    feature_values = F.posexplode(
        F.array(*(F.col(name).cast("double") for name in features))
    )
    value_counts = (
        examples.select(feature_values.alias("feature", "value"))
        .groupBy("feature", "value")
        .count()
    )
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("value")
    cumulative_count = (
        F.sum("count").over(ordered_window) + F.lead("count").over(ordered_window) / 2
    )
    target_edge_count = (
        F.ceil(cumulative_count * max_bins / F.sum("count").over(feature_window)) - 1
    )
    candidates = value_counts.select(
        "feature",
        "value",
        ((F.col("value") + F.lead("value").over(ordered_window)) / 2).alias("edge"),
        (F.count("*").over(feature_window) <= max_bins).alias("all_fit"),
        (target_edge_count - F.row_number().over(ordered_window)).alias("lead"),
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    is_boundary = F.col("lead") >= F.least(
        F.min("lead").over(preceding_window), F.lit(0)
    )
    selected_edges = candidates.withColumn("is_due", is_boundary).filter(
        "edge IS NOT NULL AND (all_fit OR is_due)"
    )
    edge_rows = sorted(selected_edges.select("feature", "edge").collect())
    return [
        [edge for feature, edge in edge_rows if feature == index]
        for index in range(len(features))
    ]


def bootstrap_draws(key_hashes: np.ndarray, tree_id: int) -> np.ndarray:
    """Return each example's Poisson(1) bootstrap count, derived from a tree-specific hash."""
    cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(_DRAW_BITS)]
    )
    quantiles = np.searchsorted(cdf * 2**_DRAW_BITS, np.arange(2**_DRAW_BITS) + 0.5)
    multiplier = np.random.SeedSequence(tree_id).generate_state(
        1, np.uint64
    ) | np.uint64(1)
    uniform = key_hashes.view(np.uint64) * multiplier
    uniform >>= np.uint64(64 - _DRAW_BITS)
    return quantiles.astype(np.uint8).take(uniform.view(np.int64))


def _bin_batches(
    edges: list[list[float]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin and serialize each batch into one row that every level can reuse without conversion."""
    for batch in batches:
        if any(column.null_count for column in batch.columns):
            raise ValueError("an example lacks a feature or its label")
        arrays = {
            "bins": _bins(edges, batch.columns),
            "labels": batch["label"].to_numpy(),
            "key_hashes": batch["key_hash"].to_numpy(),
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _compute_histograms(
    edges: list[list[float]],
    growing: dict[int, tuple],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's sample weights and weighted labels per frontier node, feature and bin."""
    blocks = [block for batch in batches for block in batch.to_pylist()]
    dtypes = {
        "bins": _get_bin_dtype(edges),
        "labels": np.float64,
        "key_hashes": np.int64,
    }
    bins, labels, key_hashes = (
        np.frombuffer(b"".join(block[name] for block in blocks), dtypes[name])
        for name in dtypes
    )
    bins = bins.reshape(-1, len(edges))
    num_bins = max(map(len, edges)) + 1

    for tree_id, (tree_arrays, frontier_start) in growing.items():
        num_cells = len(tree_arrays[0]) * num_bins
        weight_sums, label_sums = np.zeros((2, len(edges), num_cells))
        draws = bootstrap_draws(key_hashes, tree_id)
        for start in range(0, len(draws), _CHUNK_ROWS):
            sample_indices = start + np.flatnonzero(
                draws[start : start + _CHUNK_ROWS] > 0
            )
            sample_bins = bins.take(sample_indices, axis=0)
            weights = draws.take(sample_indices).astype(float)
            node_offsets = _find_leaf_indices(tree_arrays, sample_bins) * num_bins
            weighted_labels = weights * labels.take(sample_indices)
            for feature, feature_bins in enumerate(sample_bins.T):
                cell = node_offsets + feature_bins
                weight_sums[feature] += np.bincount(cell, weights, num_cells)
                label_sums[feature] += np.bincount(cell, weighted_labels, num_cells)
        weight_sums[:, : frontier_start * num_bins] = 0
        feature, cell = nonzero = np.nonzero(weight_sums)
        cell_keys = np.array(
            [np.full(len(cell), tree_id), cell // num_bins, feature, cell % num_bins],
            np.int32,
        )
        yield pa.record_batch(
            [*cell_keys, weight_sums[nonzero], label_sums[nonzero]], [*_CELL, *_SUMS]
        )


def _find_best_splits(histograms: DataFrame) -> DataFrame:
    """Find each node's best split by variance reduction; ties go to the lowest feature and bin."""
    sum_exprs = (F.sum(name).alias(name) for name in _SUMS)
    merged_histograms = (
        histograms.repartition("tree", "node").groupBy(*_CELL).agg(*sum_exprs)
    )
    left_window = Window.partitionBy("tree", "node", "feature").orderBy("bin")
    full_window = left_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = F.sum("weight").over(full_window)
    label_sum = F.sum("total").over(full_window)
    left_weight = F.sum("weight").over(left_window)
    left_label_sum = F.sum("total").over(left_window)
    splits = merged_histograms.select(
        *_CELL,
        (left_weight * (weight - left_weight) / (weight * weight)).alias("balance"),
        (label_sum / weight).alias("mean"),
        (left_label_sum / left_weight).alias("left_mean"),
        F.try_divide(label_sum - left_label_sum, weight - left_weight).alias(
            "right_mean"
        ),
    ).withColumn(
        "gain", F.expr("coalesce(balance * pow(left_mean - right_mean, 2), 0)")
    )
    sort_key = F.struct(
        -F.col("gain"), "feature", "bin", "gain", "mean", "left_mean", "right_mean"
    )
    best_splits = splits.groupBy("tree", "node").agg(F.min(sort_key).alias("split"))
    return best_splits.select("tree", "node", "split.*")


def _get_bin_dtype(edges: list[list[float]]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def _bins(edges: list[list[float]], columns: Sequence[pa.Array]) -> np.ndarray:
    dtype = _get_bin_dtype(edges)
    bin_indices = [
        np.searchsorted(e, c.to_numpy()).astype(dtype) for e, c in zip(edges, columns)
    ]
    return np.column_stack(bin_indices)


def _tree_to_arrays(tree: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the nodes' ``feature``, ``bin`` and ``left`` values as arrays, and the tree depth."""
    depths = {0: 0}
    for index, (_, _, left, _) in enumerate(tree):
        if left != index:
            depths[left] = depths[left + 1] = depths[index] + 1
    feature, split_bin, left, _ = map(np.array, zip(*tree))
    return feature, split_bin, left, max(depths.values())


def _find_leaf_indices(tree_arrays: tuple, bins: np.ndarray) -> np.ndarray:
    """Traverse the tree and return the leaf index for each row."""
    feature, split_bin, left, depth = tree_arrays
    node = np.zeros(len(bins), np.intp)
    row_offsets = np.arange(0, bins.size, bins.shape[1])
    for _ in range(depth):
        node = left.take(node) + (
            bins.take(row_offsets + feature.take(node)) > split_bin.take(node)
        )
    return node
