"""Exact top-k inner product search using Cao and Wang's three-phase uniform threshold (TPUT).

The vector dimensions are split into ``lists`` ranges. For a query, each range produces one list of
partial scores over all candidates, and a full score is the sum of its partial scores. The complete
lists are never shuffled:

1. Each task selects the top candidates from its part of each list. The k-th best of their full
   scores is a *threshold*: a lower bound on the scores in the final result.
2. The threshold is broadcast. A candidate that reaches it must score at least ``threshold / lists``
   in some list, so only entries at or above that cutoff are emitted. Candidates seen in all lists
   tighten the threshold. A candidate is pruned if it cannot reach the threshold even with every
   unseen entry just below the cutoff.
3. The remaining candidates are scored exactly from their vectors, and the top k are ranked.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.names import column
from shelfline.llm.arrays import expand_ranges, iter_slices
from shelfline.llm.batches import Columns, flat_map
from shelfline.operators.combine import union_by_name
from shelfline.operators.joins import label_sums
from shelfline.sources.scratch import Scratch

_SCORES_PER_BATCH = 2**20
# By the Cauchy-Schwarz inequality, vectors below these squared norms have scores and partial
# sums that are exactly representable as a bigint or a double, respectively.
_MAX_SQUARED_LENGTH = 2**62
_MAX_SQUARED_LENGTH_AS_DOUBLE = 2**52
_NO_THRESHOLD = -(3 * 2**61)
_RESULT_COLUMNS = ("query_id", "rank", "id", "score")


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries and their score thresholds (``bars``).

    A result must exceed its query's threshold, or tie it with an id no greater than ``bar_ids``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    lists: int
    bars: np.ndarray | None = None
    bar_ids: np.ndarray | None = None

    def partial_scores(
        self, vectors: pa.ListArray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each query batch's slice and partial scores, indexed [list, query, candidate]."""
        num_queries, dim = self.vectors.shape
        candidate_parts = np.array_split(
            _to_matrix(vectors, dim, self.vectors.dtype).T, self.lists
        )
        for batch in iter_slices(
            num_queries, _SCORES_PER_BATCH // (len(vectors) * self.lists)
        ):
            query_parts = np.array_split(self.vectors[batch], self.lists, axis=1)
            yield batch, np.array(
                list(map(np.matmul, query_parts, candidate_parts)), np.int64
            )


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if null, non-finite or out of range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    lists: int = 2,
    block_bytes: int = 32 * 2**20,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``id_col`` and ``score``.

    Both DataFrames must have integer ids and integer vectors; other columns are ignored. Ranks
    start at 1 and ties go to the smaller id. A query never matches its own id, input rows are
    deduplicated, and shorter vectors are zero-padded. A row is dropped if its id, its vector or a
    component is null, or if its L2 norm is 2**31 or more, since a score could then overflow. With
    fewer than ``k`` candidates all are returned. If either input is empty, the result is empty.

    Queries are broadcast sequentially in blocks of about ``block_bytes``.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and the number of lists must be positive")
    spark = queries.sparkSession
    result_store = Scratch(queries.sparkSession)
    with Scratch(spark) as scratch:
        # Among identical vectors only the k smallest ids can rank. Keep k + 1 in case one of them
        # is the query itself.
        row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
        candidates_df = _filter_valid_vectors(
            candidates, id_col, vector_col
        ).withColumn("row", row_number)
        candidates_df = candidates_df.filter(F.col("row") <= k + 1).withColumn(
            "row", F.monotonically_increasing_id()
        )
        queries_df, candidates_df = scratch.keep_all(
            _filter_valid_vectors(queries, id_col, vector_col), candidates_df
        )

        stat_exprs = (
            "count_if(row IS NULL)",
            "max(size(vector))",
            "max(squared_length)",
        )
        stats = (
            union_by_name([queries_df, candidates_df]).selectExpr(*stat_exprs).first()
        )
        num_queries, dim, max_squared_norm = (value or 0 for value in stats)
        dtype = (
            np.float64 if max_squared_norm < _MAX_SQUARED_LENGTH_AS_DOUBLE else np.int64
        )
        num_blocks = max(1, math.ceil(8 * (dim + 3) * num_queries / block_bytes))
        results = []
        for block_id in range(num_blocks):
            block = queries_df.filter(
                F.pmod(F.xxhash64("id", "vector"), F.lit(num_blocks)) == block_id
            ).toArrow()
            vectors = _to_matrix(block["vector"].combine_chunks(), dim, dtype)
            results.append(
                _search_block(
                    _QueryBlock(block["id"].to_numpy(), vectors, lists),
                    candidates_df,
                    k,
                    result_store,
                )
            )
    return union_by_name(results).withColumnRenamed("id", id_col)


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = rows.select(
        column(id_col).cast("bigint"), column(vector_col).cast("array<bigint>")
    )
    squared_norm = F.expr("aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)")
    vectors_df = (
        typed_df.toDF("id", "vector")
        .distinct()
        .withColumn("squared_length", squared_norm)
    )
    return vectors_df.filter(
        F.isnotnull("id") & (F.col("squared_length") < _MAX_SQUARED_LENGTH)
    )


def _to_matrix(vectors: pa.ListArray, dim: int, dtype: np.dtype) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[expand_ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _search_block(
    queries: _QueryBlock, candidates_df: DataFrame, k: int, result_store: Scratch
) -> DataFrame:
    """Run the three TPUT phases for one query block.

    The ``query`` column is an index into the block, and ``row`` identifies a candidate.
    """
    sc = candidates_df.sparkSession.sparkContext
    candidates_df = candidates_df.select("row", "id", "vector")
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "id")
    )

    def select_top_k(df: DataFrame) -> DataFrame:
        return df.withColumn("rank", rank).filter(F.col("rank") <= k)

    queries_bc = sc.broadcast(queries)
    local_top_df = flat_map(
        candidates_df,
        "query int, id bigint, score bigint",
        partial(_select_candidates, queries_bc, k),
    )
    kth_best = select_top_k(local_top_df).filter(F.col("rank") == k).toArrow()
    queries_bc.destroy()
    thresholds, threshold_ids = np.full((2, len(queries.ids)), _NO_THRESHOLD)
    thresholds[kth_best["query"]], threshold_ids[kth_best["query"]] = (
        kth_best["score"],
        kth_best["id"],
    )

    queries_bc = sc.broadcast(replace(queries, bars=thresholds, bar_ids=threshold_ids))
    schema = (
        "query int, row bigint, id bigint, needed bigint, cutoff bigint, entry bigint"
    )
    num_unseen = queries.lists - F.count("*")
    upper_bound = F.sum("entry") + num_unseen * (F.col("cutoff") - 1)
    bounds_df = (
        flat_map(candidates_df, schema, partial(_entries_above_cutoff, queries_bc))
        .groupBy("query", "row", "id", "needed", "cutoff")
        .agg(num_unseen.alias("unseen"), upper_bound.alias("score"))
    )
    with Scratch(candidates_df.sparkSession) as scratch:
        eligible_df = scratch.keep(
            bounds_df.filter("score >= needed").drop("needed", "cutoff")
        )
        fully_scored_df = scratch.keep(select_top_k(eligible_df.filter("unseen = 0")))
        thresholds_df = fully_scored_df.filter(F.col("rank") == k).selectExpr(
            "query", "score AS bar"
        )
        remaining_df = label_sums(
            eligible_df.filter("unseen > 0"), thresholds_df, how="left"
        )
        remaining_df = union_by_name(
            [remaining_df.filter("bar IS NULL OR score >= bar"), fully_scored_df]
        )
        queries_by_row_df = remaining_df.groupBy("row").agg(
            F.collect_list("query").alias("queries")
        )
        to_score_df = candidates_df.join(queries_by_row_df, "row").select(
            "id", "vector", "queries"
        )
        schema = "query int, query_id bigint, id bigint, score bigint"
        scored_df = flat_map(
            to_score_df, schema, partial(_compute_exact_scores, queries_bc)
        )
        result_df = result_store.keep(select_top_k(scored_df).select(*_RESULT_COLUMNS))
    queries_bc.destroy()
    return result_df


def _select_candidates(
    shared: Broadcast[_QueryBlock],
    k: int,
    _: pa.Array,
    ids: pa.Array,
    vectors: pa.ListArray,
) -> Iterator[Columns]:
    queries, ids = shared.value, ids.to_numpy()
    top_n = min(k + 1, len(ids))
    for batch, partial_scores in queries.partial_scores(vectors):
        is_selected = np.zeros(partial_scores.shape[1:], bool)
        for top_idx in np.argpartition(partial_scores, -top_n)[..., -top_n:]:
            np.put_along_axis(is_selected, top_idx, True, axis=1)
        query_idx, row_idx = np.nonzero(is_selected & (queries.ids[batch, None] != ids))
        yield query_idx + batch.start, ids[row_idx], partial_scores[
            :, query_idx, row_idx
        ].sum(axis=0)


def _entries_above_cutoff(
    shared: Broadcast[_QueryBlock], rows: pa.Array, ids: pa.Array, vectors: pa.ListArray
) -> Iterator[Columns]:
    queries, ids = shared.value, ids.to_numpy()
    for batch, partial_scores in queries.partial_scores(vectors):
        # A candidate that would lose the id tie-break must exceed the threshold, which avoids
        # emitting large numbers of tied candidates.
        min_scores = queries.bars[batch, None] + (ids > queries.bar_ids[batch, None])
        cutoffs = -(-min_scores // queries.lists)
        list_idx, query_idx, row_idx = np.nonzero(
            (partial_scores >= cutoffs) & (queries.ids[batch, None] != ids)
        )
        limits = min_scores[query_idx, row_idx], cutoffs[query_idx, row_idx]
        yield query_idx + batch.start, rows.take(row_idx), ids[
            row_idx
        ], *limits, partial_scores[list_idx, query_idx, row_idx]


def _compute_exact_scores(
    shared: Broadcast[_QueryBlock],
    ids: pa.Array,
    vectors: pa.ListArray,
    wanted: pa.ListArray,
) -> Iterator[Columns]:
    queries = shared.value
    dim = queries.vectors.shape[1]
    candidates = _to_matrix(vectors, dim, queries.vectors.dtype)
    all_query_idx = wanted.flatten().to_numpy()
    all_row_idx = pc.list_parent_indices(wanted).to_numpy()
    for batch in iter_slices(len(all_row_idx), _SCORES_PER_BATCH // max(dim, 1)):
        query_idx = all_query_idx[batch]
        row_idx = all_row_idx[batch]
        scores = np.einsum("ij,ij->i", queries.vectors[query_idx], candidates[row_idx])
        yield query_idx, queries.ids[query_idx], ids.take(row_idx), scores.astype(
            np.int64
        )
