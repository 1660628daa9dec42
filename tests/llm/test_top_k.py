import math
import random
from operator import mul

import pytest
from pyspark.sql import functions as F

from shelfline.llm.top_k import exact_top_k, quantize
from shelfline.session import literal_frame
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows


def vectors(spark, rows):
    df = literal_frame(spark, rows, "vec_id bigint, embedding array<bigint>")
    return with_conflicting_columns(df, "row", "id", "score", "vector").repartition(3)


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        other_candidates = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in other_candidates
        )
        expected += [
            (query_id, n + 1, vec_id, -score)
            for n, (score, vec_id) in enumerate(scored[:k])
        ]
    return expected


@pytest.fixture
def in_small_batches(spark):
    """Return a session that splits each score list across many tasks and Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "60")
    return session


@pytest.mark.parametrize(
    ("lists", "reach"), [(1, 9), (2, 2), (3, 5 * 10**8), (11, 100)]
)
def test_three_phase_top_k_matches_brute_force(in_small_batches, lists, reach):
    rng = random.Random(lists)
    rows = [
        (n, [rng.randint(-reach, reach) for _ in range(8)]) for n in range(-50, 900)
    ]
    queries, candidates = (
        vectors(in_small_batches, input_rows) for input_rows in (rows[::25], rows)
    )
    result_df = exact_top_k(queries, candidates, 5, lists)
    assert_same_rows(result_df.collect(), brute_force_top_k(rows[::25], rows, 5))


def test_handles_duplicates_ties_and_negative_scores_across_query_blocks(spark):
    rng = random.Random(8)
    rows = [
        (n, [9] * 4 if n % 3 == 0 else rng.choices(range(1, 10), k=4))
        for n in range(600)
    ]
    queries = [
        *rows[:7],
        rows[300],
        (1000, [0] * 4),
        (1001, [-1, -2, -3, -4]),
        (1002, []),
    ]
    result_df = exact_top_k(
        vectors(spark, queries), vectors(spark, rows), 3, block_bytes=400
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(queries, rows, 3))


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, [-1, 0, 5])]
    ignored_rows = [
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
        (6, [2**40, 1]),
        valid_rows[0],
    ]
    df = vectors(spark, valid_rows + ignored_rows)
    assert_same_rows(
        exact_top_k(df, df, 5).collect(), brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = literal_frame(
        spark, [([0.5, -0.001, math.nan, math.inf, None],)], "v array<double>"
    )
    assert df.select(quantize(F.col("v"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]
