import random
from collections import Counter, defaultdict

import pytest

from shelfline.llm.sharding import ShardSettings, shard_documents, write_shards
from tests.llm.support import (
    assert_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan


def make_variable_length_rows(count: int) -> list[tuple[int, str]]:
    rng = random.Random(6)
    return [(n, f"{n} " + "é" * int(rng.expovariate(1 / 40))) for n in range(count)]


def validate_and_get_shard_sizes(sharded_rows: list, input_rows: list) -> list[int]:
    """Assert that every row has exactly one slot and return each shard's size in bytes."""
    assert_same_rows([row[:2] for row in sharded_rows], input_rows)
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += len((row.text or "").encode()) + 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in sorted(sizes)]


@pytest.mark.parametrize("tolerance", [0, 0.01])
def test_shards_are_balanced_within_tolerance_with_one_shuffle(spark, tolerance):
    rows = [*make_variable_length_rows(6000), (None, None), (None, None), (1, "")]
    docs = with_conflicting_columns(
        documents(spark, rows), "shard", "_key", "_piece", "_bytes", "_text"
    )
    sharded_df = shard_documents(docs, ShardSettings(3, tolerance))
    sharded_rows = sharded_df.collect()
    sizes = validate_and_get_shard_sizes(sharded_rows, rows)
    max_doc_size = max(len(t.encode()) + 1 for _, t in rows if t)
    target_size = sum(sizes) / 3
    assert abs(sizes[0] - target_size) <= max(tolerance * target_size, max_doc_size / 2)
    assert abs(sizes[2] - target_size) <= max(tolerance * target_size, max_doc_size / 2)
    assert_columns_unchanged(sharded_rows, "_key", "_piece", "_bytes", "_text")
    assert get_physical_plan(sharded_df.select("*"), "simple").count("Exchange") == 1


def test_duplicate_texts_are_assigned_to_the_same_shard(spark):
    rows = [
        (n * 10 + copy, text)
        for n, text in make_variable_length_rows(2000)
        for copy in range(3)
    ]
    sharded_rows = shard_documents(
        documents(spark, rows), ShardSettings(8, tolerance=0)
    ).collect()
    assert len(validate_and_get_shard_sizes(sharded_rows, rows)) == 8
    assert len({(row.text, row.shard) for row in sharded_rows}) == 2000


@pytest.mark.parametrize("same_id", [False, True])
def test_oversized_duplicate_group_is_split_across_shards(spark, same_id):
    rows = make_variable_length_rows(2000) + [
        (-1 if same_id else -n, "copy " * 16) for n in range(2000)
    ]
    sharded_df = shard_documents(documents(spark, rows), ShardSettings(4))
    sizes = validate_and_get_shard_sizes(sharded_df.collect(), rows)
    assert max(sizes) < 1.02 * min(sizes)
    task_assignments = sharded_df.selectExpr(
        "spark_partition_id() AS task", "slot"
    ).collect()
    assert max(Counter(row.task for row in task_assignments).values()) < len(rows) / 5


def test_oversized_text_and_too_few_rows_leave_shards_empty(spark):
    rows = [(1, "x" * 3_000_000), (2, "a"), (3, "b")]
    sharded_rows = shard_documents(documents(spark, rows), ShardSettings(8)).collect()
    assert len(validate_and_get_shard_sizes(sharded_rows, rows)) <= 3
    assert {row.shard for row in sharded_rows} <= set(range(8))


def test_output_order_depends_on_seed_not_input_order(spark, tmp_path):
    def write_and_read_assignments(name: str, rows: list, seed: int) -> dict:
        output_dir = str(tmp_path / name)
        write_shards(
            shard_documents(documents(spark, rows), ShardSettings(2, seed=seed)),
            output_dir,
        )
        return {
            row.doc_id: (row.shard, row.slot)
            for row in spark.read.parquet(output_dir).collect()
        }

    rows = make_variable_length_rows(300)
    assert (
        write_and_read_assignments("a", rows, 1)
        == write_and_read_assignments("b", rows[::-1], 1)
        != write_and_read_assignments("c", rows, 2)
    )
    assert sorted(path.name for path in tmp_path.glob("a/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
