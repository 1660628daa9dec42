"""Scalability tests for data skew, shuffle volume and tolerance of task failures."""

import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.kpis import queries as kpis
from shelfline.legacy.flat import flatten_delivery
from shelfline.model import INVENTORY, LEDGER_RAW, ORDERS_RAW, SALES_ORDERS
from shelfline.operators import screening
from shelfline.operators.joins import join_lookups, split_by_keys
from shelfline.operators.ranking import with_ranks
from shelfline.operators.sizing import SMALL_TABLE_BYTES_SETTING
from shelfline.quality.ledger import screen_ledger
from shelfline.quality.orders import screen_orders
from shelfline.reports.queries import (
    product_sales_ranking,
    recent_safety_stock_warnings,
)
from shelfline.session import literal_frame
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import open_tables
from tests.support import assert_same_rows, get_physical_plan

NUM_ROWS = 36_000

# Size thresholds that allow broadcasting all duplicate keys, only a few hot keys, or none.
ALL_REPEATED = "10000000"
ONLY_HOT = "1200"
NO_KEYS = "-1"


@pytest.fixture
def uncoalesced(spark):
    """Return a session that simulates large inputs by disabling broadcasts and AQE coalescing."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES_SETTING, NO_KEYS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def max_partition_share(df: DataFrame, partition_col) -> float:
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(uncoalesced):
    df = uncoalesced.range(0, NUM_ROWS, 1, 32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup = uncoalesced.range(NUM_ROWS).selectExpr("id AS key", "id + 1 AS following")
    joined = join_lookups(df, lookup)
    assert joined.filter("following = key + 1").count() == NUM_ROWS
    assert max_partition_share(joined, F.spark_partition_id()) < 0.25


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_hot_key_is_salted_with_single_input_partition(uncoalesced, hot):
    df = uncoalesced.range(0, NUM_ROWS, 1, 1).selectExpr(
        "id", f"if(id % 2 = 0, {hot}, id) AS key"
    )
    lookup = uncoalesced.range(NUM_ROWS).selectExpr(
        "int(id) AS key", "id + 1 AS following"
    )
    joined = join_lookups(df, lookup, how="left")
    assert joined.filter("following <=> key + 1").count() == joined.count() == NUM_ROWS
    assert max_partition_share(joined, F.spark_partition_id()) < 0.25
    assert "Generate" not in get_physical_plan(joined)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salting_preserves_join_results(spark, at_scale, how):
    def build_join(session):
        keys = ["a", "a", "b", None] * 150 + ["d", "e"]
        df = literal_frame(
            session, list(zip(keys, range(999))), "key string, _salt int"
        )
        lookup_rows = [("a", 1), ("c", 2), (None, 3), ("d", 4)]
        lookup = literal_frame(session, lookup_rows, "key string, n int")
        return join_lookups(df.repartition(3), lookup, how=how)

    assert "_busy_key" in get_physical_plan(
        build_join(at_scale)
    ) and "_busy_key" not in get_physical_plan(build_join(spark))
    assert_same_rows(build_join(at_scale).collect(), build_join(spark).collect())


@pytest.mark.parametrize("limit", [ALL_REPEATED, ONLY_HOT, NO_KEYS])
def test_deduplication_distributes_hot_key_conflicts_and_removes_exact_duplicates(
    uncoalesced, limit
):
    uncoalesced.conf.set(SMALL_TABLE_BYTES_SETTING, limit)
    raw_df = uncoalesced.range(0, NUM_ROWS, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'copies' ELSE string(id DIV 6) END AS order_id",
        "if(id % 3 = 0, string(id), 'same') AS note",
    )
    deduped_df = screening.deduplicate_rows(raw_df, ["order_id"], Scratch(uncoalesced))
    third = NUM_ROWS // 3
    expected = [(1, True, third), (third, False, 1), (2, False, third // 2)]
    assert_same_rows(
        deduped_df.groupBy("copies", "contested").count().collect(), expected
    )
    assert (
        max_partition_share(deduped_df.filter("contested"), F.spark_partition_id())
        < 0.5
    )


def test_unique_rows_are_not_shuffled_when_duplicate_keys_exceed_broadcast_limit(
    uncoalesced,
):
    uncoalesced.conf.set(SMALL_TABLE_BYTES_SETTING, "8000")
    raw_df = uncoalesced.range(0, NUM_ROWS + 2000, 1, 1).selectExpr(
        f"string(id % {NUM_ROWS}) AS order_id"
    )
    deduped_df = screening.deduplicate_rows(raw_df, ["order_id"], Scratch(uncoalesced))
    assert_same_rows(
        deduped_df.groupBy("copies").count().collect(),
        [(1, NUM_ROWS - 2000), (2, 2000)],
    )
    assert (
        max_partition_share(deduped_df.filter("copies = 1"), F.spark_partition_id())
        > 0.95
    )


def test_hash_collision_is_not_a_key_conflict(spark):
    # The hash skips nulls, so these two keys collide.
    raw_df = literal_frame(spark, [("a", None), (None, "a")], "x string, y string")
    deduped_df = screening.deduplicate_rows(raw_df, ["x", "y"], Scratch(spark))
    assert [row.contested for row in deduped_df.collect()] == [False, False]


def test_only_rows_with_duplicate_keys_are_selected_for_shuffle(spark, sample_dir):
    raw_df = open_tables(spark, sample_dir).orders_raw
    duplicate_keys = screening.find_duplicate_keys(
        raw_df, ORDERS_RAW.key, Scratch(spark)
    )
    duplicate_df, unique_df = split_by_keys(raw_df, ORDERS_RAW.key, duplicate_keys)
    assert duplicate_df.count() + unique_df.count() == raw_df.count()
    assert duplicate_df.count() < raw_df.count() / 20


def test_each_column_is_parsed_once_across_all_rules(spark, awkward_dir):
    screened = screen_orders(open_tables(spark, awkward_dir), Scratch(spark))
    parsed_columns = screened.schema["parsed"].dataType.names
    plan = get_physical_plan(screening.get_rejected_rows(screened, ORDERS_RAW))
    # The plan has one branch for rows with duplicate keys and one for rows with unique keys.
    assert {plan.count(f"RLIKE({column}#") for column in parsed_columns} == {2}


@pytest.mark.parametrize("parse", [screen_ledger, screen_orders, flatten_delivery])
def test_parsing_codegen_stays_below_jit_method_size_limit(spark, sample_dir, parse):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    code = get_physical_plan(
        parse(open_tables(session, sample_dir), Scratch(session)), "codegen"
    )
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert max(sizes) < 8000


def test_ranks_across_range_partitions_match_brute_force(uncoalesced):
    rng = random.Random(5)
    values = [rng.choice([0, 0, rng.randrange(-40, 40)]) for _ in range(300)]
    df = literal_frame(uncoalesced, list(enumerate(values)), "id int, value int")
    ranked = with_ranks(df, df, rank=-F.col("value"), position=F.struct("value", "id"))

    sorted_pairs = sorted((value, index) for index, value in enumerate(values))
    expected = [
        (index, value, 1 + sum(other > value for other in values), position)
        for position, (value, index) in enumerate(sorted_pairs, start=1)
    ]
    assert_same_rows(ranked.collect(), expected)


@pytest.mark.parametrize(
    "query", [kpis.kpi_store, kpis.kpi_region, kpis.latest_inventory_snapshot]
)
def test_aggregates_join_large_dimension_without_salting_or_replication(
    at_scale, sample_dir, query
):
    plan = get_physical_plan(query(at_scale, sample_dir))
    assert "Generate" not in plan and "_salt" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "EqualTo(stockout_flag,0)" in get_physical_plan(
        recent_safety_stock_warnings(spark, sample_dir)
    )
    read_schemas = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(product_sales_ranking(spark, sample_dir))
    )
    assert (
        "struct<product_id:string,quantity:bigint,revenue:decimal(18,2)>"
        in read_schemas
    )
