"""Tests for finding order weeks with no inventory record, which the warehouse load must exclude."""

import re

from shelfline.quality.reconciliation import find_orphan_order_keys
from tests.support import order, get_physical_plan, record, make_tables, week


def test_finds_orphan_order_keys_by_reading_only_key_columns(spark, tmp_path):
    orders = [order("T1", 0, quantity=9), order("T2", 1), order("T3", 1)]
    tables = make_tables(
        spark, tmp_path, sales_orders=orders, inventory=[record(0), record(2)]
    )
    orphan_keys = find_orphan_order_keys(tables.sales_orders, tables.inventory)
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", get_physical_plan(orphan_keys))
    )
    assert set(re.findall(r"(\w+):", read_schemas)) == {
        "store_id",
        "product_id",
        "week_start",
    }
    assert orphan_keys.collect() == [("S1", "P1", week(1))]
