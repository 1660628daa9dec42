"""Tests for refresh stages: published outputs, failure conditions and resuming after failure."""

import logging
import re
from dataclasses import replace
from decimal import Decimal

import pytest
from shelfline.dashboards.queries import bi_alert_measures, bi_stock_thresholds
from shelfline.errors import CheckFailedError
from shelfline.kpis.queries import kpi_store
from shelfline.model import LEDGER_RAW, PRODUCTS, STORES, SUPPLIERS
from shelfline.plans import queries
from shelfline.plans.job import Job
from shelfline.plans.warehouse import load_warehouse
from shelfline.sources.publishing import Output
from tests.support import (
    as_text,
    order,
    record,
    store,
    make_tables,
    write_table,
)

NUM_WEEKS = 36


def make_valid_delivery(num_weeks: int = NUM_WEEKS) -> dict:
    """Build matching ledger and order rows for two stores, one out of stock and one overstocked."""
    stock = {"S1": 0, "S2": 500}
    ledger, orders = [], []
    for store_id in stock:
        for number in range(num_weeks):
            sold = 1 + number % 3
            ledger_fields = {"units_sold": sold, "closing_stock": stock[store_id]}
            ledger.append(record(number, store_id=store_id, **ledger_fields))
            order_fields = {"quantity": sold, "revenue": sold * Decimal("9.80")}
            orders.append(
                order(f"{store_id}-{number}", number, store_id=store_id, **order_fields)
            )
    return {
        "stores": [store(store_id) for store_id in stock],
        "ledger_raw": [as_text(row) for row in ledger],
        "orders_raw": [as_text(row) for row in orders],
    }


def test_warehouse_load_validates_tables_independently_of_cleaning(spark, tmp_path):
    tables = make_tables(
        spark,
        tmp_path,
        inventory=[
            record(),
            record(units_sold=0),
            record(1, closing_stock=None, stockout_flag=2),
        ],
        sales_orders=[order(), order(revenue=Decimal("1.00"))],
    )
    with pytest.raises(CheckFailedError) as exc_info, Job(
        Output(spark, None, "load")
    ) as job:
        load_warehouse(job, tables, tables.inventory, tables.sales_orders)
    expected_errors = [
        "weeks.duplicate_record is 1",
        "inventory.null_value is 1",
        "inventory.bad_flag is 1",
        "sales_orders.distinct_ids is 1, expected 2",
        "sales_orders.revenue_mismatch is 1",
    ]
    assert [
        error for error in expected_errors if error not in str(exc_info.value)
    ] == []
