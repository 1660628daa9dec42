"""Tests for risk rule boundaries and safety stock optimization."""

import math
from decimal import Decimal

import numpy as np
import pytest

from shelfline.errors import CheckFailedError
from shelfline.risk import queries
from shelfline.risk.replenishment import SafetyStockPolicy, optimize_safety_stock
from shelfline.risk.rules import RISK_INPUTS, classify_risk
from shelfline.session import literal_frame
from tests.support import (
    collect_as_dict,
    product,
    record,
    supplier,
    make_tables,
    week,
    write_dataset,
)


def make_positions(spark, rows):
    schema = ", ".join(f"{name} double" for name in RISK_INPUTS)
    return literal_frame(spark, [tuple(map(float, row)) for row in rows], schema)


def test_risk_status_at_boundary_values(spark):
    # Stock, forecast, safety stock, reorder point, average demand.
    expected = {
        (0, 0, 0, 0, 0): "STOCKOUT_RISK",
        (7, 7, 9, 9, 0): "STOCKOUT_RISK",
        (9, 7, 3, 0, 7): "LOW_STOCK",
        (10, 7, 3, 9, 7): "NORMAL",
        (10, 7, 3, 10, 1): "LOW_STOCK",
        (23, 3, 0, 0, 3): "NORMAL",
        (24, 3, 0, 0, 3): "OVERSTOCK",
        (1, 0, 0, 0, 0): "OVERSTOCK",
    }
    classified = classify_risk(make_positions(spark, expected)).collect()
    assert {row[:5]: row.risk_status for row in classified} == expected


@pytest.mark.parametrize("weeks", [0, -1, math.inf, math.nan])
def test_overstock_threshold_must_be_positive_and_finite(spark, weeks):
    with pytest.raises(ValueError):
        classify_risk(make_positions(spark, []), weeks)


def test_accepts_custom_forecast_and_overstock_threshold(spark, tmp_path, caplog):
    inventory = [
        record(n, store_id=store) for n in range(4) for store in ("S1", "S2", "S3")
    ]
    schema = "store_id string, product_id string, forecast_demand int"
    forecast = literal_frame(
        spark, [("S1", "P1", 27), ("S2", "P1", 1), ("S9", "P1", 1)], schema
    )
    status = queries.stock_risk_status(
        spark,
        write_dataset(tmp_path, inventory=inventory),
        forecast=forecast,
        overstock_weeks=13.5,
    )
    assert collect_as_dict(status, "store_id", "risk_reason") == {
        "S1": "Forecast demand meets or exceeds current stock",
        "S2": "Inventory covers at least 13.5 weeks of recent average demand",
        "S3": "Not assessed for lack of forecast_demand",
    }
    assert collect_as_dict(status, "store_id", "risk_status")["S3"] is None
    assert "uncovered_pairs is 1" in caplog.text and "surplus_pairs is 1" in caplog.text


@pytest.mark.parametrize(
    ("rows", "finding"),
    [
        *(
            ([(week(4), demand)], "bad_demand")
            for demand in (None, math.nan, math.inf, -5.0)
        ),
        ([(week(4), 1.0), (week(4), 99.0)], "duplicate_key"),
        ([(week(5), 1.0)], "not_next_week"),
    ],
)
def test_invalid_forecast_is_rejected(spark, tmp_path, rows, finding):
    schema = (
        "store_id string, product_id string, forecast_date date, forecast_demand double"
    )
    forecast = literal_frame(spark, [("S1", "P1", *row) for row in rows], schema)
    data_dir = write_dataset(
        tmp_path, inventory=[record(number) for number in range(4)]
    )
    with pytest.raises(
        CheckFailedError, match=f"^forecast.{finding} is [12], expected 0$"
    ):
        queries.stock_risk_status(spark, data_dir, forecast=forecast)


def test_risk_status_is_null_when_any_input_is_nan(spark):
    valid_row = (10, 7, 3, 9, 7)
    nan_rows = [
        (*valid_row[:index], math.nan, *valid_row[index + 1 :]) for index in range(5)
    ]
    assert {
        row.risk_status
        for row in classify_risk(make_positions(spark, nan_rows)).collect()
    } == {None}


@pytest.mark.parametrize(("pairs", "warned"), [(9, False), (10, True)])
def test_warns_when_one_status_covers_90_percent_of_pairs(
    spark, tmp_path, pairs, warned
):
    inventory = [
        record(number, store_id=f"S{pair}", closing_stock=100 if pair else 0)
        for pair in range(pairs)
        for number in range(4)
    ]
    distribution = queries.risk_distribution(
        spark, write_dataset(tmp_path, inventory=inventory)
    )
    assert [row.distribution_warning for row in distribution.collect()] == [warned] * 4


@pytest.fixture
def variants(spark, tmp_path):
    """Optimize safety stock for products with equal sales that differ from ``plain`` in one factor."""
    products = [
        product("plain"),
        product("unreliable", supplier_id="shaky"),
        product("distant", supplier_id="far"),
        product("lucrative", unit_price=Decimal("11.50")),
        product("perishable"),
        product("undersupplied"),
    ]
    suppliers = [
        supplier(),
        supplier("shaky", reliability_score=0.6),
        supplier("far", avg_lead_time_days=28),
    ]
    overrides = {
        "perishable": {"spoilage_units": 6},
        "undersupplied": {"lost_sales_units": 15},
    }
    inventory = [
        record(number, product_id=name, units_sold=sold, **overrides.get(name, {}))
        for name in (row["product_id"] for row in products)
        for number, sold in enumerate([20, 50, 35, 80, 10, 45])
    ]
    tables = make_tables(
        spark, tmp_path, products=products, suppliers=suppliers, inventory=inventory
    )
    return optimize_safety_stock(tables.inventory, tables.products, tables.suppliers)


def test_safety_stock_depends_on_risk_margin_and_spoilage(variants):
    safety_stock = collect_as_dict(variants, "product_id", "recommended_safety_stock")
    baseline = safety_stock.pop("plain")
    assert safety_stock.pop("perishable") < baseline < min(safety_stock.values())


def test_safety_stock_matches_brute_force_optimum(variants):
    actual = variants.where("product_id = 'plain'").first()
    mean = 40
    variance = np.var([20, 50, 35, 80, 10, 45], ddof=1)
    delay = 0.1
    scale = math.sqrt(3 * ((2 + delay) * variance + delay * mean**2)) / math.pi
    probabilities = (np.arange(200_000) + 0.5) / 200_000
    excess = delay * mean + scale * np.log(probabilities / (1 - probabilities))
    margin, holding_cost = 4, 6 * (1 / 30 + 0.005)
    costs = [
        margin * np.maximum(excess - size, 0).mean() + holding_cost * size
        for size in range(200)
    ]

    assert actual.recommended_safety_stock - np.argmin(costs) in (0, 1)
    assert actual.recommended_weekly_cost == pytest.approx(min(costs), rel=1e-3)
    assert actual.current_weekly_cost == pytest.approx(
        costs[actual.current_safety_stock], rel=1e-3
    )


def test_safety_stock_is_valid_on_edge_case_data(spark, awkward_dir):
    result = queries.safety_stock_optimization(spark, awkward_dir).toPandas()
    assert len(result) and not result.duplicated(["store_id", "product_id"]).any()
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)
    assert (result.recommended_safety_stock >= 0).all()


def test_min_service_level_must_not_exceed_max():
    with pytest.raises(ValueError):
        SafetyStockPolicy(min_service_level=0.9, max_service_level=0.8)
