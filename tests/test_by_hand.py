"""Query tests on small datasets with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from shelfline.catalog import get_named_queries
from tests.support import (
    as_text,
    assert_same_rows,
    collect_as_dict,
    order,
    product,
    record,
    store,
    supplier,
    week,
    write_dataset,
)

QUERIES = get_named_queries()
TEA_PRODUCT = {"product_id": "P2", "category": "Tea", "supplier_id": "V2"}


@pytest.fixture(scope="module")
def chain(tmp_path_factory) -> str:
    """Write a dataset: milk (cost 6, price 10) in the North, tea (cost 1, price 5) in the South."""
    tea_order = {
        "store_id": "S2",
        "product_id": "P2",
        "quantity": 6,
        "revenue": Decimal("30.00"),
    }
    return write_dataset(
        tmp_path_factory.mktemp("chain"),
        stores=[store(), store("S2", region="South", store_type="Hall")],
        products=[
            product(),
            product(
                **TEA_PRODUCT, unit_cost=Decimal("1.00"), unit_price=Decimal("5.00")
            ),
            product("P3"),
        ],
        suppliers=[supplier(), supplier("V2", avg_lead_time_days=14), supplier("V3")],
        inventory=[
            record(0, closing_stock=10, stockout_flag=1, lost_sales_units=3),
            record(1, closing_stock=3),
            record(2, closing_stock=2, units_sold=0, spoilage_units=0),
            record(
                0,
                store_id="S2",
                **TEA_PRODUCT,
                units_sold=6,
                closing_stock=30,
                lost_sales_units=4
            ),
        ],
        sales_orders=[order("T1", 0), order("T2", 1), order("T3", 0, **tea_order)],
        ledger_raw=[
            *[as_text(record(0, closing_stock=10, stockout_flag=1, lost_sales_units=3))]
            * 2,
            as_text(record(1, closing_stock=4), category=" DAIRY", units_received="NA"),
            as_text(record(2, store_id="gone")),
        ],
        orders_raw=[as_text(order()), as_text(order(), quantity="two")],
        products_raw=[as_text(product(), unit_price="0")],
    )


@pytest.fixture(scope="module")
def season(tmp_path_factory) -> str:
    """Write one store-product series: two units a week, then six in the week completing March."""
    peak_week = record(
        12, units_sold=6, closing_stock=5, stockout_flag=1, lost_sales_units=3
    )
    return write_dataset(
        tmp_path_factory.mktemp("season"),
        inventory=[*map(record, range(12)), peak_week],
        sales_orders=[order("february", 5), order("march", 9), order("march too", 10)],
    )


def cents(*amounts: int) -> list[Decimal]:
    return [Decimal(amount).scaleb(-2) for amount in amounts]


EXPECTED = {
    "kpi_product": [
        ("P1", "Product P1", "Dairy", "V1", *cents(3920), 4, 2, 9.8, 1 / 3)
        + (3, *cents(3000), 2, *cents(1200), 24 / 30, 1, 2),
        ("P2", "Product P2", "Tea", "V2", *cents(3000), 6, 1, 5.0, 0.0)
        + (4, *cents(2000), 1, *cents(100), 6 / 30, 2, 1),
        ("P3", "Product P3", "Dairy", "V1", *cents(0), 0, 0, None, None)
        + (0, *cents(0), 0, *cents(0), None, 3, 3),
    ],
    "kpi_insights": [
        ("top_product_revenue", "P1", 39.2),
        ("top_category_revenue", "Dairy", 39.2),
        ("top_region_revenue", "North", 39.2),
        ("top_store_revenue", "S1", 39.2),
        ("top_product_units", "P2", 6.0),
        ("top_product_lost_units", "P2", 4.0),
        ("top_product_stockout_rate", "P1", 1 / 3),
        ("top_supplier_stockout_rate", "V1", 1 / 3),
    ],
    "monthly_sales_growth": [("2025-01", *cents(6920), 3, 10, 0, None)],
    "product_sales_ranking": [
        ("P1", "Product P1", 4, *cents(3920), 1),
        ("P2", "Product P2", 6, *cents(3000), 2),
    ],
    "segment_sales_ranking": [
        ("category", "Dairy", 4, *cents(3920), 1),
        ("category", "Tea", 6, *cents(3000), 2),
        ("region", "North", 4, *cents(3920), 1),
        ("region", "South", 6, *cents(3000), 2),
    ],
    "latest_stock_levels": [("S1", "P1", week(2), 2), ("S2", "P2", week(0), 30)],
    "latest_stock_by_segment": [
        ("category", "Dairy", 1, 2),
        ("category", "Tea", 1, 30),
        ("region", "North", 1, 2),
        ("region", "South", 1, 30),
    ],
    "monthly_inventory_trend": [("2025-01", 4, 10, *cents(2500))],
    "stockout_by_segment": [
        ("overall", "all", 4, 1, *cents(2500, 7500)),
        ("category", "Dairy", 3, 1, *cents(3333, 6667)),
        ("region", "North", 3, 1, *cents(3333, 6667)),
        ("store_type", "Corner", 3, 1, *cents(3333, 6667)),
        ("category", "Tea", 1, 0, *cents(0, 10000)),
        ("region", "South", 1, 0, *cents(0, 10000)),
        ("store_type", "Hall", 1, 0, *cents(0, 10000)),
    ],
    "lost_sales_top_products": [
        (1, "Product P1", "Dairy", 3, *cents(3000)),
        (2, "Product P2", "Tea", 4, *cents(2000)),
    ],
    "recent_safety_stock_warnings": [
        (1, "S1", "P1", week(2), 2, 4),
        (2, "S1", "P1", week(1), 3, 4),
    ],
    "reorder_frequency_top_products": [(1, "Product P1", "Dairy", 2)],
    "spoilage_by_category": [("Dairy", 2, *cents(1200)), ("Tea", 1, *cents(100))],
    "store_type_performance": [
        ("Corner", 3, *cents(6667, 3000)),
        ("Hall", 1, *cents(10000, 3000)),
    ],
    "pair_turnover_by_category": [("Dairy", 1, 0.8, 456.2), ("Tea", 1, 0.2, 1825.0)],
    "supplier_scorecard": [
        ("V1", "Supplier V1", 7, 0.9, 2, 3, *cents(3333)),
        ("V2", "Supplier V2", 14, 0.9, 1, 1, *cents(0)),
        ("V3", "Supplier V3", 7, 0.9, 0, 0, None),
    ],
    "supplier_stockout_correlation": [(2, -1.0, None)],
    "region_supplier_exposure": [
        ("North", "V1", 0.9, 3, 1, 1 / 3, 1.0, 1.0),
        ("South", "V2", 0.9, 1, 0, 0.0, 1.0, None),
    ],
    "kpi_supplier": [
        ("V1", "Supplier V1", 2, 7, 0.9, *cents(3920), 4, 1 / 3, 3, *cents(3000)),
        ("V2", "Supplier V2", 1, 14, 0.9, *cents(3000), 6, 0.0, 4, *cents(2000)),
        ("V3", "Supplier V3", 0, 7, 0.9, *cents(0), 0, None, 0, *cents(0)),
    ],
    "bi_top_products": [
        (month, *row)
        for month in (None, "2025-01")
        for row in [
            (None, 1, "Product P1", *cents(3920), 4),
            (None, 2, "Product P2", *cents(3000), 6),
            ("North", 1, "Product P1", *cents(3920), 4),
            ("South", 1, "Product P2", *cents(3000), 6),
        ]
    ],
    "bi_supplier_measures": [
        (None, None, 3, 4, 0.25, 28 / 3, 0.9),
        (None, "Dairy", 2, 3, 1 / 3, 28 / 3, 0.9),
        (None, "Tea", 1, 1, 0.0, 28 / 3, 0.9),
        *(("V1", category, 2, 3, 1 / 3, 7.0, 0.9) for category in (None, "Dairy")),
        *(("V2", category, 1, 1, 0.0, 14.0, 0.9) for category in (None, "Tea")),
    ],
    "latest_stock_below_thresholds": [("S1", "P1", week(2), 2, 8, 4, True, True)],
    "stockout_flag_matrix": [(0, 0, 1, 3)],
    "series_coverage": [
        ("S1", "P1", week(0), week(2), 3, 0, 0, 7, True, True),
        ("S2", "P2", week(0), week(0), 1, 2, 0, None, True, False),
    ],
    "ledger_cleaning_summary": [(4, 1, 1, 2, 1, 0, 0, 0, 0, 2, 1, 1, 1)],
    "ledger_category_variants": [("Dairy", "Dairy", 3), (" DAIRY", "Dairy", 1)],
    "ledger_restatement_diff": [
        ("S1", "P1", week(1), "changed")
        + (
            "closing_stock,units_received_clean,units_received_missing_flag,units_received_raw",
        )
        + (3, 4)
    ],
    "inventory_week_steps": [
        (week(0), None, None),
        (week(1), week(0), 7),
        (week(2), week(1), 7),
    ],
    "kpi_scope": [
        (date(2025, 1, 8), date(2025, 1, 15), week(0), week(2), 3, "", "2025-01")
    ],
    "bi_sales_detail": [
        (
            "2025-01",
            "S1",
            "Store S1",
            "North",
            "Corner",
            "P1",
            "Product P1",
            "Dairy",
            "V1",
        )
        + (*cents(3920), 2, 4),
        ("2025-01", "S2", "Store S2", "South", "Hall", "P2", "Product P2", "Tea", "V2")
        + (*cents(3000), 1, 6),
    ],
    "kpi_chart_series": [
        ("top_product_revenue", 1, "Product P1", 39.2),
        ("top_product_revenue", 2, "Product P2", 30.0),
        ("top_product_revenue", 3, "Product P3", 0.0),
        ("category_revenue_share", 1, "Dairy", 39.2 / 69.2),
        ("category_revenue_share", 2, "Tea", 30 / 69.2),
        ("region_revenue", 1, "North", 39.2),
        ("region_revenue", 2, "South", 30.0),
        ("category_stockout_rate", 1, "Dairy", 1 / 3),
        ("category_stockout_rate", 2, "Tea", 0.0),
        ("category_turnover", 1, "Dairy", 24 / 30),
        ("category_turnover", 2, "Tea", 6 / 30),
    ],
}

FILTER_COMBINATIONS = [
    (region, category) for region in (None, "North") for category in (None, "Dairy")
]
EXPECTED_IN_SEASON = {
    "moving_average_accuracy": [
        ("S1", "P1", 9, 4 / 9, 4 / 3, 400 / 6 / 9, 4 / 9, 4 / 3)
    ],
    "top_product_moving_average": [
        *(
            ("P1", "Product P1", week(week_index), 2, 2.0, 0.0, 400 / 6 / 9)
            for week_index in range(4, 12)
        ),
        ("P1", "Product P1", week(12), 6, 2.0, 400 / 6, 400 / 6 / 9),
    ],
    "forecast_split_summary": [(1, 13, 0, 0, 0, 0, 0, 0, None, None, None, None)],
    "risk_rule_backtest": [("Dairy", "OVERSTOCK", 9, 1, 3, 1 / 9)],
    "forecast_reorder_points": [("S1", "P1", 5, 4, 8, 3.0, 5 / 3, 7, 7, True)],
    "bi_segment_mom_growth": [
        *(
            (*filters, "2025-02", True, *cents(1960), None, None)
            for filters in FILTER_COMBINATIONS
        ),
        *(
            (*filters, "2025-03", True, *cents(3920, 1960), 1.0)
            for filters in FILTER_COMBINATIONS
        ),
    ],
    "bi_executive_overview": [
        (*filters, *cents(5880), 3, 6, 1 / 9, "2025-03", 1.0)
        for filters in FILTER_COMBINATIONS
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, chain, name):
    assert_same_rows(QUERIES[name](spark, chain).collect(), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_IN_SEASON)
def test_time_series_report_matches_expected_rows(spark, season, name):
    assert_same_rows(QUERIES[name](spark, season).collect(), EXPECTED_IN_SEASON[name])


@pytest.mark.parametrize(
    ("name", "rules", "violations"),
    [
        ("stored_facts_audit", 19, {"catalog_mismatch": 1, "revenue_mismatch": 1}),
        ("order_rule_audit", 13, {"duplicate_id": 2, "bad_quantity": 1}),
        ("master_files_audit", 14, {"bad_price": 1, "unknown_supplier": 1}),
    ],
)
def test_audit_lists_all_rules_and_counts_violations(
    spark, chain, name, rules, violations
):
    audit_rows = QUERIES[name](spark, chain).collect()
    assert len(audit_rows) == rules
    assert {
        row.rule: row.violations for row in audit_rows if row.violations
    } == violations


def test_stored_masters_audit_checks_ranges_and_foreign_keys(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path,
        stores=[store(), store(" ")],
        products=[
            product(unit_price=Decimal("0.00")),
            product("P2", supplier_id="gone"),
        ],
        suppliers=[
            supplier(avg_lead_time_days=0),
            supplier("V2", reliability_score=1.5),
        ],
    )
    audit_df = QUERIES["stored_masters_audit"](spark, dataset_dir).filter(
        "violations > 0"
    )
    violated_rules = ["blank_key", "bad_price", "unknown_supplier", "bad_reliability"]
    assert collect_as_dict(audit_df, "rule", "violations") == dict.fromkeys(
        violated_rules, 1
    )


def test_legacy_breakdowns_drop_duplicates_but_keep_unknown_stores(spark, chain):
    categories_df = QUERIES["legacy_breakdowns"](spark, chain).filter(
        "dimension = 'category'"
    )
    assert_same_rows(
        categories_df.collect(), [("category", "Dairy", 3, 100 / 3, *cents(3000, 1800))]
    )


def test_quartiles_are_interpolated_over_all_raw_rows(spark, chain):
    profile_df = QUERIES["ledger_numeric_profile"](spark, chain)
    assert profile_df.filter("column_name = 'closing_stock'").first()[1:] == (
        4,
        4,
        27,
        8.5,
        14.25,
        1,
    )


def test_stock_runout_projection_forecasts_recursively(spark, season):
    projection = sorted(QUERIES["stock_runout_projection"](spark, season).collect())
    first_two = [(1, week(13), 3, 2, False), (2, week(14), 3.25, -1.25, True)]
    assert (len(projection), [row[2:] for row in projection[:2]]) == (8, first_two)


def test_overall_kpis_aggregate_cost_and_weekly_stock_value(spark, chain):
    assert collect_as_dict(
        QUERIES["kpi_overall"](spark, chain), "metric", "value"
    ) == pytest.approx(
        {
            "Synthetic Revenue": 69.2,
            "Synthetic Orders": 3,
            "Units Sold": 10,
            "Synthetic AOV Proxy": 69.2 / 3,
            "Synthetic Average Selling Price": 6.92,
            "Stockout Rate": 0.25,
            "Record-Based Fill Rate Proxy": 0.75,
            "Lost Sales Units": 7,
            "Estimated Lost Sales Value": 50,
            "Spoilage Units": 3,
            "Estimated Spoilage Cost": 13,
            "Approx Inventory Turnover": 30 / ((90 + 18 + 12) / 3),
        }
    )


@pytest.mark.parametrize(
    ("name", "everything"),
    [
        ("bi_sales_measures", (*cents(6920), 3, 10, 69.2 / 3, 6.92)),
        ("bi_inventory_measures", (4, 1, 0.25, 0.75, *cents(3000), 40.0, 0.75)),
    ],
)
def test_dashboard_ratios_use_sums_per_filter_combination(
    spark, chain, name, everything
):
    measures_by_filter = {
        row[:4]: row[4:] for row in QUERIES[name](spark, chain).collect()
    }
    # Milk and tea each have 16 filter combinations and share two: unfiltered and month-only.
    assert len(measures_by_filter) == 2 * 16 - 2
    assert_same_rows([measures_by_filter[None, None, None, None]], [everything])


def test_features_use_complete_prior_weeks_and_are_null_for_gaps(spark, tmp_path):
    weeks = [*range(-32, 0), 1]
    dataset_dir = write_dataset(
        tmp_path, inventory=[record(n, units_sold=n + 32) for n in weeks]
    )
    actual = {
        row.date: row[3:]
        for row in QUERIES["demand_features"](spark, dataset_dir).collect()
    }
    assert actual[week(-32)] == (0, None, None, None, None, 5, 22)
    assert actual[week(-25)] == (7, 6, 0, 3, None, 7, 29)
    assert actual[date(2024, 12, 30)] == (31, 30, 24, 27, 15.5, 12, 1)
    assert actual[week(1)] == (33, None, 26, None, None, 1, 3)


def test_balance_audit_distinguishes_null_receipts_from_zero(spark, tmp_path):
    def make_stock_record(
        week_index: int, opening: int, received: int | None, closing: int
    ) -> dict:
        stock = {"opening_stock": opening, "closing_stock": closing}
        return record(week_index, units_received_raw=received, **stock)

    # Outflow (sales plus spoilage) is three units every week.
    inventory = [
        make_stock_record(0, 30, None, 27),
        make_stock_record(1, 32, 5, 29),
        make_stock_record(2, 29, None, 26),
        make_stock_record(4, 30, None, 20),
        make_stock_record(5, 20, 4, 21),
    ]
    audit_df = QUERIES["inventory_balance_audit"](
        spark, write_dataset(tmp_path, inventory=inventory)
    )
    assert audit_df.collect() == [(1, 2, 3, 4, 3, 2, 1, 2, 1, 1, 1)]


def test_control_totals_detect_duplicate_order(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path, inventory=[record()], sales_orders=[order(), order()]
    )
    totals = QUERIES["sales_reconciliation_summary"](spark, dataset_dir).first()
    assert (totals.orders, totals.sales_rows, totals.total_quantity_difference) == (
        1,
        2,
        2,
    )
