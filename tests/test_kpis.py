"""Tests for the KPIs and their cross-checks, using hand-calculated expected values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfline.kpis import crosschecks, queries, tables
from shelfline.kpis.facts import KnownFacts
from shelfline.kpis.measures import METRICS, dictionary
from shelfline.operators.combine import union_by_name
from shelfline.reports.queries import monthly_sales_growth
from shelfline.sources.scratch import Scratch
from tests.support import collect_as_dict, order, record, make_tables, write_dataset


def get_failed_checks(results_df) -> set[str]:
    return {row.check_name for row in results_df.collect() if not row.passed}


def test_multiple_orders_per_week_do_not_fan_out_inventory(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path,
        inventory=[
            record(
                0, units_sold=6, closing_stock=10, stockout_flag=1, lost_sales_units=4
            ),
            record(1, units_sold=0, closing_stock=30),
        ],
        sales_orders=[order(f"T{i}") for i in range(3)],
    )
    row = queries.kpi_category(spark, dataset_dir).first()
    assert (row.synthetic_orders, row.synthetic_revenue) == (3, Decimal("58.80"))
    assert (row.stockout_rate, row.estimated_lost_sales_value) == (
        0.5,
        Decimal("40.00"),
    )
    assert row.approx_inventory_turnover == pytest.approx(6 / 20)


def test_growth_after_month_without_orders_is_set_in_report_but_null_in_kpi(
    spark, tmp_path
):
    dataset_dir = write_dataset(
        tmp_path,
        inventory=[record(week_index) for week_index in range(18)],
        sales_orders=[order("february", 5), order("april", 13), order("april too", 14)],
    )
    assert (
        collect_as_dict(
            monthly_sales_growth(spark, dataset_dir), "month", "growth_pct"
        )["2025-04"]
        == 100
    )
    growth = collect_as_dict(
        queries.kpi_monthly(spark, dataset_dir), "month", "mom_revenue_growth"
    )
    assert growth == {"2025-02": None, "2025-04": None}


def test_missing_week_marks_month_incomplete_and_is_logged(spark, tmp_path, caplog):
    dataset_dir = write_dataset(
        tmp_path,
        inventory=[record(week_index) for week_index in range(18) if week_index != 10],
        sales_orders=[order("february", 5), order("march", 9)],
    )
    completeness = collect_as_dict(
        queries.kpi_monthly(spark, dataset_dir), "month", "is_complete_month"
    )
    assert completeness == {"2025-02": True, "2025-03": False}
    assert "2025-03-24 follows 2025-03-10" in caplog.text


def test_data_dictionary_documents_every_metric(spark):
    entries = dictionary(spark).collect()
    assert [entry.column_name for entry in entries] == list(METRICS)
    assert all(text.strip() for entry in entries for text in entry)


def test_cross_checks_report_mismatches_caused_by_unknown_store(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path,
        inventory=[record(), record(store_id="closed", stockout_flag=1)],
        sales_orders=[order(), order("T2", store_id="closed")],
    )
    assert get_failed_checks(queries.kpi_cross_checks(spark, dataset_dir)) == {
        "sales_orders.unknown_store",
        "inventory.unknown_store",
        "inventory.units",
        "inventory.stockout_rate_e8",
        "monthly_sales_growth.differing_rows",
        "product_sales_ranking.differing_rows",
        "segment_sales_ranking.differing_rows",
    }


def test_cross_checks_detect_inconsistent_tables(spark, tmp_path):
    warehouse = make_tables(
        spark, tmp_path, inventory=[record()], sales_orders=[order()]
    )
    facts = KnownFacts(warehouse).keep(Scratch(spark))
    kpis = {name: build(facts) for name, build in tables.ALL_TABLES.items()}
    kpis["kpi_store"] = kpis["kpi_store"].withColumn(
        "synthetic_revenue", F.lit(Decimal("19.61"))
    )
    kpis["kpi_category"] = kpis["kpi_category"].withColumn("units_share", F.lit(0.999))
    kpis[tables.SNAPSHOT] = kpis[tables.SNAPSHOT].union(kpis[tables.SNAPSHOT])
    assert get_failed_checks(
        union_by_name(crosschecks.build_consistency_checks(kpis, facts.everything))
    ) == {
        "kpi_store.revenue_cents",
        "shares_not_one.kpi_category_units_share",
        "latest_inventory_snapshot.pairs_not_once",
    }


def test_source_checks_are_independent_of_shared_aggregates(spark, tmp_path):
    warehouse = make_tables(
        spark,
        tmp_path,
        inventory=[
            record(week_index, units_sold=2 * (week_index in (5, 9)))
            for week_index in range(14)
        ],
        sales_orders=[order("february", 5), order("march", 9)],
    )
    scratch = Scratch(spark)
    facts = KnownFacts(warehouse).keep(scratch)
    aggregates = facts.everything
    aggregates.sales = aggregates.sales.withColumn("revenue", 2 * F.col("revenue"))
    aggregates.weekly_stock = aggregates.weekly_stock.withColumn(
        "stockouts", F.col("records")
    )
    kpis = {name: build(facts) for name, build in tables.ALL_TABLES.items()}
    perturbed_growth = F.col("mom_revenue_growth") + 0.0002
    kpis["kpi_monthly"] = kpis["kpi_monthly"].withColumn(
        "mom_revenue_growth", perturbed_growth
    )
    assert get_failed_checks(
        union_by_name(crosschecks.build_source_checks(kpis, aggregates, scratch))
    ) == {
        "inventory.stockout_rate_e8",
        "monthly_sales_growth.differing_growth",
        "monthly_sales_growth.differing_rows",
        "product_sales_ranking.differing_rows",
        "segment_sales_ranking.differing_rows",
    }
