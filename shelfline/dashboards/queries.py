"""Named queries that build the dashboard tables from a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.dashboards import sales, stock
from shelfline.dashboards.alerts import aggregate_alert_metrics, get_known_alerts
from shelfline.forecasting import holdout
from shelfline.forecasting.forest import ForestSettings
from shelfline.kpis.facts import KnownFacts
from shelfline.risk.alerts import assess_risk, enrich_alerts
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import open_tables


def bi_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales measures for every month, region, category and supplier filter combination."""
    return sales.aggregate_sales_metrics(KnownFacts(open_tables(spark, data_dir)))


def bi_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per store and product, for store- and product-level filters."""
    return sales.build_sales_detail(open_tables(spark, data_dir))


def bi_inventory_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockouts and turnover for any filter on month, region, category and supplier."""
    return stock.aggregate_inventory_metrics(KnownFacts(open_tables(spark, data_dir)))


def bi_segment_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth for any filter on region and category."""
    return sales.monthly_growth(KnownFacts(open_tables(spark, data_dir)))


def bi_executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return executive KPIs over complete months for any filter on region and category."""
    return sales.build_executive_overview(KnownFacts(open_tables(spark, data_dir)))


def bi_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for any filter on month and region."""
    return sales.top_products(KnownFacts(open_tables(spark, data_dir)))


def bi_supplier_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts, stockouts, lead time and reliability per supplier/category filter."""
    tables = open_tables(spark, data_dir)
    return stock.aggregate_supplier_metrics(
        tables.suppliers, tables.products, tables.inventory
    )


def bi_alert_measures(
    spark: SparkSession, data_dir: str, *, alerts: DataFrame | None = None
) -> DataFrame:
    """Return stock, demand and risk counts for any filter on region and category.

    Pass the published ``alerts`` to use the random forest forecast instead of last week's demand.
    """
    tables = open_tables(spark, data_dir)
    alerts = assess_risk(tables.inventory) if alerts is None else alerts
    return aggregate_alert_metrics(
        get_known_alerts(alerts, tables.stores, tables.products)
    )


def bi_stock_thresholds(
    spark: SparkSession, data_dir: str, *, alerts: DataFrame | None = None
) -> DataFrame:
    """Return stock, thresholds, weeks of supply and risk for each current store-product pair.

    Pass the published ``alerts`` to use the random forest forecast instead of last week's demand.
    """
    tables = open_tables(spark, data_dir)
    return enrich_alerts(
        assess_risk(tables.inventory) if alerts is None else alerts, tables
    )


def bi_forecast_vs_actual(
    spark: SparkSession, data_dir: str, *, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compare actual demand with the three models' predictions for each holdout week."""
    holdout_result = holdout.run_holdout(
        open_tables(spark, data_dir).inventory, Scratch(spark), forest
    )
    return holdout.aggregate_weekly_totals(holdout_result.predictions)
