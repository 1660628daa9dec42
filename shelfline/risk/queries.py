"""Stock risk and replenishment queries that read warehouse tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.model import STORE_PRODUCT_KEY
from shelfline.risk import alerts, replenishment
from shelfline.risk.rules import OVERSTOCK_WEEKS
from shelfline.sources.tables import open_tables


def stock_risk_status(
    spark: SparkSession,
    data_dir: str,
    *,
    forecast: DataFrame | None = None,
    overstock_weeks: float = OVERSTOCK_WEEKS,
) -> DataFrame:
    """Return the risk status and reason for each current store-product pair.

    Uses ``forecast`` if provided, otherwise the latest week's demand.
    """
    assessments = alerts.assess_risk(
        open_tables(spark, data_dir).inventory, forecast, overstock_weeks
    )
    metric_cols = ("current_stock", "forecast_demand", "average_weekly_demand")
    return assessments.select(
        *STORE_PRODUCT_KEY, *metric_cols, "risk_status", "risk_reason"
    )


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count store-product pairs by risk status, with a warning flag if one status dominates."""
    return alerts.status_distribution(
        alerts.assess_risk(open_tables(spark, data_dir).inventory)
    )


def risk_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-week stockout rate by category and risk status over the full history."""
    return alerts.backtest_rules(open_tables(spark, data_dir).inventory)


def stock_runout_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each current store-product pair's stock eight weeks ahead, assuming no deliveries."""
    return replenishment.project_runout(open_tables(spark, data_dir).inventory)


def forecast_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest reorder points from recent demand and lead times, and flag pairs due for reorder."""
    tables = open_tables(spark, data_dir)
    return replenishment.suggest_reorder_points(
        tables.inventory, tables.products, tables.suppliers
    )


def safety_stock_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend safety stock per pair, balancing lost margin against spoilage and holding costs."""
    tables = open_tables(spark, data_dir)
    return replenishment.optimize_safety_stock(
        tables.inventory, tables.products, tables.suppliers
    )
