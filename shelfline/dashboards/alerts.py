"""Datasets for the alert page, built from published alerts or any risk-classified positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import to_money
from shelfline.model import STORE_PRODUCT_KEY
from shelfline.operators.joins import label_sums
from shelfline.operators.ranking import get_top_n
from shelfline.operators.rollup import build_filter_cube
from shelfline.risk.rules import HIGH_RISK, STATUSES

_ALERT_COLUMNS = ("current_stock", "forecast_demand", "risk_status", "risk_reason")


def get_known_alerts(
    alerts: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return alerts for known stores and products, with current dimension attributes and costs."""
    alert_facts = alerts.select(
        "forecast_date", "inventory_week_start", *STORE_PRODUCT_KEY, *_ALERT_COLUMNS
    )
    return label_sums(alert_facts, stores, products)


def aggregate_alert_metrics(known_alerts: DataFrame) -> DataFrame:
    """Aggregate stock, stock value, forecast demand and status counts by region and category."""
    measures = {
        "current_inventory": F.col("current_stock"),
        "inventory_value": to_money("current_stock * unit_cost"),
        "forecast_demand": F.col("forecast_demand"),
        "alert_count": F.lit(1),
        **{
            f"{s.lower()}_count": (F.col("risk_status") == s).cast("int")
            for s in STATUSES
        },
    }
    week_renames = {
        "inventory_week_start": "snapshot_week",
        "forecast_date": "forecast_week",
    }
    alert_measures = known_alerts.withColumns(measures).withColumnsRenamed(week_renames)
    return build_filter_cube(
        alert_measures,
        ["region", "category"],
        list(measures),
        per=list(week_renames.values()),
    )


def compare_forecast_to_stock(known_alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top product names by forecast demand, with stock and high-risk alert counts."""
    product_totals = known_alerts.groupBy("product_name").agg(
        F.sum("forecast_demand").alias("forecast_demand"),
        F.sum("current_stock").alias("current_inventory"),
        F.count("*").alias("alert_count"),
        F.count_if(F.col("risk_status").isin(*HIGH_RISK)).alias("high_risk_count"),
    )
    return get_top_n(product_totals, limit, F.desc("forecast_demand"), "product_name")


def high_risk_alerts(known_alerts: DataFrame) -> DataFrame:
    """Return the high-risk alerts, which require replenishment."""
    return known_alerts.filter(F.col("risk_status").isin(*HIGH_RISK)).select(
        "forecast_date",
        "store_id",
        "store_name",
        "product_id",
        "product_name",
        *_ALERT_COLUMNS,
    )
