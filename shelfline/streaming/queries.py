"""Entry points that run each streaming job as a full replay of the tables stored in a folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfline.model import FACT_TABLES, INVENTORY, LEDGER_RAW, ORDERS_RAW, SALES_ORDERS
from shelfline.sources.publishing import Output
from shelfline.sources.tables import open_tables
from shelfline.streaming import intake, sales, stock
from shelfline.streaming.replay import replay


def stream_weekly_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate raw orders into weekly store-product demand, with retractions."""
    tables = open_tables(spark, data_dir)
    output = Output(spark, output_dir, "stream_weekly_demand")
    release = replay(
        tables, [ORDERS_RAW], partial(intake.demand_feed, masters=tables), output
    )
    return intake.WEEKLY_DEMAND.read(release)


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally compute monthly sales KPIs by region and category."""
    tables = open_tables(spark, data_dir)
    output = Output(spark, output_dir, "stream_monthly_sales")
    make_feed = partial(sales.monthly_sales_feed, masters=tables)
    return replay(tables, [SALES_ORDERS], make_feed, output).read(sales.MONTHLY_SALES)


def stream_stock_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the latest stock and risk status per store and product from out-of-order records."""
    tables = open_tables(spark, data_dir)
    output = Output(spark, output_dir, "stream_stock_alerts")
    return replay(tables, [INVENTORY], stock.stock_status_feed, output).read(
        stock.STOCK_STATUS
    )


def stream_sales_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the order and ledger streams, and return the open items per week."""
    tables = open_tables(spark, data_dir)
    output = Output(spark, output_dir, "stream_sales_reconciliation")
    return replay(tables, FACT_TABLES, sales.reconciliation_feed, output).read(
        sales.OPEN_ITEMS
    )
