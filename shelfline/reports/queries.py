"""Report query entry points that read warehouse tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.rollup import as_sales, aggregate_stock
from shelfline.operators.series import get_latest_records
from shelfline.reports import sales, stock, suppliers
from shelfline.sources.tables import open_tables


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, orders and units, with revenue growth between complete months."""
    tables = open_tables(spark, data_dir)
    return sales.monthly_growth(as_sales(tables.sales_orders), tables.inventory)


def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue."""
    tables = open_tables(spark, data_dir)
    return sales.rank_products(as_sales(tables.sales_orders), tables.products)


def segment_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories and regions by revenue."""
    tables = open_tables(spark, data_dir)
    return sales.rank_segments(
        as_sales(tables.sales_orders), tables.products, tables.stores
    )


def latest_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock per store and product, including closed stores and retired products."""
    return get_latest_records(open_tables(spark, data_dir).inventory, "closing_stock")


def latest_stock_below_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-product pairs whose latest stock is below the reorder point or safety stock."""
    return stock.find_stock_below_thresholds(open_tables(spark, data_dir).inventory)


def latest_stock_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total stock on hand by region and by category."""
    tables = open_tables(spark, data_dir)
    return stock.latest_by_segment(tables.inventory, tables.stores, tables.products)


def monthly_inventory_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly units sold and stockout rate from the inventory table."""
    return stock.monthly_trend(open_tables(spark, data_dir).inventory)


def stockout_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout and fill rates overall and by category, region and store type."""
    tables = open_tables(spark, data_dir)
    return stock.stockouts_by_segment(tables.inventory, tables.stores)


def lost_sales_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by value of sales lost to stockouts."""
    tables = open_tables(spark, data_dir)
    return stock.top_lost_sales(tables.inventory, tables.products)


def recent_safety_stock_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest weekly records that closed below safety stock without a stockout."""
    return stock.recent_near_stockouts(open_tables(spark, data_dir).inventory)


def spoilage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spoiled units and spoilage cost by category."""
    tables = open_tables(spark, data_dir)
    return stock.spoilage(tables.inventory, tables.products)


def store_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill rate and average inventory value by store type."""
    tables = open_tables(spark, data_dir)
    return stock.stock_metrics_by_store_type(
        tables.inventory, tables.stores, tables.products
    )


def reorder_frequency_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 products that most often end a week below their reorder point."""
    tables = open_tables(spark, data_dir)
    return stock.top_reorder_frequency(tables.inventory, tables.products)


def pair_turnover_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean store-product inventory turnover and days of inventory by category."""
    tables = open_tables(spark, data_dir)
    return stock.mean_turnover_by_category(tables.inventory, tables.products)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's product count, lead time, reliability and stockout rate."""
    tables = open_tables(spark, data_dir)
    return suppliers.scorecard(tables.suppliers, tables.products, tables.inventory)


def supplier_delivery_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly receipts per supplier, split into reported and implied by stock changes."""
    tables = open_tables(spark, data_dir)
    return suppliers.delivery_volume(tables.inventory, tables.suppliers)


def supplier_stockout_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate supplier lead time and reliability with the stockout rate."""
    tables = open_tables(spark, data_dir)
    supplier_totals = aggregate_stock(tables.inventory, "supplier_id")
    return suppliers.stockout_correlation(supplier_totals, tables.suppliers)


def region_supplier_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's share of inventory records and stockouts within each region."""
    tables = open_tables(spark, data_dir)
    return suppliers.regional_exposure(
        tables.inventory, tables.stores, tables.suppliers
    )
