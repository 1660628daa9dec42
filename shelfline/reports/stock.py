"""Inventory reports: stock levels, stockouts, spoilage and turnover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import month_label, month_start
from shelfline.functions.numbers import (
    to_money,
    sum_money,
    percent,
    ratio,
    rounded_ratio,
)
from shelfline.model import STORE_PRODUCT_KEY, RECORD_KEY
from shelfline.operators.joins import label_sums
from shelfline.operators.ranking import get_top_n
from shelfline.operators.rollup import (
    aggregate_by_segment,
    roll_up,
    aggregate_stock,
    aggregate_stock_by_store_attributes,
)
from shelfline.operators.series import get_latest_records

_DAYS_PER_YEAR = 365


def get_latest_stock_levels(inventory: DataFrame) -> DataFrame:
    """Return the latest closing stock and thresholds for each store-product pair."""
    return get_latest_records(
        inventory, "closing_stock", "reorder_point", "safety_stock"
    )


def find_stock_below_thresholds(inventory: DataFrame) -> DataFrame:
    """Return pairs whose latest stock is strictly below the reorder point or safety stock."""
    return shortfalls(get_latest_stock_levels(inventory))


def shortfalls(stock_levels: DataFrame) -> DataFrame:
    """Like ``find_stock_below_thresholds``, but takes the output of ``get_latest_stock_levels``."""
    closing_stock = F.col("closing_stock")
    return (
        stock_levels.withColumn(
            "below_reorder_point", closing_stock < F.col("reorder_point")
        )
        .withColumn("below_safety_stock", closing_stock < F.col("safety_stock"))
        .filter(F.col("below_reorder_point") | F.col("below_safety_stock"))
    )


def latest_by_segment(
    inventory: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the pair count and latest units on hand by region and by product master category."""
    return on_hand_by_segment(get_latest_stock_levels(inventory), stores, products)


def on_hand_by_segment(
    stock_levels: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Like ``latest_by_segment``, but takes the output of ``get_latest_stock_levels``."""
    pair_stock = stock_levels.select(
        *STORE_PRODUCT_KEY,
        F.lit(1).alias("pair_count"),
        F.col("closing_stock").alias("latest_units")
    )
    enriched = label_sums(pair_stock, stores, products, how="left")
    return aggregate_by_segment(
        enriched, ["region", "category"], ["pair_count", "latest_units"]
    )


def monthly_trend(inventory: DataFrame) -> DataFrame:
    """Return monthly units sold and stockout rate, assigning each week to its starting month."""
    return aggregate_stock(
        inventory, month_start("week_start").alias("month_start")
    ).select(
        month_label("month_start").alias("inventory_month"),
        F.col("records").alias("inventory_rows"),
        "units_sold",
        percent("stockouts", "records").alias("stockout_rate_pct"),
    )


def overall_stockouts(inventory: DataFrame) -> DataFrame:
    """Return one row with the overall stockout rate, which is null for empty input."""
    return aggregate_stock(inventory).select(
        F.col("records").alias("inventory_rows"),
        F.col("stockouts").alias("stockout_rows"),
        percent("stockouts", "records").alias("stockout_rate_pct"),
    )


def stockouts_by_segment(inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """Return stockout and fill rates overall and by category, region and store type."""
    segment_cols = ["category", "region", "store_type"]
    totals = aggregate_stock_by_store_attributes(
        inventory, stores, *segment_cols, how="left"
    )
    totals = totals.withColumn("overall", F.lit("all"))
    return aggregate_by_segment(
        totals, ["overall", *segment_cols], ["records", "stockouts"]
    ).select(
        "dimension",
        "member",
        F.col("records").alias("inventory_rows"),
        F.col("stockouts").alias("stockout_rows"),
        percent("stockouts", "records").alias("stockout_rate_pct"),
        percent("records - stockouts", "records").alias("fill_rate_pct"),
    )


def _aggregate_by_known_product(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate by product and recorded category, then inner join catalog names and prices."""
    return label_sums(
        aggregate_stock(inventory, "product_id", "category"), products.drop("category")
    )


def top_lost_sales(
    inventory: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by lost sales value at catalog prices."""
    lost_sales = (
        _aggregate_by_known_product(inventory, products)
        .groupBy("product_name", "category")
        .agg(
            F.sum("lost_sales_units").alias("total_lost_units"),
            sum_money("lost_sales_units * unit_price").alias("total_lost_sales_value"),
        )
    )
    return get_top_n(
        lost_sales, limit, F.desc("total_lost_sales_value"), "product_name", "category"
    )


def top_reorder_frequency(
    inventory: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the products with the most store-weeks that ended below the reorder point."""
    below_reorder_point = inventory.filter(
        F.col("closing_stock") < F.col("reorder_point")
    )
    counts = (
        _aggregate_by_known_product(below_reorder_point, products)
        .groupBy("product_name", "category")
        .agg(F.sum("records").alias("weeks_below_reorder_point"))
    )
    return get_top_n(
        counts, limit, F.desc("weeks_below_reorder_point"), "product_name", "category"
    )


def recent_near_stockouts(inventory: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest records that closed below safety stock without a reported stockout."""
    is_near_stockout = (F.col("closing_stock") < F.col("safety_stock")) & (
        F.col("stockout_flag") == 0
    )
    near_stockouts = inventory.filter(is_near_stockout).select(
        *RECORD_KEY, "closing_stock", "safety_stock"
    )
    return get_top_n(near_stockouts, limit, F.desc("week_start"), *STORE_PRODUCT_KEY)


def spoilage(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Return spoiled units and spoilage cost by category."""
    return (
        _aggregate_by_known_product(inventory, products)
        .groupBy("category")
        .agg(
            F.sum("spoilage_units").alias("total_spoiled_units"),
            sum_money("spoilage_units * unit_cost").alias("total_spoilage_cost"),
        )
    )


def stock_metrics_by_store_type(
    inventory: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the fill rate and mean closing stock value per record, by store type."""
    totals = aggregate_stock_by_store_attributes(
        inventory, stores, "store_type", "product_id"
    )
    stock_values = label_sums(totals, products).withColumn(
        "value", F.expr("closing_stock * unit_cost")
    )
    return roll_up(
        stock_values, ["store_type"], ["records", "stockouts", "value"]
    ).select(
        "store_type",
        F.col("records").alias("inventory_rows"),
        percent("records - stockouts", "records").alias("fill_rate_pct"),
        to_money(rounded_ratio("value", "records")).alias("avg_inventory_value"),
    )


def mean_turnover_by_category(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Return mean store-product turnover and the equivalent days of inventory by category.

    The mean is unweighted. The KPI tables instead sum cost and stock before dividing, so
    expensive products dominate there.
    """
    pair_totals = label_sums(
        aggregate_stock(inventory, "category", *STORE_PRODUCT_KEY),
        products.drop("category"),
    )
    has_stock_value = F.col("closing_stock") * F.col("unit_cost") > 0
    # Unit cost appears in both the numerator and the denominator, so it cancels out.
    turnover = F.when(
        has_stock_value, F.col("units_sold") / ratio("closing_stock", "records")
    )
    return (
        pair_totals.groupBy("category")
        .agg(F.count(turnover).alias("pair_count"), F.avg(turnover).alias("turnover"))
        .withColumn(
            "days_of_inventory", F.bround(ratio(F.lit(_DAYS_PER_YEAR), "turnover"), 1)
        )
    )
