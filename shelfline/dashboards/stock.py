"""Datasets for the inventory and supplier pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import month_label
from shelfline.functions.numbers import ratio
from shelfline.kpis.facts import KnownFacts
from shelfline.kpis.measures import METRICS, get_metric_columns
from shelfline.operators.joins import label_sums
from shelfline.operators.rollup import (
    build_filter_cube,
    roll_up,
    aggregate_stock,
    build_sum_exprs,
)


def aggregate_inventory_metrics(facts: KnownFacts) -> DataFrame:
    """Aggregate stockouts, COGS and turnover by month, region, category and supplier."""
    filter_cols = ("region", "category", "supplier_id")
    measure_cols = ("records", "stockouts", "cogs", "stock_value")
    weekly_totals = roll_up(
        facts.weekly_stock, ["week_start", *filter_cols], measure_cols
    )
    cube = (
        weekly_totals.withColumn("month", month_label("week_start"))
        .cube("month", *filter_cols)
        .agg(
            *build_sum_exprs(weekly_totals, measure_cols),
            F.count_distinct("week_start").alias("weeks"),
        )
    )
    return cube.select(
        "month",
        *filter_cols,
        F.col("records").alias("inventory_records"),
        F.col("stockouts").alias("stockout_records"),
        *get_metric_columns("stockout_rate", "fill_rate", "estimated_cogs"),
        ratio("stock_value", "weeks").alias("average_weekly_value"),
        METRICS["approx_inventory_turnover"].expression().alias("inventory_turnover"),
    )


def aggregate_supplier_metrics(
    suppliers: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Aggregate products and stockouts by supplier and category, with lead time and reliability."""
    product_stock = (
        label_sums(products, suppliers, how="semi")
        .join(aggregate_stock(inventory, "product_id"), "product_id", "left")
        .withColumn("product_count", F.lit(1))
    )
    cube = build_filter_cube(
        product_stock,
        ["supplier_id", "category"],
        ["product_count", "records", "stockouts"],
    )
    supplier_averages = suppliers.rollup(F.col("supplier_id").alias("selected")).agg(
        F.avg("avg_lead_time_days").alias("average_lead_time"),
        F.avg("reliability_score").alias("supplier_reliability"),
    )
    return cube.join(
        supplier_averages, F.col("supplier_id").eqNullSafe(F.col("selected"))
    ).select(
        "supplier_id",
        "category",
        "product_count",
        F.col("records").alias("inventory_records"),
        *get_metric_columns("stockout_rate"),
        "average_lead_time",
        "supplier_reliability",
    )
