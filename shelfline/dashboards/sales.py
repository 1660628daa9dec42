"""Datasets for the executive and sales pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import month_label, month_start
from shelfline.functions.numbers import ratio
from shelfline.kpis.facts import KnownFacts
from shelfline.model import STORE_PRODUCT_KEY
from shelfline.operators.combine import union_by_name
from shelfline.operators.coverage import is_month_in_range, with_inventory_date_range
from shelfline.operators.joins import label_sums
from shelfline.operators.rollup import (
    SALES_MEASURES,
    as_sales,
    build_filter_cube,
    roll_up,
)
from shelfline.sources.tables import Tables

_SEGMENT_COLUMNS = ("region", "category")


def aggregate_sales_metrics(facts: KnownFacts) -> DataFrame:
    """Aggregate revenue, orders, units and averages by month, region, category and supplier."""
    filter_cols = (*_SEGMENT_COLUMNS, "supplier_id")
    return build_filter_cube(
        facts.sales, ("month_start", *filter_cols), SALES_MEASURES
    ).select(
        month_label("month_start").alias("month"),
        *filter_cols,
        *SALES_MEASURES,
        ratio("revenue", "orders").alias("average_order_value"),
        ratio("revenue", "units_sold").alias("average_selling_price"),
    )


def build_sales_detail(warehouse: Tables) -> DataFrame:
    """Aggregate monthly sales per known store and product, with all filterable attributes.

    Store- and product-level filters have too many combinations to precompute, so dashboards
    aggregate these rows instead of the raw orders.
    """
    monthly_sales = roll_up(
        as_sales(warehouse.sales_orders),
        ["month_start", *STORE_PRODUCT_KEY],
        SALES_MEASURES,
    )
    products = warehouse.products.drop("unit_cost", "unit_price")
    return label_sums(monthly_sales, warehouse.stores, products).select(
        month_label("month_start").alias("month"),
        *warehouse.stores.columns,
        *products.columns,
        *SALES_MEASURES,
    )


def top_products(facts: KnownFacts, limit: int = 10) -> DataFrame:
    """Return the top product names by revenue for each month and region."""
    filter_cols = ("month_start", "region")
    measure_cols = ("revenue", "units_sold")
    # Spark keeps only the top ``limit`` rows per group in each task before the window shuffle.
    rank_window = Window.partitionBy(*filter_cols).orderBy(
        F.desc("revenue"), "product_name"
    )
    return (
        build_filter_cube(facts.sales, filter_cols, measure_cols, per=["product_name"])
        .withColumn("list_position", F.row_number().over(rank_window))
        .filter(F.col("list_position") <= limit)
        .withColumn("month", month_label("month_start"))
        .select("month", "region", "list_position", "product_name", *measure_cols)
    )


def _growth_rate(current_col: str, previous_col: str) -> Column:
    return F.when(
        F.col(previous_col) > 0,
        ratio(F.col(current_col) - F.col(previous_col), previous_col),
    )


def monthly_growth(facts: KnownFacts) -> DataFrame:
    """Compute revenue growth over the previous calendar month, by region and category."""
    monthly_revenue = build_filter_cube(
        facts.sales, _SEGMENT_COLUMNS, ["revenue"], per=["month_start"]
    )
    segment_window = Window.partitionBy(*_SEGMENT_COLUMNS).orderBy("month_start")
    previous_month = F.add_months("month_start", -1)
    is_consecutive = F.lag("month_start").over(segment_window) == previous_month
    previous_revenue = F.when(is_consecutive, F.lag("revenue").over(segment_window))
    is_comparable = is_month_in_range("month_start") & is_month_in_range(previous_month)
    monthly_revenue = monthly_revenue.withColumn("previous_revenue", previous_revenue)
    return with_inventory_date_range(monthly_revenue, facts.warehouse.inventory).select(
        *_SEGMENT_COLUMNS,
        month_label("month_start").alias("month"),
        is_month_in_range("month_start").alias("is_complete_month"),
        "revenue",
        "previous_revenue",
        F.when(is_comparable, _growth_rate("revenue", "previous_revenue")).alias(
            "mom_revenue_growth"
        ),
    )


def build_executive_overview(facts: KnownFacts) -> DataFrame:
    """Summarize sales, stockouts and latest monthly growth by segment, over complete months."""
    measure_cols = (*SALES_MEASURES, "records", "stockouts")
    stock = facts.weekly_stock.select(
        month_start("week_start").alias("month_start"),
        *_SEGMENT_COLUMNS,
        "records",
        "stockouts",
    )
    monthly_totals = roll_up(
        union_by_name([facts.sales, stock]),
        ["month_start", *_SEGMENT_COLUMNS],
        measure_cols,
    )

    # The latest complete month precedes the month containing the day after span_end.
    latest_month = F.add_months(month_start(F.date_add("span_end", 1)), -1)

    def get_month_revenue(month: Column) -> Column:
        return F.when(F.col("month_start") == month, F.col("revenue"))

    complete_months = (
        with_inventory_date_range(monthly_totals, facts.warehouse.inventory)
        .filter(is_month_in_range("month_start"))
        .withColumn("latest_complete_month", month_label(latest_month))
        .withColumn("last_revenue", get_month_revenue(latest_month))
        .withColumn(
            "previous_revenue", get_month_revenue(F.add_months(latest_month, -1))
        )
    )
    cube_measures = [*measure_cols, "last_revenue", "previous_revenue"]
    return build_filter_cube(
        complete_months, _SEGMENT_COLUMNS, cube_measures, per=["latest_complete_month"]
    ).select(
        *_SEGMENT_COLUMNS,
        *SALES_MEASURES,
        ratio("stockouts", "records").alias("stockout_rate"),
        "latest_complete_month",
        _growth_rate("last_revenue", "previous_revenue").alias("latest_mom_growth"),
    )
