"""Sales reports: monthly growth and revenue rankings by product and segment.

Each report takes ``sales``: orders transformed by ``as_sales``, optionally pre-aggregated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import month_label
from shelfline.functions.numbers import percent
from shelfline.operators.coverage import is_month_in_range, with_inventory_date_range
from shelfline.operators.joins import label_sums
from shelfline.operators.ranking import with_ranks
from shelfline.operators.rollup import SALES_MEASURES, roll_up


def monthly_growth(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return monthly sales with revenue growth over the most recent prior month with orders.

    Growth is null unless both months are complete and the prior month's revenue is positive.
    """
    month_window = Window.orderBy("month_start")
    monthly_sales = (
        with_inventory_date_range(
            roll_up(sales, ["month_start"], SALES_MEASURES), inventory
        )
        .withColumn("complete", is_month_in_range("month_start"))
        .withColumn("before", F.lag("revenue").over(month_window))
        .withColumn("complete_before", F.lag("complete").over(month_window))
    )
    is_comparable = F.col("complete") & F.col("complete_before") & (F.col("before") > 0)
    return monthly_sales.select(
        month_label("month_start").alias("month"),
        F.col("revenue").alias("synthetic_revenue"),
        F.col("orders").alias("synthetic_orders"),
        "units_sold",
        F.col("complete").cast("int").alias("is_complete_month"),
        F.when(is_comparable, percent("revenue - before", "before")).alias(
            "growth_pct"
        ),
    )


def rank_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank catalog products by revenue, excluding those with no orders."""
    product_sales = label_sums(roll_up(sales, ["product_id"], SALES_MEASURES), products)
    ranked = with_ranks(
        product_sales,
        products,
        sales_position=F.struct(-F.col("revenue"), "product_id"),
    )
    return ranked.selectExpr(
        "product_id",
        "product_name",
        "units_sold",
        "revenue AS synthetic_revenue",
        "sales_position",
    )


def rank_segment(sales: DataFrame, master: DataFrame, segment_col: str) -> DataFrame:
    """Rank the values of a master table column, such as store region, by revenue."""
    enriched_sales = label_sums(
        roll_up(sales, master.columns[:1], SALES_MEASURES), master
    )
    segment_sales = roll_up(
        enriched_sales, [F.col(segment_col).alias("member")], SALES_MEASURES
    )
    rank_window = Window.orderBy(F.desc("revenue"), "member")
    return segment_sales.select(
        F.lit(segment_col).alias("dimension"),
        "member",
        "units_sold",
        F.col("revenue").alias("synthetic_revenue"),
        F.row_number().over(rank_window).alias("sales_position"),
    )


def rank_segments(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Rank categories and regions separately by revenue, excluding those with no orders."""
    return rank_segment(sales, products, "category").union(
        rank_segment(sales, stores, "region")
    )
