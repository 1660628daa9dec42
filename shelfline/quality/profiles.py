"""Column profiles: ranges, quartiles, outliers and distinct counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.cells import parse_date, parse_number
from shelfline.functions.dates import month_start, period_label
from shelfline.functions.numbers import total
from shelfline.model import LEDGER_NUMERIC_COLUMNS, STORE_PRODUCT_KEY
from shelfline.operators.joins import join_lookups
from shelfline.operators.quartiles import exact_quartiles, is_outlier
from shelfline.operators.rules import any_null
from shelfline.operators.screening import normalize_nulls
from shelfline.session import literal_frame
from shelfline.sources.scratch import Scratch

STOCK_MEASURES = (
    "opening_stock",
    "units_received_clean",
    "spoilage_units",
    "units_sold",
    "closing_stock",
    "lost_sales_units",
    "reorder_point",
    "safety_stock",
)

# The relative rank error of an approximate quartile is at most 1 / accuracy.
_QUARTILE_ACCURACY = 10_000
# Sketches are exact up to 2**14 distinct values, with a 0.8% standard error beyond that.
_SKETCH_SIZE_LOG2 = 14


def _count_column_values(df: DataFrame) -> DataFrame:
    """Count each ``text`` value per ``column_name``. Every column appears, even for empty input."""
    placeholders = literal_frame(
        df.sparkSession,
        [(name, None, 0) for name in df.columns],
        "column_name string, text string, rows int",
    )
    return (
        df.unpivot([], df.columns, "column_name", "text")
        .withColumn("rows", F.lit(1))
        .union(placeholders)
        .groupBy("column_name", "text")
        .agg(F.sum("rows").alias("occurrences"))
    )


def profile_text_columns(raw_df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, distinct non-null count and total text length."""
    return (
        _count_column_values(normalize_nulls(raw_df))
        .groupBy("column_name")
        .agg(
            total("occurrences").alias("row_count"),
            total("if(text IS NULL, occurrences, 0)").alias("missing_cells"),
            F.count("text").alias("distinct_values"),
            total("length(text) * occurrences").alias("total_length"),
        )
    )


def numeric_profile(ledger_raw: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the range, exact quartiles and outlier count of each numeric ledger column.

    The ledger is scanned once to build a histogram, and each distinct string is parsed only once.
    """
    histogram = scratch.keep(
        _count_column_values(ledger_raw.select(*LEDGER_NUMERIC_COLUMNS)).select(
            "column_name", parse_number("text").alias("value"), "occurrences"
        )
    )
    value = F.col("value")
    occurrences = F.col("occurrences")
    quartiles = scratch.keep(
        exact_quartiles(histogram.filter(value.isNotNull()), "column_name")
    )
    outlier_condition = is_outlier(value, F.col("q1"), F.col("q3"))
    return (
        join_lookups(histogram, quartiles, how="left")
        .groupBy("column_name")
        .agg(
            total(F.when(value.isNotNull(), occurrences)).alias("value_count"),
            F.min(value).cast("double").alias("min_value"),
            F.max(value).cast("double").alias("max_value"),
            F.max("q1").cast("double").alias("q1"),
            F.max("q3").cast("double").alias("q3"),
            total(F.when(outlier_condition, occurrences)).alias("outlier_count"),
        )
    )


def approximate_stock_profile(inventory: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the range, approximate quartiles and outlier count per stock measure and category.

    Runs two passes that shuffle only sketches and counts: the first estimates the quartiles, and
    the second counts outliers using those same estimates.
    """
    quartile_aggs = (
        F.percentile_approx(name, [0.25, 0.75], _QUARTILE_ACCURACY).alias(
            f"{name}_quartiles"
        )
        for name in STOCK_MEASURES
    )
    quartiles = scratch.keep(inventory.groupBy("category").agg(*quartile_aggs))

    def profile_column(name: str) -> Column:
        q1 = F.col(f"{name}_quartiles")[0]
        q3 = F.col(f"{name}_quartiles")[1]
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.max(q1).alias("q1"),
            F.max(q3).alias("q3"),
            F.count_if(is_outlier(F.col(name), q1, q3)).alias("outlier_count"),
        )

    return (
        join_lookups(inventory, quartiles)
        .groupBy("category")
        .agg(F.array(*map(profile_column, STOCK_MEASURES)).alias("profiles"))
        .select("category", F.inline("profiles"))
    )


def approximate_distinct_counts(orders_raw: DataFrame) -> DataFrame:
    """Estimate distinct orders, stores, products and store-product pairs, per month and overall.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the
    estimates, and the monthly sketches merge into the total without a second scan.
    """
    id_columns = {
        "approx_orders": F.col("order_id"),
        "approx_stores": F.col("store_id"),
        "approx_products": F.col("product_id"),
        "approx_pairs": F.when(
            ~any_null(STORE_PRODUCT_KEY), F.xxhash64(*STORE_PRODUCT_KEY)
        ),
    }
    sketches = (
        F.theta_sketch_agg(ids, _SKETCH_SIZE_LOG2).alias(name)
        for name, ids in id_columns.items()
    )
    period_sketches = (
        normalize_nulls(orders_raw)
        .groupBy(month_start(parse_date("order_date")).alias("month_start"))
        .agg(F.count("*").alias("row_count"), *sketches)
        .withColumn(
            "period", F.explode(F.array(period_label("month_start"), F.lit("all")))
        )
    )
    total_placeholder = literal_frame(
        orders_raw.sparkSession, [("all",)], "period string"
    )
    return (
        period_sketches.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            total("row_count").alias("row_count"),
            *(
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, _SKETCH_SIZE_LOG2)
                ).alias(name)
                for name in id_columns
            ),
        )
    )
