"""Legacy summary metrics computed from the flat table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.forecasting.moving_average import get_best_seller, forecast_best_seller
from shelfline.functions.numbers import percent, ratio
from shelfline.operators.combine import combine_scalar_rows
from shelfline.operators.joins import label_sums
from shelfline.operators.rollup import aggregate_by_segment, roll_up
from shelfline.reports.suppliers import stockout_correlation
from shelfline.sources.tables import Tables

_COUNT_COLUMNS = ("records", "stockouts")
_LOSS_COLUMNS = ("lost_sales_value", "spoilage_cost")
_SEGMENT_COLUMNS = ("category", "region", "store_type", "supplier_id")


def sum_over_stores(flat_df: DataFrame) -> DataFrame:
    """Pre-aggregate the metric inputs across stores, so their size is independent of store count."""
    with_counts = flat_df.withColumns(
        {"records": F.lit(1), "stockouts": F.col("stockout_flag")}
    )
    grain = ["week_start", "product_id", *_SEGMENT_COLUMNS]
    return roll_up(with_counts, grain, [*_COUNT_COLUMNS, *_LOSS_COLUMNS, "units_sold"])


def build_breakdowns(totals: DataFrame) -> DataFrame:
    """Return the stockout rate and losses for each category, region, store type and supplier."""
    rate = ratio("100 * stockouts", "records").alias("stockout_rate_pct")
    segments = aggregate_by_segment(
        totals, _SEGMENT_COLUMNS, [*_COUNT_COLUMNS, *_LOSS_COLUMNS]
    )
    return segments.select("dimension", "member", "records", rate, *_LOSS_COLUMNS)


def compute_headline_metrics(totals: DataFrame, masters: Tables) -> DataFrame:
    """Return one row of eleven headline metrics, using half-even rounding."""
    overall = roll_up(totals, [], [*_COUNT_COLUMNS, *_LOSS_COLUMNS]).select(
        _rate("records - stockouts").alias("overall_fill_rate_pct"),
        _rate("stockouts").alias("overall_stockout_rate_pct"),
        *(
            F.bround(name).cast("bigint").alias(f"total_{name}")
            for name in _LOSS_COLUMNS
        ),
    )
    known_categories = masters.products.select(
        F.lower("category").alias("known")
    ).distinct()
    categories = roll_up(totals, ["category"], _COUNT_COLUMNS).withColumn(
        "known", F.lower("category")
    )
    categories = label_sums(categories, known_categories, how="semi")
    worst_category = _get_worst_segment(categories, "category").agg(
        F.first("category").alias("worst_stockout_category"),
        F.first(_rate("stockouts")).alias("worst_stockout_category_rate_pct"),
    )
    regions = roll_up(totals.dropna(subset="region"), ["region"], _COUNT_COLUMNS)
    worst_region = _get_worst_segment(regions, "region").agg(
        F.first("region").alias("worst_stockout_region")
    )
    correlations = stockout_correlation(
        roll_up(totals, ["supplier_id"], _COUNT_COLUMNS), masters.suppliers
    )
    correlations = correlations.select(
        *(
            F.bround(name, 2).alias(name)
            for name in correlations.columns
            if name.endswith("_corr")
        )
    )
    return combine_scalar_rows(
        overall,
        worst_category,
        worst_region,
        correlations,
        *_example_forecast(totals, masters),
    )


def _rate(numerator: str) -> Column:
    return percent(numerator, "records", places=1, half_even=True).cast("double")


def _get_worst_segment(segments: DataFrame, label_col: str) -> DataFrame:
    return segments.orderBy(ratio("stockouts", "records").desc(), label_col).limit(1)


def _example_forecast(
    totals: DataFrame, masters: Tables
) -> tuple[DataFrame, DataFrame]:
    best_seller = get_best_seller(totals, masters.products).agg(
        F.first("product_name").alias("demand_forecast_example_product")
    )
    mape = forecast_best_seller(totals, masters.products).agg(
        F.bround(F.first("mape_pct"), 1).alias("demand_forecast_mape_pct")
    )
    return best_seller, mape


def to_metric_rows(metrics: DataFrame) -> DataFrame:
    """Unpivot the metrics into rows of ``metric`` and ``value`` strings."""
    string_metrics = metrics.select(
        *(F.col(name).cast("string") for name in metrics.columns)
    )
    return string_metrics.unpivot([], metrics.columns, "metric", "value")
