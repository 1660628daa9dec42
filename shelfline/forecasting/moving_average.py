"""Four-week moving average forecast and its accuracy metrics. No training is required."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.accuracy import (
    mean_absolute_error,
    percentage_error,
    root_mean_squared_error,
)
from shelfline.model import STORE_PRODUCT_KEY
from shelfline.operators.joins import label_sums
from shelfline.operators.series import (
    with_series_columns,
    value_at_week_offset,
    rolling_mean,
)

MOVING_AVERAGE_WEEKS = 4


def get_best_seller(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Return the id and name of the top seller by units in ``products``; lowest id breaks ties."""
    product_units = ledger.groupBy("product_id").agg(F.sum("units_sold").alias("units"))
    ranked = product_units.join(products, "product_id").orderBy(
        F.desc("units"), "product_id"
    )
    return ranked.limit(1).select("product_id", "product_name")


def forecast_best_seller(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Compare the best seller's weekly units across all stores with its moving average forecast.

    The average covers the previous four weeks that have records, which need not be consecutive.
    """
    best_seller_id = get_best_seller(ledger, products).select("product_id").scalar()
    weekly_units = (
        ledger.filter(F.col("product_id") == best_seller_id)
        .groupBy("product_id", "week_start")
        .agg(F.sum("units_sold").alias("actual"))
    )
    # A single window partition is safe here because it holds only one row per week.
    product_window = Window.partitionBy("product_id")
    lookback = product_window.orderBy("week_start").rowsBetween(
        -MOVING_AVERAGE_WEEKS, -1
    )
    forecast = F.when(
        F.count("*").over(lookback) == MOVING_AVERAGE_WEEKS,
        F.avg("actual").over(lookback),
    )
    return (
        label_sums(weekly_units, products)
        .select(
            "product_id",
            "product_name",
            "week_start",
            "actual",
            forecast.alias("forecast"),
        )
        .filter(F.col("forecast").isNotNull())
        .withColumn("abs_pct_error", percentage_error("actual", "forecast"))
        .withColumn("mape_pct", F.avg("abs_pct_error").over(product_window))
    )


def compute_accuracy_by_pair(inventory: DataFrame) -> DataFrame:
    """Compute moving average and naive errors per store-product pair over the same weeks."""
    # Partitioning by pair up front lets the window and the aggregation share one shuffle.
    forecasts = with_series_columns(
        inventory.repartition(*STORE_PRODUCT_KEY),
        average=rolling_mean("units_sold", -MOVING_AVERAGE_WEEKS, -1),
        naive=value_at_week_offset("units_sold", -1),
    ).filter(F.col("average").isNotNull())
    return forecasts.groupBy(*STORE_PRODUCT_KEY).agg(
        F.count("*").alias("weeks_scored"),
        mean_absolute_error("units_sold", "average").alias("mae"),
        root_mean_squared_error("units_sold", "average").alias("rmse"),
        F.avg(percentage_error("units_sold", "average")).alias("mape_pct"),
        mean_absolute_error("units_sold", "naive").alias("naive_mae"),
        root_mean_squared_error("units_sold", "naive").alias("naive_rmse"),
    )
