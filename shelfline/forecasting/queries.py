"""Demand feature, forecast and evaluation queries over a directory of warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.forecasting import features, holdout, moving_average
from shelfline.forecasting.forest import ForestSettings
from shelfline.plans.job import Job
from shelfline.quality import reconciliation
from shelfline.sources.publishing import Output
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import open_tables


def demand_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return weekly store-product demand, including true zeros, and publish unmatched orders."""
    tables = open_tables(spark, data_dir)
    orders = tables.sales_orders
    balances = Scratch(spark).keep(
        reconciliation.compute_weekly_balances(orders, tables.inventory)
    )
    with Job(Output(spark, output_dir, "demand_series")) as job:
        job.advise(reconciliation.build_balance_checks(balances))
        job.attach(
            "stray_orders", reconciliation.stray_orders(orders, balances, job.scratch)
        )
    return features.build_demand_panel(balances)


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag, rolling mean and calendar features for every inventory record."""
    return features.build_weekly_features(open_tables(spark, data_dir).inventory)


def forecast_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the history available for training and testing."""
    return features.summarize_split(open_tables(spark, data_dir).inventory)


def forecast_model_selection(
    spark: SparkSession, data_dir: str, *, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compare the three models on the holdout weeks and recommend one."""
    result = holdout.run_holdout(
        open_tables(spark, data_dir).inventory, Scratch(spark), forest
    )
    return holdout.select_model(result.predictions)


def forecast_weekly_refit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model with weekly retraining."""
    return holdout.run_refit_backtest(
        open_tables(spark, data_dir).inventory, Scratch(spark)
    )


def top_product_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best seller's weekly units and their four-week moving average."""
    tables = open_tables(spark, data_dir)
    return moving_average.forecast_best_seller(tables.inventory, tables.products)


def moving_average_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the moving average with the naive last-week baseline for each store-product pair."""
    return moving_average.compute_accuracy_by_pair(
        open_tables(spark, data_dir).inventory
    )
