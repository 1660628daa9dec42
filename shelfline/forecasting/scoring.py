"""Batch scoring of incoming weeks with a previously trained forest."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.forecasting.features import (
    DEMAND_FEATURES,
    FEATURES,
    build_weekly_features,
)
from shelfline.forecasting.forest import Forest
from shelfline.forecasting.holdout import HOLDOUT_KEY, NAIVE, model_errors
from shelfline.functions.dates import add_weeks
from shelfline.model import INVENTORY, RECORD_KEY
from shelfline.operators.merge import upsert
from shelfline.operators.rules import any_null

_DEMAND_TABLE = replace(
    INVENTORY, types={c: INVENTORY.types[c] for c in (*RECORD_KEY, "units_sold")}
)
_EARLIEST_OFFSET = min(start for start, _ in DEMAND_FEATURES.values())


def build_new_week_features(inventory: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute features for incoming records dated after the inventory's latest week.

    Updates are upserted first, so features reflect corrections to stored weeks. Only weeks within
    the feature lookback window are read, so the cost does not grow with the length of the history.
    """
    last_stored_week = F.lit(inventory.agg(F.max("week_start")).first()[0]).cast("date")
    in_lookback = F.col("week_start") > add_weeks(last_stored_week, _EARLIEST_OFFSET)
    merged = upsert(
        inventory.filter(in_lookback), updates.filter(in_lookback), _DEMAND_TABLE
    )
    return build_weekly_features(merged).filter(F.col("date") > last_stored_week)


def score(records: DataFrame, forest: Forest | None) -> DataFrame:
    """Return naive and random forest predictions for records with complete features.

    The result is empty if ``forest`` is None.
    """
    eligible = records.filter(~any_null(FEATURES))
    if forest:
        predictions = forest.predict(eligible)
    else:
        predictions = eligible.limit(0).withColumn(
            "prediction", F.lit(None).cast("double")
        )
    return predictions.selectExpr(
        *HOLDOUT_KEY,
        "units_sold AS actual_demand",
        "lag_1 AS naive_prediction",
        "rolling_mean_7",
        "prediction AS random_forest_prediction",
    )


def weekly_errors(predictions: DataFrame) -> DataFrame:
    """Return each model's weekly MAE and RMSE, flagging weeks where the forest is lower on both."""
    errors = predictions.groupBy("date").agg(
        F.count("*").alias("records"),
        *model_errors("random_forest"),
        *model_errors(NAIVE),
    )
    beats_naive = F.expr(
        "random_forest_mae < naive_mae AND random_forest_rmse < naive_rmse"
    )
    return errors.withColumn("beats_naive", beats_naive)
