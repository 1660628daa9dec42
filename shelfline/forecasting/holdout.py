"""Holdout evaluation and model selection on the most recent weeks."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.forecasting import features
from shelfline.forecasting.features import TEST, TRAIN, TRAIN_FRACTION
from shelfline.forecasting.forest import ForestSettings, fit_forest
from shelfline.forecasting.linear import (
    fit_linear,
    linear_prediction,
    compute_weekly_moments,
)
from shelfline.functions.accuracy import mean_absolute_error, root_mean_squared_error
from shelfline.functions.numbers import ratio
from shelfline.model import STORE_PRODUCT_KEY
from shelfline.operators.joins import join_lookups
from shelfline.session import literal_frame
from shelfline.sources.scratch import Scratch

NAIVE = "naive"
LEARNED_MODELS = ("linear_regression", "random_forest")
MODELS = (NAIVE, *LEARNED_MODELS)
PREDICTION_COLUMNS = tuple(f"{model}_prediction" for model in MODELS)
HOLDOUT_KEY = ("date", *STORE_PRODUCT_KEY)
HOLDOUT_COLUMNS = (*HOLDOUT_KEY, "actual_demand", *PREDICTION_COLUMNS)

NOTICEABLE_GAIN_PCT = 10


@dataclass(frozen=True)
class Holdout:
    """The weekly split (``side`` label and ``examples`` count) and the test set predictions."""

    split: DataFrame
    predictions: DataFrame


def run_holdout(
    inventory: DataFrame,
    scratch: Scratch,
    forest_settings: ForestSettings = ForestSettings(),
    train_fraction: float = TRAIN_FRACTION,
) -> Holdout:
    """Fit once on the training weeks and make one-step-ahead predictions for the test weeks.

    Predictions are not clipped at zero: a negative one disqualifies its model in ``select_model``.
    """
    examples = scratch.keep(features.examples(inventory))
    weeks = compute_weekly_moments(examples, train_fraction)
    split_rows = [(week.date, week.side, week.examples) for week in weeks]
    split = literal_frame(
        scratch.spark, split_rows, "date date, side string, examples bigint"
    )
    training_weeks = [week for week in weeks if week.side == TRAIN]
    if not training_weeks:
        null_col = F.lit(None).cast("double")
        return Holdout(
            split, _select_predictions(examples.limit(0), null_col, null_col)
        )

    is_training = F.col("date") <= F.lit(training_weeks[-1].date)
    forest = fit_forest(examples.filter(is_training), forest_settings)
    linear_pred = linear_prediction(
        F.lit(fit_linear(sum(week.products for week in training_weeks)))
    )
    predictions = forest.predict(examples.filter(~is_training))
    return Holdout(
        split, _select_predictions(predictions, linear_pred, F.col("prediction"))
    )


def _select_predictions(
    test_df: DataFrame, linear_pred: Column, forest_pred: Column
) -> DataFrame:
    return test_df.select(
        *HOLDOUT_KEY, "units_sold", "lag_1", linear_pred, forest_pred
    ).toDF(*HOLDOUT_COLUMNS)


def model_errors(model: str, actual_col: str = "actual_demand") -> list[Column]:
    """Return the ``{model}_mae`` and ``{model}_rmse`` aggregates for ``{model}_prediction``."""
    return [
        mean_absolute_error(actual_col, f"{model}_prediction").alias(f"{model}_mae"),
        root_mean_squared_error(actual_col, f"{model}_prediction").alias(
            f"{model}_rmse"
        ),
    ]


def _negatives(model: str) -> Column:
    return F.count_if(F.col(f"{model}_prediction") < 0).alias(f"{model}_negatives")


def select_model(predictions: DataFrame) -> DataFrame:
    """Return one row with error metrics and the recommended model, or no rows for empty input.

    A learned model is recommended only if it beats the naive baseline on both MAE and RMSE and
    never predicts negative demand.
    """
    metrics = predictions.agg(
        F.count("*").alias("test_rows"),
        *(metric for model in MODELS for metric in model_errors(model)),
        *map(_negatives, LEARNED_MODELS),
    ).filter(F.col("test_rows") > 0)

    candidates = (
        F.when(_beats_naive(m), _model_sort_key(m, "mae", "rmse"))
        for m in LEARNED_MODELS
    )
    return metrics.select(
        "test_rows",
        "naive_mae",
        "naive_rmse",
        *(column for model in LEARNED_MODELS for column in _compare_to_naive(model)),
        F.least(*(_model_sort_key(m, "mae", "rmse") for m in MODELS))["model"].alias(
            "best_mae_model"
        ),
        F.least(*(_model_sort_key(m, "rmse", "mae") for m in MODELS))["model"].alias(
            "best_rmse_model"
        ),
        F.coalesce(F.least(*candidates)["model"], F.lit(NAIVE)).alias(
            "recommended_model"
        ),
    )


def _error_reduction(model: str, metric: str) -> Column:
    return F.col(f"{NAIVE}_{metric}") - F.col(f"{model}_{metric}")


def _beats_naive(model: str) -> Column:
    more_accurate = (_error_reduction(model, "mae") > 0) & (
        _error_reduction(model, "rmse") > 0
    )
    return more_accurate & (F.col(f"{model}_negatives") == 0)


def _compare_to_naive(model: str) -> list[Column]:
    mae_gain, rmse_gain = (
        ratio(100 * _error_reduction(model, e), f"{NAIVE}_{e}") for e in ("mae", "rmse")
    )
    meets_threshold = (mae_gain >= NOTICEABLE_GAIN_PCT) & (
        rmse_gain >= NOTICEABLE_GAIN_PCT
    )
    return [
        F.col(f"{model}_mae"),
        F.col(f"{model}_rmse"),
        mae_gain.alias(f"{model}_mae_gain_pct"),
        rmse_gain.alias(f"{model}_rmse_gain_pct"),
        F.col(f"{model}_negatives"),
        F.coalesce(meets_threshold, F.lit(False)).alias(f"{model}_noticeable"),
    ]


def _model_sort_key(model: str, primary_metric: str, secondary_metric: str) -> Column:
    """Build a sort key from two error metrics, breaking ties in favour of the simpler model."""
    return F.struct(
        F.col(f"{model}_{primary_metric}").alias("first"),
        F.col(f"{model}_{secondary_metric}").alias("second"),
        F.lit(MODELS.index(model)).alias("complexity"),
        F.lit(model).alias("model"),
    )


def aggregate_weekly_totals(predictions: DataFrame) -> DataFrame:
    """Sum actual and predicted demand per test week, with the forest's pair-level MAE and RMSE."""
    return predictions.groupBy("date").agg(
        F.count("*").alias("pair_count"),
        *(F.sum(name).alias(name) for name in ("actual_demand", *PREDICTION_COLUMNS)),
        *model_errors("random_forest"),
    )


def run_refit_backtest(
    inventory: DataFrame, scratch: Scratch, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Run an expanding-window backtest and return linear and naive errors per test week."""
    examples = scratch.keep(features.examples(inventory))
    weeks = compute_weekly_moments(examples, train_fraction)
    cumulative_counts = accumulate(week.examples for week in weeks)
    cumulative_moments = accumulate(week.products for week in weeks)
    refits = [
        (week.date, row_count, fit_linear(moments))
        for week, row_count, moments in zip(
            weeks[1:], cumulative_counts, cumulative_moments
        )
        if week.side == TEST
    ]
    schema = "date date, train_rows bigint, weights array<double>"
    return (
        join_lookups(examples, literal_frame(scratch.spark, refits, schema))
        .withColumn("linear_prediction", linear_prediction(F.col("weights")))
        .withColumn("naive_prediction", F.col("lag_1"))
        .groupBy("date", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            *model_errors("linear", "units_sold"),
            *model_errors(NAIVE, "units_sold"),
        )
    )
