"""Tests for the forecast models: brute-force reference fits, holdout accuracy and data leakage."""

import numpy as np
import pandas as pd
import pytest

from shelfline.dashboards.queries import bi_forecast_vs_actual
from shelfline.forecasting import features, holdout, queries
from shelfline.forecasting.features import FEATURES, summarize_split
from shelfline.forecasting.forest import ForestSettings, fit_forest
from shelfline.forecasting.holdout import HOLDOUT_KEY, PREDICTION_COLUMNS, run_holdout
from shelfline.session import literal_frame
from shelfline.sources.publishing import Output
from shelfline.sources.scratch import Scratch
from tests.support import (
    collect_as_dict,
    order,
    record,
    run_sql,
    make_tables,
    week,
    write_dataset,
)


def split_examples(data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql("split_examples", data_dir)
    examples = pd.DataFrame(rows, columns=[name for name, _ in columns])
    return examples.sort_values(list(HOLDOUT_KEY), ignore_index=True)


def predict_least_squares(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    def build_design_matrix(examples):
        return np.column_stack(
            [np.ones(len(examples)), examples[list(FEATURES)].to_numpy(float)]
        )

    return (
        build_design_matrix(test)
        @ np.linalg.lstsq(build_design_matrix(train), train.units_sold.to_numpy(float))[
            0
        ]
    )


def compute_mae_rmse(actual, predicted) -> list[float]:
    error = actual - predicted
    return [float(np.mean(abs(error))), float(np.mean(error**2) ** 0.5)]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_least_squares_fit_handles_collinear_features(spark, tmp_path):
    trend_rows = [
        record(week_index, store_id=f"S{level}", units_sold=level + week_index)
        for level in (0, 100)
        for week_index in range(34)
    ]
    result = run_holdout(
        make_tables(spark, tmp_path, inventory=trend_rows).inventory, Scratch(spark)
    )
    predictions = result.predictions.orderBy("store_id").collect()
    assert [row.linear_regression_prediction for row in predictions] == pytest.approx(
        [33, 133]
    )


def test_demand_series_publishes_unmatched_orders_separately(spark, tmp_path):
    orders = [
        order("sound"),
        order("unrecorded", 1),
        order("late", 1) | {"week_start": week(0)},
    ]
    dataset_dir = write_dataset(tmp_path, inventory=[record()], sales_orders=orders)
    assert (
        queries.demand_series(spark, dataset_dir, dataset_dir).first().ordered_units
        == 4
    )
    unmatched_df = (
        Output(spark, dataset_dir, "demand_series").current().read("stray_orders")
    )
    reasons = collect_as_dict(unmatched_df, "order_id", "reason")
    assert reasons == {"unrecorded": "no_record", "late": "outside_week"}


def test_trees_differ_on_small_dataset_and_reach_max_depth(spark, tmp_path):
    inventory = [
        record(week_index, units_sold=week_index * 7 % 10) for week_index in range(42)
    ]
    examples_df = features.examples(
        make_tables(spark, tmp_path, inventory=inventory).inventory
    )
    trees = fit_forest(examples_df, ForestSettings(trees=10, max_depth=2)).model.trees
    assert max(tree.depth for tree in trees) == 2
    assert len({tree.toDebugString.partition("\n")[2] for tree in trees}) > 5


@pytest.mark.parametrize(
    ("naive", "linear", "forest", "best", "recommended"),
    [
        ((4, 14), (1, 11), (2, 12), "linear_regression", "linear_regression"),
        ((4, 14), (-1, 9), (2, 12), "linear_regression", "random_forest"),
        ((4, 14), (0, 17), (5, 15), "linear_regression", "naive"),
        ((4, 14), (2, 12), (2, 12), "linear_regression", "linear_regression"),
        ((0, 10), (0, 10), (0, 10), "naive", "naive"),
    ],
)
def test_model_selection_requires_lower_mae_and_rmse_and_no_negative_predictions(
    spark, naive, linear, forest, best, recommended
):
    rows = [tuple(map(float, row)) for row in zip((0, 10), naive, linear, forest)]
    schema = ", ".join(
        f"{name} double" for name in ("actual_demand", *PREDICTION_COLUMNS)
    )
    scores = holdout.select_model(literal_frame(spark, rows, schema)).first()
    assert (scores.best_mae_model, scores.recommended_model) == (best, recommended)
    assert scores.random_forest_noticeable == (forest == (2, 12))


@pytest.mark.parametrize("fraction", [0, 1])
def test_split_rejects_fraction_that_empties_train_or_test_set(
    spark, tmp_path, fraction
):
    with pytest.raises(ValueError):
        summarize_split(make_tables(spark, tmp_path).inventory, fraction)
