"""Tests for training the random forest once and scoring new batches with the saved model."""

import pytest

from shelfline.cli import main
from shelfline.errors import CheckFailedError
from shelfline.plans import saved_forest
from shelfline.plans.queries import forecast_saved_model_scoring
from shelfline.plans.saved_forest import SCORING, TRAINING
from shelfline.sources.publishing import Output
from tests.support import as_text, collect_as_dict, record, week, write_dataset


def test_scoring_applies_corrections_without_retraining_or_data_leakage(
    spark, tmp_path, monkeypatch
):
    history = [record(number, units_sold=10 + number % 3) for number in range(36)]
    assert (
        main(
            [
                "train",
                write_dataset(tmp_path / "stored", inventory=history),
                str(tmp_path),
            ]
        )
        == 0
    )
    training_output = Output(spark, str(tmp_path), TRAINING)
    assert training_output.current().notes["training_rows"] == 6
    weeks = collect_as_dict(
        training_output.current().read("training_weeks"), "date", "training_rows"
    )
    assert weeks == {week(number): 1 for number in range(30, 36)}

    with pytest.raises(CheckFailedError, match="saved forest is kept"):
        forecast_saved_model_scoring(
            spark, write_dataset(tmp_path / "empty"), str(tmp_path)
        )
    monkeypatch.delattr(saved_forest, "fit_forest")

    def score_batch(last_demand: int) -> list:
        sold = {35: 20, 36: 20, 37: last_demand, 39: 5}
        raw_rows = [
            as_text(record(number, units_sold=units)) for number, units in sold.items()
        ]
        data_dir = write_dataset(
            tmp_path / f"in{last_demand}", inventory=history, ledger_raw=raw_rows
        )
        model_dir = str(training_output.path)
        scored_df = forecast_saved_model_scoring(
            spark, data_dir, str(tmp_path), model_dir=model_dir
        )
        return sorted(scored_df.collect())

    baseline = score_batch(11)
    with_spike = score_batch(500)
    actual = [(row.date, row.actual_demand, row.naive_prediction) for row in baseline]
    assert actual == [(week(36), 20, 20), (week(37), 11, 20)]
    predictions = [row.random_forest_prediction for row in baseline]
    assert predictions == [row.random_forest_prediction for row in with_spike]
    assert all(10 <= prediction <= 12 for prediction in predictions)

    release = Output(spark, str(tmp_path), SCORING).current()
    assert collect_as_dict(release.read("short_history"), "date", "units_sold") == {
        week(39): 5
    }
    underperforming_weeks = collect_as_dict(
        release.read("weeks_not_beating_naive"), "date", "naive_mae"
    )
    assert underperforming_weeks == {week(36): 0, week(37): 480}


def test_saved_model_mae_is_close_to_naive_baseline_on_sample_data(spark, sample_dir):
    forest_mae, naive_mae = (
        forecast_saved_model_scoring(spark, sample_dir)
        .selectExpr(
            "avg(abs(actual_demand - random_forest_prediction))",
            "avg(abs(actual_demand - naive_prediction))",
        )
        .first()
    )
    assert forest_mae <= 1.5 * naive_mae
