"""Separate jobs for training the random forest once and scoring later batches with it."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.errors import CheckFailedError
from shelfline.forecasting import features, scoring
from shelfline.forecasting.forest import (
    Forest,
    ForestSettings,
    fit_forest,
    load_model,
    save_model,
)
from shelfline.forecasting.holdout import HOLDOUT_KEY
from shelfline.model import INVENTORY, LEDGER_RAW, MASTER_TABLES
from shelfline.operators import screening
from shelfline.operators.rules import any_null
from shelfline.plans.job import Job
from shelfline.plans.planning import PREDICTIONS
from shelfline.plans.steps import quarantine, report_violations, require_unique_keys
from shelfline.quality.ledger import screen_ledger
from shelfline.sources.publishing import Output, Release
from shelfline.sources.tables import Tables

TRAINING = "forecast_model_training"
SCORING = "forecast_saved_model_scoring"

_MODEL = "model_folder"
_DEMAND_RANGE = "demand_range"


def train_and_save(
    inventory: DataFrame, output: Output, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train on all inventory examples, publish the model, and return weekly training row counts.

    With no training examples, the release contains no model and never replaces one that does.
    """
    with Job(output) as job:
        examples = job.scratch.keep(features.examples(inventory))
        forest = fit_forest(examples, settings)
        previous_release = output.latest()
        job.draft.notes.update(
            settings=asdict(settings), training_rows=examples.count()
        )
        if forest:
            model_dir = f"{job.draft.path}/model"
            save_model(job.spark, forest, model_dir)
            demand_range = {
                name: getattr(forest, name) for name in ("typical", "lowest", "highest")
            }
            job.draft.notes[_MODEL] = model_dir.removeprefix(f"{output.path}/")
            job.draft.notes[_DEMAND_RANGE] = demand_range
        elif previous_release and _MODEL in previous_release.notes:
            raise CheckFailedError(
                "no record has enough history, so the saved forest is kept"
            )
        weekly_counts = examples.groupBy("date").agg(
            F.count("*").alias("training_rows")
        )
        return job.draft.write("training_weeks", weekly_counts)


def load_forest(release: Release) -> Forest | None:
    """Load the model published by ``train_and_save``, or return None if none was trained."""
    if _MODEL not in release.notes:
        return None
    model = load_model(
        release.output.spark, f"{release.output.path}/{release.notes[_MODEL]}"
    )
    return Forest(model, **release.notes[_DEMAND_RANGE])


def score_delivery(
    tables: Tables, model_release: Release, output: Output, *, strict: bool = False
) -> DataFrame:
    """Publish and return a saved model's predictions for the incoming weeks, without retraining.

    The release also includes rejected rows, records with insufficient history, weekly error
    metrics, and the weeks in which the model no longer beats the naive baseline.
    """
    with Job(output, strict=strict) as job:
        require_unique_keys(job, tables, MASTER_TABLES)
        validated = screening.materialize_validated(
            screen_ledger(tables, job.scratch), job.scratch
        )
        quarantine(
            job, LEDGER_RAW.name, screening.get_rejected_rows(validated, LEDGER_RAW)
        )
        accepted_df = screening.accepted(validated, INVENTORY)
        features_df = job.scratch.keep(
            scoring.build_new_week_features(tables.inventory, accepted_df)
        )
        short_history = features_df.filter(any_null(features.FEATURES)).select(
            *HOLDOUT_KEY, "units_sold"
        )
        job.attach(features.SHORT_HISTORY, short_history)

        job.draft.notes["model_release"] = model_release.number
        predictions = job.draft.write(
            PREDICTIONS, scoring.score(features_df, load_forest(model_release))
        )
        errors = job.draft.write("weekly_errors", scoring.weekly_errors(predictions))
        underperforming_weeks = errors.filter("NOT beats_naive")
        report_violations(
            job,
            "weeks_not_beating_naive",
            "forest.weeks_not_beating_naive",
            underperforming_weeks,
        )
        return predictions
