"""Entry points for the publishing jobs, each runnable on its own against a directory of tables.

Every job publishes under ``output_dir`` and returns what it wrote. Without an ``output_dir`` it
writes to a temporary directory under the shared checkpoint directory. With ``strict``, any issue
that would otherwise only be reported fails the job before it publishes.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.dashboards import alerts as alert_page
from shelfline.forecasting.forest import ForestSettings
from shelfline.kpis.facts import KnownFacts
from shelfline.kpis.tables import format_overall
from shelfline.plans import ingest, saved_forest
from shelfline.plans.answers import publish_answers
from shelfline.plans.dashboard_model import write_model
from shelfline.plans.job import Job
from shelfline.plans.recovery import run_recovery_drill
from shelfline.plans.warehouse import LOAD_TOTALS
from shelfline.quality.reconciliation import unsettled_weeks
from shelfline.risk.alerts import assess_risk
from shelfline.session import run_concurrently
from shelfline.sources.publishing import Output
from shelfline.sources.tables import open_tables


def business_questions_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish the answers to all eighteen business questions, or nothing if any is unanswered.

    The result shows which questions ``passed``. With ``strict``, a failure is raised instead.
    """
    output = Output(spark, output_dir, "business_questions_publish")
    return publish_answers(open_tables(spark, data_dir), output, strict=strict)


def forecast_saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    strict: bool = False,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save a random forest on historical weeks, then evaluate it on the incoming weeks.

    If ``model_dir`` points to the output of a previous training run, training is skipped.
    """
    tables = open_tables(spark, data_dir)
    if model_dir:
        model_output = Output.at(spark, model_dir)
    else:
        model_output = Output(spark, output_dir, saved_forest.TRAINING)
        saved_forest.train_and_save(tables.inventory, model_output, forest)
    output = Output(spark, output_dir, saved_forest.SCORING)
    return saved_forest.score_delivery(
        tables, model_output.current(), output, strict=strict
    )


def raw_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the five raw tables through CSV unchanged and profile each column as read back."""
    with Job(Output(spark, output_dir, "raw_files_ingest")) as job:
        return ingest.ingest_as_csv(job, open_tables(spark, data_dir))


def bi_forecast_vs_stock(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    alerts: DataFrame | None = None,
) -> DataFrame:
    """Publish all high-risk alerts and return demand versus stock for the top ten products.

    Pass the published ``alerts`` to use the model's forecast rather than last week's demand.
    """
    tables = open_tables(spark, data_dir)
    alerts = assess_risk(tables.inventory) if alerts is None else alerts
    with Job(Output(spark, output_dir, "bi_forecast_vs_stock")) as job:
        known_alerts = job.scratch.keep(
            alert_page.get_known_alerts(alerts, tables.stores, tables.products)
        )
        job.attach("high_risk_alerts", alert_page.high_risk_alerts(known_alerts))
        return job.draft.write(
            "top_products", alert_page.compare_forecast_to_stock(known_alerts)
        )


def bi_model_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Publish the four dashboard facts and four dimensions together and profile relationships."""
    with Job(Output(spark, output_dir, "bi_model_publish"), strict=strict) as job:
        return write_model(job, open_tables(spark, data_dir), forest)
