"""Publishing of the dashboard model as a single release, so that no page mixes two refreshes."""

from pyspark.sql import DataFrame

from shelfline.dashboards import alerts as alert_page
from shelfline.dashboards import links, star
from shelfline.dashboards.consistency import sales_totals
from shelfline.forecasting.forest import ForestSettings
from shelfline.forecasting.holdout import run_holdout
from shelfline.forecasting.next_week import predict_next_week
from shelfline.functions.numbers import total
from shelfline.kpis.facts import KnownFacts
from shelfline.kpis.tables import monthly
from shelfline.operators import checks
from shelfline.operators.sizing import repartition_small_input
from shelfline.plans.job import Job
from shelfline.plans.steps import check_masters, report_violations
from shelfline.risk import alerts
from shelfline.risk.rules import STATUSES
from shelfline.session import run_concurrently
from shelfline.sources.tables import Tables


def write_model(job: Job, warehouse: Tables, settings: ForestSettings) -> DataFrame:
    """Write the eight star schema CSVs and the alert page tables; return the relationship profile.

    A null or duplicate primary key fails the job. Fact rows with no matching dimension row are
    retained and counted.
    """
    check_masters(job, warehouse)
    job.verify()

    tables = _write_tables(job, warehouse, settings)
    job.require(
        *(
            checks.expect_unique_key(name, tables[name], key)
            for name, key in links.PRIMARY_KEYS.items()
        )
    )
    exported_totals = {"FactSales": sales_totals(tables["FactSales"])}
    job.advise(
        checks.expect_equal_totals(
            exported_totals, sales_totals(warehouse.sales_orders)
        )
    )
    job.meanwhile(_write_and_check_alert_page, job, tables["FactAlerts"], warehouse)

    mismatched_months = links.disputed_months(
        tables["DimDate"], monthly(KnownFacts(warehouse))
    )
    report_violations(
        job, "disputed_months", "DimDate.months_unlike_kpis", mismatched_months
    )
    return job.draft.write("links", links.profile_relationships(tables))


def _write_tables(
    job: Job, warehouse: Tables, settings: ForestSettings
) -> dict[str, DataFrame]:
    orders = warehouse.sales_orders
    inventory = warehouse.inventory

    def get_valid_orders() -> DataFrame:
        validated = star.screen_sales_fact(
            repartition_small_input(orders, "order_id"), warehouse
        )
        return validated.filter("reason IS NULL").drop("reason")

    def build_next_week_alerts() -> DataFrame:
        next_week = predict_next_week(inventory, job.scratch, settings)
        return alerts.build_alerts_from_forecast(next_week.forecast, warehouse)

    builders = {
        "FactSales": get_valid_orders,
        "FactInventory": lambda: inventory,
        "FactForecastEvaluation": lambda: run_holdout(
            inventory, job.scratch, settings
        ).predictions,
        "FactAlerts": build_next_week_alerts,
        "DimStore": lambda: warehouse.stores,
        "DimProduct": lambda: warehouse.products,
        "DimSupplier": lambda: warehouse.suppliers,
        "DimDate": lambda: star.date_dimension(orders, inventory),
    }

    def write_table(name: str) -> DataFrame:
        return job.draft.write_csv(
            name, builders[name]().sortWithinPartitions(*links.PRIMARY_KEYS[name])
        )

    return dict(zip(builders, run_concurrently(job.spark, write_table, builders)))


def _write_and_check_alert_page(job: Job, written: DataFrame, masters: Tables) -> None:
    known_alerts = alert_page.get_known_alerts(
        written, masters.stores, masters.products
    )
    job.attach("bi_stock_thresholds", alerts.enrich_alerts(written, masters))
    job.attach(
        "bi_forecast_vs_stock", alert_page.compare_forecast_to_stock(known_alerts)
    )
    measures = job.draft.write(
        "bi_alert_measures", alert_page.aggregate_alert_metrics(known_alerts)
    )

    status_total = total(
        " + ".join(f"{status.lower()}_count" for status in STATUSES)
    ).alias("alerts")
    risk_counts = measures.filter("region IS NULL AND category IS NULL").agg(
        status_total
    )
    job.require(
        alerts.build_invariant_checks(written),
        checks.expect_equal_totals(
            {"risk_counts": risk_counts}, written.selectExpr("count(*) AS alerts")
        ),
    )
