"""Queries that build individual KPI tables from a directory of warehouse tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfline.kpis import crosschecks, insights, reconciliation, tables
from shelfline.kpis.facts import KnownFacts
from shelfline.operators import checks
from shelfline.operators.combine import union_by_name
from shelfline.operators.coverage import week_gaps
from shelfline.sources.publishing import Output
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import open_tables

log = logging.getLogger(__name__)


def _load_facts(spark: SparkSession, data_dir: str) -> KnownFacts:
    return KnownFacts(open_tables(spark, data_dir))


def _load_materialized_facts(spark: SparkSession, data_dir: str) -> KnownFacts:
    return _load_facts(spark, data_dir).keep(Scratch(spark), "sales", "weekly_stock")


def _build_breakdowns(facts: KnownFacts) -> dict[str, DataFrame]:
    return {name: build(facts) for name, build in tables.BREAKDOWNS.items()}


def kpi_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve chain-wide sales and stock metrics, each with its unit and caveat."""
    return tables.overall(_load_facts(spark, data_dir))


def kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales KPIs and log missing weeks, which make the affected growth null."""
    facts = _load_facts(spark, data_dir)
    weeks = Scratch(spark).keep(facts.weekly_stock.select("week_start").distinct())
    for gap in week_gaps(weeks).collect():
        log.warning(
            "inventory week %s follows %s", gap.week_start, gap.previous_week_start
        )
    return tables.monthly(facts, weeks)


def kpi_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales, stockouts, losses, turnover and ranks."""
    return tables.by_product(_load_facts(spark, data_dir))


def kpi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of sales, stockouts, losses and pooled turnover."""
    return tables.by_category(_load_facts(spark, data_dir))


def kpi_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's sales, stockouts, losses and stock on hand."""
    return tables.by_region(_load_facts(spark, data_dir))


def kpi_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's sales, stockouts and stock on hand."""
    return tables.by_store(_load_facts(spark, data_dir))


def kpi_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales, stockouts and losses of each supplier's current products."""
    return tables.by_supplier(_load_facts(spark, data_dir))


def latest_inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock per known store-product pair, with attributes and value at cost."""
    return tables.snapshot(_load_facts(spark, data_dir))


def kpi_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top performers, the highest stockout rates and the best and worst months."""
    return insights.select_insights(
        _build_breakdowns(_load_materialized_facts(spark, data_dir))
    )


def kpi_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered data points of the management summary charts, for any plotting tool."""
    return insights.build_chart_series(
        _build_breakdowns(_load_materialized_facts(spark, data_dir))
    )


def kpi_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dates and weeks the KPIs cover, and which months are complete."""
    facts = _load_materialized_facts(spark, data_dir)
    return insights.summarize_analysis_scope(facts, tables.monthly(facts))


def kpi_cross_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the KPI tables against each other and their sources, without publishing them."""
    scratch = Scratch(spark)
    facts = _load_facts(spark, data_dir).keep(scratch)
    lazy_kpis = _build_breakdowns(facts) | {
        tables.OVERALL: tables.format_overall(facts)
    }
    kpis = dict(zip(lazy_kpis, scratch.keep_all(*lazy_kpis.values())))
    kpis[tables.SNAPSHOT] = tables.snapshot(facts)
    consistency_checks = crosschecks.build_consistency_checks(kpis, facts.everything)
    return union_by_name(
        consistency_checks
        + crosschecks.build_source_checks(kpis, facts.everything, scratch)
    )


def kpi_question_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    kpi_dir: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Reconcile each KPI value with the corresponding business question result.

    If ``kpi_dir`` (the output directory of ``kpi_publish``) is set, check the published KPIs
    instead of recomputing them. If ``strict`` is set, raise an error on any mismatch.
    """
    table_names = reconciliation.COMPARED_TABLES
    scratch = Scratch(spark)
    if kpi_dir:
        release = Output.at(spark, kpi_dir).current()
        kpis = {name: release.read(name) for name in table_names}
    else:
        facts = _load_materialized_facts(spark, data_dir)
        kpis = {name: tables.ALL_TABLES[name](facts) for name in table_names}
    results = reconciliation.reconcile_with_questions(
        kpis, open_tables(spark, data_dir), scratch
    )
    if strict:
        results = scratch.keep(results)
        mismatches = results.filter(results.verdict != reconciliation.AGREES)
        checks.enforce_checks(
            checks.expect_no_rows("kpis.figures_unlike_questions", mismatches),
            strict=True,
        )
    return results
