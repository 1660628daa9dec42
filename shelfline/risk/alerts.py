"""Stock risk assessment, alert generation and backtesting of the risk rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.forecasting.moving_average import MOVING_AVERAGE_WEEKS
from shelfline.functions.dates import add_weeks
from shelfline.functions.numbers import is_finite, percent, ratio
from shelfline.functions.text import is_blank
from shelfline.model import STORE_PRODUCT_KEY
from shelfline.operators import checks
from shelfline.operators.joins import label_sums, join_master
from shelfline.operators.rules import (
    any_null,
    first_violated_rule,
    build_foreign_key_rules,
    is_not_true,
)
from shelfline.operators.series import (
    with_series_columns,
    value_at_week_offset,
    filter_recent_weeks,
    latest,
    latest_week,
    rolling_mean,
)
from shelfline.risk.rules import (
    OVERSTOCK_WEEKS,
    RISK_INPUTS,
    STATUSES,
    classify_risk,
    projected_stock,
)
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import Tables

DOMINANT_SHARE_PCT = 90

ALERT_KEY = ("forecast_date", *STORE_PRODUCT_KEY)
ALERT_COLUMNS = (
    "forecast_date",
    "inventory_week_start",
    "store_id",
    "store_name",
    "region",
    "product_id",
    "product_name",
    "category",
    "supplier_id",
    "supplier_name",
    "supplier_lead_time_days",
    *RISK_INPUTS,
    "projected_stock_after_forecast",
    "weeks_of_supply",
    "risk_status",
    "risk_reason",
)


def get_current_positions(inventory: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return current stock, thresholds and recent demand for each store-product pair.

    Only pairs with a record in each of the last four weeks are included. ``extra_aggs`` are
    additional aggregate expressions over those four records.
    """
    positions = (
        filter_recent_weeks(inventory, MOVING_AVERAGE_WEEKS)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            F.count("*").alias("weeks"),
            F.max("week_start").alias("inventory_week_start"),
            latest("closing_stock").alias("current_stock"),
            latest("safety_stock").alias("safety_stock"),
            latest("reorder_point").alias("reorder_point"),
            latest("units_sold").alias("latest_demand"),
            F.sum("units_sold").alias("recent_demand"),
            *extra_aggs,
        )
    )
    return positions.filter(F.col("weeks") == MOVING_AVERAGE_WEEKS).withColumn(
        "average_weekly_demand", F.col("recent_demand") / MOVING_AVERAGE_WEEKS
    )


def weeks_of_supply() -> Column:
    """Return current stock divided by average weekly demand, or null if there is no demand."""
    return ratio("current_stock", "average_weekly_demand")


def assess_risk(
    inventory: DataFrame,
    forecast: DataFrame | None = None,
    overstock_weeks: float = OVERSTOCK_WEEKS,
) -> DataFrame:
    """Classify the risk of each current stock position, returning one row per position.

    Without a ``forecast``, the latest week's demand is used as a naive forecast. A supplied
    forecast is validated eagerly and rejected unless it has one finite, non-negative
    ``forecast_demand`` per pair and its ``forecast_date``, if present, is next week. Positions
    missing from the forecast get a reason but no status. The counts of unmatched positions and
    unmatched forecast rows are logged.
    """
    next_week = add_weeks("inventory_week_start", 1)
    positions = get_current_positions(inventory).withColumn("forecast_date", next_week)
    if forecast is None:
        naive_forecast = F.col("latest_demand").cast("double")
        return classify_risk(
            positions.withColumn("forecast_demand", naive_forecast), overstock_weeks
        )

    typed_forecast = forecast.withColumn(
        "forecast_demand", F.col("forecast_demand").try_cast("double")
    )
    checks.enforce_checks(
        _build_forecast_checks(typed_forecast, inventory), strict=True
    )
    joined = positions.join(
        typed_forecast.select(*STORE_PRODUCT_KEY, "forecast_demand"),
        list(STORE_PRODUCT_KEY),
        "full",
    )
    joined = Scratch(inventory.sparkSession).keep(joined)
    coverage_rules = {
        "uncovered_pairs": F.isnull("forecast_demand"),
        "surplus_pairs": F.isnull("weeks"),
    }
    checks.enforce_checks(
        checks.expect_no_violations("forecast", joined, coverage_rules), strict=False
    )
    return classify_risk(joined.filter(F.isnotnull("weeks")), overstock_weeks)


def _build_forecast_checks(forecast: DataFrame, inventory: DataFrame) -> DataFrame:
    rules = {"bad_demand": is_invalid_quantity("forecast_demand")}
    if "forecast_date" in forecast.columns:
        forecast = forecast.withColumn("coming_week", latest_week(inventory, 1))
        rules["not_next_week"] = is_not_true(
            F.col("forecast_date") == F.col("coming_week")
        )
    value_checks = checks.expect_no_violations("forecast", forecast, rules)
    return value_checks.union(
        checks.expect_unique_key("forecast", forecast, STORE_PRODUCT_KEY)
    )


def is_invalid_quantity(quantity_col: str) -> Column:
    """Return true where the quantity is null, non-finite or negative."""
    return is_not_true(is_finite(quantity_col) & (F.col(quantity_col) >= 0))


def enrich_alerts(assessments: DataFrame, masters: Tables) -> DataFrame:
    """Enrich risk assessments or existing alerts with master data and derived stock metrics.

    Rows whose store, product or supplier is missing from the master tables are dropped.
    """
    suppliers = masters.suppliers.select(
        "supplier_id",
        "supplier_name",
        F.col("avg_lead_time_days").alias("supplier_lead_time_days"),
    )
    base_alerts = assessments.select(
        *ALERT_KEY, "inventory_week_start", *RISK_INPUTS, "risk_status", "risk_reason"
    )
    return (
        label_sums(base_alerts, masters.stores, masters.products, suppliers)
        .withColumn("projected_stock_after_forecast", projected_stock())
        .withColumn("weeks_of_supply", weeks_of_supply())
        .select(*ALERT_COLUMNS)
    )


def build_alerts_from_forecast(forecast: DataFrame, tables: Tables) -> DataFrame:
    """Build alerts for the forecast's store-product pairs that match the master tables.

    The forecast is assumed to be valid, e.g. the output of the random forest model.
    """
    demand = forecast.select(*ALERT_KEY, "forecast_demand")
    positions = get_current_positions(tables.inventory).join(
        demand, list(STORE_PRODUCT_KEY)
    )
    return enrich_alerts(classify_risk(positions), tables)


def find_unmatched_pairs(pairs: DataFrame, masters: Tables) -> DataFrame:
    """Return the store-product pairs that ``enrich_alerts`` drops, each with its ``reason``."""
    pairs = join_master(pairs.select(*STORE_PRODUCT_KEY), masters.stores, "store")
    pairs = join_master(pairs, masters.products, "product", "supplier_id")
    pairs = join_master(
        pairs.withColumnRenamed("product_supplier_id", "supplier_id"),
        masters.suppliers,
        "supplier",
    )
    reason = first_violated_rule(
        build_foreign_key_rules("store", "product", "supplier")
    )
    return pairs.select(*STORE_PRODUCT_KEY, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def build_invariant_checks(alerts: DataFrame) -> DataFrame:
    """Build checks for alert invariants such as completeness, correct dates and valid statuses."""
    no_demand = F.col("average_weekly_demand") == 0
    rules = {
        "missing_value": any_null(
            [name for name in ALERT_COLUMNS if name != "weeks_of_supply"]
        ),
        "forecast_not_next_week": F.col("forecast_date")
        != add_weeks("inventory_week_start", 1),
        "unknown_status": ~F.col("risk_status").isin(*STATUSES),
        "no_reason": is_blank("risk_reason"),
        "supply_unlike_demand": F.col("weeks_of_supply").isNull() != no_demand,
    }
    return checks.expect_no_violations("alerts", alerts, rules)


def build_input_checks(alerts: DataFrame) -> DataFrame:
    """Build checks that every numeric alert input is finite and non-negative."""
    input_cols = (*RISK_INPUTS, "supplier_lead_time_days")
    rules = {f"bad_{name}": is_invalid_quantity(name) for name in input_cols}
    return checks.expect_no_violations("alerts", alerts, rules)


def status_distribution(assessments: DataFrame) -> DataFrame:
    """Count store-product pairs by risk status.

    ``distribution_warning`` is set if one status covers nearly all pairs, which suggests bad input.
    """
    counts = assessments.agg(
        F.count("*").alias("pairs"),
        *(
            F.count_if(F.col("risk_status") == status).alias(status)
            for status in STATUSES
        ),
    ).withColumn("most", F.greatest(*STATUSES))
    has_dominant_status = percent("most", "pairs", half_even=True) >= DOMINANT_SHARE_PCT
    return counts.unpivot(
        ["pairs", "most"], list(STATUSES), "risk_status", "pair_count"
    ).select(
        "risk_status",
        "pair_count",
        percent("pair_count", "pairs", half_even=True).alias("share_pct"),
        F.coalesce(has_dominant_status, F.lit(False)).alias("distribution_warning"),
    )


def build_distribution_checks(distribution: DataFrame) -> DataFrame:
    """Build a check that at least two distinct risk statuses occur."""
    too_few_statuses = (
        (F.count_if(F.col("pair_count") > 0) < 2)
        .cast("int")
        .alias("fewer_than_two_statuses")
    )
    return checks.expect_all_zero("alerts", distribution.agg(too_few_statuses))


def backtest_rules(
    inventory: DataFrame, overstock_weeks: float = OVERSTOCK_WEEKS
) -> DataFrame:
    """Classify each historical week using point-in-time data and count next-week stockouts."""
    history = with_series_columns(
        inventory,
        average_weekly_demand=rolling_mean("units_sold", 1 - MOVING_AVERAGE_WEEKS, 0),
        next_stockout=value_at_week_offset("stockout_flag", 1),
        next_lost=value_at_week_offset("lost_sales_units", 1),
    ).dropna(subset=["average_weekly_demand", "next_stockout"])
    historical_positions = history.withColumnsRenamed(
        {"closing_stock": "current_stock", "units_sold": "forecast_demand"}
    )
    return (
        classify_risk(historical_positions, overstock_weeks)
        .groupBy("category", "risk_status")
        .agg(
            F.count("*").alias("records"),
            F.sum("next_stockout").alias("next_week_stockouts"),
            F.sum("next_lost").alias("next_week_lost_units"),
        )
        .withColumn("next_week_stockout_rate", ratio("next_week_stockouts", "records"))
    )
