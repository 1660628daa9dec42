"""Validation of external forecasts, so that invalid rows never receive a risk status.

A forecast must contain ``FORECAST_COLUMNS``, either typed or as strings. Unparseable dates and
demand values are treated as null, and extra columns are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.model import STORE_PRODUCT_KEY
from shelfline.operators.joins import join_lookups
from shelfline.operators.rules import any_null, first_violated_rule, is_not_true
from shelfline.operators.series import latest_week
from shelfline.risk.alerts import ALERT_KEY, get_current_positions, is_invalid_quantity
from shelfline.risk.rules import OVERSTOCK_WEEKS, classify_risk
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import require_columns

FORECAST_COLUMNS = (*ALERT_KEY, "forecast_demand")
ACCEPTED = "accepted"


def validate_forecast(
    forecast: DataFrame, inventory: DataFrame, overstock_weeks: float = OVERSTOCK_WEEKS
) -> DataFrame:
    """Return one ``outcome`` per store-product pair with a forecast row or a current position.

    The outcome is the first violated rule, or ``ACCEPTED``. Only accepted pairs have a
    ``risk_status`` and ``risk_reason``. Rows are aggregated per pair before the join so that heavily
    duplicated keys do not cause skew. Rows with a null store or product ID are excluded.
    """
    forecast_rows = select_forecast_columns(forecast).filter(
        ~any_null(STORE_PRODUCT_KEY)
    )
    forecast_by_pair = forecast_rows.groupBy(*STORE_PRODUCT_KEY).agg(
        F.count("*").alias("forecast_lines"),
        F.max(F.col("forecast_date").try_cast("date")).alias("forecast_date"),
        F.max(F.col("forecast_demand").try_cast("double")).alias("forecast_demand"),
    )
    joined = forecast_by_pair.join(
        get_current_positions(inventory), list(STORE_PRODUCT_KEY), "full"
    )
    rules = {
        "no_forecast": F.isnull("forecast_lines"),
        "duplicate_key": F.col("forecast_lines") > 1,
        "wrong_date": is_not_true(F.col("forecast_date") == latest_week(inventory, 1)),
        "not_current": F.isnull("inventory_week_start"),
        "bad_value": is_invalid_quantity("forecast_demand"),
    }
    outcomes = joined.withColumn(
        "outcome", F.coalesce(first_violated_rule(rules), F.lit(ACCEPTED))
    )
    is_accepted = F.col("outcome") == ACCEPTED
    return classify_risk(outcomes, overstock_weeks).select(
        *STORE_PRODUCT_KEY,
        F.zeroifnull("forecast_lines").alias("forecast_lines"),
        "outcome",
        *(
            F.when(is_accepted, F.col(name)).alias(name)
            for name in ("risk_status", "risk_reason")
        ),
    )


def get_rejected_forecast_rows(
    forecast: DataFrame, outcomes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return every rejected forecast row with its original values and rejection ``reason``."""
    forecast_rows = select_forecast_columns(forecast)
    join_key = F.struct(*STORE_PRODUCT_KEY).alias("pair")
    rejected_pairs = outcomes.filter(
        (F.col("outcome") != ACCEPTED) & (F.col("forecast_lines") > 0)
    )
    reasons = scratch.keep(
        rejected_pairs.select(join_key, F.col("outcome").alias("reason"))
    )
    rejected_rows = join_lookups(
        forecast_rows.filter(~any_null(STORE_PRODUCT_KEY)).select("*", join_key),
        reasons,
    ).drop("pair")
    null_key_rows = forecast_rows.filter(any_null(STORE_PRODUCT_KEY)).withColumn(
        "reason", F.lit("missing_id")
    )
    return rejected_rows.unionByName(null_key_rows)


def select_forecast_columns(forecast: DataFrame) -> DataFrame:
    """Select ``FORECAST_COLUMNS`` and cast the IDs to strings. Raise if a column is missing."""
    require_columns(forecast, "the forecast", FORECAST_COLUMNS)
    string_ids = {name: F.col(name).cast("string") for name in STORE_PRODUCT_KEY}
    return forecast.select(*FORECAST_COLUMNS).withColumns(string_ids)
