"""Inventory risk rules shared by the batch alerts, the backtest and the streaming job.

The rules read the columns in ``RISK_INPUTS``. They are evaluated in descending order of severity,
and the first match determines the status.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import is_finite
from shelfline.operators.rules import all_violated_rules, any_of, is_not_true

STOCKOUT_RISK = "STOCKOUT_RISK"
LOW_STOCK = "LOW_STOCK"
OVERSTOCK = "OVERSTOCK"
NORMAL = "NORMAL"
STATUSES = (STOCKOUT_RISK, LOW_STOCK, OVERSTOCK, NORMAL)
HIGH_RISK = (STOCKOUT_RISK, LOW_STOCK)

RISK_INPUTS = (
    "current_stock",
    "forecast_demand",
    "safety_stock",
    "reorder_point",
    "average_weekly_demand",
)
OVERSTOCK_WEEKS = 8

# The explanations shown to planners. Dashboards filter on this wording.
_NO_STOCK = "Current stock is zero"
_DEMAND_EXCEEDS_STOCK = "Forecast demand meets or exceeds current stock"
_BELOW_SAFETY_STOCK = "Projected stock after next-week demand falls below safety stock"
_AT_REORDER_POINT = "Current stock is at or below reorder point"
_NO_DEMAND = (
    "Positive stock remains despite zero demand in the last four observed weeks"
)
_LONG_SUPPLY = "Inventory covers at least {weeks:g} weeks of recent average demand"
_NOT_ASSESSED = "Not assessed for lack of "
_HEALTHY_STOCK = (
    "Stock exceeds next-week forecast and reorder point; projected stock meets safety stock; "
    "supply is below the overstock threshold"
)


def projected_stock() -> Column:
    """Return the stock remaining after next week's demand, assuming no deliveries."""
    return F.col("current_stock") - F.col("forecast_demand")


def classify_risk(
    positions_df: DataFrame, overstock_weeks: float = OVERSTOCK_WEEKS
) -> DataFrame:
    """Add ``risk_status`` and ``risk_reason``. Any null or non-finite input gives a null status."""
    if not 0 < overstock_weeks < math.inf:
        raise ValueError(
            f"overstock_weeks must be a positive number, not {overstock_weeks}"
        )
    stock, forecast, safety_stock, reorder_point, avg_demand = map(F.col, RISK_INPUTS)
    low_stock_rules = {
        _BELOW_SAFETY_STOCK: projected_stock() < safety_stock,
        _AT_REORDER_POINT: stock <= reorder_point,
    }
    rules = {
        STOCKOUT_RISK: (
            stock <= forecast,
            F.when(stock == 0, _NO_STOCK).otherwise(_DEMAND_EXCEEDS_STOCK),
        ),
        LOW_STOCK: (
            any_of(low_stock_rules.values()),
            all_violated_rules(low_stock_rules, "; "),
        ),
        OVERSTOCK: (
            (stock > 0) & (stock >= avg_demand * overstock_weeks),
            F.when(avg_demand == 0, _NO_DEMAND).otherwise(
                _LONG_SUPPLY.format(weeks=overstock_weeks)
            ),
        ),
        NORMAL: (F.lit(True), F.lit(_HEALTHY_STOCK)),
    }
    cases = (
        F.when(condition, _risk_struct(status, reason))
        for status, (condition, reason) in rules.items()
    )
    invalid_inputs = {name: is_not_true(is_finite(name)) for name in RISK_INPUTS}
    unassessed_reason = F.concat(
        F.lit(_NOT_ASSESSED), all_violated_rules(invalid_inputs, ", ")
    )
    risk = F.when(
        any_of(invalid_inputs.values()), _risk_struct(None, unassessed_reason)
    )
    risk = F.coalesce(risk, *cases)
    return positions_df.withColumn("verdict", risk).select(
        *positions_df.columns, "verdict.*"
    )


def _risk_struct(status: str | None, reason: Column) -> Column:
    return F.struct(
        F.lit(status).cast("string").alias("risk_status"), reason.alias("risk_reason")
    )
