"""Stock depletion projections, reorder points and safety stock optimization."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.forecasting.moving_average import MOVING_AVERAGE_WEEKS
from shelfline.functions.dates import DAYS_PER_WEEK, add_weeks
from shelfline.functions.numbers import ceiling_div, clamp, ratio
from shelfline.model import STORE_PRODUCT_KEY
from shelfline.operators.joins import label_sums
from shelfline.operators.series import latest, latest_week
from shelfline.risk.alerts import get_current_positions, weeks_of_supply


def _with_supply_terms(
    pairs: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    supplier_terms = suppliers.drop("category").withColumnRenamed(
        "avg_lead_time_days", "lead_time_days"
    )
    return label_sums(pairs, products, supplier_terms)


def project_runout(inventory: DataFrame, horizon_weeks: int = 8) -> DataFrame:
    """Project each current position's stock over ``horizon_weeks``, assuming no deliveries.

    Demand is a recursive four-week moving average: each forecast feeds into the following weeks.
    """
    inventory_with_age = inventory.withColumn(
        "days_ago", F.datediff(latest_week(inventory), "week_start")
    )
    observed_demand = (
        F.max(
            F.when(F.col("days_ago") == weeks_ago * DAYS_PER_WEEK, F.col("units_sold"))
        )
        for weeks_ago in reversed(range(MOVING_AVERAGE_WEEKS))
    )
    positions = get_current_positions(
        inventory_with_age,
        F.array(*observed_demand).cast("array<double>").alias("observed"),
    )

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def append_forecast(demand: Column, _week: Column) -> Column:
        recent_demand = F.slice(demand, -MOVING_AVERAGE_WEEKS, MOVING_AVERAGE_WEEKS)
        return F.array_append(demand, sum_array(recent_demand) / MOVING_AVERAGE_WEEKS)

    horizon = F.sequence(F.lit(1), F.lit(horizon_weeks))
    weeks_ahead = F.col("weeks_ahead")
    projected_stock = F.col("current_stock") - sum_array(
        F.slice("demand", MOVING_AVERAGE_WEEKS + 1, weeks_ahead)
    )
    return (
        positions.withColumn(
            "demand", F.aggregate(horizon, F.col("observed"), append_forecast)
        )
        .withColumn("weeks_ahead", F.explode(horizon))
        .select(
            *STORE_PRODUCT_KEY,
            "weeks_ahead",
            add_weeks("inventory_week_start", weeks_ahead).alias("forecast_date"),
            F.element_at("demand", weeks_ahead + MOVING_AVERAGE_WEEKS).alias(
                "forecast_demand"
            ),
            projected_stock.alias("projected_stock"),
        )
        .withColumn("is_depleted", F.col("projected_stock") <= 0)
    )


def suggest_reorder_points(
    inventory: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute reorder points as average demand over the supplier lead time plus safety stock."""
    positions = _with_supply_terms(
        get_current_positions(inventory), products, suppliers
    )
    lead_time_demand = ceiling_div(
        F.col("recent_demand") * F.col("lead_time_days"),
        MOVING_AVERAGE_WEEKS * DAYS_PER_WEEK,
    )
    return positions.select(
        *STORE_PRODUCT_KEY,
        "current_stock",
        "safety_stock",
        "reorder_point",
        "average_weekly_demand",
        weeks_of_supply().alias("weeks_of_supply"),
        "lead_time_days",
        (F.col("safety_stock") + lead_time_demand).alias("suggested_reorder_point"),
    ).withColumn(
        "reorder_now", F.col("current_stock") <= F.col("suggested_reorder_point")
    )


@dataclass(frozen=True)
class SafetyStockPolicy:
    """Business parameters for sizing safety stock.

    ``weekly_holding_rate`` is the cost of capital and shelf space as a fraction of unit cost. The
    service level (the probability of no stockout in a week) is clamped to the configured bounds.
    """

    weekly_holding_rate: float = 0.005
    min_service_level: float = 0.5
    max_service_level: float = 0.995

    def __post_init__(self) -> None:
        if not 0 < self.min_service_level <= self.max_service_level < 1:
            raise ValueError(
                "service levels must be in order and strictly between 0 and 1"
            )


def optimize_safety_stock(
    inventory: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    policy: SafetyStockPolicy = SafetyStockPolicy(),
) -> DataFrame:
    """Size each pair's safety stock to minimize expected weekly cost, using a newsvendor model.

    Shortage cost is the lost unit margin. Holding cost combines the holding rate and the pair's
    spoilage rate, so perishables get less safety stock. Stock must cover the lead time plus the
    weekly review period. Delivery delay in weeks is modeled as Poisson with mean 1 - reliability,
    so unreliable suppliers require more safety stock. Excess demand is modeled as logistic, which
    is close to normal and gives both the optimum and the expected shortage in closed form.
    """
    pair_stats = _with_supply_terms(
        _aggregate_demand_history(inventory), products, suppliers
    )
    mean = F.col("mean_weekly_demand")
    stddev = F.col("demand_deviation")
    delay_weeks = 1 - clamp(F.nanvl("reliability_score", F.lit(0.0)), 0.0, 1.0)
    coverage_weeks = (
        1 + F.greatest("lead_time_days", F.lit(0)) / DAYS_PER_WEEK + delay_weeks
    )
    variance = coverage_weeks * stddev * stddev + delay_weeks * mean * mean
    unit_cost = F.greatest(F.col("unit_cost").cast("double"), F.lit(0.0))
    pair_stats = pair_stats.withColumns(
        {
            "excess_mean": delay_weeks * mean,
            "excess_scale": F.sqrt(3 * variance) / math.pi,
            "shortage_cost": F.greatest(F.col("unit_price") - unit_cost, F.lit(0.0)),
            "holding_cost": unit_cost
            * (F.col("spoilage_rate") + policy.weekly_holding_rate),
        }
    )

    # An extra unit is worth holding while P(shortage) * margin exceeds its holding cost.
    critical_ratio = F.coalesce(1 - ratio("holding_cost", "shortage_cost"), F.lit(0.0))
    service_level = clamp(
        critical_ratio, policy.min_service_level, policy.max_service_level
    )
    optimal_stock = F.col("excess_mean") + F.col("excess_scale") * F.log(
        service_level / (1 - service_level)
    )
    recommendations = pair_stats.withColumns(
        {
            "service_level": service_level,
            "recommended_safety_stock": F.greatest(F.ceil(optimal_stock), F.lit(0)),
        }
    )
    return recommendations.select(
        *STORE_PRODUCT_KEY,
        "supplier_id",
        "reliability_score",
        "lead_time_days",
        "weeks_observed",
        "mean_weekly_demand",
        "demand_deviation",
        "spoilage_rate",
        "service_level",
        "current_safety_stock",
        "recommended_safety_stock",
        _weekly_cost("current_safety_stock").alias("current_weekly_cost"),
        _weekly_cost("recommended_safety_stock").alias("recommended_weekly_cost"),
    )


def _aggregate_demand_history(inventory: DataFrame) -> DataFrame:
    # Include lost sales: units sold understate demand in the stockout weeks safety stock must cover.
    demand = F.greatest(F.col("units_sold") + F.col("lost_sales_units"), F.lit(0))
    spoilage_rate = F.coalesce(
        ratio(F.sum("spoilage_units"), F.sum("opening_stock")), F.lit(0.0)
    )
    return inventory.groupBy(*STORE_PRODUCT_KEY).agg(
        F.count("*").alias("weeks_observed"),
        F.avg(demand).alias("mean_weekly_demand"),
        # Sample stddev is undefined for a single week; assume Poisson demand and use sqrt(mean).
        F.coalesce(F.stddev_samp(demand), F.sqrt(F.avg(demand))).alias(
            "demand_deviation"
        ),
        clamp(spoilage_rate, 0.0, 1.0).alias("spoilage_rate"),
        latest("safety_stock").alias("current_safety_stock"),
    )


def _weekly_cost(safety_stock_col: str) -> Column:
    """Return expected weekly lost margin plus holding and spoilage cost at this safety stock."""
    shortfall = F.col("excess_mean") - F.col(safety_stock_col)
    scale = F.col("excess_scale")
    tail_term = F.coalesce(
        scale * F.log1p(F.exp(-ratio(F.abs(shortfall), scale))), F.lit(0.0)
    )
    expected_shortage = F.greatest(shortfall, F.lit(0.0)) + tail_term
    return expected_shortage * F.col("shortage_cost") + F.col(safety_stock_col) * F.col(
        "holding_cost"
    )
