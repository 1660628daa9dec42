"""KPI definitions: each metric's formula over aggregated facts and its metric dictionary entry."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.numbers import ratio
from shelfline.operators.ranking import share
from shelfline.session import literal_frame
from shelfline.sources.csv_files import MONEY_PLACES, RATE_PLACES


@dataclass(frozen=True)
class Metric:
    """A KPI. ``formula`` names an aggregate column or builds an expression over such columns."""

    title: str
    unit: str
    formula: str | Callable[[], Column]
    source: str
    definition: str
    caveat: str

    def expression(self) -> Column:
        return F.col(self.formula) if isinstance(self.formula, str) else self.formula()

    @property
    def places(self) -> int:
        """The number of decimal places used to format the metric."""
        if self.unit.startswith("currency"):
            return MONEY_PLACES
        return RATE_PLACES if self.unit in ("proportion", "ratio") else 0


def _growth_rate(value_col: str) -> Column:
    previous = F.col("comparable_month")[value_col]
    return ratio(F.col(value_col) - previous, previous)


METRICS = {
    "synthetic_revenue": Metric(
        "Synthetic Revenue",
        "currency",
        "revenue",
        source="sales_orders",
        definition="Sum of the orders' revenue.",
        caveat="The orders are demonstration data, not till receipts.",
    ),
    "synthetic_orders": Metric(
        "Synthetic Orders",
        "orders",
        "orders",
        source="sales_orders",
        definition="Number of orders.",
        caveat="An order holds one product, so this is not a count of shopping trips.",
    ),
    "units_sold": Metric(
        "Units Sold",
        "units",
        "units_sold",
        source="sales_orders",
        definition="Sum of the orders' quantity.",
        caveat="Differs from the ledger's units where orders are absent or miscounted.",
    ),
    "synthetic_aov_proxy": Metric(
        "Synthetic AOV Proxy",
        "currency/order",
        lambda: ratio("revenue", "orders"),
        source="sales_orders",
        definition="Revenue divided by orders.",
        caveat="Understates a basket's value, as an order holds one product.",
    ),
    "average_selling_price": Metric(
        "Synthetic Average Selling Price",
        "currency/unit",
        lambda: ratio("revenue", "units_sold"),
        source="sales_orders",
        definition="Revenue divided by units sold.",
        caveat="Moves with the product mix as well as with discounts.",
    ),
    "stockout_rate": Metric(
        "Stockout Rate",
        "proportion",
        lambda: ratio("stockouts", "records"),
        source="inventory",
        definition="Weekly records with a reported stockout, divided by all records.",
        caveat="Follows the stores' own flag, not the closing stock.",
    ),
    "fill_rate": Metric(
        "Record-Based Fill Rate Proxy",
        "proportion",
        lambda: 1 - ratio("stockouts", "records"),
        source="inventory",
        definition="One minus the stockout rate.",
        caveat="Counts weeks without a stockout, not demand that was served.",
    ),
    "lost_sales_units": Metric(
        "Lost Sales Units",
        "units",
        "lost_sales_units",
        source="inventory",
        definition="Sum of the demand that went unserved.",
        caveat="Estimated by the stores; nobody observes it.",
    ),
    "estimated_lost_sales_value": Metric(
        "Estimated Lost Sales Value",
        "currency",
        "lost_sales_value",
        source="inventory, products",
        definition="Lost units at the catalog price.",
        caveat="Uses today's price, without discounts.",
    ),
    "spoilage_units": Metric(
        "Spoilage Units",
        "units",
        "spoilage_units",
        source="inventory",
        definition="Sum of the units written off as spoiled.",
        caveat="Leaves out shrinkage found by recounts.",
    ),
    "estimated_spoilage_cost": Metric(
        "Estimated Spoilage Cost",
        "currency",
        "spoilage_cost",
        source="inventory, products",
        definition="Spoiled units at unit cost.",
        caveat="Uses today's cost.",
    ),
    "estimated_cogs": Metric(
        "Estimated COGS",
        "currency",
        "cogs",
        source="inventory, products",
        definition="The ledger's units sold at unit cost.",
        caveat="Uses today's cost, so it will not match the accounts.",
    ),
    "approx_inventory_turnover": Metric(
        "Approx Inventory Turnover",
        "ratio",
        lambda: ratio("cogs", ratio("stock_value", "weeks")),
        source="inventory, products",
        definition="Estimated COGS divided by the mean weekly value of closing stock.",
        caveat="Covers the recorded weeks and is not scaled to a year.",
    ),
    "synthetic_revenue_share": Metric(
        "Synthetic Revenue Share",
        "proportion",
        lambda: share("revenue"),
        source="sales_orders",
        definition="A row's revenue divided by that of all rows.",
        caveat="Includes incomplete months.",
    ),
    "units_share": Metric(
        "Units Share",
        "proportion",
        lambda: share("units_sold"),
        source="sales_orders",
        definition="A row's units sold divided by those of all rows.",
        caveat="Includes incomplete months.",
    ),
    "is_complete_month": Metric(
        "Complete Month Flag",
        "flag",
        "complete",
        source="inventory",
        definition="Every day of the month lies in a recorded week.",
        caveat="One store's record is enough to cover a week.",
    ),
    "mom_revenue_growth": Metric(
        "Revenue MoM Growth",
        "proportion",
        lambda: _growth_rate("revenue"),
        source="sales_orders, inventory",
        definition="Change in revenue relative to the calendar month before.",
        caveat="Empty unless both months are complete.",
    ),
    "mom_units_growth": Metric(
        "Units MoM Growth",
        "proportion",
        lambda: _growth_rate("units_sold"),
        source="sales_orders, inventory",
        definition="Change in units sold relative to the calendar month before.",
        caveat="Empty unless both months are complete.",
    ),
    "latest_inventory_units": Metric(
        "Latest Inventory Units",
        "units",
        "closing_stock",
        source="inventory",
        definition="Sum of each pair's last recorded closing stock.",
        caveat="A pair that stopped reporting keeps its old figure.",
    ),
    "latest_inventory_value": Metric(
        "Latest Inventory Value",
        "currency",
        "inventory_value",
        source="inventory, products",
        definition="Latest inventory units at unit cost.",
        caveat="Uses today's cost.",
    ),
    "product_count": Metric(
        "Supplier Product Count",
        "products",
        "product_count",
        source="products",
        definition="Catalog products that name the supplier.",
        caveat="Counts unsold products too.",
    ),
    "avg_lead_time_days": Metric(
        "Supplier Lead Time",
        "days",
        "avg_lead_time_days",
        source="suppliers",
        definition="Lead time as the supplier master states it.",
        caveat="Not measured from deliveries.",
    ),
    "reliability_score": Metric(
        "Supplier Reliability Score",
        "score",
        "reliability_score",
        source="suppliers",
        definition="Reliability from 0 to 1, as the supplier master states it.",
        caveat="Not measured from deliveries.",
    ),
    "revenue_rank": Metric(
        "Revenue Rank",
        "rank",
        "revenue_rank",
        source="sales_orders",
        definition="One plus the number of products with more revenue.",
        caveat="Ties share a rank.",
    ),
    "units_rank": Metric(
        "Units Rank",
        "rank",
        "units_rank",
        source="sales_orders",
        definition="One plus the number of products with more units sold.",
        caveat="Ties share a rank.",
    ),
}


def get_metric_columns(*names: str) -> list[Column]:
    """Return an aliased column expression for each named metric."""
    return [METRICS[name].expression().alias(name) for name in names]


def dictionary(spark: SparkSession) -> DataFrame:
    """Build the metric dictionary that is published with the KPI tables."""
    rows = [
        (
            name,
            metric.title,
            metric.unit,
            metric.source,
            metric.definition,
            metric.caveat,
        )
        for name, metric in METRICS.items()
    ]
    columns = ("column_name", "metric", "unit", "source", "definition", "caveat")
    return literal_frame(spark, rows, ", ".join(f"{name} string" for name in columns))
