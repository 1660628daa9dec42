"""The seven KPI tables and the latest stock snapshot."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import month_label
from shelfline.kpis.facts import LATEST_FIELDS, KnownFacts
from shelfline.kpis.measures import METRICS, Metric, get_metric_columns
from shelfline.operators.combine import combine_scalar_rows
from shelfline.operators.coverage import get_covered_months
from shelfline.operators.ranking import with_ranks
from shelfline.operators.rollup import SALES_MEASURES, roll_up, build_sum_exprs
from shelfline.reports.suppliers import with_product_count
from shelfline.sources.csv_files import format_fixed_point

_LOST_SALES_COLUMNS = ("lost_sales_units", "lost_sales_value")
_SPOILAGE_COLUMNS = ("spoilage_units", "spoilage_cost")
_STOCK_HEALTH_METRICS = (
    "lost_sales_units",
    "estimated_lost_sales_value",
    "spoilage_units",
    "estimated_spoilage_cost",
    "approx_inventory_turnover",
)
_OVERALL_METRICS = (
    "synthetic_revenue",
    "synthetic_orders",
    "units_sold",
    "synthetic_aov_proxy",
    "average_selling_price",
    "stockout_rate",
    "fill_rate",
    *_STOCK_HEALTH_METRICS,
)


def _aggregate_weekly_stock(facts: KnownFacts, *keys: str) -> DataFrame:
    sum_cols = (
        "records",
        "stockouts",
        *_LOST_SALES_COLUMNS,
        *_SPOILAGE_COLUMNS,
        "cogs",
        "stock_value",
    )
    return facts.weekly_stock.groupBy(*keys).agg(
        *build_sum_exprs(facts.weekly_stock, sum_cols),
        F.count_distinct("week_start").alias("weeks"),
    )


def _aggregate_pair_stock(facts: KnownFacts, key: str) -> DataFrame:
    sum_cols = (
        "records",
        "stockouts",
        *_LOST_SALES_COLUMNS,
        "closing_stock",
        "inventory_value",
    )
    return roll_up(facts.pair_stock, [key], sum_cols)


def _join_member_totals(
    members: DataFrame, key: str, sales: DataFrame, stock: DataFrame
) -> DataFrame:
    """Left-join totals to each member. Missing sales and losses become 0; stock stays null."""
    joined = members.join(roll_up(sales, [key], SALES_MEASURES), key, "left").join(
        stock, key, "left"
    )
    fill_cols = [
        name
        for name in (*SALES_MEASURES, *_LOST_SALES_COLUMNS, *_SPOILAGE_COLUMNS)
        if name in joined.columns
    ]
    return joined.fillna(0, fill_cols)


def _build_overall(
    facts: KnownFacts, value_fn: Callable[[Metric], Column]
) -> DataFrame:
    rows = (
        F.struct(
            F.lit(metric.title).alias("metric"),
            value_fn(metric).alias("value"),
            F.lit(metric.unit).alias("unit"),
            F.lit(metric.source).alias("source"),
            F.lit(metric.caveat).alias("caveat"),
        )
        for metric in map(METRICS.get, _OVERALL_METRICS)
    )
    totals = combine_scalar_rows(
        roll_up(facts.sales, [], SALES_MEASURES), _aggregate_weekly_stock(facts)
    )
    return totals.select(F.inline(F.array(*rows)))


def overall(facts: KnownFacts) -> DataFrame:
    """Return the twelve chain-wide metrics, one per row."""
    return _build_overall(facts, lambda metric: metric.expression().cast("double"))


def format_overall(facts: KnownFacts) -> DataFrame:
    """Return ``overall`` with values formatted by unit, so large amounts keep cent precision."""

    def format_value(metric: Metric) -> Column:
        return format_fixed_point(
            metric.expression().cast("decimal(38,12)"), metric.places
        )

    return _build_overall(facts, format_value)


def monthly(facts: KnownFacts, weeks: DataFrame | None = None) -> DataFrame:
    """Return sales per order month, with growth only between consecutive complete months.

    Pass the recorded ``weeks``, if already available, to avoid an extra scan.
    """
    recorded_weeks = facts.weekly_stock if weeks is None else weeks
    complete_months = get_covered_months(recorded_weeks).withColumn(
        "complete", F.lit(True)
    )
    months = (
        roll_up(facts.sales, ["month_start"], SALES_MEASURES)
        .join(complete_months, "month_start", "left")
        .fillna({"complete": False})
    )
    months = months.withColumn(
        "before", F.lag(F.struct("*")).over(Window.orderBy("month_start"))
    )
    is_consecutive = F.add_months("before.month_start", 1) == F.col("month_start")
    comparable_month = F.when(
        is_consecutive & F.col("complete") & F.col("before.complete"), F.col("before")
    )
    return months.withColumn("comparable_month", comparable_month).select(
        month_label("month_start").alias("month"),
        *get_metric_columns(
            "is_complete_month", "synthetic_revenue", "synthetic_orders", "units_sold"
        ),
        *get_metric_columns("synthetic_aov_proxy", "average_selling_price"),
        *get_metric_columns("mom_revenue_growth", "mom_units_growth"),
    )


def by_product(facts: KnownFacts) -> DataFrame:
    """Return sales, stock health and ranks for each catalog product."""
    products = facts.warehouse.products
    stock = _aggregate_weekly_stock(facts, "product_id")
    ranks = {"revenue_rank": -F.col("revenue"), "units_rank": -F.col("units_sold")}
    totals = _join_member_totals(products, "product_id", facts.sales, stock)
    return with_ranks(totals, products, **ranks).select(
        "product_id",
        "product_name",
        "category",
        "supplier_id",
        *get_metric_columns(
            "synthetic_revenue",
            "units_sold",
            "synthetic_orders",
            "average_selling_price",
        ),
        *get_metric_columns(
            "stockout_rate", *_STOCK_HEALTH_METRICS, "revenue_rank", "units_rank"
        ),
    )


def by_category(facts: KnownFacts) -> DataFrame:
    """Return sales, shares and stock health for each category in the catalog."""
    categories = facts.warehouse.products.select("category").distinct()
    stock = _aggregate_weekly_stock(facts, "category")
    return _join_member_totals(categories, "category", facts.sales, stock).select(
        "category",
        *get_metric_columns(
            "synthetic_revenue", "synthetic_revenue_share", "units_sold", "units_share"
        ),
        *get_metric_columns(
            "synthetic_orders",
            "average_selling_price",
            "stockout_rate",
            *_STOCK_HEALTH_METRICS,
        ),
    )


def by_region(facts: KnownFacts) -> DataFrame:
    """Return sales, stockouts, losses and stock on hand for each region."""
    regions = facts.warehouse.stores.select("region").distinct()
    return _join_member_totals(
        regions, "region", facts.sales, _aggregate_pair_stock(facts, "region")
    ).select(
        "region",
        *get_metric_columns(
            "synthetic_revenue",
            "synthetic_revenue_share",
            "units_sold",
            "synthetic_orders",
        ),
        *get_metric_columns("synthetic_aov_proxy", "average_selling_price"),
        *get_metric_columns(
            "stockout_rate", "lost_sales_units", "estimated_lost_sales_value"
        ),
        *get_metric_columns("latest_inventory_units", "latest_inventory_value"),
    )


def by_store(facts: KnownFacts) -> DataFrame:
    """Return sales, stockouts and stock on hand for each store."""
    stores = facts.warehouse.stores
    stock = _aggregate_pair_stock(facts, "store_id")
    return _join_member_totals(stores, "store_id", facts.store_sales, stock).select(
        *stores.columns,
        *get_metric_columns(
            "synthetic_revenue", "units_sold", "synthetic_orders", "synthetic_aov_proxy"
        ),
        *get_metric_columns(
            "stockout_rate", "latest_inventory_units", "latest_inventory_value"
        ),
    )


def by_supplier(facts: KnownFacts) -> DataFrame:
    """Return sales, stockouts and losses for each supplier's current products."""
    suppliers = with_product_count(facts.warehouse.suppliers, facts.warehouse.products)
    stock = _aggregate_weekly_stock(facts, "supplier_id")
    return _join_member_totals(suppliers, "supplier_id", facts.sales, stock).select(
        "supplier_id",
        "supplier_name",
        *get_metric_columns("product_count", "avg_lead_time_days", "reliability_score"),
        *get_metric_columns("synthetic_revenue", "units_sold"),
        *get_metric_columns(
            "stockout_rate", "lost_sales_units", "estimated_lost_sales_value"
        ),
    )


def snapshot(facts: KnownFacts) -> DataFrame:
    """Return the latest store-product records, however old, with attributes and value at cost."""
    return facts.pair_stock.select(
        "store_id",
        "store_name",
        "region",
        "product_id",
        "product_name",
        "category",
        "supplier_id",
        "week_start",
        *LATEST_FIELDS,
        "inventory_value",
    )


OVERALL = "kpi_overall"
SNAPSHOT = "latest_inventory_snapshot"

BREAKDOWNS = {
    "kpi_monthly": monthly,
    "kpi_product": by_product,
    "kpi_category": by_category,
    "kpi_region": by_region,
    "kpi_store": by_store,
    "kpi_supplier": by_supplier,
}
ALL_TABLES = {OVERALL: overall, **BREAKDOWNS, SNAPSHOT: snapshot}
