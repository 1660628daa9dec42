"""Reconciliation of the KPI tables against each other, the ledger and the sales reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import to_cents, ratio, total
from shelfline.kpis.facts import FactAggregates
from shelfline.kpis.measures import METRICS
from shelfline.kpis.tables import OVERALL, SNAPSHOT
from shelfline.model import INVENTORY, STORE_PRODUCT_KEY, SALES_ORDERS
from shelfline.operators import checks
from shelfline.operators.combine import combine_scalar_rows, union_by_name
from shelfline.operators.coverage import week_gaps
from shelfline.operators.joins import label_sums
from shelfline.operators.rollup import aggregate_sales_by_grain, aggregate_stock
from shelfline.operators.rules import build_foreign_key_rules
from shelfline.reports import sales
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import Tables

# The sales report gives growth as a percentage rounded to two decimal places.
_GROWTH_TOLERANCE = 0.01
_SHARE_TOLERANCE = 1e-9
_SHARE_COLUMNS = {
    "kpi_category": ("synthetic_revenue_share", "units_share"),
    "kpi_region": ("synthetic_revenue_share",),
}
# kpi_supplier is excluded because it omits products with an unknown supplier.
_COMPLETE_BREAKDOWNS = (
    "kpi_monthly",
    "kpi_product",
    "kpi_category",
    "kpi_region",
    "kpi_store",
)


def get_overall_metric(metric: str) -> Column:
    """Return an aggregate that extracts one metric from the typed or formatted overall table."""
    is_metric = F.col("metric") == METRICS[metric].title
    return F.max(F.when(is_metric, F.col("value").cast("decimal(38,8)")))


def get_overall_totals(overall: DataFrame) -> DataFrame:
    """Return the overall table's sales totals and scaled stockout rate as one row of integers."""
    return overall.agg(
        to_cents(get_overall_metric("synthetic_revenue")).alias("revenue_cents"),
        get_overall_metric("synthetic_orders").cast("bigint").alias("orders"),
        get_overall_metric("units_sold").cast("bigint").alias("units"),
        _scale_rate_to_integer(get_overall_metric("stockout_rate")),
    )


def compute_ledger_totals(stock_agg: DataFrame) -> DataFrame:
    """Compute the ledger's units and stockout rate for comparison with ``get_overall_totals``."""
    rate = ratio(F.sum("stockouts"), F.sum("records"))
    return stock_agg.agg(
        total("units_sold").alias("units"), _scale_rate_to_integer(rate)
    )


def _scale_rate_to_integer(rate: Column) -> Column:
    scaled_rate = F.bround(rate.cast("decimal(24,12)"), 8) * 10**8
    return scaled_rate.cast("bigint").alias("stockout_rate_e8")


def build_consistency_checks(
    kpis: Mapping[str, DataFrame], facts: FactAggregates
) -> list[DataFrame]:
    """Build invariant checks: totals match, shares sum to 1 and each pair has one snapshot row."""
    sums = (
        to_cents(total("synthetic_revenue")).alias("revenue_cents"),
        total("synthetic_orders").alias("orders"),
        total("units_sold").alias("units"),
    )
    totals = {name: kpis[name].agg(*sums) for name in _COMPLETE_BREAKDOWNS}
    share_mismatches = (
        kpis[name].agg(
            *(_share_sum_mismatch(share).alias(f"{name}_{share}") for share in columns)
        )
        for name, columns in _SHARE_COLUMNS.items()
    )
    masters = facts.warehouse.stores, facts.warehouse.products
    pairs = label_sums(facts.pair_stock, *masters, how="semi").select(
        *STORE_PRODUCT_KEY
    )
    return [
        checks.expect_equal_totals(totals, get_overall_totals(kpis[OVERALL])),
        checks.expect_all_zero(
            "shares_not_one", combine_scalar_rows(*share_mismatches)
        ),
        checks.same_rows(
            f"{SNAPSHOT}.pairs_not_once",
            kpis[SNAPSHOT].select(*STORE_PRODUCT_KEY),
            pairs,
        ),
    ]


def _share_sum_mismatch(share_col: str) -> Column:
    exceeds_tolerance = F.abs(F.sum(share_col) - 1) > _SHARE_TOLERANCE * F.sum(
        F.abs(share_col)
    )
    return F.zeroifnull(exceeds_tolerance.cast("int"))


def build_source_checks(
    kpis: Mapping[str, DataFrame], facts: FactAggregates, scratch: Scratch
) -> list[DataFrame]:
    """Build checks that reconcile the KPIs with the ledger and the sales reports.

    Expected values are recomputed from the stored fact tables, so the checks catch bugs in the
    shared KPI aggregates as well as bad source data.
    """
    warehouse = facts.warehouse
    fk_rules = build_foreign_key_rules("store", "product")
    sales_agg, stock_agg = scratch.keep_all(
        aggregate_sales_by_grain(warehouse.sales_orders),
        aggregate_stock(warehouse.inventory, "week_start"),
    )
    return [
        checks.expect_no_violations(
            SALES_ORDERS.name, facts.sales, fk_rules, weight="orders"
        ),
        checks.expect_no_violations(
            INVENTORY.name, facts.weekly_stock, fk_rules, weight="records"
        ),
        checks.expect_no_rows("inventory.week_gaps", week_gaps(stock_agg)),
        checks.expect_equal_totals(
            {INVENTORY.name: compute_ledger_totals(stock_agg)},
            get_overall_totals(kpis[OVERALL]),
        ),
        *_build_question_checks(kpis, sales_agg, stock_agg, warehouse),
    ]


def _build_question_checks(
    kpis: Mapping[str, DataFrame],
    sales_agg: DataFrame,
    stock_agg: DataFrame,
    masters: Tables,
) -> list[DataFrame]:
    """Build checks that compare the KPIs with the sales reports.

    ``sales_agg`` has one grouping set each for month, store and product, with the other keys null.
    """

    def reconcile(
        report_name: str, kpi: DataFrame, report: DataFrame, *extra_cols: Column | str
    ) -> DataFrame:
        columns = [*extra_cols, "synthetic_revenue", "units_sold"]
        with_orders = kpi.filter(F.col("synthetic_orders") > 0).select(*columns)
        return checks.same_rows(
            f"{report_name}.differing_rows", with_orders, report.select(*columns)
        )

    monthly_kpis = kpis["kpi_monthly"]
    monthly_report = sales.monthly_growth(
        sales_agg.filter(F.isnotnull("month_start")), stock_agg
    )
    is_complete = F.col("is_complete_month").cast("boolean")
    actual = 100 * F.col("mom_revenue_growth")
    expected = F.col("growth_pct")
    is_mismatch = F.coalesce(
        F.abs(actual - expected) > _GROWTH_TOLERANCE, ~actual.eqNullSafe(expected)
    )
    growth_mismatches = monthly_kpis.join(monthly_report, "month").filter(is_mismatch)

    product_report = sales.rank_products(sales_agg, masters.products)
    segment_report = sales.rank_segments(sales_agg, masters.products, masters.stores)
    segment_kpis = union_by_name(
        kpis[f"kpi_{name}"].withColumns(
            {"dimension": F.lit(name), "member": F.col(name)}
        )
        for name in ("category", "region")
    )
    return [
        reconcile(
            "monthly_sales_growth",
            monthly_kpis,
            monthly_report,
            "month",
            is_complete,
            "synthetic_orders",
        ),
        checks.expect_no_rows(
            "monthly_sales_growth.differing_growth", growth_mismatches
        ),
        reconcile(
            "product_sales_ranking", kpis["kpi_product"], product_report, "product_id"
        ),
        reconcile(
            "segment_sales_ranking", segment_kpis, segment_report, "dimension", "member"
        ),
    ]
