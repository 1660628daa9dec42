"""Insights and chart data for the management summary, derived from the KPI tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.kpis.facts import KnownFacts
from shelfline.operators.combine import combine_scalar_rows, union_by_name
from shelfline.operators.ranking import top_member, get_top_n

_MAX_CHART_PRODUCTS = 10


def summarize_analysis_scope(facts: KnownFacts, monthly: DataFrame) -> DataFrame:
    """Return one row with the dates, weeks and months that the KPIs cover."""

    def concat_months(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, F.col("month")))), ","
        )

    return combine_scalar_rows(
        facts.sales.agg(
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        ),
        facts.weekly_stock.agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count_distinct("week_start").alias("recorded_weeks"),
        ),
        monthly.agg(
            concat_months(F.col("is_complete_month")).alias("complete_months"),
            concat_months(~F.col("is_complete_month")).alias("partial_months"),
        ),
    )


def select_insights(kpis: Mapping[str, DataFrame]) -> DataFrame:
    """Return the top-ranked ``member`` and ``value`` for each ``insight`` that has candidates."""
    revenue = F.col("synthetic_revenue")
    growth = F.col("mom_revenue_growth")
    stockout_rate = F.col("stockout_rate")
    complete_month_revenue = F.when(F.col("is_complete_month"), revenue)
    exprs_by_table = {
        "kpi_product": {
            "top_product_revenue": top_member("product_id", revenue),
            "top_product_units": top_member("product_id", F.col("units_sold")),
            "top_product_lost_units": top_member(
                "product_id", F.col("lost_sales_units")
            ),
            "top_product_stockout_rate": top_member("product_id", stockout_rate),
        },
        "kpi_category": {"top_category_revenue": top_member("category", revenue)},
        "kpi_region": {"top_region_revenue": top_member("region", revenue)},
        "kpi_store": {"top_store_revenue": top_member("store_id", revenue)},
        "kpi_supplier": {
            "top_supplier_stockout_rate": top_member("supplier_id", stockout_rate)
        },
        "kpi_monthly": {
            "best_month": top_member("month", complete_month_revenue),
            "worst_month": top_member("month", complete_month_revenue, lowest=True),
            "biggest_gain": top_member("month", growth),
            "biggest_drop": top_member("month", growth, lowest=True),
        },
    }
    top_members = union_by_name(
        _select_top_members(kpis[table], exprs)
        for table, exprs in exprs_by_table.items()
    )
    return top_members.filter(F.col("member").isNotNull())


def _select_top_members(
    df: DataFrame, insight_exprs: Mapping[str, Column]
) -> DataFrame:
    rows = (
        F.struct(
            F.lit(insight).alias("insight"),
            expr["member"].alias("member"),
            expr["value"].cast("double").alias("value"),
        )
        for insight, expr in insight_exprs.items()
    )
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def build_chart_series(kpis: Mapping[str, DataFrame]) -> DataFrame:
    """Return the summary's chart points with their plot order. Trends exclude incomplete months."""
    months = kpis["kpi_monthly"].filter("is_complete_month")

    def select_points(df: DataFrame, label_col: str, value_col: str) -> DataFrame:
        return df.select(
            F.col(label_col).alias("label"),
            F.col(value_col).cast("double").alias("value"),
        )

    def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
        return df.select(
            F.row_number().over(Window.orderBy(*order_by)).alias("list_position"), "*"
        )

    by_value_desc = (F.desc("value"), "label")
    products = select_points(kpis["kpi_product"], "product_name", "synthetic_revenue")
    charts = {
        "monthly_revenue": with_position(
            select_points(months, "month", "synthetic_revenue"), "label"
        ),
        "monthly_units": with_position(
            select_points(months, "month", "units_sold"), "label"
        ),
        "top_product_revenue": get_top_n(products, _MAX_CHART_PRODUCTS, *by_value_desc),
    }
    for chart, segment, value_col in (
        ("category_revenue_share", "category", "synthetic_revenue_share"),
        ("region_revenue", "region", "synthetic_revenue"),
        ("category_stockout_rate", "category", "stockout_rate"),
        ("category_turnover", "category", "approx_inventory_turnover"),
    ):
        charts[chart] = with_position(
            select_points(kpis[f"kpi_{segment}"], segment, value_col), *by_value_desc
        )
    return union_by_name(
        df.select(F.lit(chart).alias("chart"), "*") for chart, df in charts.items()
    )
