"""Reconcile KPI values with the results of the business questions.

The KPIs include only stores and products in the master tables, while most questions include all
facts. A mismatch therefore indicates unknown IDs, a bug on either side, or a modified table.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.kpis.measures import METRICS
from shelfline.kpis.tables import OVERALL
from shelfline.operators.combine import union_by_name
from shelfline.operators.rollup import aggregate_sales_by_grain
from shelfline.reports import sales, stock
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import Tables

COMPARED_TABLES = (OVERALL, "kpi_monthly", "kpi_product", "kpi_category", "kpi_region")
AGREES = "agrees"

# Maximum difference, in percentage points, that rounding on either side can cause.
_TOLERANCES = {"growth_pct": Decimal("0.01"), "stockout_rate_pct": Decimal("0.0051")}
_JOIN_KEY = ["dimension", "member", "measure"]


def reconcile_with_questions(
    kpis: Mapping[str, DataFrame], warehouse: Tables, scratch: Scratch
) -> DataFrame:
    """Return one row per dimension, member and measure, with both values and a ``verdict``.

    ``kpis`` must contain the ``COMPARED_TABLES``. Question results are computed from the warehouse
    facts and share no aggregates with the KPIs. Two null values count as a match.
    """
    kpi_metrics = _get_kpi_metrics(kpis).withColumnRenamed("figure", "kpi")
    question_metrics = _get_question_metrics(warehouse, scratch).withColumnRenamed(
        "figure", "question"
    )
    kpi, question = F.col("kpi"), F.col("question")
    tolerances = (
        F.when(F.col("measure") == name, F.lit(tol))
        for name, tol in _TOLERANCES.items()
    )
    within_tolerance = F.abs(kpi["exact"] - question["exact"]) <= F.coalesce(
        *tolerances, F.lit(0)
    )
    verdict = (
        F.when(question.isNull(), "only_kpi")
        .when(kpi.isNull(), "only_question")
        .when(
            within_tolerance | (kpi["value"].isNull() & question["value"].isNull()),
            AGREES,
        )
        .otherwise("differs")
    )
    return kpi_metrics.join(question_metrics, _JOIN_KEY, "full").select(
        *_JOIN_KEY,
        kpi["value"].alias("kpi_value"),
        question["value"].alias("question_value"),
        verdict.alias("verdict"),
    )


def _get_kpi_metrics(kpis: Mapping[str, DataFrame]) -> DataFrame:
    # Cast to decimal first so that floating-point error does not affect half-even rounding.
    growth = F.bround(F.col("mom_revenue_growth").cast("decimal(34,12)"), 4) * 100
    stockout_rate = kpis[OVERALL].filter(
        F.col("metric") == METRICS["stockout_rate"].title
    )
    return _union_metrics(
        months=kpis["kpi_monthly"].withColumn("growth_pct", growth),
        products=kpis["kpi_product"],
        categories=kpis["kpi_category"].withColumnRenamed("category", "member"),
        regions=kpis["kpi_region"].withColumnRenamed("region", "member"),
        overall=stockout_rate.withColumn(
            "stockout_rate_pct", 100 * F.col("value").cast("double")
        ),
    )


def _get_question_metrics(warehouse: Tables, scratch: Scratch) -> DataFrame:
    sales_df = scratch.keep(aggregate_sales_by_grain(warehouse.sales_orders))
    inventory = warehouse.inventory
    return _union_metrics(
        months=sales.monthly_growth(
            sales_df.filter("month_start IS NOT NULL"), inventory
        ),
        products=sales.rank_products(sales_df, warehouse.products),
        categories=sales.rank_segment(sales_df, warehouse.products, "category"),
        regions=sales.rank_segment(sales_df, warehouse.stores, "region"),
        overall=stock.overall_stockouts(inventory).filter("inventory_rows > 0"),
    )


def _union_metrics(
    months: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    regions: DataFrame,
    overall: DataFrame,
) -> DataFrame:
    sales_metrics = {
        "revenue_cents": F.col("synthetic_revenue") * 100,
        "units_sold": F.col("units_sold"),
    }
    monthly_metrics = sales_metrics | {
        "synthetic_orders": F.col("synthetic_orders"),
        "is_complete_month": F.col("is_complete_month").cast("int"),
        "growth_pct": F.col("growth_pct"),
    }
    stockout_metrics = {"stockout_rate_pct": F.col("stockout_rate_pct")}
    return union_by_name(
        [
            _unpivot_metrics(months, "month", F.col("month"), monthly_metrics),
            _unpivot_metrics(products, "product", F.col("product_id"), sales_metrics),
            _unpivot_metrics(categories, "category", F.col("member"), sales_metrics),
            _unpivot_metrics(regions, "region", F.col("member"), sales_metrics),
            _unpivot_metrics(overall, "overall", F.lit("all"), stockout_metrics),
        ]
    )


def _unpivot_metrics(
    df: DataFrame, dimension: str, member: Column, metrics: Mapping[str, Column]
) -> DataFrame:
    """Unpivot to ``figure`` structs: a display ``value`` and a cent-accurate ``exact`` decimal."""

    def build_entry(name: str, expr: Column) -> Column:
        value = expr.cast("double")
        exact = expr.try_cast("decimal(38,10)")
        value_struct = F.struct(value.alias("value"), exact.alias("exact"))
        return F.struct(F.lit(name).alias("measure"), value_struct.alias("figure"))

    entries = F.inline(
        F.array(*(build_entry(name, expr) for name, expr in metrics.items()))
    )
    return df.select(
        F.lit(dimension).alias("dimension"), member.alias("member"), entries
    )
