"""The 18 standard business questions, each defined as a view over a report."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import total
from shelfline.model import RECORD_KEY
from shelfline.operators.rollup import aggregate_sales_by_grain
from shelfline.reports import sales, stock, suppliers
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import Tables


@dataclass(frozen=True)
class Question:
    """A question answered by filtering ``report`` on ``rows`` and selecting ``columns``."""

    subject: str
    report: str
    columns: tuple[str, ...] = ("*",)
    rows: str = "true"
    may_be_empty: bool = False

    def answer(self, reports: Mapping[str, DataFrame]) -> DataFrame:
        return reports[self.report].filter(self.rows).select(*self.columns)

    def measure(self, answer: DataFrame) -> DataFrame:
        """Return one row with the answer's row count, total units (if any) and pass/fail flag."""
        units = next(
            (total(name) for name in _UNIT_COLUMNS if name in answer.columns),
            F.lit(None),
        )
        return answer.agg(
            F.count("*").alias("answer_rows"),
            units.cast("bigint").alias("units"),
            ((F.count("*") > 0) | self.may_be_empty).alias("passed"),
        )


_UNIT_COLUMNS = ("units_sold", "closing_stock", "latest_units")
_STOCK_COLUMNS = (*RECORD_KEY, "closing_stock")
_SUPPLIER_COLUMNS = ("supplier_id", "supplier_name")
_GROWTH_COLUMNS = ("month", "synthetic_revenue", "is_complete_month", "growth_pct")
_STOCKOUT_COLUMNS = (*_SUPPLIER_COLUMNS, "inventory_rows", "stockout_rate_pct")


def _build_shortfall_question(threshold_col: str) -> Question:
    """Build a below-threshold question, the only kind for which an empty result is valid."""
    flag_col = f"below_{threshold_col}"
    return Question(
        flag_col,
        "shortfalls",
        (*_STOCK_COLUMNS, threshold_col),
        rows=flag_col,
        may_be_empty=True,
    )


QUESTIONS = {
    "Q01": Question("monthly_revenue", "months", ("month", "synthetic_revenue")),
    "Q02": Question("monthly_orders", "months", ("month", "synthetic_orders")),
    "Q03": Question("monthly_units", "months", ("month", "units_sold")),
    "Q04": Question("product_ranking", "products"),
    "Q05": Question("category_ranking", "categories"),
    "Q06": Question("region_ranking", "regions"),
    "Q07": Question("monthly_growth", "months", _GROWTH_COLUMNS),
    "Q08": Question("latest_stock", "latest", _STOCK_COLUMNS),
    "Q09": Question("stockout_rate", "stockouts"),
    "Q10": _build_shortfall_question("reorder_point"),
    "Q11": _build_shortfall_question("safety_stock"),
    "Q12": Question("stock_by_region", "on_hand", rows="dimension = 'region'"),
    "Q13": Question("stock_by_category", "on_hand", rows="dimension = 'category'"),
    "Q14": Question("monthly_ledger", "trend"),
    "Q15": Question(
        "supplier_products", "suppliers", (*_SUPPLIER_COLUMNS, "product_count")
    ),
    "Q16": Question(
        "supplier_lead_times", "suppliers", (*_SUPPLIER_COLUMNS, "avg_lead_time_days")
    ),
    "Q17": Question(
        "supplier_reliability", "suppliers", (*_SUPPLIER_COLUMNS, "reliability_score")
    ),
    "Q18": Question(
        "supplier_stockouts", "suppliers", _STOCKOUT_COLUMNS, rows="inventory_rows > 0"
    ),
}


def answer_all(tables: Tables, scratch: Scratch) -> dict[str, DataFrame]:
    """Return the answer to each question, keyed by question ID.

    Sales orders are scanned once and store-product pairs are shuffled once.
    """
    inventory = tables.inventory
    stores = tables.stores
    products = tables.products
    sales_totals, latest_stock, scorecard = scratch.keep_all(
        aggregate_sales_by_grain(tables.sales_orders),
        stock.get_latest_stock_levels(inventory),
        suppliers.scorecard(tables.suppliers, products, inventory),
    )
    monthly_sales, on_hand = scratch.keep_all(
        sales.monthly_growth(sales_totals.filter("month_start IS NOT NULL"), inventory),
        stock.on_hand_by_segment(latest_stock, stores, products),
    )
    reports = {
        "months": monthly_sales,
        "products": sales.rank_products(sales_totals, products),
        "categories": sales.rank_segment(sales_totals, products, "category"),
        "regions": sales.rank_segment(sales_totals, stores, "region"),
        "latest": latest_stock,
        "stockouts": stock.overall_stockouts(inventory),
        "shortfalls": stock.shortfalls(latest_stock),
        "on_hand": on_hand,
        "trend": stock.monthly_trend(inventory),
        "suppliers": scorecard,
    }
    return {
        question_id: question.answer(reports)
        for question_id, question in QUESTIONS.items()
    }
