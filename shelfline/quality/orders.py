"""Validation rules and cleaning for raw sales orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.cells import fits_decimal_places, parse_date, parse_number
from shelfline.functions.dates import in_week, is_monday
from shelfline.functions.text import is_blank
from shelfline.model import ORDER_AMOUNT_COLUMNS, ORDERS_RAW, SALES_ORDERS
from shelfline.operators import screening
from shelfline.operators.joins import join_master
from shelfline.operators.rules import (
    any_null,
    any_of,
    count_violations,
    build_foreign_key_rules,
    is_not_true,
)
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import Tables

MAX_DISCOUNT_PCT = 5

_DATE_COLUMNS = ("order_date", "week_start")
_NUMERIC_COLUMNS = ("quantity", *ORDER_AMOUNT_COLUMNS, "synthetic_flag")


def sales_rules(prefix: str = "") -> dict[str, Column]:
    """Build the row-level order rules over typed columns whose names start with ``prefix``."""
    day, week, quantity, catalog, paid, revenue, flag = (
        prefix + n for n in (*_DATE_COLUMNS, *_NUMERIC_COLUMNS)
    )
    # Allow a one-cent tolerance, because discounted prices are rounded to cents.
    min_price = f"{catalog} * (1 - {MAX_DISCOUNT_PCT} * 0.01) - 0.01"
    return {
        "not_positive": F.least(quantity, catalog, paid, revenue) <= 0,
        "bad_flag": F.expr(f"{flag} != 1"),
        "not_monday": ~is_monday(week),
        "outside_week": ~in_week(day, week),
        "discount_range": F.expr(f"{paid} > {catalog} OR {paid} < {min_price}"),
        "revenue_mismatch": F.expr(f"{revenue} != {quantity} * {paid}"),
    }


def examine_orders(rows: DataFrame, masters: Tables) -> DataFrame:
    """Parse deduplicated raw orders and record every rule that each one violates.

    Cross-column rules apply only when their inputs parse successfully, so a malformed value is
    reported only once.
    """
    parsed_dates = {f"read_{name}": parse_date(name) for name in _DATE_COLUMNS}
    parsed_numbers = {f"read_{name}": parse_number(name) for name in _NUMERIC_COLUMNS}
    rows = rows.withColumns(parsed_dates | parsed_numbers)
    rows = join_master(rows, masters.stores, "store")
    rows = join_master(rows, masters.products, "product", "unit_price")

    row_rules = sales_rules("read_")
    rules = {
        "missing_id": is_blank("order_id"),
        "duplicate_id": F.col("contested") & F.isnotnull("order_id"),
        "bad_date": any_null(f"read_{name}" for name in _DATE_COLUMNS),
        "bad_quantity": _not_positive("read_quantity", places=0),
        "bad_amount": any_of(
            _not_positive(f"read_{name}", places=2) for name in ORDER_AMOUNT_COLUMNS
        ),
        "bad_flag": F.expr("read_synthetic_flag IS DISTINCT FROM 1"),
        **build_foreign_key_rules("store", "product"),
        "not_monday": row_rules["not_monday"],
        "outside_week": row_rules["outside_week"],
        "catalog_mismatch": F.expr("read_catalog_unit_price != product_unit_price"),
        "discount_range": row_rules["discount_range"],
        "revenue_mismatch": row_rules["revenue_mismatch"],
    }
    column_mapping = {
        name: f"read_{name}" for name in (*_DATE_COLUMNS, *_NUMERIC_COLUMNS)
    }
    return screening.validate_rows(
        rows, ORDERS_RAW, SALES_ORDERS, column_mapping, rules
    )


def _not_positive(column: str, places: int) -> Column:
    return is_not_true(F.expr(f"{column} > 0") & fits_decimal_places(column, places))


def screen_orders(delivery: Tables, scratch: Scratch) -> DataFrame:
    """Deduplicate the raw orders and validate them against the delivery's master tables."""
    rows = screening.deduplicate_rows(delivery.orders_raw, ORDERS_RAW.key, scratch)
    return examine_orders(rows, delivery)


def clean_orders(delivery: Tables, scratch: Scratch) -> DataFrame:
    """Return the orders that pass every rule, with typed columns."""
    return screening.accepted(screen_orders(delivery, scratch), SALES_ORDERS)


def audit_order_rules(validated: DataFrame) -> DataFrame:
    """Count the deduplicated orders that violate each rule; an order can violate several."""
    return count_violations(validated, screening.get_recorded_rules(validated))
