"""Audits of the stored fact tables: integrity constraints and stock balance consistency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import DAYS_PER_WEEK, is_monday
from shelfline.model import INVENTORY, STORE_PRODUCT_KEY, SALES_ORDERS
from shelfline.operators.combine import union_by_name, with_scalars
from shelfline.operators.coverage import get_week_intervals
from shelfline.operators.joins import join_master
from shelfline.operators.rules import audit_table, build_foreign_key_rules, is_not_true
from shelfline.operators.series import previous_value
from shelfline.quality.orders import sales_rules
from shelfline.quality.reconciliation import has_ledger_record, compute_weekly_balances
from shelfline.sources.tables import Tables


def audit_inventory(warehouse: Tables) -> DataFrame:
    """Count the inventory records that violate each declared constraint."""
    records = join_master(warehouse.inventory, warehouse.stores, "store")
    records = join_master(
        records, warehouse.products, "product", "category", "supplier_id"
    )
    records = join_master(records, warehouse.suppliers, "supplier")

    count_columns = [
        name for name, dtype in INVENTORY.types.items() if dtype == "bigint"
    ]
    receipt_is_consistent = """
        CASE units_received_missing_flag
            WHEN 0 THEN units_received_raw = units_received_clean
            WHEN 1 THEN units_received_raw IS NULL AND units_received_clean IS NULL
        END
    """
    rules = {
        **build_foreign_key_rules("store", "product", "supplier"),
        "not_monday": ~is_monday("week_start"),
        "supplier_mismatch": F.expr("supplier_id != product_supplier_id"),
        "category_mismatch": F.expr("category != product_category"),
        "negative_count": F.least(*count_columns) < 0,
        "bad_flag": F.expr("stockout_flag NOT IN (0, 1)"),
        "receipt_inconsistent": is_not_true(F.expr(receipt_is_consistent)),
    }
    return audit_table(INVENTORY.name, records, rules)


def audit_sales_orders(warehouse: Tables) -> DataFrame:
    """Count the stored orders that violate each sales rule, excluding rules that need inventory."""
    orders = join_master(warehouse.sales_orders, warehouse.stores, "store")
    orders = join_master(orders, warehouse.products, "product", "unit_price")
    rules = {
        **build_foreign_key_rules("store", "product"),
        "catalog_mismatch": F.expr("catalog_unit_price != product_unit_price"),
        **sales_rules(),
    }
    return audit_table(SALES_ORDERS.name, orders, rules)


def audit_facts(warehouse: Tables) -> DataFrame:
    """Audit both fact tables and the foreign key between them, with one row per table and rule."""
    balances = compute_weekly_balances(warehouse.sales_orders, warehouse.inventory)
    orphan_audit = audit_table(
        SALES_ORDERS.name, balances, {"no_record": ~has_ledger_record()}, "order_count"
    )
    return union_by_name(
        [audit_inventory(warehouse), audit_sales_orders(warehouse), orphan_audit]
    )


def audit_stock_balance(inventory: DataFrame) -> DataFrame:
    """Count the records that satisfy each stock balance equation, to show how receipts are booked.

    Rule A adds the receipt to the opening stock; rule B assumes it is already included. A transition
    compares a record's opening stock with the previous closing stock for that store and product.
    """
    records = inventory.withColumns(
        {
            "receipt": F.col("units_received_raw"),
            "left_over": F.expr("opening_stock - spoilage_units - units_sold"),
            "arrived": F.col("opening_stock") - previous_value("closing_stock"),
            "step_days": F.datediff("week_start", previous_value("week_start")),
        }
    )
    return _count_cases(
        records,
        rule_a_known_match="left_over + receipt = closing_stock",
        rule_a_known_rows="receipt IS NOT NULL",
        rule_b_match="left_over = closing_stock",
        transition_rows="step_days IS NOT NULL",
        transition_seven_day_gaps="step_days = 7",
        transition_known_receipts="step_days IS NOT NULL AND receipt IS NOT NULL",
        transition_known_match="arrived = receipt",
        transition_missing_receipts="step_days IS NOT NULL AND receipt IS NULL",
        transition_missing_positive_difference="receipt IS NULL AND arrived > 0",
        transition_missing_zero_difference="receipt IS NULL AND arrived = 0",
        first_rows_missing_receipts="step_days IS NULL AND receipt IS NULL",
    )


def build_stockout_flag_matrix(inventory: DataFrame) -> DataFrame:
    """Count the records by whether stock ran out and whether the store reported a stockout."""
    return _count_cases(
        inventory,
        zero_stock_flag_one="closing_stock = 0 AND stockout_flag = 1",
        zero_stock_flag_zero="closing_stock = 0 AND stockout_flag != 1",
        positive_stock_flag_one="closing_stock != 0 AND stockout_flag = 1",
        positive_stock_flag_zero="closing_stock != 0 AND stockout_flag != 1",
    )


def _count_cases(df: DataFrame, **conditions: str) -> DataFrame:
    return df.selectExpr(
        *(f"count_if({expr}) AS {name}" for name, expr in conditions.items())
    )


def _with_step_days(inventory: DataFrame) -> DataFrame:
    records = inventory.withColumn("previous_week_start", previous_value("week_start"))
    return records.withColumn(
        "step_days", F.datediff("week_start", "previous_week_start")
    )


def find_week_gaps(inventory: DataFrame) -> DataFrame:
    """Return the records not exactly seven days after the previous one for that store and product."""
    gaps = _with_step_days(inventory).filter(F.col("step_days") != DAYS_PER_WEEK)
    return gaps.select(
        *STORE_PRODUCT_KEY, "previous_week_start", "week_start", "step_days"
    )


def compute_series_coverage(inventory: DataFrame) -> DataFrame:
    """Count the present and missing weeks per store-product pair and flag complete series."""
    calendar = get_week_intervals(inventory).agg(
        F.count("*").alias("calendar_weeks"),
        (F.count_if(F.col("step_days") != DAYS_PER_WEEK) == 0).alias(
            "calendar_is_continuous"
        ),
    )
    series_stats = (
        _with_step_days(inventory)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").alias("weeks_present"),
            F.count_if(F.col("step_days") != DAYS_PER_WEEK).alias("irregular_steps"),
            F.max("step_days").alias("longest_step_days"),
        )
    )
    weeks_missing = F.col("calendar_weeks") - F.col("weeks_present")
    return with_scalars(series_stats, calendar).select(
        *STORE_PRODUCT_KEY,
        "first_week",
        "last_week",
        "weeks_present",
        weeks_missing.alias("weeks_missing"),
        "irregular_steps",
        "longest_step_days",
        "calendar_is_continuous",
        (F.col("calendar_is_continuous") & (weeks_missing == 0)).alias("is_complete"),
    )
