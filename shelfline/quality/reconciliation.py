"""Reconcile orders against the weekly ledger.

Both sides are projected to *entries*, unioned and summed per store, product and week into
*balances*. This takes one shuffle and no join, and balances can be updated incrementally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import in_week
from shelfline.functions.numbers import to_cents, total
from shelfline.model import RECORD_KEY
from shelfline.operators.checks import expect_all_zero
from shelfline.operators.combine import combine_scalar_rows, union_by_name
from shelfline.operators.joins import join_lookups
from shelfline.operators.rollup import roll_up
from shelfline.sources.scratch import Scratch

BALANCE_MEASURES = (
    "records",
    "ledger_units",
    "order_count",
    "ordered_units",
    "orders_outside_week",
)


def order_entries(orders: DataFrame) -> DataFrame:
    """Return one entry per order, assigned to the order's own ``week_start``."""
    return orders.select(
        *RECORD_KEY,
        F.lit(1).alias("order_count"),
        F.col("quantity").alias("ordered_units"),
        (~in_week("order_date", "week_start")).cast("int").alias("orders_outside_week"),
    )


def ledger_entries(inventory: DataFrame) -> DataFrame:
    """Return one entry per inventory record."""
    return inventory.select(
        *RECORD_KEY,
        F.lit(1).alias("records"),
        F.col("units_sold").alias("ledger_units"),
    )


def aggregate_balances(*entries: DataFrame) -> DataFrame:
    """Sum entries and any existing balances into one balance per store, product and week."""
    return roll_up(union_by_name(entries), RECORD_KEY, BALANCE_MEASURES)


def compute_weekly_balances(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one balance per store, product and week present in either input."""
    return aggregate_balances(order_entries(orders), ledger_entries(inventory))


def has_ledger_record() -> Column:
    """Return a condition that is true for balances with at least one ledger record."""
    return F.col("records") > 0


def _surplus() -> Column:
    return F.col("ordered_units") - F.col("ledger_units")


def _count_orphan_orders() -> Column:
    return total(F.when(~has_ledger_record(), F.col("order_count"))).alias(
        "orders_without_record"
    )


def unsettled_weeks(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the few balances with discrepancies; ``find_mismatches`` and the checks need no others."""
    has_one_record = F.col("records") == 1
    has_misdated_orders = F.col("orders_outside_week") > 0
    return compute_weekly_balances(orders, inventory).filter(
        ~has_one_record | (_surplus() != 0) | has_misdated_orders
    )


def find_orphan_order_keys(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the keys with orders but no ledger record, without reading or shuffling quantities."""
    return (
        compute_weekly_balances(orders, inventory)
        .filter(~has_ledger_record())
        .select(*RECORD_KEY)
    )


def find_mismatches(balances: DataFrame) -> DataFrame:
    """Return the balances that do not reconcile, with the mismatch type in ``problem``."""
    mismatch_type = (
        F.when(~has_ledger_record(), "no_record")
        .when(F.col("order_count") == 0, "no_orders")
        .otherwise("units_differ")
    )
    return balances.filter(~has_ledger_record() | (_surplus() != 0)).select(
        *RECORD_KEY,
        mismatch_type.alias("problem"),
        F.when(has_ledger_record(), F.col("ledger_units")).alias("units_sold"),
        "order_count",
        "ordered_units",
        _surplus().alias("difference"),
    )


def stray_orders(orders: DataFrame, balances: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the orders that have no ledger record or fall outside their week, with a ``reason``."""
    record_key = F.struct(*RECORD_KEY).alias("record")
    orphan_keys = balances.filter(~has_ledger_record()).select(
        record_key, F.lit("no_record").alias("reason")
    )
    flagged = join_lookups(
        orders.select("*", record_key), scratch.keep(orphan_keys), how="left"
    )
    reason = F.coalesce(
        "reason", F.when(~in_week("order_date", "week_start"), "outside_week")
    )
    return flagged.select(*orders.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def open_items(balances: DataFrame, *group_keys: str) -> DataFrame:
    """Summarize matched and unmatched records, orphan orders and units, overall or per group."""
    return balances.groupBy(*group_keys).agg(
        F.count_if(has_ledger_record() & (_surplus() == 0)).alias("matched_records"),
        F.count_if(has_ledger_record() & (_surplus() != 0)).alias("unmatched_records"),
        _count_orphan_orders(),
        total("ledger_units").alias("ledger_units"),
        total("ordered_units").alias("ordered_units"),
    )


def build_balance_checks(balances: DataFrame) -> DataFrame:
    """Build checks that every order falls in a ledger week and every record matches its orders."""
    counts = balances.agg(
        F.count_if(has_ledger_record() & (_surplus() != 0)).alias(
            "records_unlike_their_orders"
        ),
        _count_orphan_orders(),
        total("orders_outside_week").alias("orders_outside_week"),
    )
    return expect_all_zero("weekly_units", counts)


def compute_control_totals(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row with the order and ledger totals and the differences between them."""
    order_totals = orders.agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("sales_rows"),
        F.min("order_date").alias("date_min"),
        F.max("order_date").alias("date_max"),
        total("quantity").alias("sales_quantity"),
        to_cents(total("revenue")).alias("revenue_cents"),
    )
    difference = F.when(has_ledger_record(), _surplus())
    balance_totals = compute_weekly_balances(orders, inventory).agg(
        total("records").alias("inventory_combinations"),
        total("ledger_units").alias("inventory_units_sold"),
        F.count_if(difference == 0).alias("matched_combinations"),
        F.count_if(difference != 0).alias("unmatched_combinations"),
        F.max(F.abs(difference)).alias("maximum_quantity_difference"),
        total(difference).alias("total_quantity_difference"),
        _count_orphan_orders(),
    )
    return combine_scalar_rows(order_totals, balance_totals)
