"""Data quality reports over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.model import LEDGER_RAW, ORDERS_RAW
from shelfline.operators import checks, coverage, screening
from shelfline.quality import facts, ledger, masters, orders, profiles, reconciliation
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import open_tables


def master_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw store, product and supplier files before they replace the master tables."""
    return masters.audit_master_files(open_tables(spark, data_dir))


def stored_masters_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations in the stored store, product and supplier master tables."""
    return masters.audit_masters(open_tables(spark, data_dir))


def ledger_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected ledger rows with their rejection reasons, for the stores to correct."""
    validated = ledger.screen_ledger(open_tables(spark, data_dir), Scratch(spark))
    return screening.get_rejected_rows(validated, LEDGER_RAW)


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected orders with their rejection reasons."""
    validated = orders.screen_orders(open_tables(spark, data_dir), Scratch(spark))
    return screening.get_rejected_rows(validated, ORDERS_RAW)


def ledger_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store-product-weeks with conflicting row versions and the columns that differ."""
    return ledger.find_key_conflicts(
        open_tables(spark, data_dir).ledger_raw, Scratch(spark)
    )


def ledger_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, rejected and clean rows in the raw ledger."""
    validated = ledger.screen_ledger(open_tables(spark, data_dir), Scratch(spark))
    return ledger.summarize_cleaning(validated)


def ledger_category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the ledger's category spellings to those of the product master."""
    tables = open_tables(spark, data_dir)
    return ledger.category_variants(tables.ledger_raw, tables.products)


def ledger_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, exact quartiles and outlier count of each numeric ledger column."""
    return profiles.numeric_profile(
        open_tables(spark, data_dir).ledger_raw, Scratch(spark)
    )


def ledger_restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what would change in the stored inventory for the weeks that stores resubmitted."""
    tables = open_tables(spark, data_dir)
    scratch = Scratch(spark)
    return ledger.find_restatements(
        tables.inventory, ledger.clean_ledger(tables, scratch), scratch
    )


def order_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deduplicated raw orders that violate each sales rule."""
    validated = orders.screen_orders(open_tables(spark, data_dir), Scratch(spark))
    return orders.audit_order_rules(validated)


def stored_facts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations in the fact tables, since file storage enforces no constraints."""
    return facts.audit_facts(open_tables(spark, data_dir))


def inventory_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records whose stock balances reconcile, within a week and from week to week."""
    return facts.audit_stock_balance(open_tables(spark, data_dir).inventory)


def stockout_flag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate reported stockouts against weeks with zero closing stock."""
    return facts.build_stockout_flag_matrix(open_tables(spark, data_dir).inventory)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each store-product pair has a complete weekly series."""
    return facts.compute_series_coverage(open_tables(spark, data_dir).inventory)


def inventory_week_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inventory weeks with the days since the previous one; anything but 7 is a gap."""
    return coverage.get_week_intervals(open_tables(spark, data_dir).inventory)


def sales_inventory_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store-product-weeks in which orders and ledger disagree on the units sold."""
    tables = open_tables(spark, data_dir)
    balances = reconciliation.compute_weekly_balances(
        tables.sales_orders, tables.inventory
    )
    return reconciliation.find_mismatches(balances)


def sales_reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the control totals of orders and ledger, and the differences between them."""
    tables = open_tables(spark, data_dir)
    return reconciliation.compute_control_totals(tables.sales_orders, tables.inventory)


def inventory_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stock measures of each category using approximate quartiles."""
    inventory = open_tables(spark, data_dir).inventory
    return profiles.approximate_stock_profile(inventory, Scratch(spark))


def delivery_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a delivery's distinct IDs per month, to spot duplicates and gaps before cleaning."""
    return profiles.approximate_distinct_counts(open_tables(spark, data_dir).orders_raw)
