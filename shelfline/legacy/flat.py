"""Minimal ledger cleaning and the denormalized (flat) export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.cells import parse_date, parse_whole
from shelfline.functions.dates import is_monday
from shelfline.functions.numbers import to_money, total
from shelfline.functions.text import title_case, trim
from shelfline.model import LEDGER_NUMERIC_COLUMNS, LEDGER_RAW
from shelfline.operators.combine import with_pushdown_barrier
from shelfline.operators.joins import join_lookups, split_by_keys
from shelfline.operators.rules import any_null, is_not_true
from shelfline.operators.screening import (
    normalize_nulls,
    count_copies,
    find_duplicate_keys,
)
from shelfline.operators.sizing import (
    repartition_small_input,
    materialize_for_size_stats,
)
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import Tables


def parse_and_deduplicate(ledger_raw: DataFrame, scratch: Scratch) -> DataFrame:
    """Parse and deduplicate ledger rows, adding a ``copies`` count and an ``unreadable`` flag."""
    # Dates have only one valid format, so rows that are equal after parsing share a raw string key.
    normalized = normalize_nulls(ledger_raw)
    key = LEDGER_RAW.key
    duplicate_key_rows, unique_key_rows = split_by_keys(
        normalized, key, find_duplicate_keys(normalized, key, scratch)
    )
    parsed_unique = _cast_columns(
        repartition_small_input(unique_key_rows, *key, source=ledger_raw)
    ).withColumn("copies", F.lit(1))
    return count_copies(_cast_columns(duplicate_key_rows)).union(parsed_unique)


def _cast_columns(df: DataFrame) -> DataFrame:
    parsed_rows = df.withColumns(
        {
            "receipt_given": F.isnotnull("units_received"),
            "week_start": parse_date("week_start"),
            **{name: parse_whole(name) for name in LEDGER_NUMERIC_COLUMNS},
        }
    )
    is_invalid = (
        is_not_true(is_monday("week_start"))
        | any_null(name for name in LEDGER_NUMERIC_COLUMNS if name != "units_received")
        | (F.col("receipt_given") & F.isnull("units_received"))
    )
    return with_pushdown_barrier(parsed_rows, "unreadable", is_invalid).drop(
        "receipt_given"
    )


def row_counts(parsed_rows: DataFrame) -> DataFrame:
    """Count raw, dropped, duplicate and retained rows from ``parse_and_deduplicate`` output."""
    return parsed_rows.agg(
        total("copies").alias("raw_rows"),
        total("if(unreadable, copies, 0)").alias("dropped_rows"),
        total("if(unreadable, 0, copies - 1)").alias("repeated_rows"),
        F.count_if(~F.col("unreadable")).alias("kept_rows"),
    )


def build_category_lookup(ledger_raw: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each distinct raw category to its ``title``, avoiding expensive per-row title casing."""
    raw_categories = ledger_raw.select("category").distinct()
    return materialize_for_size_stats(
        raw_categories.withColumn("title", title_case(trim("category"))), scratch
    )


def clean_ledger(parsed_rows: DataFrame, category_lookup: DataFrame) -> DataFrame:
    """Drop invalid parsed rows, fill null ``units_received`` with 0 and title-case categories."""
    cleaned_cols = {
        "category": F.col("title"),
        "units_received": F.zeroifnull("units_received"),
        "stockout_flag": F.col("stockout_flag").cast("int"),
    }
    valid_rows = join_lookups(
        parsed_rows.filter(~F.col("unreadable")), category_lookup, how="left"
    )
    return valid_rows.withColumns(cleaned_cols).select(*LEDGER_RAW.columns)


def build_flat_table(ledger: DataFrame, masters: Tables) -> DataFrame:
    """Add master attributes and monetary values to the cleaned ledger (null for unknown IDs)."""
    products = masters.products.withColumnRenamed("category", "product_category")
    lookups = (
        masters.stores,
        products.drop("supplier_id"),
        masters.suppliers.drop("category"),
    )
    return join_lookups(ledger, *lookups, how="left").select(
        *masters.stores.columns,
        "product_id",
        "product_name",
        F.coalesce("category", "product_category").alias("category"),
        "week_start",
        "opening_stock",
        "units_received",
        "spoilage_units",
        "units_sold",
        "closing_stock",
        "stockout_flag",
        "lost_sales_units",
        to_money("lost_sales_units * unit_price").alias("lost_sales_value"),
        "reorder_point",
        "safety_stock",
        "supplier_id",
        "avg_lead_time_days",
        "reliability_score",
        "unit_cost",
        "unit_price",
        to_money("closing_stock * unit_cost").alias("inventory_value"),
        to_money("units_sold * unit_cost").alias("cogs"),
        to_money("spoilage_units * unit_cost").alias("spoilage_cost"),
    )


def flatten_delivery(delivery: Tables, scratch: Scratch) -> DataFrame:
    """Build the flat table directly from the raw ledger, for callers that read it only once."""
    raw = delivery.ledger_raw
    ledger = clean_ledger(
        parse_and_deduplicate(raw, scratch), build_category_lookup(raw, scratch)
    )
    return build_flat_table(ledger, delivery)
