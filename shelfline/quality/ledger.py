"""Clean the raw weekly stock ledger and report on the cleaning results.

Cleaning never imputes values: a missing receipt stays null rather than zero, and neither balances
nor stockout flags are corrected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.cells import parse_date, parse_whole
from shelfline.functions.dates import is_monday
from shelfline.functions.numbers import total
from shelfline.functions.text import fold
from shelfline.model import INVENTORY, LEDGER_NUMERIC_COLUMNS, LEDGER_RAW, RECORD_KEY
from shelfline.operators import screening
from shelfline.operators.joins import join_lookups, join_master
from shelfline.operators.merge import align
from shelfline.operators.rules import (
    all_violated_rules,
    any_null,
    build_foreign_key_rules,
    is_not_true,
)
from shelfline.operators.series import latest_week
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import Tables

# Maps each summary column to the rule whose violations it counts.
_COUNTED_RULES = {
    "unmatched_store_id": "unknown_store",
    "unmatched_product_id": "unknown_product",
    "unmatched_supplier_id": "unknown_supplier",
    "product_supplier_mismatch": "supplier_mismatch",
    "product_category_mismatch": "category_mismatch",
}


def examine_ledger(rows: DataFrame, masters: Tables) -> DataFrame:
    """Check deduplicated ledger rows for key conflicts, invalid values and master data mismatches."""
    parsed_numbers = {
        f"read_{name}": parse_whole(name) for name in LEDGER_NUMERIC_COLUMNS
    }
    rows = rows.withColumns({"read_week": parse_date("week_start"), **parsed_numbers})
    rows = join_master(rows, masters.stores, "store")
    rows = join_master(rows, masters.products, "product", "category", "supplier_id")
    rows = join_master(rows, masters.suppliers, "supplier")

    required_numbers = {
        name: f"read_{name}"
        for name in LEDGER_NUMERIC_COLUMNS
        if name != "units_received"
    }
    malformed_receipt = F.expr(
        "units_received IS NOT NULL AND read_units_received IS NULL"
    )
    has_negative = F.least("read_units_received", *required_numbers.values()) < 0
    rules = {
        "key_conflict": F.col("contested"),
        "bad_date": F.isnull("read_week"),
        "not_monday": ~is_monday("read_week"),
        "bad_number": any_null(required_numbers.values())
        | malformed_receipt
        | has_negative,
        "bad_flag": F.col("read_stockout_flag") > 1,
        **build_foreign_key_rules("store", "product", "supplier"),
        "supplier_mismatch": is_not_true(
            F.col("supplier_id") == F.col("product_supplier_id")
        ),
        "category_mismatch": is_not_true(_same_label("category", "product_category")),
    }
    column_mapping = required_numbers | {
        "category": "product_category",
        "week_start": "read_week",
        "units_received_raw": "read_units_received",
        "units_received_missing_flag": "read_units_received IS NULL",
        "units_received_clean": "read_units_received",
    }
    return screening.validate_rows(rows, LEDGER_RAW, INVENTORY, column_mapping, rules)


def screen_ledger(delivery: Tables, scratch: Scratch) -> DataFrame:
    """Deduplicate the raw ledger and validate it against the delivery's master tables."""
    rows = screening.deduplicate_rows(delivery.ledger_raw, LEDGER_RAW.key, scratch)
    return examine_ledger(rows, delivery)


def clean_ledger(delivery: Tables, scratch: Scratch) -> DataFrame:
    """Return the valid rows of the raw ledger as inventory records."""
    return screening.accepted(screen_ledger(delivery, scratch), INVENTORY)


def _same_label(left: str, right: str) -> Column:
    # Most rows match exactly, which short-circuits the more expensive normalized comparison.
    return (F.col(left) == F.col(right)) | (fold(left) == fold(right))


def summarize_cleaning(validated: DataFrame) -> DataFrame:
    """Return a one-row summary that counts every raw row as duplicate, rejected or clean."""
    is_clean = F.col("reason").isNull()
    receipt_missing = F.col("units_received").isNull()
    violations = screening.get_recorded_rules(validated)
    metrics = {
        "raw_rows": F.sum("copies"),
        "raw_duplicate_rows": F.sum(F.col("copies") - 1),
        "raw_units_received_missing": F.sum(F.when(receipt_missing, F.col("copies"))),
        **{name: F.count_if(violations[rule]) for name, rule in _COUNTED_RULES.items()},
        "clean_rows": F.count_if(is_clean),
        "clean_units_received_missing": F.count_if(is_clean & receipt_missing),
        "rejected_rows": F.count_if(~is_clean),
    }
    canonical = F.when(is_clean, F.col("parsed.category")).alias("canonical")
    metrics_by_variant = validated.groupBy("category", canonical).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )

    def sum_columns(*names: str) -> list[Column]:
        return [total(name).alias(name) for name in names]

    return metrics_by_variant.agg(
        *sum_columns("raw_rows", "raw_duplicate_rows", "raw_units_received_missing"),
        F.count_distinct("category").alias("raw_category_count"),
        *sum_columns(*_COUNTED_RULES, "clean_rows", "clean_units_received_missing"),
        F.count_distinct("canonical").alias("canonical_category_count"),
        *sum_columns("rejected_rows"),
    )


def find_key_conflicts(ledger_raw: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the keys that have conflicting row versions, along with the columns that differ."""
    rows = screening.deduplicate_rows(ledger_raw, LEDGER_RAW.key, scratch)
    column_differs = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in LEDGER_RAW.columns
        if name not in RECORD_KEY
    }
    return (
        rows.filter(F.col("contested") & ~any_null(RECORD_KEY))
        .groupBy(*RECORD_KEY)
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count("*").alias("versions"),
            all_violated_rules(column_differs).alias("differing_columns"),
        )
    )


def category_variants(ledger_raw: DataFrame, products: DataFrame) -> DataFrame:
    """Return each raw category spelling with its row count and canonical master value, if any."""
    variants = (
        screening.normalize_nulls(ledger_raw)
        .groupBy(F.col("category").alias("raw_value"))
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("raw_value").isNotNull())
    )
    canonical = products.groupBy(fold("category").alias("folded")).agg(
        F.min("category").alias("canonical_value")
    )
    joined = join_lookups(
        variants.withColumn("folded", fold("raw_value")), canonical, how="left"
    )
    return joined.select("raw_value", "canonical_value", "row_count")


def find_restatements(
    stored: DataFrame, incoming: DataFrame, scratch: Scratch
) -> DataFrame:
    """Diff stored records against newly cleaned ones for the store-weeks present in both."""
    # Only the overlapping weeks matter, so filter both sides to let the scans skip the rest.
    incoming = scratch.keep(incoming.filter(F.col("week_start") <= latest_week(stored)))
    stored = stored.filter(
        F.col("week_start") >= incoming.agg(F.min("week_start")).scalar()
    )

    def filter_to_overlap(records: DataFrame, other: DataFrame) -> DataFrame:
        join_keys = ["store_id", "week_start"]
        return records.join(other.select(join_keys).distinct(), join_keys, "semi")

    aligned = align(
        filter_to_overlap(stored, incoming),
        filter_to_overlap(incoming, stored),
        INVENTORY,
    )
    old, new = F.col("stored"), F.col("delivered")
    column_differs = {
        name: ~old[name].eqNullSafe(new[name])
        for name in sorted(set(INVENTORY.columns) - set(RECORD_KEY))
    }
    return aligned.filter(~old.eqNullSafe(new)).select(
        *RECORD_KEY,
        F.when(new.isNull(), "only_stored")
        .when(old.isNull(), "only_fresh")
        .otherwise("changed")
        .alias("difference"),
        F.when(old != new, all_violated_rules(column_differs)).alias("changed_columns"),
        old["closing_stock"].alias("stored_closing_stock"),
        new["closing_stock"].alias("fresh_closing_stock"),
    )
