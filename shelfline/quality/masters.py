"""Validation rules for the raw and stored store, product and supplier master tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline import model
from shelfline.functions.cells import fits_decimal_places, parse_number, parse_whole
from shelfline.functions.text import is_blank
from shelfline.model import Table
from shelfline.operators import screening
from shelfline.operators.combine import union_by_name
from shelfline.operators.joins import join_master
from shelfline.operators.rules import (
    Rules,
    any_null,
    audit_table,
    build_foreign_key_rules,
    is_not_true,
)
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import Tables

_PARSED_AMOUNT_COLUMNS = {"unit_cost": "read_cost", "unit_price": "read_price"}


def _parse_products(
    products_raw: DataFrame, suppliers: DataFrame
) -> tuple[DataFrame, Rules]:
    """Parse product amounts and join suppliers; return the result and its validation rules."""
    amounts = {
        parsed_name: parse_number(name)
        for name, parsed_name in _PARSED_AMOUNT_COLUMNS.items()
    }
    rules = {
        "bad_cost": is_not_true(
            F.expr("read_cost >= 0") & fits_decimal_places("read_cost", 2)
        ),
        "bad_price": is_not_true(
            F.expr("read_price > 0") & fits_decimal_places("read_price", 2)
        ),
        **build_foreign_key_rules("supplier"),
    }
    return join_master(products_raw.withColumns(amounts), suppliers, "supplier"), rules


def _audit_file(
    table: Table, df: DataFrame, required_columns: list[str], rules: Rules
) -> DataFrame:
    (key,) = table.key
    key_is_blank = is_blank(key)
    key_rules = {
        "missing_key": key_is_blank,
        "duplicate_key": ~key_is_blank & (F.col("count") > 1),
    }
    return audit_table(
        table.name, df.groupBy(key).count(), key_rules, weight="count"
    ).union(
        audit_table(
            table.name, df, {"missing_attribute": any_null(required_columns), **rules}
        )
    )


def audit_master_files(delivery: Tables) -> DataFrame:
    """Count raw master rows with invalid keys, missing attributes, bad values or unknown suppliers."""
    stores = screening.normalize_nulls(delivery.stores_raw)
    suppliers = screening.normalize_nulls(delivery.suppliers_raw)
    products, product_rules = _parse_products(
        screening.normalize_nulls(delivery.products_raw),
        suppliers.select("supplier_id").distinct(),
    )
    supplier_rules = {
        "bad_lead_time": is_not_true(parse_whole("avg_lead_time_days") >= 0),
        "bad_reliability": is_not_true(parse_number("reliability_score").between(0, 1)),
    }
    audit_specs = [
        (model.STORES_RAW, stores, ["store_name", "region", "store_type"], {}),
        (model.PRODUCTS_RAW, products, ["product_name", "category"], product_rules),
        (model.SUPPLIERS_RAW, suppliers, ["supplier_name", "category"], supplier_rules),
    ]
    return union_by_name(_audit_file(*spec) for spec in audit_specs)


def audit_masters(masters: Tables) -> DataFrame:
    """Count blank keys, nulls, out-of-range values and foreign key violations in stored masters."""

    def audit(table: Table, df: DataFrame, **rules: Column) -> DataFrame:
        common_rules = {
            "blank_key": is_blank(*table.key),
            "missing_attribute": any_null(table.columns),
        }
        return audit_table(table.name, df, common_rules | rules)

    product_audit = audit(
        model.PRODUCTS,
        join_master(masters.products, masters.suppliers, "supplier"),
        bad_cost=F.expr("unit_cost < 0"),
        bad_price=F.expr("unit_price <= 0"),
        **build_foreign_key_rules("supplier"),
    )
    supplier_audit = audit(
        model.SUPPLIERS,
        masters.suppliers,
        bad_lead_time=F.expr("avg_lead_time_days < 0"),
        bad_reliability=F.expr("reliability_score NOT BETWEEN 0 AND 1"),
    )
    return union_by_name(
        [audit(model.STORES, masters.stores), product_audit, supplier_audit]
    )


def validate_products(
    products_raw: DataFrame, suppliers: DataFrame, scratch: Scratch
) -> DataFrame:
    """Deduplicate a raw product file and validate it against the stored suppliers."""
    table = model.PRODUCTS_RAW
    rows = screening.deduplicate_rows(products_raw, table.key, scratch)
    rows, value_rules = _parse_products(rows, suppliers)
    rules = {
        "duplicate_key": F.col("contested"),
        "missing_key": is_blank("product_id"),
        "missing_attribute": any_null(["product_name", "category"]),
        **value_rules,
    }
    return screening.validate_rows(
        rows, table, model.PRODUCTS, _PARSED_AMOUNT_COLUMNS, rules
    )
