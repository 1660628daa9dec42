"""Table definitions for a retail chain: schemas, keys and sources.

The *warehouse* is typed, with three master tables (stores, products, suppliers) and two fact tables.
A *record* is one week of data for a store-product *pair*. An id is *listed* if it exists in its
master table. A raw *delivery* has the same tables as unvalidated strings, so its keys are expected,
but not guaranteed, to be unique.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

STORE_PRODUCT_KEY = ("store_id", "product_id")
RECORD_KEY = (*STORE_PRODUCT_KEY, "week_start")

LEDGER_NUMERIC_COLUMNS = (
    "opening_stock",
    "units_received",
    "spoilage_units",
    "units_sold",
    "closing_stock",
    "stockout_flag",
    "lost_sales_units",
    "reorder_point",
    "safety_stock",
)
ORDER_AMOUNT_COLUMNS = ("catalog_unit_price", "transaction_unit_price", "revenue")

PRICE_TYPE = "decimal(18,2)"


@dataclass(frozen=True)
class Table:
    """A table definition. ``origin`` tells the user where to get the table if it is missing."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    origin: str = "the warehouse_load stage"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())


def _define_raw_table(name: str, columns: Iterable[str], key: tuple[str, ...]) -> Table:
    return Table(name, dict.fromkeys(columns, "string"), key, origin="the delivery")


STORES = Table(
    "stores",
    {
        "store_id": "string",
        "store_name": "string",
        "region": "string",
        "store_type": "string",
    },
    key=("store_id",),
)
PRODUCTS = Table(
    "products",
    {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "unit_cost": PRICE_TYPE,
        "unit_price": PRICE_TYPE,
        "supplier_id": "string",
    },
    key=("product_id",),
)
SUPPLIERS = Table(
    "suppliers",
    {
        "supplier_id": "string",
        "supplier_name": "string",
        "category": "string",
        "avg_lead_time_days": "int",
        "reliability_score": "double",
    },
    key=("supplier_id",),
)
INVENTORY = Table(
    "inventory",
    {
        "store_id": "string",
        "product_id": "string",
        "category": "string",
        "week_start": "date",
        "opening_stock": "bigint",
        "units_received_raw": "bigint",
        "units_received_missing_flag": "int",
        "units_received_clean": "bigint",
        "spoilage_units": "bigint",
        "units_sold": "bigint",
        "closing_stock": "bigint",
        "stockout_flag": "int",
        "lost_sales_units": "bigint",
        "reorder_point": "bigint",
        "safety_stock": "bigint",
        "supplier_id": "string",
    },
    key=RECORD_KEY,
)
SALES_ORDERS = Table(
    "sales_orders",
    {
        "order_id": "string",
        "order_date": "date",
        "week_start": "date",
        "store_id": "string",
        "product_id": "string",
        "quantity": "bigint",
        "catalog_unit_price": PRICE_TYPE,
        "transaction_unit_price": PRICE_TYPE,
        "revenue": PRICE_TYPE,
        "synthetic_flag": "int",
    },
    key=("order_id",),
)

LEDGER_RAW = _define_raw_table(
    "ledger_raw",
    (
        *STORE_PRODUCT_KEY,
        "category",
        "week_start",
        *LEDGER_NUMERIC_COLUMNS,
        "supplier_id",
    ),
    RECORD_KEY,
)
ORDERS_RAW = _define_raw_table("orders_raw", SALES_ORDERS.columns, SALES_ORDERS.key)
STORES_RAW = _define_raw_table("stores_raw", STORES.columns, STORES.key)
PRODUCTS_RAW = _define_raw_table("products_raw", PRODUCTS.columns, PRODUCTS.key)
SUPPLIERS_RAW = _define_raw_table("suppliers_raw", SUPPLIERS.columns, SUPPLIERS.key)

MASTER_TABLES = (STORES, PRODUCTS, SUPPLIERS)
FACT_TABLES = (INVENTORY, SALES_ORDERS)
WAREHOUSE_TABLES = (*MASTER_TABLES, *FACT_TABLES)
RAW_TABLES = (LEDGER_RAW, ORDERS_RAW, STORES_RAW, PRODUCTS_RAW, SUPPLIERS_RAW)
