"""The four aggregates from which every KPI and dashboard measure is derived.

Orders and inventory records are aggregated separately and joined only at the report grain, which
prevents join fan-out from inflating stock totals. Stores are mapped to regions before aggregation,
so the size of ``sales`` and ``weekly_stock`` is independent of the number of stores.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import to_money
from shelfline.model import STORE_PRODUCT_KEY
from shelfline.operators.joins import join_lookups, label_sums
from shelfline.operators.rollup import (
    SALES_MEASURES,
    as_sales,
    aggregate_stock,
    build_sum_exprs,
)
from shelfline.operators.series import latest
from shelfline.operators.sizing import is_small
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import Tables

LATEST_FIELDS = ("closing_stock", "reorder_point", "safety_stock", "stockout_flag")

_AGGREGATES = ("sales", "store_sales", "weekly_stock", "pair_stock")
_PRODUCT_REGION_KEY = ("store_listed", "region", "product_id")


class FactAggregates:
    """Aggregates over all facts, enriched with attributes and prices from current master data.

    ``store_listed``, ``product_listed`` and the attributes are null for unmatched IDs.
    """

    def __init__(self, warehouse: Tables):
        self.warehouse = warehouse
        self._stores = warehouse.stores.withColumn("store_listed", F.lit(True))
        self._products = warehouse.products.withColumn("product_listed", F.lit(True))

    @cached_property
    def sales(self) -> DataFrame:
        """Sales per ``month_start``, region and product."""
        totals = _aggregate_sales(
            self._orders_with(self._stores), "month_start", *_PRODUCT_REGION_KEY
        )
        return label_sums(totals, self._products, how="left")

    @cached_property
    def store_sales(self) -> DataFrame:
        """Sales per store."""
        totals = _aggregate_sales(
            self._orders_with(self._products), "store_id", "product_listed"
        )
        return label_sums(totals, self._stores, how="left")

    @cached_property
    def weekly_stock(self) -> DataFrame:
        """Inventory totals and their monetary values per week, region and product."""
        inventory_with_region = join_lookups(
            self.warehouse.inventory, self._stores, how="left"
        )
        totals = aggregate_stock(
            inventory_with_region, "week_start", *_PRODUCT_REGION_KEY
        )
        return label_sums(totals, self._products, how="left").withColumns(
            {
                "lost_sales_value": to_money("lost_sales_units * unit_price"),
                "spoilage_cost": to_money("spoilage_units * unit_cost"),
                "cogs": to_money("units_sold * unit_cost"),
                "stock_value": to_money("closing_stock * unit_cost"),
            }
        )

    @cached_property
    def pair_stock(self) -> DataFrame:
        """All-time stockouts and lost sales, and the latest record, per store-product pair."""
        pairs = self.warehouse.inventory.groupBy(*STORE_PRODUCT_KEY).agg(
            F.count("*").alias("records"),
            F.sum("stockout_flag").alias("stockouts"),
            F.sum("lost_sales_units").alias("lost_sales_units"),
            F.max("week_start").alias("week_start"),
            *(latest(name).alias(name) for name in LATEST_FIELDS),
        )
        return label_sums(pairs, self._stores, self._products, how="left").withColumns(
            {
                "lost_sales_value": to_money("lost_sales_units * unit_price"),
                "inventory_value": to_money("closing_stock * unit_cost"),
            }
        )

    def _orders_with(self, master: DataFrame) -> DataFrame:
        orders = as_sales(self.warehouse.sales_orders).withColumns(
            dict.fromkeys(("first_order_date", "last_order_date"), F.col("order_date"))
        )
        if not is_small(master):
            # This join requires a shuffle, so pre-aggregate orders by month, store and product.
            orders = _aggregate_sales(orders, "month_start", *STORE_PRODUCT_KEY)
        return label_sums(orders, master, how="left")


def _aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys).agg(
        *build_sum_exprs(sales, SALES_MEASURES),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def _known_facts_property(name: str) -> property:
    def filter_known_ids(facts: KnownFacts) -> DataFrame:
        return getattr(facts.everything, name).filter("store_listed AND product_listed")

    return property(filter_known_ids, doc=getattr(FactAggregates, name).__doc__)


class KnownFacts:
    """The KPI inputs: ``everything`` filtered to stores and products in the master tables."""

    sales = _known_facts_property("sales")
    store_sales = _known_facts_property("store_sales")
    weekly_stock = _known_facts_property("weekly_stock")
    pair_stock = _known_facts_property("pair_stock")

    def __init__(self, warehouse: Tables):
        self.warehouse = warehouse
        self.everything = FactAggregates(warehouse)

    def keep(self, scratch: Scratch, *names: str) -> KnownFacts:
        """Eagerly materialize the named aggregates (all by default) for reuse."""
        names = names or _AGGREGATES
        materialized = scratch.keep_all(
            *(getattr(self.everything, name) for name in names)
        )
        for name, df in zip(names, materialized):
            setattr(self.everything, name, df)
        return self
