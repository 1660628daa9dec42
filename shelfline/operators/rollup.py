"""Aggregations over fact tables.

Every measure is built from sums, so tasks pre-aggregate before the shuffle and skewed keys shrink
the most. Sums can also be re-aggregated, which lets one aggregate serve many reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfline.functions.dates import month_start
from shelfline.functions.numbers import MONEY_TYPE, total
from shelfline.model import STORE_PRODUCT_KEY, RECORD_KEY
from shelfline.operators.joins import label_sums
from shelfline.operators.sizing import is_small

SALES_MEASURES = ("revenue", "orders", "units_sold")
STOCK_UNIT_COLUMNS = (
    "units_sold",
    "closing_stock",
    "lost_sales_units",
    "spoilage_units",
)


def as_sales(orders: DataFrame) -> DataFrame:
    """Project orders to sales rows with ``month_start`` and the ``SALES_MEASURES`` columns."""
    return orders.select(
        "order_date",
        month_start("order_date").alias("month_start"),
        *RECORD_KEY,
        "revenue",
        F.lit(1).alias("orders"),
        F.col("quantity").alias("units_sold"),
    )


def aggregate_sales_by_grain(orders: DataFrame) -> DataFrame:
    """Sum sales by ``month_start``, by store and by product in one scan; unused keys are null."""
    sales = as_sales(orders)
    grains = ["month_start", *STORE_PRODUCT_KEY]
    grouped = sales.groupingSets([[grain] for grain in grains], *grains)
    return grouped.agg(*build_sum_exprs(sales, SALES_MEASURES))


def aggregate_stock(inventory: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``records``, ``stockouts`` and unit totals per key. Spark prunes unused sums."""
    return inventory.groupBy(*keys).agg(
        F.count("*").alias("records"),
        total("stockout_flag").alias("stockouts"),
        *build_sum_exprs(inventory, STOCK_UNIT_COLUMNS),
    )


def aggregate_stock_by_store_attributes(
    inventory: DataFrame, stores: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Apply ``aggregate_stock`` with grouping keys that include columns of ``stores``.

    If ``stores`` is too large to broadcast, inventory is pre-aggregated by store before the join.
    """
    if is_small(stores):
        return aggregate_stock(label_sums(inventory, stores, how=how), *keys)
    by_store = aggregate_stock(
        inventory, "store_id", *(key for key in keys if key not in stores.columns)
    )
    joined = label_sums(by_store, stores, how=how)
    return roll_up(joined, keys, ["records", "stockouts", *STOCK_UNIT_COLUMNS])


def build_sum_exprs(df: DataFrame, measures: Sequence[str]) -> list[Column]:
    """Build sum expressions for count and money columns, preserving their names and types."""
    decimal_columns = {
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    }

    def build_sum_sql(name: str) -> str:
        sum_sql = f"coalesce(sum({name}), 0)"
        return (
            f"CAST({sum_sql} AS {MONEY_TYPE})" if name in decimal_columns else sum_sql
        )

    return [F.expr(f"{build_sum_sql(name)} AS {name}") for name in measures]


def roll_up(
    df: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` to the coarser grain defined by ``keys``."""
    return df.groupBy(*keys).agg(*build_sum_exprs(df, measures))


def aggregate_by_segment(
    df: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot string dimensions and sum ``measures`` per ``dimension`` and non-null ``member``."""
    members = df.unpivot(list(measures), list(dimensions), "dimension", "member")
    return roll_up(
        members.filter(F.col("member").isNotNull()), ["dimension", "member"], measures
    )


def build_filter_cube(
    df: DataFrame,
    filters: Sequence[str],
    measures: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Sum ``measures`` for every combination of filter values, where null means all values.

    The ``per`` columns are included in every grouping set. Rows are pre-aggregated to the finest
    grain, because Spark replicates the input once per grouping set.
    """
    grouping_sets: list[list[str]] = [list(per)]
    for name in filters:
        grouping_sets += [[*grouping_set, name] for grouping_set in grouping_sets]
    base_df = roll_up(df, [*filters, *per], measures)
    return base_df.groupingSets(grouping_sets, *filters, *per).agg(
        *build_sum_exprs(base_df, measures)
    )
