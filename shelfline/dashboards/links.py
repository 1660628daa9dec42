"""The dashboard's dimensional model: four fact tables related only through four dimensions."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline import model
from shelfline.forecasting.holdout import HOLDOUT_KEY
from shelfline.functions.numbers import total
from shelfline.operators.combine import union_by_name
from shelfline.operators.rollup import roll_up
from shelfline.risk.alerts import ALERT_KEY
from shelfline.session import literal_frame

PRIMARY_KEYS = {
    "FactSales": model.SALES_ORDERS.key,
    "FactInventory": model.INVENTORY.key,
    "FactForecastEvaluation": HOLDOUT_KEY,
    "FactAlerts": ALERT_KEY,
    "DimStore": model.STORES.key,
    "DimProduct": model.PRODUCTS.key,
    "DimSupplier": model.SUPPLIERS.key,
    "DimDate": ("calendar_date",),
}
_FACT_DATE_COLUMNS = {
    "FactSales": "order_date",
    "FactInventory": "week_start",
    "FactForecastEvaluation": "date",
    "FactAlerts": "forecast_date",
}


class Relationship(NamedTuple):
    """A foreign key: ``column`` in ``many_side`` references the primary key of ``one_side``."""

    one_side: str
    many_side: str
    column: str


RELATIONSHIPS = (
    *(Relationship("DimStore", fact, "store_id") for fact in _FACT_DATE_COLUMNS),
    *(Relationship("DimProduct", fact, "product_id") for fact in _FACT_DATE_COLUMNS),
    Relationship("DimSupplier", "DimProduct", "supplier_id"),
    *(
        Relationship("DimDate", fact, date_col)
        for fact, date_col in _FACT_DATE_COLUMNS.items()
    ),
)


def profile_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return both tables' row counts, ``orphan_rows`` and ``used_keys`` for each relationship.

    Each table is scanned once for all its relationships. Counts are pre-aggregated by key before
    the shuffle and there are no joins, so neither key skew nor dimension size is a concern.
    """
    side_cols = ["one_side", "many_side"]
    spark = tables["DimDate"].sparkSession
    # Placeholder rows keep a relationship in the result when both its tables are empty.
    placeholders = literal_frame(
        spark, [rel[:2] for rel in RELATIONSHIPS], "one_side string, many_side string"
    )
    join_keys = union_by_name(
        [
            *(_explode_join_keys(name, tables[name]) for name in PRIMARY_KEYS),
            placeholders,
        ]
    )
    key_counts = roll_up(join_keys, [*side_cols, "value"], ["members", "referrers"])
    return key_counts.groupBy(*side_cols).agg(
        total("members").alias("one_side_rows"),
        total("referrers").alias("many_side_rows"),
        total("if(members = 0, referrers, 0)").alias("orphan_rows"),
        total("if(referrers > 0, members, 0)").alias("used_keys"),
    )


def _explode_join_keys(table_name: str, df: DataFrame) -> DataFrame:
    def build_key_struct(rel: Relationship) -> Column:
        is_one_side = rel.one_side == table_name
        return F.struct(
            F.lit(rel.one_side).alias("one_side"),
            F.lit(rel.many_side).alias("many_side"),
            F.col(PRIMARY_KEYS[table_name][0] if is_one_side else rel.column)
            .cast("string")
            .alias("value"),
            F.lit(int(is_one_side)).alias("members"),
            F.lit(int(not is_one_side)).alias("referrers"),
        )

    relationships = (
        rel for rel in RELATIONSHIPS if table_name in (rel.one_side, rel.many_side)
    )
    return df.select(F.inline(F.array(*map(build_key_struct, relationships))))


def disputed_months(calendar: DataFrame, monthly_kpis: DataFrame) -> DataFrame:
    """Return the KPI months whose ``is_complete_month`` flag differs from the calendar's.

    The calendar uses only the first and last recorded week; the KPIs also account for gaps.
    """
    calendar_flags = calendar.selectExpr(
        "year_month AS month", "is_complete_month AS by_calendar"
    )
    kpi_flags = monthly_kpis.selectExpr("month", "is_complete_month AS by_kpis")
    month_flags = kpi_flags.join(calendar_flags.distinct(), "month", "left").fillna(
        {"by_calendar": False}
    )
    return month_flags.filter("by_kpis != by_calendar")
