"""Supplier delivery and stockout reports. The associations shown do not imply causation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import month_label, month_start
from shelfline.functions.numbers import correlation, percent, ratio, total
from shelfline.operators.joins import label_sums
from shelfline.operators.ranking import share
from shelfline.operators.rollup import (
    aggregate_stock,
    aggregate_stock_by_store_attributes,
)
from shelfline.operators.series import with_series_columns, value_at_week_offset


def with_product_count(suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_count``, each supplier's current number of catalog products."""
    counts = products.groupBy("supplier_id").agg(F.count("*").alias("product_count"))
    return suppliers.join(counts, "supplier_id", "left").fillna({"product_count": 0})


def scorecard(
    suppliers: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return every supplier with its lead time, reliability, product count and stockout rate."""
    supplier_totals = aggregate_stock(inventory, "supplier_id")
    return (
        with_product_count(suppliers, products)
        .join(supplier_totals, "supplier_id", "left")
        .select(
            "supplier_id",
            "supplier_name",
            "avg_lead_time_days",
            "reliability_score",
            "product_count",
            F.zeroifnull("records").alias("inventory_rows"),
            percent("stockouts", "records").alias("stockout_rate_pct"),
        )
    )


def stockout_correlation(supplier_totals: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Correlate lead time and reliability with the stockout rate, one data point per supplier.

    ``supplier_totals`` holds ``records`` and ``stockouts`` per supplier. Scores and rates are first
    rounded to two decimal places to match a printed scorecard.
    """
    supplier_metrics = supplier_totals.join(suppliers, "supplier_id").select(
        "avg_lead_time_days",
        F.bround("reliability_score", 2).alias("score"),
        percent("stockouts", "records", half_even=True).cast("double").alias("rate"),
    )
    return supplier_metrics.agg(
        F.count("*").alias("supplier_count"),
        correlation("avg_lead_time_days", "rate").alias("lead_time_stockout_corr"),
        correlation("score", "rate").alias("reliability_stockout_corr"),
    )


def regional_exposure(
    inventory: DataFrame, stores: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return each supplier's share of inventory records and stockouts within each region."""
    regional_totals = aggregate_stock_by_store_attributes(
        inventory, stores, "region", "supplier_id"
    )
    return label_sums(regional_totals, suppliers).select(
        "region",
        "supplier_id",
        "reliability_score",
        F.col("records").alias("inventory_rows"),
        F.col("stockouts").alias("stockout_rows"),
        ratio("stockouts", "records").alias("stockout_rate"),
        share("records", "region").alias("record_share"),
        share("stockouts", "region").alias("stockout_share"),
    )


def delivery_volume(inventory: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Aggregate reported and implied receipts separately by recorded supplier and month.

    A missing receipt is inferred as the pair's opening stock minus the previous week's closing
    stock. It is unresolved if that week has no record or the stock decreased. A reported receipt
    is used as is, even if it is inconsistent with the stock change.
    """
    records = with_series_columns(
        inventory, carried_over=value_at_week_offset("closing_stock", -1)
    )
    reported = F.col("units_received_clean")
    stock_change = F.col("opening_stock") - F.col("carried_over")
    implied = F.when(reported.isNull() & (stock_change >= 0), stock_change)
    group_keys = ["supplier_id", month_start("week_start").alias("month")]
    monthly_receipts = records.groupBy(*group_keys).agg(
        F.count("*").alias("records"),
        total(reported).alias("reported_units"),
        F.count_if(reported > 0).alias("reported_deliveries"),
        F.count_if(reported.isNull()).alias("missing_receipts"),
        total(implied).alias("implied_units"),
        F.count_if(implied > 0).alias("implied_deliveries"),
        F.count_if(reported.isNull() & implied.isNull()).alias("unresolved_receipts"),
    )
    month = month_label("month").alias("month")
    metric_cols = monthly_receipts.columns[len(group_keys) :]
    enriched = label_sums(monthly_receipts, suppliers, how="left")
    return enriched.select("supplier_id", month, "supplier_name", *metric_cols)
