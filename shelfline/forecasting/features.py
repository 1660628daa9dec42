"""Weekly demand panel, feature engineering and the chronological train/test split.

Demand is the ledger's ``units_sold``. Demand features use only earlier weeks of the same
store-product pair.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import DAYS_PER_WEEK
from shelfline.functions.numbers import total
from shelfline.model import STORE_PRODUCT_KEY
from shelfline.operators.combine import combine_scalar_rows
from shelfline.operators.series import (
    with_series_columns,
    latest_week,
    rolling_integer_mean,
)
from shelfline.quality.reconciliation import has_ledger_record

TRAIN_FRACTION = 0.8
TRAIN, TEST = "train", "test"
STALE_STOCK = "stale_stock"
SHORT_HISTORY = "short_history"

# Each demand feature is a mean over an inclusive range of week offsets from the target week.
DEMAND_FEATURES = {
    "lag_1": (-1, -1),
    "lag_7": (-7, -7),
    "rolling_mean_7": (-7, -1),
    "rolling_mean_30": (-30, -1),
}
CALENDAR_FEATURES = {"month": F.month, "week_of_year": F.weekofyear}
FEATURES = (*DEMAND_FEATURES, *CALENDAR_FEATURES)


def build_demand_panel(balances: DataFrame) -> DataFrame:
    """Return weekly demand reconciled against orders. Missing weeks are not zero-filled."""
    sold = F.col("ledger_units")
    ordered = F.col("ordered_units")
    return balances.filter(has_ledger_record()).select(
        F.col("week_start").alias("date"),
        *STORE_PRODUCT_KEY,
        sold.alias("units_sold"),
        ordered,
        (sold == ordered).alias("is_reconciled"),
        ((sold == 0) & (ordered == 0)).alias("is_verified_zero"),
    )


def _calendar_features(date_col: str) -> list[Column]:
    return [
        extract(date_col).alias(name) for name, extract in CALENDAR_FEATURES.items()
    ]


def _has_full_history() -> Column:
    return F.col("rolling_mean_30").isNotNull()


def build_weekly_features(inventory: DataFrame) -> DataFrame:
    """Compute features for every record. A feature is null if its window has a missing week."""
    means = {
        name: rolling_integer_mean("units_sold", *bounds)
        for name, bounds in DEMAND_FEATURES.items()
    }
    records = with_series_columns(inventory, **means).withColumnRenamed(
        "week_start", "date"
    )
    return records.select(
        "date", *STORE_PRODUCT_KEY, "units_sold", *means, *_calendar_features("date")
    )


def examples(inventory: DataFrame) -> DataFrame:
    """Return the records with complete features, which are eligible for training and testing."""
    return build_weekly_features(inventory).filter(_has_full_history())


def build_next_week_features(inventory: DataFrame) -> DataFrame:
    """Compute each store-product pair's features for the week after the table's latest week.

    ``left_out`` holds the reason a pair is excluded from the forecast, or null if it is eligible.
    """
    records = inventory.withColumn("forecast_date", latest_week(inventory, 1))

    def mean_demand(start: int, end: int) -> Column:
        offsets = [week * DAYS_PER_WEEK for week in range(start, end + 1)]
        units = F.when(
            F.datediff("week_start", "forecast_date").isin(offsets), F.col("units_sold")
        )
        return F.when(F.count(units) == len(offsets), F.sum(units) / len(offsets))

    skip_reason = F.when(F.isnull("lag_1"), STALE_STOCK).when(
        ~_has_full_history(), SHORT_HISTORY
    )
    return (
        records.groupBy("forecast_date", *STORE_PRODUCT_KEY)
        .agg(
            *(
                mean_demand(*bounds).alias(name)
                for name, bounds in DEMAND_FEATURES.items()
            )
        )
        .select(
            "*", *_calendar_features("forecast_date"), skip_reason.alias("left_out")
        )
    )


def assign_train_test_split(
    weeks: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add the split label ``side``, given one row per ``date`` with its ``examples`` count.

    The earliest dates form the training set and the rest the test set, so no week spans both and
    no future data leaks into training. ``side`` is null for dates without examples, and for all
    dates if the training set would be empty.
    """
    if not 0 < train_fraction < 1:
        raise ValueError(
            f"the training fraction must lie between 0 and 1, not {train_fraction}"
        )
    has_examples = F.col("examples") > 0
    week_rank = F.count_if(has_examples).over(Window.orderBy("date"))
    eligible_weeks = F.count_if(has_examples).over(Window.partitionBy())
    train_weeks = F.floor(eligible_weeks * F.lit(Decimal(str(train_fraction))))
    split = F.when(week_rank <= train_weeks, TRAIN).otherwise(TEST)
    return weeks.withColumn("side", F.when(has_examples & (train_weeks > 0), split))


def summarize_split(
    inventory: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Return one row with the panel size and the size and date range of each split."""
    weekly_counts = (
        build_weekly_features(inventory)
        .groupBy("date")
        .agg(
            F.count("*").alias("observations"),
            F.count_if(F.col("units_sold") == 0).alias("zero_sales_weeks"),
            F.count_if(_has_full_history()).alias("examples"),
        )
    )

    def when_split(split: str, name: str) -> Column:
        return F.when(F.col("side") == split, F.col(name))

    summary = assign_train_test_split(weekly_counts, train_fraction).agg(
        total("observations").alias("observations"),
        total("zero_sales_weeks").alias("zero_sales_weeks"),
        total("examples").alias("eligible_rows"),
        *(
            F.count(when_split(split, "date")).alias(f"{split}_weeks")
            for split in (TRAIN, TEST)
        ),
        *(
            total(when_split(split, "examples")).alias(f"{split}_rows")
            for split in (TRAIN, TEST)
        ),
        F.min(when_split(TRAIN, "date")).alias("train_date_min"),
        F.max(when_split(TRAIN, "date")).alias("train_date_max"),
        F.min(when_split(TEST, "date")).alias("test_date_min"),
        F.max(when_split(TEST, "date")).alias("test_date_max"),
    )
    return combine_scalar_rows(
        inventory.agg(F.count_distinct(*STORE_PRODUCT_KEY).alias("series")), summary
    )
