"""Window functions and aggregates over the weekly time series of each store-product pair.

A pair has at most one record per date, so window partitions are bounded by the date range however
many stores there are. Offsets use dates rather than row positions, so a missing week is never
skipped over or treated as zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from shelfline.functions.dates import DAYS_PER_WEEK, add_weeks
from shelfline.model import STORE_PRODUCT_KEY


def previous_value(column: Column | str) -> Column:
    """Return the value from the pair's previous record, regardless of gaps."""
    return F.lag(column).over(
        Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("week_start")
    )


def _series_window() -> WindowSpec:
    # Records on different weekdays are never a whole number of weeks apart.
    return Window.partitionBy(*STORE_PRODUCT_KEY, "_weekday").orderBy("_day")


def _weeks(start: int, end: int) -> WindowSpec:
    return _series_window().rangeBetween(start * DAYS_PER_WEEK, end * DAYS_PER_WEEK)


def value_at_week_offset(column: str, offset: int) -> Column:
    """Return the value exactly ``offset`` weeks away (negative is earlier), or null if missing."""
    return F.first(column).over(_weeks(offset, offset))


def rolling_mean(column: str, start: int, end: int) -> Column:
    """Return the mean over week offsets ``start`` to ``end``, or null if any week is missing."""
    window = _weeks(start, end)
    num_weeks = end - start + 1
    return F.when(
        F.count("*").over(window) == num_weeks, F.sum(column).over(window) / num_weeks
    )


def rolling_integer_mean(column: str, start: int, end: int) -> Column:
    """Compute ``rolling_mean`` for an integer column at a cost independent of the window size.

    Spark recomputes the sum of a sliding frame for each row. For integers, the difference of two
    running totals gives exactly the same result.
    """
    if start == end:
        return rolling_mean(column, start, end)

    def aggregate_over_range(aggregate: Column) -> Column:
        bounds = (end * DAYS_PER_WEEK, (start - 1) * DAYS_PER_WEEK)
        windows = (
            _series_window().rangeBetween(Window.unboundedPreceding, bound)
            for bound in bounds
        )
        end_total, prior_total = (
            F.coalesce(aggregate.over(window), F.lit(0)) for window in windows
        )
        return end_total - prior_total

    num_weeks = end - start + 1
    is_valid = (aggregate_over_range(F.count("*")) == num_weeks) & (
        aggregate_over_range(F.count(column)) > 0
    )
    return F.when(is_valid, aggregate_over_range(F.sum(column)) / num_weeks)


def with_series_columns(inventory: DataFrame, **columns: Column) -> DataFrame:
    """Add ``value_at_week_offset`` and rolling mean columns using one shuffle and one sort."""
    with_window_keys = inventory.withColumns(
        {"_weekday": F.weekday("week_start"), "_day": F.unix_date("week_start")}
    )
    return with_window_keys.withColumns(columns).drop("_weekday", "_day")


def latest(column: str) -> Column:
    """Return an aggregate expression for the value in a pair's latest record."""
    return F.max_by(column, "week_start")


def get_latest_records(inventory: DataFrame, *columns: str) -> DataFrame:
    """Return each pair's latest record, however old. Aggregating avoids shuffling earlier weeks."""
    return inventory.groupBy(*STORE_PRODUCT_KEY).agg(
        F.max("week_start").alias("week_start"),
        *(latest(name).alias(name) for name in columns)
    )


def latest_week(inventory: DataFrame, offset: int = 0) -> Column:
    """Return the latest ``week_start``, shifted by ``offset`` weeks, as a scalar subquery."""
    return inventory.agg(add_weeks(F.max("week_start"), offset)).scalar()


def filter_recent_weeks(inventory: DataFrame, num_weeks: int) -> DataFrame:
    """Filter to the table's last ``num_weeks`` weeks. The bound is pushed down to the scan."""
    first_week = latest_week(inventory, 1 - num_weeks)
    week = F.col("week_start")
    return inventory.filter(
        (week >= first_week) & (F.weekday(week) == F.weekday(first_week))
    )
