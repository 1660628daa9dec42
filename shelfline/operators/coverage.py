"""Date coverage of the weekly inventory. Growth is only reported between complete months.

Every DataFrame here has at most one row per calendar day, regardless of inventory size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import DAYS_PER_WEEK, month_start, week_end
from shelfline.operators.combine import with_scalars


def with_inventory_date_range(df: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add ``span_start`` and ``span_end``, the first and last dates covered by inventory weeks."""
    date_range = inventory.agg(
        F.min("week_start").alias("span_start"),
        week_end(F.max("week_start")).alias("span_end"),
    )
    return with_scalars(df, date_range)


def is_month_in_range(date_col: Column | str) -> Column:
    """Check that the date's whole month is in the inventory date range. Gaps are not detected."""
    in_range = (month_start(date_col) >= F.col("span_start")) & (
        F.last_day(date_col) <= F.col("span_end")
    )
    return F.coalesce(in_range, F.lit(False))


def get_covered_months(inventory: DataFrame) -> DataFrame:
    """Return the ``month_start`` of each month fully covered by inventory weeks."""
    weeks = inventory.select("week_start").distinct()
    days = weeks.select(
        F.explode(F.sequence("week_start", week_end("week_start"))).alias("day")
    )
    distinct_days = F.bit_count(F.bit_or(F.expr("shiftleft(1L, dayofmonth(day))")))
    months = days.groupBy(month_start("day").alias("month_start")).agg(
        distinct_days.alias("days")
    )
    return months.filter(F.col("days") == F.dayofmonth(F.last_day("month_start"))).drop(
        "days"
    )


def get_week_intervals(inventory: DataFrame) -> DataFrame:
    """Return each inventory week with the previous week and the number of days between them."""
    previous_week = F.lag("week_start").over(Window.orderBy("week_start"))
    weeks = (
        inventory.select("week_start")
        .distinct()
        .withColumn("previous_week_start", previous_week)
    )
    return weeks.withColumn(
        "step_days", F.datediff("week_start", "previous_week_start")
    )


def week_gaps(inventory: DataFrame) -> DataFrame:
    """Return the inventory weeks that do not start exactly seven days after the previous one."""
    return get_week_intervals(inventory).filter(F.col("step_days") != DAYS_PER_WEEK)
