"""Latest stock and risk status per store-product pair, from weekly records arriving in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.forecasting.moving_average import MOVING_AVERAGE_WEEKS
from shelfline.functions.dates import DAYS_PER_WEEK, add_weeks
from shelfline.model import STORE_PRODUCT_KEY
from shelfline.operators.series import latest
from shelfline.plans.job import Job
from shelfline.risk.rules import classify_risk
from shelfline.sources.tables import Tables
from shelfline.streaming.runner import Feed
from shelfline.streaming.state import hash_bucket, collect_partition_values

STOCK_STATUS = "stock_status"


def stock_status_feed(arriving: Tables) -> Feed:
    """Maintain one stock status row per store-product pair.

    Spark's aggregation state holds a ring buffer per pair, where each record replaces the one from
    four weeks earlier, so state size depends on the number of pairs rather than on history length.
    A micro-batch emits only the pairs it contains, and only their buckets are rewritten.
    """
    slot = F.pmod(
        F.floor(F.unix_date("week_start") / DAYS_PER_WEEK), F.lit(MOVING_AVERAGE_WEEKS)
    )
    slot_weeks = [
        F.when(slot == index, F.col("week_start"))
        for index in range(MOVING_AVERAGE_WEEKS)
    ]
    cutoff_week = add_weeks(F.max("week_start"), -MOVING_AVERAGE_WEEKS)
    recent_units = sum(
        F.when(F.max(week) > cutoff_week, F.max_by("units_sold", week))
        for week in slot_weeks
    )
    # Group by weekday too: records on different weekdays are never a whole number of weeks apart.
    positions = arriving.inventory.groupBy(
        *STORE_PRODUCT_KEY, F.weekday("week_start").alias("weekday")
    ).agg(
        F.max("week_start").alias("week_start"),
        latest("closing_stock").alias("current_stock"),
        latest("safety_stock").alias("safety_stock"),
        latest("reorder_point").alias("reorder_point"),
        latest("units_sold").cast("double").alias("forecast_demand"),
        (recent_units / MOVING_AVERAGE_WEEKS).alias("average_weekly_demand"),
    )
    return Feed(
        classify_risk(positions).drop("weekday", "risk_reason"),
        _merge_statuses,
        "update",
    )


def _merge_statuses(job: Job, batch: DataFrame) -> None:
    updates = job.scratch.keep(batch)
    bucket = hash_bucket(job, F.xxhash64(*STORE_PRODUCT_KEY))
    candidates = updates.withColumn("is_update", F.lit(True))
    affected_buckets = []
    if STOCK_STATUS in job.draft.tables:
        affected_buckets = collect_partition_values(updates, bucket)
        existing = job.draft.read(STOCK_STATUS, affected_buckets)
        candidates = candidates.union(existing.withColumn("is_update", F.lit(False)))
    latest_status = F.max_by(
        F.struct(*updates.columns), F.struct("week_start", "is_update")
    )
    merged = (
        candidates.groupBy(*STORE_PRODUCT_KEY)
        .agg(latest_status.alias("status"))
        .select("status.*")
    )
    job.draft.write_parts(STOCK_STATUS, merged, bucket, affected_buckets)
