"""Streaming sales totals and incremental reconciliation of orders against the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import month_label, month_start
from shelfline.functions.numbers import sum_money, ratio
from shelfline.model import RECORD_KEY
from shelfline.operators.combine import union_by_name
from shelfline.operators.joins import join_lookups, key_hash, split_by_keys
from shelfline.operators.merge import months_of
from shelfline.operators.rollup import roll_up
from shelfline.plans.job import Job
from shelfline.quality import reconciliation
from shelfline.sources.tables import Tables
from shelfline.streaming.runner import Feed
from shelfline.streaming.state import RunningTotals

MONTHLY_SALES = "monthly_sales"
OPEN_ITEMS = "open_items"
BALANCES = RunningTotals("balance_changes", RECORD_KEY, reconciliation.BALANCE_MEASURES)


def monthly_sales_feed(arriving: Tables, masters: Tables) -> Feed:
    """Maintain sales KPIs per month, region and category. The table grows only as months are added.

    Orders are joined per micro-batch so that skewed store or product keys can be detected and
    spread across partitions.
    """

    def apply_batch(job: Job, orders: DataFrame) -> None:
        enriched_orders = join_lookups(orders, masters.stores, masters.products)
        totals = _monthly_totals(enriched_orders).withColumn(
            "month", month_label("month")
        )
        if MONTHLY_SALES in job.draft.tables:
            totals = _monthly_totals(totals.union(job.draft.read(MONTHLY_SALES)))
        job.draft.write(MONTHLY_SALES, totals)

    orders = arriving.sales_orders.select(
        "store_id",
        "product_id",
        month_start("order_date").alias("month"),
        F.col("revenue").alias("synthetic_revenue"),
        F.lit(1).alias("synthetic_orders"),
        F.col("quantity").alias("units_sold"),
        F.col("order_date").alias("last_order_date"),
    )
    return Feed(orders, apply_batch)


def _monthly_totals(sales: DataFrame) -> DataFrame:
    revenue = sum_money("synthetic_revenue")
    order_count = F.sum("synthetic_orders")
    return sales.groupBy("month", "region", "category").agg(
        revenue.alias("synthetic_revenue"),
        order_count.alias("synthetic_orders"),
        F.sum("units_sold").alias("units_sold"),
        ratio(revenue, order_count).alias("synthetic_aov_proxy"),
        F.max("last_order_date").alias("last_order_date"),
    )


def reconciliation_feed(arriving: Tables) -> Feed:
    """Maintain balances per store, product and week, and open item totals per week.

    Orders and ledger entries can arrive in either order, so entries are simply appended. For the
    keys in a batch, the previous open items are subtracted from the weekly totals and the current
    ones are added.
    """

    def apply_batch(job: Job, batch: DataFrame) -> None:
        deltas = job.scratch.keep(reconciliation.aggregate_balances(batch))
        if OPEN_ITEMS in job.draft.tables:
            job.attach(OPEN_ITEMS, _update_open_items(job, deltas))
        else:
            job.attach(OPEN_ITEMS, reconciliation.open_items(deltas, "week_start"))
        BALANCES.add(job, deltas)

    entries = [
        reconciliation.order_entries(arriving.sales_orders),
        reconciliation.ledger_entries(arriving.inventory),
    ]
    return Feed(union_by_name(entries), apply_batch)


def _update_open_items(job: Job, deltas: DataFrame) -> DataFrame:
    stored_deltas = job.draft.read(BALANCES.name, months_of(deltas, "week_start"))
    key_hashes = job.scratch.keep(deltas.select(key_hash(RECORD_KEY)))
    prior_deltas, _ = split_by_keys(stored_deltas, RECORD_KEY, key_hashes)
    before, after = (
        reconciliation.open_items(
            reconciliation.aggregate_balances(*entries), "week_start"
        )
        for entries in ([prior_deltas], [prior_deltas, deltas])
    )
    _, *measures = before.columns
    retractions = before.withColumns({name: -F.col(name) for name in measures})
    return roll_up(
        union_by_name([job.draft.read(OPEN_ITEMS), retractions, after]),
        ["week_start"],
        measures,
    )
