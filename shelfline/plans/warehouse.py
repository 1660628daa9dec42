"""Stage 3: the five warehouse tables, rebuilt from the cleaned delivery and published together."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import month_label
from shelfline.functions.numbers import to_cents, total
from shelfline.model import (
    FACT_TABLES,
    INVENTORY,
    MASTER_TABLES,
    RECORD_KEY,
    SALES_ORDERS,
)
from shelfline.operators import checks
from shelfline.operators.combine import combine_scalar_rows, union_by_name
from shelfline.operators.joins import join_lookups
from shelfline.operators.rollup import as_sales
from shelfline.operators.rules import any_null
from shelfline.operators.series import get_latest_records
from shelfline.operators.sizing import is_small
from shelfline.plans.job import QUARANTINE, Job
from shelfline.plans.steps import check_masters
from shelfline.quality import facts, ledger, orders, profiles
from shelfline.quality.reconciliation import (
    has_ledger_record,
    open_items,
    find_orphan_order_keys,
    unsettled_weeks,
)
from shelfline.reports import sales, stock, suppliers
from shelfline.session import ActionPool
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import Tables, get_release_tables

LOAD_TOTALS = "load_totals"
QUESTIONS = "business_questions"
UNRECONCILED_WEEKS = "unsettled_weeks"

_OPTIONAL_COLUMNS = ("units_received_raw", "units_received_clean")


def load_warehouse(
    job: Job, delivery: Tables, clean_ledger: DataFrame, clean_orders: DataFrame
) -> None:
    """Write the five tables, then check, total and question them as they were written."""

    def require_fresh(
        written: DataFrame, clean: Callable[[Tables, Scratch], DataFrame]
    ) -> None:
        """Refuse an input that stems from another delivery or other masters than those at hand."""
        job.require(
            checks.same_checksum(clean.__name__, written, clean(delivery, job.scratch))
        )

    job.meanwhile(require_fresh, clean_orders, orders.clean_orders)
    job.meanwhile(require_fresh, clean_ledger, ledger.clean_ledger)
    job.meanwhile(_profile_delivery, job, delivery)
    loadable = write_tables(job, delivery, clean_ledger, clean_orders)

    warehouse = get_release_tables(job.draft)
    job.meanwhile(_ask_business_questions, job, warehouse)
    job.meanwhile(_check_rows, job, warehouse)
    _check_totals_and_keys(job, warehouse, _sizes(delivery, clean_ledger, loadable))


def write_tables(
    job: Job, masters: Tables, clean_ledger: DataFrame, clean_orders: DataFrame
) -> DataFrame:
    """Write the masters, the ledger and the orders that have a record; return those orders."""
    with ActionPool(job.spark) as pool:
        for table in MASTER_TABLES:
            pool.start(job.draft.write, table.name, masters[table])
        pool.start(
            job.draft.write_parts,
            INVENTORY.name,
            clean_ledger,
            month_label("week_start"),
        )
        loadable, left_out = _split_orphan_orders(
            clean_orders, clean_ledger, job.scratch
        )
        pool.start(
            job.draft.write_parts,
            SALES_ORDERS.name,
            loadable,
            month_label("order_date"),
        )
        pool.start(job.draft.write, QUARANTINE, left_out)
        pool.wait()
    return loadable


def _split_orphan_orders(
    sold: DataFrame, inventory: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """The orders that have a record, and the others with that ``reason``.

    The few weeks without a record are found first, so the orders are joined only to those.
    """
    record = F.struct(*RECORD_KEY).alias("record")
    reason = F.lit("no_record").alias("reason")
    unrecorded = scratch.keep(
        find_orphan_order_keys(sold, inventory).select(record, reason)
    )
    marked = join_lookups(sold.select("*", record), unrecorded, how="left").drop(
        "record"
    )
    if not is_small(unrecorded):
        # The join shuffles the orders, which should happen only once.
        marked = scratch.keep(marked)
    return marked.filter("reason IS NULL").drop("reason"), marked.filter(
        "reason IS NOT NULL"
    )


def _profile_delivery(job: Job, delivery: Tables) -> None:
    raw = delivery.ledger_raw
    job.attach("category_variants", ledger.category_variants(raw, delivery.products))
    job.attach("numeric_profile", profiles.numeric_profile(raw, job.scratch))


def _sizes(masters: Tables, inventory: DataFrame, sales_orders: DataFrame) -> DataFrame:
    return combine_scalar_rows(
        *(
            masters[table].selectExpr(f"count(*) AS {table.name}_rows")
            for table in MASTER_TABLES
        ),
        inventory.agg(
            F.count("*").alias("inventory_rows"),
            total("units_sold").alias("inventory_units_sold"),
        ),
        sales_orders.agg(
            F.count("*").alias("sales_rows"),
            total("quantity").alias("synthetic_sales_quantity"),
            to_cents(total("revenue")).alias("synthetic_revenue_cents"),
        ),
    )


def _check_rows(job: Job, warehouse: Tables) -> None:
    check_masters(job, warehouse)
    for table in FACT_TABLES:
        incomplete = any_null(
            name for name in table.columns if name not in _OPTIONAL_COLUMNS
        )
        job.require(
            checks.expect_no_violations(
                table.name, warehouse[table], {"null_value": incomplete}
            )
        )
    for audit in (facts.audit_inventory, facts.audit_sales_orders):
        job.require(checks.expect_clean_audit(audit(warehouse)))


def _check_totals_and_keys(job: Job, warehouse: Tables, input_sizes: DataFrame) -> None:
    """Write the control totals. The two shuffles that they take also prove the facts' keys."""
    inventory = warehouse.inventory
    sold = warehouse.sales_orders
    unsettled = job.draft.write(UNRECONCILED_WEEKS, unsettled_weeks(sold, inventory))
    key_rules = {
        "duplicate_record": F.col("records") > 1,
        "no_record": ~has_ledger_record(),
    }
    job.require(checks.expect_no_violations("weeks", unsettled, key_rules))

    totals = combine_scalar_rows(
        _sizes(warehouse, inventory, sold),
        sold.selectExpr("count(DISTINCT order_id) AS synthetic_orders"),
        job.draft.read(QUARANTINE).selectExpr("count(*) AS orders_without_record"),
        open_items(unsettled).selectExpr("unmatched_records AS unreconciled_records"),
    )
    totals, input_sizes = job.scratch.keep_all(totals, input_sizes)
    job.attach(LOAD_TOTALS, totals.unpivot([], totals.columns, "metric", "value"))
    job.require(
        checks.expect_equal_totals({"inputs": input_sizes}, totals),
        checks.expect_equal_columns(
            totals, {"sales_orders.distinct_ids": ("synthetic_orders", "sales_rows")}
        ),
    )
    job.advise(checks.expect_all_zero("loaded", totals.select("orders_without_record")))


def _ask_business_questions(job: Job, warehouse: Tables) -> None:
    """Note with how many rows the new tables answer each standing question.

    A first load may be empty, but no load replaces a warehouse that answered what it cannot.
    """
    sold = as_sales(warehouse.sales_orders)
    inventory = warehouse.inventory
    stores = warehouse.stores
    products = warehouse.products
    answers = {
        "monthly_sales_growth": sales.monthly_growth(sold, inventory),
        "product_sales_ranking": sales.rank_products(sold, products),
        "segment_sales_ranking": sales.rank_segments(sold, products, stores),
        "latest_stock_levels": get_latest_records(inventory, "closing_stock"),
        "latest_stock_below_thresholds": stock.find_stock_below_thresholds(inventory),
        "latest_stock_by_segment": stock.latest_by_segment(inventory, stores, products),
        "stockout_by_segment": stock.stockouts_by_segment(inventory, stores),
        "monthly_inventory_trend": stock.monthly_trend(inventory),
        "supplier_scorecard": suppliers.scorecard(
            warehouse.suppliers, products, inventory
        ),
    }
    sizes = union_by_name(
        answer.selectExpr(f"'{question}' AS question", "count(*) AS row_count")
        for question, answer in answers.items()
    )
    # An empty list of pairs below their thresholds is good news; any other empty answer is not.
    unanswered = job.draft.write(QUESTIONS, sizes).filter(
        "row_count = 0 AND question != 'latest_stock_below_thresholds'"
    )
    job.advise(checks.expect_no_rows(f"{QUESTIONS}.unanswered", unanswered))
    if earlier := job.draft.output.latest():
        lost = unanswered.join(
            earlier.read(QUESTIONS).filter("row_count > 0"), "question", "semi"
        )
        job.require(checks.expect_no_rows(f"{QUESTIONS}.no_longer_answered", lost))
