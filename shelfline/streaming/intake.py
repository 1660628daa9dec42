"""Streaming ingestion and validation of raw ledger rows and orders.

An accepted row is retracted if another version of its key arrives later. To support this, every
row is appended to an arrivals table partitioned by the month of its week, and a key hash index
records the months in which each key appears. Each micro-batch is validated together with earlier
rows for the same keys, using the same code as a full load, and only changed results are written.
This state is stored in a table rather than the state store because it is as large as the history.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.cells import parse_date, parse_number, parse_whole
from shelfline.functions.dates import month_start, period_label
from shelfline.functions.numbers import total
from shelfline.model import (
    INVENTORY,
    LEDGER_RAW,
    ORDERS_RAW,
    STORE_PRODUCT_KEY,
    PRICE_TYPE,
    SALES_ORDERS,
    Table,
)
from shelfline.operators import screening
from shelfline.operators.joins import join_lookups, key_hash, label_sums, row_hash
from shelfline.operators.merge import months_of
from shelfline.plans.cleaning import CLEAN_LEDGER
from shelfline.plans.job import QUARANTINE, Job
from shelfline.quality.ledger import examine_ledger
from shelfline.quality.orders import examine_orders
from shelfline.sources.tables import Tables
from shelfline.streaming.runner import Feed
from shelfline.streaming.state import (
    RunningTotals,
    hash_bucket,
    collect_partition_values,
)

ARRIVALS = "arrivals"
KEY_INDEX = "key_index"
WEEKLY_DEMAND = RunningTotals(
    "demand_changes",
    ("week_start", *STORE_PRODUCT_KEY),
    ("order_count", "units_sold", "revenue"),
)


def ledger_feed(arriving: Tables, masters: Tables) -> Feed:
    """Build a feed that maintains the clean ledger and its quarantine table."""

    def apply_batch(job: Job, rows: DataFrame) -> None:
        # The key includes the week, so index lookups only need the months in this batch.
        hash_expr = key_hash([F.col(name).cast("string") for name in LEDGER_RAW.key])
        batch = _Batch(job, rows, LEDGER_RAW, hash_expr, period_label("month"))
        valid_df = screening.accepted(batch.screen(examine_ledger, masters), INVENTORY)
        batch.update(CLEAN_LEDGER, valid_df, F.col("week_start"))

    return Feed(arriving.ledger_raw, apply_batch)


def demand_feed(arriving: Tables, masters: Tables) -> Feed:
    """Build a feed that totals valid orders by week, store and product, and quarantines the rest.

    For each batch's order IDs, previous contributions are retracted and current ones are added.
    """

    def apply_batch(job: Job, rows: DataFrame) -> None:
        # A row without an ID is always rejected, so it only needs to match its exact duplicates.
        hash_expr = F.nvl2(
            "order_id", F.xxhash64("order_id"), row_hash(ORDERS_RAW.columns)
        )
        batch = _Batch(
            job, rows, ORDERS_RAW, hash_expr, hash_bucket(job, F.col("key_hash"))
        )
        valid_df = screening.accepted(
            batch.screen(examine_orders, masters), SALES_ORDERS
        )
        previous_df = batch.accepted_before().withColumns(
            {
                "week_start": _parse_week_start(),
                "quantity": parse_whole("quantity"),
                "revenue": parse_number("revenue").cast(PRICE_TYPE),
            }
        )
        WEEKLY_DEMAND.add(
            job, _as_demand(valid_df, sign=1).union(_as_demand(previous_df, sign=-1))
        )

    return Feed(arriving.orders_raw, apply_batch)


def _as_demand(orders_df: DataFrame, sign: int) -> DataFrame:
    return orders_df.select(
        *WEEKLY_DEMAND.key,
        F.lit(sign).alias("order_count"),
        (sign * F.col("quantity")).alias("units_sold"),
        (sign * F.col("revenue")).alias("revenue"),
    )


def _parse_week_start() -> Column:
    return parse_date("week_start")


class _Batch:
    """A raw micro-batch, appended to the arrivals table, plus the ``earlier`` rows for its keys.

    Rows that affect each other's validation result have the same ``hash_expr`` value. The index
    stores these values as ``key_hash``, each with a ``month``, partitioned by ``index_partition``.
    """

    def __init__(
        self,
        job: Job,
        rows: DataFrame,
        table: Table,
        hash_expr: Column,
        index_partition: Column,
    ):
        self._job = job
        self._table = table
        self._identity = hash_expr.alias("key_hash")
        self._previous = job.draft.output.latest()
        normalized_df = screening.normalize_nulls(rows)
        self.arrived = job.draft.write_parts(
            ARRIVALS, normalized_df, period_label(_parse_week_start())
        )
        keys_df = self.arrived.select(
            self._identity, month_start(_parse_week_start()).alias("month")
        ).distinct()
        keys_df = job.draft.write_parts(KEY_INDEX, keys_df, index_partition)

        self.earlier = self.arrived.limit(0)
        self.earlier_months = []
        if self._previous:
            index_df = self._previous.read(
                KEY_INDEX, collect_partition_values(keys_df, index_partition)
            )
            seen_df = job.scratch.keep(
                label_sums(index_df, keys_df.select("key_hash"), how="semi")
            )
            self._seen_keys = seen_df.select("key_hash").distinct()
            self.earlier_months = months_of(seen_df, "month")
        if self.earlier_months:
            candidates_df = self._previous.read(ARRIVALS, self.earlier_months)
            self.earlier = job.scratch.keep(self._by_seen_keys(candidates_df, "semi"))

    def screen(self, validate: Callable[..., DataFrame], masters: Tables) -> DataFrame:
        """Validate new and earlier rows for the batch's keys, and quarantine rejected rows."""
        scratch = self._job.scratch
        deduped_df = screening.deduplicate_rows(
            self.arrived.union(self.earlier), self._table.key, scratch
        )
        validated_df = screening.materialize_validated(
            validate(deduped_df, masters), scratch
        )
        rejected_df = screening.get_rejected_rows(validated_df, self._table)
        self._job.meanwhile(self.update, QUARANTINE, rejected_df, _parse_week_start())
        return validated_df

    def accepted_before(self) -> DataFrame:
        """Return the distinct earlier rows that were not quarantined when this batch arrived."""
        if not self.earlier_months:
            return self.earlier
        quarantined_df = self._previous.read(QUARANTINE, self.earlier_months)
        return self.earlier.distinct().subtract(
            quarantined_df.select(*self.earlier.columns)
        )

    def update(self, name: str, rows: DataFrame, week: Column) -> None:
        """Replace a table's records for the batch's keys with ``rows``.

        Only monthly partitions with deleted rows are rewritten; the others have missing rows
        appended. Rows with new keys cannot be in the table yet, so they skip the comparison.
        """
        stale_months: Collection[str] = []
        if self.earlier_months:
            stored_df = self._previous.read(name, self.earlier_months)
            existing_df, updated_df = self._job.scratch.keep_all(
                self._by_seen_keys(stored_df, "semi"), self._by_seen_keys(rows, "semi")
            )
            stale_months = months_of(existing_df.subtract(updated_df), week)
            retained_df = existing_df.filter(~period_label(week).isin(stale_months))
            unmatched_df = self._by_seen_keys(
                self._previous.read(name, stale_months).union(rows), "anti"
            )
            rows = unmatched_df.union(updated_df.subtract(retained_df))
        self._job.attach_parts(name, rows, period_label(week), stale_months)

    def _by_seen_keys(self, rows: DataFrame, how: str) -> DataFrame:
        hashed_df = rows.select("*", self._identity)
        return join_lookups(hashed_df, self._seen_keys, how=how).drop("key_hash")


def summarize_ledger_by_week(clean_ledger_df: DataFrame) -> DataFrame:
    """Aggregate the clean ledger by week and category to report ingestion progress."""
    return clean_ledger_df.groupBy("week_start", "category").agg(
        F.count("*").alias("records"),
        total("units_sold").alias("units_sold"),
        total("closing_stock").alias("closing_stock"),
        total("stockout_flag").alias("stockouts"),
        total("units_received_missing_flag").alias("missing_receipts"),
    )
