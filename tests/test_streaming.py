"""Tests for streaming feeds across micro-batches: retractions, late data, restarts and replays."""

import uuid

import pytest
from pyspark.errors import StreamingQueryException

from shelfline.errors import PublishConflictError
from shelfline.model import INVENTORY, LEDGER_RAW, ORDERS_RAW, SALES_ORDERS
from shelfline.plans.job import QUARANTINE
from shelfline.sources.publishing import Draft, Output
from shelfline.streaming import intake, queries, sales, stock
from shelfline.streaming.runner import open_streaming_tables
from tests.support import (
    as_text,
    collect_as_dict,
    order,
    record,
    store,
    make_tables,
    week,
    write_table,
)


class StreamingHarness:
    """Manage a landing directory and an output, restarting the query for each micro-batch."""

    def __init__(self, spark, base_dir):
        self.landing = base_dir / "landing"
        for table in (LEDGER_RAW, ORDERS_RAW, INVENTORY, SALES_ORDERS):
            (self.landing / table.name).mkdir(parents=True)
        self.arriving = open_streaming_tables(spark, str(self.landing))
        self.masters = make_tables(spark, base_dir / "masters")
        self.output = Output(spark, str(base_dir), "feed")

    def deliver(self, feed, table, *rows):
        write_table(
            self.landing / table.name / f"{uuid.uuid4().hex}.parquet", table, rows
        )
        return self.run(feed)

    def run(self, feed):
        self.query = feed.start(self.output)
        self.query.awaitTermination()
        return self.output.current()


@pytest.fixture
def site(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def test_duplicate_or_missing_id_does_not_rewrite_demand_or_quarantine(site):
    feed = intake.demand_feed(site.arriving, site.masters)
    orders = [
        order(order_id, number)
        for number in (0, 5)
        for order_id in (f"T{number}", None)
    ]
    first = site.deliver(feed, ORDERS_RAW, *map(as_text, orders))
    second = site.deliver(feed, ORDERS_RAW, as_text(orders[0]), as_text(order(None, 1)))
    assert second.folders(intake.WEEKLY_DEMAND.name) == first.folders(
        intake.WEEKLY_DEMAND.name
    )
    assert set(first.folders(QUARANTINE)) < set(second.folders(QUARANTINE))
    assert [row.reason for row in second.read(QUARANTINE).collect()] == [
        "missing_id"
    ] * 3


def test_conflicting_version_retracts_order_even_without_valid_week(site):
    feed = intake.demand_feed(site.arriving, site.masters)
    site.deliver(
        feed,
        ORDERS_RAW,
        *map(as_text, [order("T0", 0), order("T1", 0), order("T2", 9)]),
    )
    site.deliver(
        feed, ORDERS_RAW, as_text(order("T0", 20)), as_text(order("T2"), week_start="?")
    )
    final = site.deliver(feed, ORDERS_RAW, as_text(order("T0", 0)))
    assert collect_as_dict(
        intake.WEEKLY_DEMAND.read(final), "week_start", "order_count"
    ) == {week(0): 1}
    assert sorted(row.copies for row in final.read(QUARANTINE).collect()) == [
        1,
        1,
        1,
        2,
    ]


def test_resent_order_is_validated_against_current_master_data(spark, site, tmp_path):
    rows = [as_text(order("T1")), as_text(order("T2", store_id="S2"))]
    site.deliver(intake.demand_feed(site.arriving, site.masters), ORDERS_RAW, *rows)
    updated_masters = make_tables(spark, tmp_path / "later", stores=[store("S2")])
    final = site.deliver(
        intake.demand_feed(site.arriving, updated_masters), ORDERS_RAW, *rows
    )
    assert collect_as_dict(
        intake.WEEKLY_DEMAND.read(final), "store_id", "order_count"
    ) == {"S2": 1}
    assert collect_as_dict(final.read(QUARANTINE), "order_id", "reason") == {
        "T1": "unknown_store"
    }


def test_late_record_updates_average_demand_but_not_current_stock(site):
    feed = stock.stock_status_feed(site.arriving)
    initial = site.deliver(
        feed, INVENTORY, record(9, closing_stock=1), record(7), record(6)
    )
    assert initial.read(stock.STOCK_STATUS).first().risk_status is None

    final = site.deliver(feed, INVENTORY, record(8, units_sold=6), record(1))
    (status,) = final.read(stock.STOCK_STATUS).collect()
    assert (status.week_start, status.current_stock) == (week(9), 1)
    assert (status.average_weekly_demand, status.risk_status) == (3, "STOCKOUT_RISK")
    assert site.query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_single_record_rewrites_only_its_own_bucket(site):
    feed = stock.stock_status_feed(site.arriving)
    first = site.deliver(
        feed, INVENTORY, *(record(store_id=f"S{pair}") for pair in range(200))
    )
    second = site.deliver(feed, INVENTORY, record(1))
    before, after = (
        set(release.folders(stock.STOCK_STATUS)) for release in (first, second)
    )
    assert (len(before), len(after), len(after - before)) == (16, 16, 1)
    weeks = collect_as_dict(second.read(stock.STOCK_STATUS), "store_id", "week_start")
    assert weeks == {f"S{pair}": week(pair == 1) for pair in range(200)}


def test_orders_stay_open_until_inventory_record_arrives(site):
    feed = sales.reconciliation_feed(site.arriving)
    initial = site.deliver(feed, SALES_ORDERS, order())
    assert initial.read(sales.OPEN_ITEMS).collect() == [(week(0), 0, 0, 1, 0, 2)]
    final = site.deliver(feed, INVENTORY, record())
    assert final.read(sales.OPEN_ITEMS).collect() == [(week(0), 1, 0, 0, 2, 2)]
    assert final.folders(sales.BALANCES.name)[:-1] == initial.folders(
        sales.BALANCES.name
    )


def test_deltas_are_compacted_after_max_appends(site, monkeypatch):
    monkeypatch.setattr("shelfline.streaming.state._MAX_ADDITIONS", 2)
    feed = sales.reconciliation_feed(site.arriving)
    releases = [
        site.deliver(feed, SALES_ORDERS, order(f"T{number}")) for number in range(3)
    ]
    assert [release.read(sales.BALANCES.name).count() for release in releases] == [
        1,
        2,
        1,
    ]
    assert sales.BALANCES.read(releases[-1]).first().ordered_units == 6


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
@pytest.mark.parametrize(
    "table", [sales.OPEN_ITEMS, sales.MONTHLY_SALES, stock.STOCK_STATUS]
)
def test_batch_is_applied_exactly_once_after_crash(site, monkeypatch, table, published):
    source_table = SALES_ORDERS
    first_batch = [order("T1")]
    second_batch = [order("T2")]
    if table == sales.MONTHLY_SALES:
        feed = sales.monthly_sales_feed(site.arriving, site.masters)
        units_col = "units_sold"
    elif table == sales.OPEN_ITEMS:
        feed = sales.reconciliation_feed(site.arriving)
        units_col = "ordered_units"
    else:
        feed = stock.stock_status_feed(site.arriving)
        units_col = "average_weekly_demand"
        source_table = INVENTORY
        first_batch = [record(0, units_sold=10)]
        second_batch = map(record, (1, 2, 3))
    original_publish = Draft.publish

    def crash(draft):
        if published:
            original_publish(draft)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Draft, "publish", crash)
        site.deliver(feed, source_table, *first_batch)
    site.run(feed)
    assert (
        site.deliver(feed, source_table, *second_batch).read(table).first()[units_col]
        == 4
    )


def test_output_from_different_checkpoint_is_rejected(site):
    site.output.draft().publish()
    with pytest.raises(StreamingQueryException, match="not built from this checkpoint"):
        site.deliver(stock.stock_status_feed(site.arriving), INVENTORY, record())


def test_replay_requires_new_output(spark, awkward_dir, tmp_path):
    (tmp_path / "stream_stock_alerts").mkdir()
    with pytest.raises(PublishConflictError):
        queries.stream_stock_alerts(spark, awkward_dir, str(tmp_path))
