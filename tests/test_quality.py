"""Tests for cleaning rules, order lines and approximate profiling."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from shelfline.functions.cells import MISSING_MARKERS
from shelfline.model import STORE_PRODUCT_KEY
from shelfline.quality import profiles, queries
from shelfline.sources.tables import open_tables
from tests.support import (
    as_text,
    assert_same_rows,
    collect_as_dict,
    order,
    record,
    supplier,
    week,
    write_dataset,
)


def test_each_ledger_error_has_its_own_reject_reason(spark, tmp_path):
    # These invalid values are synthetic.
    errors = {
        "bad_date": {"week_start": "pending"},
        "not_monday": {"week_start": "2025-01-07"},
        "bad_number": {"units_received": "some"},
        "bad_flag": {"stockout_flag": "2"},
        "unknown_store": {"store_id": "s1"},
        "unknown_product": {"product_id": "NA"},
        "unknown_supplier": {"supplier_id": "V1 "},
        "supplier_mismatch": {"supplier_id": "V2"},
        "category_mismatch": {"category": "Dairies"},
    }
    rows = [
        as_text(record(number), **overrides)
        for number, overrides in enumerate(errors.values())
    ]
    valid_row = as_text(
        record(20), category="\tDAIRY ", units_sold=" 2.0", units_received="N/A"
    )
    raw_rows = [*rows, rows[0], valid_row] * 2
    data_dir = write_dataset(
        tmp_path, suppliers=[supplier(), supplier("V2")], ledger_raw=raw_rows
    )
    copies = collect_as_dict(
        queries.ledger_rejects(spark, data_dir), "reason", "copies"
    )
    assert copies == dict.fromkeys(errors, 2) | {"bad_date": 4}


def test_reformatted_value_is_a_conflict_but_different_null_marker_is_a_duplicate(
    spark, tmp_path
):
    rows = [
        as_text(record(0)),
        as_text(record(0), units_sold="2.0"),
        as_text(record(1), units_received="NA"),
        as_text(record(1), units_received=None),
    ]
    conflicts = queries.ledger_key_conflicts(
        spark, write_dataset(tmp_path, ledger_raw=rows)
    )
    assert conflicts.collect() == [("S1", "P1", str(week(0)), 2, 2, "units_sold")]


def test_discount_range_has_one_cent_tolerance(spark, tmp_path):
    prices = ["9.48", "9.49", "10.00", "10.01"]
    rows = [
        as_text(order(p), quantity="1", transaction_unit_price=p, revenue=p)
        for p in prices
    ]
    rejects = queries.order_rejects(spark, write_dataset(tmp_path, orders_raw=rows))
    reasons = collect_as_dict(rejects, "order_id", "reason")
    assert reasons == {"9.48": "discount_range", "10.01": "discount_range"}


def test_offsetting_weekly_mismatches_are_both_reported(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        inventory=[record(0), record(1), record(2, units_sold=0)],
        sales_orders=[order("T1", 0, quantity=3), order("T2", 1, quantity=1)],
    )
    mismatches = queries.sales_inventory_mismatches(spark, data_dir)
    assert collect_as_dict(mismatches, "week_start", "difference") == {
        week(0): 1,
        week(1): -1,
    }


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_quartiles_are_within_tolerance_and_outlier_counts_are_exact(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/inventory.parquet").to_pylist():
        for name in profiles.STOCK_MEASURES:
            if row[name] is not None:
                groups[row["category"], name].append(row[name])

    profile = queries.inventory_profile_approx(spark, data_dir).collect()
    assert len(profile) == len(groups)
    for category, name, count, min_value, max_value, q1, q3, outliers in profile:
        values = sorted(groups[category, name])
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for quartile, fraction in ((q1, 0.25), (q3, 0.75)):
            ranks = [n for n, value in enumerate(values, start=1) if value == quartile]
            assert (
                min(abs(rank - fraction * count) for rank in ranks) <= 0.001 * count + 1
            )
        iqr_margin = 1.5 * (q3 - q1)
        assert outliers == sum(
            not q1 - iqr_margin <= value <= q3 + iqr_margin for value in values
        )


def test_all_null_measure_has_empty_profile(spark, tmp_path):
    data_dir = write_dataset(tmp_path, inventory=[record(units_received_clean=None)])
    profile = queries.inventory_profile_approx(spark, data_dir).filter(
        "value_count = 0"
    )
    assert profile.collect() == [
        ("Dairy", "units_received_clean", 0, None, None, None, None, 0)
    ]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, sample_dir
):
    rows = pq.read_table(f"{sample_dir}/orders_raw.parquet").to_pylist()

    def count_distinct(*columns):
        keys = {tuple(row[column] for column in columns) for row in rows}
        return sum(set(key).isdisjoint({None, *MISSING_MARKERS}) for key in keys)

    counts = queries.delivery_distinct_counts_approx(spark, sample_dir)
    exact = [
        count_distinct("order_id"),
        *map(count_distinct, STORE_PRODUCT_KEY),
        count_distinct(*STORE_PRODUCT_KEY),
    ]
    _, row_count, *estimates = counts.filter("period = 'all'").first()
    assert row_count == len(rows)
    assert estimates == pytest.approx(exact, rel=0.05)

    raw_df = open_tables(spark, sample_dir).orders_raw
    union_counts = profiles.approximate_distinct_counts(
        raw_df.union(raw_df).repartition(7)
    )
    assert_same_rows(
        union_counts.drop("row_count").collect(), counts.drop("row_count").collect()
    )


def test_approx_distinct_counts_skip_missing_ids_and_keep_undated_rows(spark, tmp_path):
    rows = map(
        as_text, [order("T1"), order("NA", store_id=None), order("T2", order_date="?")]
    )
    counts = queries.delivery_distinct_counts_approx(
        spark, write_dataset(tmp_path, orders_raw=rows)
    )
    assert sorted(counts.collect()) == [
        ("2025-01", 2, 1, 1, 1, 1),
        ("all", 3, 2, 1, 1, 1),
        ("undated", 1, 1, 1, 1, 1),
    ]


def test_empty_input_still_returns_total_row(spark, tmp_path):
    counts = queries.delivery_distinct_counts_approx(spark, write_dataset(tmp_path))
    assert counts.collect() == [("all", 0, 0, 0, 0, 0)]
