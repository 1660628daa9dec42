"""Tests for rolling means computed from running totals."""

import random

from shelfline.forecasting.features import DEMAND_FEATURES, build_weekly_features
from shelfline.operators.series import with_series_columns, rolling_mean
from tests.support import assert_same_rows, get_physical_plan, record, make_tables


def test_running_totals_match_sliding_windows_with_gaps_duplicates_and_nulls(
    spark, tmp_path
):
    rng = random.Random(4)
    records = [
        record(number, store_id=f"S{pair}", units_sold=units)
        for pair in range(12)
        for number in range(60)
        for units in [None if rng.random() < pair / 12 else rng.randint(-3, 10**9)]
        * rng.choices((0, 1, 2), (1, 60, 1))[0]
    ]
    inventory = make_tables(spark, tmp_path, inventory=records).inventory
    means = {
        name: rolling_mean("units_sold", *weeks)
        for name, weeks in DEMAND_FEATURES.items()
    }
    expected = (
        with_series_columns(inventory, **means)
        .select("store_id", "week_start", *means)
        .collect()
    )
    actual = build_weekly_features(inventory).select("store_id", "date", *means)
    assert any(row.rolling_mean_30 for row in expected)
    assert_same_rows(actual.collect(), expected)
    assert "RangeFrame, unboundedpreceding$(), -217" in get_physical_plan(actual)
