"""End-to-end tests for publishing the dashboard model."""

import pytest

from shelfline.errors import CheckFailedError
from shelfline.plans.queries import bi_model_publish
from shelfline.sources.publishing import Output
from tests.support import read_csv_lines, order, record, store, write_dataset


def test_publish_keeps_and_counts_orphans_but_fails_on_duplicate_keys(spark, tmp_path):
    null_receipts = {"units_received_raw": None, "units_received_clean": None}
    inventory = [record(week_index) for week_index in range(40) if week_index != 5]
    tables = {
        "stores": [store(), store("unopened")],
        "inventory": [*inventory, record(1, store_id="S1 ", **null_receipts)],
    }
    dataset_dir = write_dataset(
        tmp_path / "in", sales_orders=[order("T1"), order("T2", 6)], **tables
    )
    relationships = {
        row[:2]: row[2:]
        for row in bi_model_publish(spark, dataset_dir, str(tmp_path)).collect()
    }
    assert len(relationships) == 13
    assert relationships["DimStore", "FactInventory"] == (2, 40, 1, 1)
    assert relationships["DimSupplier", "DimProduct"] == (1, 1, 0, 1)
    assert relationships["DimProduct", "FactForecastEvaluation"] == (1, 1, 0, 1)
    # The date dimension starts at the first order date, two days into the first inventory week.
    assert relationships["DimDate", "FactInventory"] == (279, 40, 1, 38)
    assert relationships["DimDate", "FactAlerts"] == (279, 1, 0, 1)

    duplicates_dir = write_dataset(
        tmp_path / "doubled", sales_orders=[order(), order()], **tables
    )
    with pytest.raises(CheckFailedError, match="FactSales.duplicate_key"):
        bi_model_publish(spark, duplicates_dir, str(tmp_path))

    release = Output(spark, str(tmp_path), "bi_model_publish").current()
    assert release.number == 1
    assert "S1 ,P1,Dairy,2025-01-13,30,,0,,1,2,27,0,0,8,4,V1" in read_csv_lines(
        release, "FactInventory"
    )
    assert release.read("disputed_months").collect() == [("2025-02", False, True)]
    assert (
        release.read("bi_stock_thresholds").collect()
        == release.read("FactAlerts").collect()
    )
    assert {
        row.overstock_count for row in release.read("bi_alert_measures").collect()
    } == {1}
    assert release.read("bi_forecast_vs_stock").first().forecast_demand == 2
