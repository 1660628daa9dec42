"""Tests for importing an externally generated forecast."""

import pytest

from shelfline.cli import main
from shelfline.errors import MissingInputError
from shelfline.risk.handover import validate_forecast
from shelfline.session import literal_frame
from tests.support import record, make_tables, week

FORECAST_SCHEMA = (
    "store_id string, product_id string, forecast_date string, forecast_demand string"
)
FORECAST_WEEK = str(week(4))


def test_forecast_requires_expected_columns_and_matching_inventory(
    spark, tmp_path, capsys
):
    inventory_df = make_tables(
        spark, tmp_path, inventory=map(record, range(4))
    ).inventory
    forecast_df = literal_frame(
        spark, [("S1", "P1", FORECAST_WEEK, "2")], FORECAST_SCHEMA
    )
    with pytest.raises(MissingInputError, match="forecast_date"):
        validate_forecast(forecast_df.drop("forecast_date"), inventory_df)
    assert (
        validate_forecast(forecast_df, inventory_df.limit(0)).first().outcome
        == "wrong_date"
    )

    forecast_df.write.parquet(f"{tmp_path}/forecast")
    assert (
        main(
            [
                "handover",
                f"{tmp_path}/forecast",
                str(tmp_path),
                str(tmp_path),
                "--strict",
            ]
        )
        == 0
    )
    assert "OVERSTOCK" in capsys.readouterr().out
