"""Tests for the command-line interface."""

import pytest

from shelfline.catalog import get_named_queries
from shelfline.cli import main
from shelfline.model import SALES_ORDERS
from tests.support import order, record, write_dataset, write_table

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    entries = [
        line.split(": ")
        for line in capsys.readouterr().out.splitlines()
        if ": " in line
    ]
    assert [name.strip() for name, *_ in entries] == list(get_named_queries())


def test_results_are_shown_or_saved(tmp_path, capsys):
    dataset_dir = write_dataset(tmp_path, inventory=[record()])
    statement = "SELECT store_name FROM inventory JOIN stores USING (store_id)"
    assert main(["sql", dataset_dir, statement]) == 0
    assert "Store S1" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "latest_stock_levels",
                dataset_dir,
                "--save",
                f"{dataset_dir}/levels.csv",
            ]
        )
        == 0
    )
    (part_file,) = (tmp_path / "levels.csv").glob("part-*")
    assert part_file.read_text().splitlines()[1] == "S1,P1,2025-01-06,27"


def test_stream_ingests_available_files(tmp_path, capsys):
    write_table(
        tmp_path / "landing/sales_orders/monday.parquet", SALES_ORDERS, [order()]
    )
    dataset_dir = write_dataset(tmp_path / "in")
    assert (
        main(
            [
                "stream",
                "monthly_sales",
                f"{tmp_path}/landing",
                dataset_dir,
                str(tmp_path),
            ]
        )
        == 0
    )
    assert main(["published", f"{tmp_path}/stream_monthly_sales"]) == 0
    assert capsys.readouterr().out.startswith("monthly_sales\t")
