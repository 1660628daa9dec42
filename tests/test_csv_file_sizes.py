"""Tests that published CSV files are bounded in size, since each is read by a single task."""

import pytest

from shelfline.plans import queries
from shelfline.sources.csv_files import FILE_ROWS_SETTING
from shelfline.sources.publishing import Output
from tests.support import local_path, order, record, write_dataset


@pytest.mark.parametrize(
    ("job", "output", "table"),
    [
        (queries.bi_model_publish, "bi_model_publish", "FactSales"),
    ],
)
def test_sales_are_split_into_sorted_files_with_headers(
    spark, tmp_path, job, output, table
):
    session = spark.newSession()
    session.conf.set(FILE_ROWS_SETTING, 3)
    order_ids = [f"T{i:02d}" for i in range(30)]
    dataset_dir = write_dataset(
        tmp_path / "in", sales_orders=map(order, order_ids[::-1]), inventory=[record()]
    )
    job(session, dataset_dir, str(tmp_path))

    (table_dir,) = Output(session, str(tmp_path), output).current().folders(table)
    actual_ids = []
    for part_file in local_path(table_dir).glob("part-*"):
        header, *file_ids = (
            line.partition(",")[0] for line in part_file.read_text().splitlines()
        )
        assert (
            header == "order_id" and len(file_ids) <= 3 and file_ids == sorted(file_ids)
        )
        actual_ids += file_ids
    assert sorted(actual_ids) == order_ids
