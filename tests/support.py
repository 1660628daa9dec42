"""Helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfline import model
from shelfline.catalog import load_reference_sql
from shelfline.model import Table
from shelfline.sources.publishing import Release
from shelfline.sources.tables import Tables, open_tables

ALL_TABLES = (*model.WAREHOUSE_TABLES, *model.RAW_TABLES)
FIRST_MONDAY = date(2025, 1, 6)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    model.PRICE_TYPE: pa.decimal128(18, 2),
}
_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def week(number: int) -> date:
    """Return the Monday ``number`` weeks after ``FIRST_MONDAY``."""
    return FIRST_MONDAY + timedelta(weeks=number)


def store(store_id: str = "S1", **changes) -> dict:
    defaults = {
        "store_name": f"Store {store_id}",
        "region": "North",
        "store_type": "Corner",
    }
    return {"store_id": store_id} | defaults | changes


def product(product_id: str = "P1", **changes) -> dict:
    return {
        "product_id": product_id,
        "product_name": f"Product {product_id}",
        "category": "Dairy",
        "unit_cost": Decimal("6.00"),
        "unit_price": Decimal("10.00"),
        "supplier_id": "V1",
    } | changes


def supplier(supplier_id: str = "V1", **changes) -> dict:
    return {
        "supplier_id": supplier_id,
        "supplier_name": f"Supplier {supplier_id}",
        "category": "Dairy",
        "avg_lead_time_days": 7,
        "reliability_score": 0.9,
    } | changes


def record(number: int = 0, **changes) -> dict:
    """Build a valid inventory record for week ``number``."""
    return {
        "store_id": "S1",
        "product_id": "P1",
        "category": "Dairy",
        "week_start": week(number),
        "opening_stock": 30,
        "units_received_raw": 3,
        "units_received_missing_flag": 0,
        "units_received_clean": 3,
        "spoilage_units": 1,
        "units_sold": 2,
        "closing_stock": 27,
        "stockout_flag": 0,
        "lost_sales_units": 0,
        "reorder_point": 8,
        "safety_stock": 4,
        "supplier_id": "V1",
    } | changes


def order(order_id: str = "T1", number: int = 0, **changes) -> dict:
    """Build a valid order whose quantity matches the units sold in ``record(number)``."""
    return {
        "order_id": order_id,
        "order_date": week(number) + timedelta(days=2),
        "week_start": week(number),
        "store_id": "S1",
        "product_id": "P1",
        "quantity": 2,
        "catalog_unit_price": Decimal("10.00"),
        "transaction_unit_price": Decimal("9.80"),
        "revenue": Decimal("19.60"),
        "synthetic_flag": 1,
    } | changes


def as_text(row: Mapping, **changes: str | None) -> dict:
    """Convert a typed row to the raw input format, with string values."""
    raw_row = {
        name: None if value is None else str(value) for name, value in row.items()
    }
    return raw_row | {"units_received": raw_row.get("units_received_raw")} | changes


def write_table(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_dataset(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write all ten tables. By default, master tables have one row and the others are empty."""
    rows = {
        "stores": [store()],
        "products": [product()],
        "suppliers": [supplier()],
    } | rows
    for table in ALL_TABLES:
        write_table(data_dir / f"{table.name}.parquet", table, rows.get(table.name, []))
    return str(data_dir)


def make_tables(
    spark: SparkSession, data_dir: Path, **rows: Iterable[Mapping]
) -> Tables:
    return open_tables(spark, write_dataset(data_dir, **rows))


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def read_csv_lines(release: Release, table: str) -> list[str]:
    """Read the lines from all part files of a published CSV table."""
    (table_dir,) = release.folders(table)
    files = sorted(local_path(table_dir).glob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dictionary, asserting that the keys are unique."""
    rows = df.select(key_col, value_col).collect()
    assert len(rows) == len(dict(rows)), f"{key_col} repeats in {rows}"
    return dict(rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


@cache
def statements() -> dict[str, str]:
    return load_reference_sql()


@cache
def run_sql(name: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run the named reference query in DuckDB and return its schema and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(statements()[name])
        dtypes = (str(dtype).lower() for dtype in result.types)
        schema = list(
            zip(
                result.columns,
                (_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in dtypes),
            )
        )
        return schema, result.fetchall()


def assert_matches_sql(
    df: DataFrame, name: str, data_dir: str, *, partly: bool = False
) -> None:
    """Assert that schema and rows match the reference query; ``partly`` ignores extra columns."""
    schema, rows = run_sql(name, data_dir)
    if partly:
        df = df.select(*(column for column, _ in schema))
    assert df.dtypes == schema
    assert_same_rows(df.collect(), rows)
