"""Load the declared tables from a folder of Parquet or CSV files."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from shelfline import model
from shelfline.errors import MissingInputError
from shelfline.model import Table
from shelfline.sources.csv_files import read_csv
from shelfline.sources.paths import StoragePath
from shelfline.sources.publishing import Output, Release
from shelfline.sources.scratch import Scratch


def require_columns(df: DataFrame, name: str, columns: Iterable[str]) -> None:
    """Raise ``MissingInputError`` if the table ``name`` is missing any of these columns."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingInputError(
            f"{name} lacks the required columns {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns in schema order and cast them to their declared types."""
    if df.dtypes == list(table.types.items()):
        return df
    require_columns(df, table.name, table.columns)
    return df.selectExpr(
        *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in table.types.items())
    )


def read_table(
    spark: SparkSession, folder: str, table: Table, scratch: Scratch | None = None
) -> DataFrame:
    """Read ``NAME.parquet``, or else ``NAME.csv`` (file or folder), with the declared schema.

    CSV is parsed eagerly and materialized in ``scratch``, so a malformed line in a typed table
    fails before any processing, and later scans get splittable files and column pruning.
    """
    parquet_path, csv_path = (
        f"{folder}/{table.name}.{suffix}" for suffix in ("parquet", "csv")
    )
    if StoragePath(spark, parquet_path).exists():
        return conform_to_schema(spark.read.parquet(parquet_path), table)
    if StoragePath(spark, csv_path).exists():
        parsed_df = conform_to_schema(read_csv(spark, csv_path, table), table)
        return (scratch or Scratch(spark)).keep(parsed_df)
    raise MissingInputError(
        f"{table.name} is not in {folder}; it comes from {table.origin}"
    )


def _table(table: Table) -> property:
    return property(lambda tables: tables[table], doc=f"The {table.name} table.")


class Tables:
    """The warehouse and raw input tables. Each is loaded lazily, so unused ones need not exist.

    ``load`` can read from any source: ``Tables(lambda table: spark.table(table.name))`` runs the
    jobs against a catalog.
    """

    stores = _table(model.STORES)
    products = _table(model.PRODUCTS)
    suppliers = _table(model.SUPPLIERS)
    inventory = _table(model.INVENTORY)
    sales_orders = _table(model.SALES_ORDERS)
    ledger_raw = _table(model.LEDGER_RAW)
    orders_raw = _table(model.ORDERS_RAW)
    stores_raw = _table(model.STORES_RAW)
    products_raw = _table(model.PRODUCTS_RAW)
    suppliers_raw = _table(model.SUPPLIERS_RAW)

    def __init__(self, load: Callable[[Table], DataFrame]):
        self._load = load
        self._opened: dict[str, DataFrame] = {}
        self._opening = RLock()

    def __getitem__(self, table: Table) -> DataFrame:
        with self._opening:
            if table.name not in self._opened:
                self._opened[table.name] = conform_to_schema(self._load(table), table)
            return self._opened[table.name]

    def replacing(self, target: Table, load: Callable[[], DataFrame]) -> Tables:
        """Return the same tables, with ``target`` supplied by ``load`` instead."""
        return Tables(lambda table: load() if table == target else self[table])

    def require_rows(self, *tables: Table) -> None:
        """Raise an error if any of these tables is missing or empty."""
        for table in tables:
            if self[table].isEmpty():
                raise MissingInputError(
                    f"{table.name} is empty; it comes from {table.origin}"
                )


def get_release_tables(release: Release) -> Tables:
    """Return the tables in a release."""
    return Tables(lambda table: release.read(table.name))


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables from the latest release in ``folder``, or from its files if there is none."""
    release = Output.at(spark, folder).latest()
    return (
        get_release_tables(release)
        if release
        else Tables(lambda table: read_table(spark, folder, table))
    )
