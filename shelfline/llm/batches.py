"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shelfline
from shelfline.functions.names import column, get_unique_column_name
from shelfline.operators.joins import find_skewed_keys, join_lookups, label_sums
from shelfline.operators.sizing import is_small
from shelfline.sources.scratch import create_temporary_folder

Columns = Sequence[pa.Array | np.ndarray | list]

# Arrays derived from a text batch use tens of times as much memory as the batch itself.
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with empty text and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a compact join key from the id and text hash, allowing for null or duplicate ids."""
    return F.struct(
        column(id_col).alias("id"),
        F.xxhash64(sanitize_text(text_col)).alias("text_hash"),
    )


def join_by_document_key(
    keyed_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``document_key`` like ``join_lookups``, without scanning the texts to detect skew.

    A key can only be skewed if its id is heavily duplicated, so reading the ids is enough.
    """
    ids_df = keyed_df.select(F.col(lookup_df.columns[0])["id"].alias("id"))
    may_be_skewed = not is_small(lookup_df) and find_skewed_keys(ids_df, "id")
    return (join_lookups if may_be_skewed else label_sums)(keyed_df, lookup_df, how=how)


def add_columns(
    df: DataFrame, schema: str, batch_fn: Callable[..., Columns], *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to each batch of ``inputs``."""
    spark_schema, arrow_schema = _prepare_session(df.sparkSession, schema)

    @F.arrow_udf(spark_schema)
    def process_batch(*arrays: pa.Array) -> pa.Array:
        return _to_record_batch(batch_fn(*arrays), arrow_schema).to_struct_array()

    struct_col = get_unique_column_name("_computed", df)
    new_cols = {name: F.col(struct_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(struct_col, process_batch(*inputs))
        .withColumns(new_cols)
        .drop(struct_col)
    )


def flat_map(
    df: DataFrame, schema: str, batch_fn: Callable[..., Iterable[Columns]]
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of ``df`` and combine the columnar batches it yields."""
    spark_schema, arrow_schema = _prepare_session(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in batch_fn(*batch.columns):
                yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _prepare_session(spark: SparkSession, schema: str) -> tuple[StructType, pa.Schema]:
    """Set the batch size limit if unset, ship this library to executors and parse ``schema``."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    _distribute_library(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _distribute_library(spark: SparkSession) -> None:
    package = Path(shelfline.__file__).parent
    # A package that is not a directory is a --py-files archive, which executors already receive.
    if spark.sparkContext in _contexts_with_library or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            name = source.relative_to(package.parent).as_posix()
            archive.writestr(name, source.read_bytes())
    path = create_temporary_folder(spark) / f"shelfline-{uuid.uuid4().hex}.zip"
    path.create(buffer.getvalue())
    spark.sparkContext.addPyFile(str(path))
    _contexts_with_library.add(spark.sparkContext)
