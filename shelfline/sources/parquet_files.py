"""Read and write the jobs' Parquet tables with bounded memory use per task.

An order takes about ten bytes on disk and over a hundred in a sort or a hash table. With Spark's
default 128 MB split size, a task would spill nearly all of its input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.session import estimate_size_bytes, with_settings

SPLIT_SETTING = "spark.shelfline.splitBytes"

_DEFAULT_SPLIT_BYTES = 8 * 2**20
_MAX_FILES_PER_SPLIT = 32
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 40


def get_split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size per task, in bytes."""
    return int(spark.conf.get(SPLIT_SETTING, str(_DEFAULT_SPLIT_BYTES)))


def write_parquet(df: DataFrame, path: str, by: str | None = None) -> None:
    """Write a new Parquet folder, optionally partitioned by the column ``by``.

    Unless already configured, partitioned writes enable concurrent output writers so that tasks
    need not sort their rows first. Spark supports this only as a session setting, so it remains
    set after the write.
    """
    spark = df.sparkSession
    if by and spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, str(_OPEN_FILES))
    writer = df.write.option("parquet.block.size", get_split_bytes(spark) // 2)
    writer.parquet(
        path, partitionBy=by, compression=spark.conf.get(_CODEC_SETTING, "zstd")
    )


def read_parquet(spark: SparkSession, schema: StructType, *folders: str) -> DataFrame:
    """Read these folders recursively, in splits of at most ``get_split_bytes`` bytes."""

    def scan(session: SparkSession) -> DataFrame:
        return (
            session.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    return read_in_small_splits(spark, scan)


def read_in_small_splits(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read via ``scan``, limiting each task to ``get_split_bytes`` or one unsplittable file."""
    df = scan(spark)
    max_bytes = get_split_bytes(spark)
    if estimate_size_bytes(df) <= max_bytes:
        return df
    split_settings = {
        "spark.sql.files.maxPartitionBytes": str(max_bytes),
        "spark.sql.files.openCostInBytes": str(max_bytes // _MAX_FILES_PER_SPLIT),
    }
    # Split sizes come from the session that opened the files. A union uses its left side's
    # session, so the empty DataFrame keeps the result in the caller's session.
    return empty_frame(spark, df.schema).union(
        scan(with_settings(spark, split_settings))
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).limit(0).select(*columns)
