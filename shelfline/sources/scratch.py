"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfline.errors import ShelflineError
from shelfline.session import run_concurrently
from shelfline.sources.parquet_files import read_parquet, write_parquet
from shelfline.sources.paths import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ShelflineError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a subfolder of the shared folder, to be deleted when Spark exits."""
    return TemporaryFolder(
        spark, f"{get_shared_folder(spark)}/shelfline-{uuid.uuid4().hex}"
    )


class Scratch:
    """Materializes intermediate results that are used more than once.

    Unlike a cache, a materialized table survives executor loss, supports column pruning, and gives
    Spark an accurate size for broadcast decisions. As a context manager, the store deletes its
    tables on exit. Otherwise they last until Spark exits, which is required for DataFrames
    returned to the caller.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = create_temporary_folder(spark)

    def keep(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize ``df`` as Parquet and read it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_facts(self, df: DataFrame) -> DataFrame:
        """Like ``keep``, with stronger compression and small splits for large, narrow tables."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        write_parquet(df, path)
        return read_parquet(self.spark, df.schema, path)

    def keep_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize several independent DataFrames concurrently."""
        return run_concurrently(self.spark, self.keep, dfs)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()
