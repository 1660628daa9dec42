"""Helpers for choosing a query plan based on input size.

Spark estimates a DataFrame's size from its input files, so checking it does not trigger a job.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import estimate_size_bytes
from shelfline.sources.scratch import Scratch

SMALL_TABLE_BYTES_SETTING = "spark.shelfline.smallTableBytes"

_DEFAULT_SMALL_TABLE_BYTES = 16 * 2**20
# Spark assigns at least 4 MB per scan task, so a file of this size uses only two cores.
_UNSPLIT_BYTES = 8 * 2**20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(
        spark.conf.get(SMALL_TABLE_BYTES_SETTING, str(_DEFAULT_SMALL_TABLE_BYTES))
    )


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` fits in one task and can be broadcast. Unknown sizes count as large."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def materialize_for_size_stats(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize a result that is likely small but that Spark estimates at its input's size."""
    return df if is_small(df) else scratch.keep(df)


def repartition_small_input(
    df: DataFrame, *key: str, source: DataFrame | None = None
) -> DataFrame:
    """Rebalance a single file that is too small to split, to parallelize expensive per-row work.

    Larger tables are already read in parallel and are not shuffled. A unique ``key`` avoids a sort.
    If ``df`` reads several tables, ``source`` is the one that its rows come from.
    """
    source = df if source is None else source
    is_small_file = (
        estimate_size_bytes(source) <= _UNSPLIT_BYTES and len(source.inputFiles()) == 1
    )
    return df.hint("rebalance", *key) if is_small_file else df
