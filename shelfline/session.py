"""Spark session configuration for the jobs, and session utilities."""

from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress
from typing import Self, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")
R = TypeVar("R")

# These settings do not affect results. They let Spark split skewed partitions in any join, and
# keep streaming state on disk rather than on the heap.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_CONCURRENT_ACTIONS = 8


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to spark-submit."""
    builder = SparkSession.builder.appName("shelfline")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with these settings overridden, leaving the original unchanged."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        # Spark rejects only static settings, which both sessions already share.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    return session


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the input files, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class ActionPool:
    """Runs independent Spark actions concurrently, so small ones don't leave the cluster idle.

    Actions inherit the caller's job group and scheduler pool. Exiting the ``with`` block cancels
    pending actions and waits for running ones.
    """

    def __init__(self, spark: SparkSession):
        self._inherit = inheritable_thread_target(spark)
        self._threads = ThreadPoolExecutor(_CONCURRENT_ACTIONS)
        self._started: deque[Future] = deque()

    def start(self, action: Callable[..., object], *args: object) -> None:
        self._started.append(self._threads.submit(self._inherit(action), *args))

    def wait(self) -> list:
        """Wait for all actions, including any they submit; return results in submission order."""
        results = []
        while self._started:
            results.append(self._started.popleft().result())
        return results

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._threads.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply a Spark action to all items concurrently."""
    with ActionPool(spark) as pool:
        for item in items:
            pool.start(action, item)
        return pool.wait()


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)
