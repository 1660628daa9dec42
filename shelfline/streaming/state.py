"""State tables for streaming feeds, partitioned so that a micro-batch writes only its changes."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import month_label
from shelfline.operators.rollup import roll_up
from shelfline.operators.rules import any_of
from shelfline.plans.job import Job
from shelfline.session import estimate_size_bytes, get_shuffle_partitions
from shelfline.sources.parquet_files import get_split_bytes
from shelfline.sources.publishing import Release

BUCKETS_SETTING = "spark.shelfline.streamBuckets"

_DEFAULT_BUCKETS = 16
_MAX_ADDITIONS = 24


def hash_bucket(job: Job, hash_col: Column) -> Column:
    """Return the bucket for a key hash. A feed's bucket count is fixed on first use."""
    configured_buckets = int(job.spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS)))
    return F.pmod(
        hash_col, F.lit(job.draft.notes.setdefault("buckets", configured_buckets))
    ).cast("string")


def collect_partition_values(df: DataFrame, partition_col: Column) -> list[str]:
    """Return the distinct partition values in ``df``, sorted."""
    return sorted(value for (value,) in df.select(partition_col).distinct().collect())


@dataclass(frozen=True)
class RunningTotals:
    """Totals per weekly ``key``, stored as signed deltas partitioned by month and summed on read.

    Each batch appends its own deltas. A monthly partition is compacted only after many appends.
    """

    name: str
    key: Sequence[str]
    sums: Sequence[str]

    def add(self, job: Job, deltas: DataFrame) -> None:
        """Append a batch's deltas, dropping keys that net to zero."""
        draft, months_to_compact = job.draft, []
        if self.name in draft.tables:
            months = draft.parts(self.name)
            months_to_compact = [
                m
                for m in months
                if len(draft.folders(self.name, [m])) >= _MAX_ADDITIONS
            ]
            deltas = deltas.unionByName(draft.read(self.name, months_to_compact))
        job.attach_parts(
            self.name,
            self._summed(deltas),
            month_label("week_start"),
            months_to_compact,
        )

    def read(
        self, release: Release, months: Collection[str] | None = None
    ) -> DataFrame:
        """Return the totals as of a release, one row per key with any nonzero total.

        A key has at most one delta per batch, so map-side aggregation would save little. Large
        inputs are instead repartitioned by key first, with a partition count based on their size.
        """
        deltas = release.read(self.name, months)
        spark = release.output.spark
        num_partitions = math.ceil(estimate_size_bytes(deltas) / get_split_bytes(spark))
        if num_partitions > 1:
            deltas = deltas.repartition(
                max(num_partitions, get_shuffle_partitions(spark)), *self.key
            )
        return self._summed(deltas)

    def _summed(self, deltas: DataFrame) -> DataFrame:
        totals = roll_up(deltas, self.key, self.sums)
        return totals.filter(any_of(F.col(name) != 0 for name in self.sums))
