"""Tests for reading running totals that a streaming feed stores as signed deltas."""

from pyspark.sql import functions as F

from shelfline.plans.job import Job
from shelfline.sources.parquet_files import SPLIT_SETTING
from shelfline.sources.publishing import Output
from shelfline.streaming.state import RunningTotals


def test_delta_aggregation_parallelism_scales_with_input_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SPLIT_SETTING, 16_000)
    totals = RunningTotals("changes", ("week_start", "key"), ("units",))
    output = Output(session, str(tmp_path), "feed")
    for keys, units in ((30_000, 2), (10_000, -2)):
        exprs = (
            "DATE'2025-01-06' AS week_start",
            "xxhash64(id) AS key",
            f"{units}L AS units",
        )
        with Job(output, amend=True) as job:
            totals.add(job, session.range(keys).selectExpr(*exprs))

    by_partition = totals.read(output.current()).groupBy(F.spark_partition_id())
    keys, units = zip(
        *(row[1:] for row in by_partition.agg(F.count("*"), F.sum("units")).collect())
    )
    assert (sum(keys), sum(units)) == (20_000, 40_000)
    assert max(keys) < 1500
