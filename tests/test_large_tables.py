"""Tests for merging, storing and exporting large fact tables without a full sort or shuffle."""

import gzip

import pytest
from pyspark.sql import functions as F

from shelfline.model import Table
from shelfline.operators.joins import key_hash, split_by_keys
from shelfline.operators.sizing import SMALL_TABLE_BYTES_SETTING, is_small
from shelfline.sources.csv_files import FILE_ROWS_SETTING
from shelfline.sources.parquet_files import SPLIT_SETTING
from shelfline.sources.publishing import Output
from shelfline.sources.scratch import Scratch
from tests.support import order

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def session(spark):
    return spark.newSession()


@pytest.mark.parametrize(("limit", "most"), [(8000, 2500), (16, 40_000)])
def test_split_above_broadcast_limit_matches_all_keys_with_bounded_false_positives(
    session, limit, most
):
    session.conf.set(SMALL_TABLE_BYTES_SETTING, limit)
    df = session.range(40_000)
    keys_df = Scratch(session).keep(df.filter("id % 20 = 0").select(key_hash(["id"])))
    assert not is_small(keys_df)
    candidates_df, unmatched_df = split_by_keys(df, ["id"], keys_df)
    assert candidates_df.filter("id % 20 = 0").count() == 2000
    assert 40_000 - unmatched_df.count() == candidates_df.count() <= most


def test_large_table_is_read_in_small_splits_in_caller_session(session, tmp_path):
    session.conf.set(SPLIT_SETTING, 40_000)
    original_max_bytes = session.conf.get("spark.sql.files.maxPartitionBytes")
    df = session.range(0, 100_000, 1, 1).select(F.xxhash64("id").alias("id"))
    written_df = Output(session, str(tmp_path), "job").draft().write("facts", df)
    partition_sizes = [
        size for _, size in written_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 10_000
    written_df.createTempView("facts")
    assert session.table("facts").count() == 100_000
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_csv_is_read_with_one_partition_per_file(session, tmp_path, compression):
    session.conf.set(SPLIT_SETTING, 1000)
    session.conf.set(FILE_ROWS_SETTING, 200)
    session.conf.set("spark.sql.files.minPartitionNum", 2)
    df = session.range(0, 4000, 1, 1).select(F.xxhash64("id").alias("id"))
    draft = Output(session, str(tmp_path), "job").draft()
    written_df = draft.write_csv("facts", df, compression=compression)
    partition_sizes = [
        size for _, size in written_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert partition_sizes == [200] * 20
    assert sorted(written_df.collect()) == sorted(df.collect())


@pytest.mark.parametrize(("chosen", "used"), [(None, "40"), ("0", "0")])
def test_partitioned_write_uses_concurrent_writers_unless_disabled(
    session, tmp_path, chosen, used
):
    if chosen:
        session.conf.set(MAX_FILE_WRITERS_KEY, chosen)
    draft = Output(session, str(tmp_path), "job").draft()
    written_df = draft.write_parts(
        "facts", session.range(0, 90, 1, 1), F.expr("string(id % 45)")
    )
    assert sorted(row.id for row in written_df.collect()) == list(range(90))
    assert (len(draft.parts("facts")), session.conf.get(MAX_FILE_WRITERS_KEY)) == (
        45,
        used,
    )
