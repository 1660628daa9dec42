"""Skew-tolerant joins for data where one store or product accounts for a large share of the rows.

A table is broadcast only after a size check, or when a setting bounds its row count.
"""

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.names import column, get_unique_column_name
from shelfline.operators.sizing import is_small, get_broadcast_threshold
from shelfline.session import literal_frame, get_shuffle_partitions

# Keep salt buckets well below the average partition size, as several may hash to one partition.
_SALT_BUCKETS_PER_PARTITION = 16
_MIN_SALT_BUCKET_ROWS = 100
_UNHASHABLE_TYPES = re.compile(r"\bmap<|\bvariant\b")

# The Bloom filter is a table of indexed 64-bit words. Each key sets three bits in a single word.
_FILTER_ROW_BYTES = 16
_BIT_FIELDS = (46, 52, 58)


def join_lookups(rows: DataFrame, *lookups: DataFrame, how: str = "inner") -> DataFrame:
    """Join lookup tables, such as the master tables, whose first column is a unique join key.

    Small lookups are broadcast. For large ones, key frequencies are counted eagerly and only skewed
    keys are salted, so the lookup grows by at most a few rows per shuffle partition.
    """
    joined = rows
    for lookup in lookups:
        join_key = lookup.columns[0]
        skewed_keys = not is_small(lookup) and find_skewed_keys(
            rows if join_key in rows.columns else joined, join_key
        )
        if skewed_keys:
            joined = _salted_join(joined, lookup, skewed_keys, how)
        else:
            joined = label_sums(joined, lookup, how=how)
    return joined


def label_sums(sums: DataFrame, *lookups: DataFrame, how: str = "inner") -> DataFrame:
    """Join lookups to pre-aggregated rows. Like ``join_lookups``, but assumes no skewed keys."""
    for lookup in lookups:
        hinted_lookup = F.broadcast(lookup) if is_small(lookup) else lookup
        sums = sums.join(hinted_lookup, lookup.columns[0], how)
    return sums


def find_skewed_keys(rows: DataFrame, join_key: str) -> list[tuple[int, int]]:
    """Return the hash and salt bucket count of each key that is too frequent for one task."""
    max_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        rows.sparkSession
    )
    bucket_size = max(_MIN_SALT_BUCKET_ROWS, rows.count() / max_buckets)
    # Safe to collect: fewer than ``max_buckets`` keys can exceed the bucket size.
    skewed_keys = (
        rows.groupBy(key_hash([join_key])).count().filter(F.col("count") > bucket_size)
    )
    return [
        (hash_value, math.ceil(count / bucket_size))
        for hash_value, count in skewed_keys.collect()
    ]


def _salted_join(
    rows: DataFrame, lookup: DataFrame, skewed_keys: Sequence[tuple[int, int]], how: str
) -> DataFrame:
    """Join on key and salt, replicating each skewed key's lookup row once per salt bucket.

    The salt is derived from a row's content and input partition, so unlike a random salt it is
    stable across task retries.
    """
    spark = rows.sparkSession
    join_key = lookup.columns[0]
    join_key_hash = F.xxhash64(
        F.col(join_key).try_cast(rows.schema[join_key].dataType.simpleString())
    )
    hash_col, salt_col = (
        get_unique_column_name(name, rows, lookup) for name in ("_busy_key", "_salt")
    )

    def with_salt(
        df: DataFrame, salt_rows: Sequence[tuple[int, int]], salt_expr: Column
    ) -> DataFrame:
        salt_df = F.broadcast(
            literal_frame(spark, salt_rows, f"{hash_col} bigint, {salt_col} bigint")
        )
        salted = df.join(salt_df, join_key_hash == F.col(hash_col), "left").drop(
            hash_col
        )
        return salted.withColumn(salt_col, F.coalesce(salt_expr, F.lit(0)))

    hashable_cols = (
        column(name)
        for name, dtype in rows.dtypes
        if not _UNHASHABLE_TYPES.search(dtype)
    )
    row_salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *hashable_cols), F.col(salt_col)
    )
    lookup_salts = [
        (hash_value, salt)
        for hash_value, num_buckets in skewed_keys
        for salt in range(num_buckets)
    ]
    salted_lookup = with_salt(lookup, lookup_salts, F.col(salt_col))
    return (
        with_salt(rows, skewed_keys, row_salt)
        .join(salted_lookup, [join_key, salt_col], how)
        .drop(salt_col)
    )


def join_master(
    rows: DataFrame, master: DataFrame, entity: str, *attributes: str
) -> DataFrame:
    """Left-join a master table on ``ENTITY_id``, keeping rows with a null or unmatched id.

    Adds ``ENTITY_listed``, which is true or null, and each attribute as ``ENTITY_ATTRIBUTE``.
    """
    attribute_exprs = (f"{name} AS {entity}_{name}" for name in attributes)
    lookup = master.selectExpr(
        f"{entity}_id", f"true AS {entity}_listed", *attribute_exprs
    )
    return join_lookups(rows, lookup, how="left")


def key_hash(key_cols: Sequence[Column | str]) -> Column:
    """Return a deterministic 64-bit hash of the key columns. Collisions are rare but possible."""
    return F.xxhash64(*key_cols).alias("key_hash")


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of a whole row. Includes null flags because ``xxhash64`` skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def split_by_keys(
    rows: DataFrame, key_cols: Sequence[str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without a shuffle, into those whose ``key_hash`` is in ``keys_df`` and the rest.

    Operations on a few keys then only need to shuffle the matched rows. If there are too many keys
    to broadcast, a Bloom filter of the maximum allowed size is used instead. The matched side then
    also includes all rows of false-positive keys, which become more common as the filter fills up.
    """
    if is_small(keys_df):
        filter_df = keys_df.select("key_hash")
        condition = key_hash(key_cols) == F.col("key_hash")
    elif (
        num_words := get_broadcast_threshold(keys_df.sparkSession) // _FILTER_ROW_BYTES
    ) > 0:
        filter_df, condition = _build_bloom_filter(
            keys_df, num_words, key_hash(key_cols)
        )
    else:
        return rows, rows.limit(0)
    filter_df = F.broadcast(filter_df)
    return rows.join(filter_df, condition, "semi"), rows.join(
        filter_df, condition, "anti"
    )


def _build_bloom_filter(
    keys_df: DataFrame, num_words: int, probe_hash: Column
) -> tuple[DataFrame, Column]:
    """Return a filter of up to ``num_words`` rows and a join condition that tests ``probe_hash``."""

    def get_word_and_mask(hash_value: Column) -> tuple[Column, Column]:
        positions = (
            F.shiftrightunsigned(hash_value, offset).cast("int") % 64
            for offset in _BIT_FIELDS
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in positions
        )
        return F.pmod(hash_value, F.lit(num_words)), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    word_index, mask = get_word_and_mask(F.col("key_hash"))
    filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = get_word_and_mask(probe_hash)
    return filter_df, (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
