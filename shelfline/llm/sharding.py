"""Split rows into size-balanced shards in pseudorandom order, using histogram sort.

Each row gets a hex sort key that concatenates the hashes of its group, its id and its input
position. A shard is a key range. To find the ranges, Spark builds an exact histogram of bytes over
evenly spaced keys, then refines each bucket that contains a target boundary until a split point is
within tolerance. The rows are then shuffled once.

A shard may be far too large for one task, so the same search also splits it into partitions. The
histogram gives each partition's row offset, so a shard's rows can be numbered without moving them
to a single task.
"""

import math
from bisect import bisect_right
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.names import column, get_unique_column_name
from shelfline.llm.batches import sanitize_text
from shelfline.session import literal_frame, get_shuffle_partitions
from shelfline.sources.scratch import Scratch

_KEY_PARTS = ("group", "id", "place")
_HEX_DIGITS_PER_PART = 16
_PROBES_PER_PASS = 4096
_PARTITION_TOLERANCE = 0.25


@dataclass(frozen=True)
class ShardSettings:
    """Sharding options. ``tolerance`` and ``heavy_group`` are fractions of the target shard size.

    Each boundary is within ``tolerance`` of its ideal offset. If a single row or group spans that
    range, the boundary moves to its nearer end. Only groups larger than ``heavy_group`` are split
    across shards. ``seed`` determines the row order.
    """

    shards: int
    tolerance: float = 0.001
    heavy_group: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards < 1:
            raise ValueError("there must be at least one shard")


class _SplitPoint(NamedTuple):
    """A split ``key`` with the exact cumulative ``bytes`` and ``rows`` that sort before it."""

    key: str
    bytes: int
    rows: int


class _Bucket(NamedTuple):
    """A histogram bucket between two split points, whose keys share the prefix ``common``."""

    low: _SplitPoint
    high: _SplitPoint
    common: str


class _SplitTarget(NamedTuple):
    """A requested split within ``slack`` of the offset ``bytes``.

    Groups of up to ``whole`` bytes must not be split.
    """

    bytes: float
    slack: float
    whole: float
    ends_shard: bool


def text_size(text_col: str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 if null), plus one byte for the separator."""
    return F.coalesce(F.octet_length(column(text_col)), F.lit(0)).cast("bigint") + 1


def shard_documents(
    docs: DataFrame,
    settings: ShardSettings,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run ``assign_shards`` by text size, grouping identical texts and treating null as empty."""
    return assign_shards(
        docs, settings, text_size(text_col), sanitize_text(text_col), column(id_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with the files in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def assign_shards(
    df: DataFrame,
    settings: ShardSettings,
    size: Column,
    group: Column,
    identifier: Column,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the contiguous zero-based index in that shard.

    Null is treated as an ordinary group or id value. A size that is null or below 1 counts as 1.
    Duplicate rows get different slots. Shards may be empty if rows are very few or very large, and
    empty input gives empty output. The new columns overwrite existing columns of the same name.
    """
    key_col, size_col, partition_col = (
        get_unique_column_name(name, df) for name in ("_key", "_bytes", "_piece")
    )
    key_inputs = (group, identifier, F.monotonically_increasing_id())
    hashes = (
        F.xxhash64(F.lit(settings.seed), c).alias(n)
        for n, c in zip(_KEY_PARTS, key_inputs)
    )
    clamped_size = F.greatest(size.cast("bigint"), F.lit(1))
    keyed_df = df.withColumns({key_col: F.struct(*hashes), size_col: clamped_size})
    # Materialise the keys so that the generated row ids are stable across passes and task retries.
    keyed_df = Scratch(df.sparkSession).keep(keyed_df)

    sizes_df = keyed_df.select(
        F.col(key_col).alias("key"), F.col(size_col).alias("bytes")
    )
    (total_bytes,) = sizes_df.agg(F.sum("bytes")).first()
    partitions_per_shard = math.ceil(
        get_shuffle_partitions(df.sparkSession) / settings.shards
    )
    splits_by_target = _find_split_points(
        sizes_df,
        (
            list(_iter_split_targets(total_bytes, settings, partitions_per_shard))
            if total_bytes
            else []
        ),
    )

    start = _SplitPoint("", 0, 0)
    shard_splits = sorted(
        split for target, split in splits_by_target.items() if target.ends_shard
    )
    splits = sorted({start, *splits_by_target.values()})
    shard_ids = [bisect_right(shard_splits, split) for split in splits]
    slot_offsets = [
        split.rows - (shard_splits[n - 1].rows if n else 0)
        for split, n in zip(splits, shard_ids)
    ]
    schema = "keys array<string>, shards array<int>, slots array<bigint>"
    plan_df = literal_frame(
        df.sparkSession,
        [([split.key for split in splits], shard_ids, slot_offsets)],
        schema,
    )
    split_keys, shard_ids, slot_offsets = (
        plan_df.select(name).scalar() for name in plan_df.columns
    )

    assigned_df = _assign_range_partition(
        keyed_df, partition_col, _key_to_hex(F.col(key_col)), split_keys, len(splits)
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(_key_to_hex(F.col(key_col)))
    )
    return (
        assigned_df.repartitionById(len(splits), F.col(partition_col))
        .withColumns(
            {
                "shard": shard_ids[F.col(partition_col)],
                "slot": slot_offsets[F.col(partition_col)] + row_number - 1,
            }
        )
        .drop(key_col, size_col, partition_col)
    )


def _key_to_hex(key: Column) -> Column:
    return F.concat(*(_to_padded_hex(key[part]) for part in _KEY_PARTS))


def _to_padded_hex(number: Column) -> Column:
    return F.lpad(F.hex(number), _HEX_DIGITS_PER_PART, "0")


def _assign_range_partition(
    df: DataFrame, output_col: str, key: Column, lower_bounds: Column, count: int
) -> DataFrame:
    """Binary search ``count`` sorted ``lower_bounds``; add the index of the last one <= ``key``."""
    key_col = get_unique_column_name("_text", df)
    df = df.withColumns({key_col: key, output_col: F.lit(0)})
    for power in reversed(range(count.bit_length())):
        next_idx = F.col(output_col) + 2**power
        can_advance = F.get(lower_bounds, next_idx) <= F.col(key_col)
        df = df.withColumn(
            output_col, F.when(can_advance, next_idx).otherwise(F.col(output_col))
        )
    return df.drop(key_col)


def _iter_split_targets(
    total_bytes: int, settings: ShardSettings, partitions_per_shard: int
) -> Iterator[_SplitTarget]:
    shard_bytes = total_bytes / settings.shards
    for idx in range(1, settings.shards * partitions_per_shard):
        if idx % partitions_per_shard:
            yield _SplitTarget(
                idx * shard_bytes / partitions_per_shard,
                _PARTITION_TOLERANCE * shard_bytes / partitions_per_shard,
                0,
                False,
            )
        else:
            slack = settings.tolerance * shard_bytes
            max_unsplit_bytes = settings.heavy_group * shard_bytes
            yield _SplitTarget(
                idx * shard_bytes / partitions_per_shard, slack, max_unsplit_bytes, True
            )


def _find_split_points(
    sizes_df: DataFrame, targets: list[_SplitTarget]
) -> dict[_SplitTarget, _SplitPoint]:
    """Find each target's split point, refining all pending buckets in one key scan per pass."""
    start = _SplitPoint("", 0, 0)
    pending = dict.fromkeys(targets, _Bucket(start, start, ""))
    splits_by_target = {}
    while pending:
        buckets = _compute_histogram(sizes_df, set(pending.values()))
        for target in list(pending):
            idx = bisect_right(
                buckets, target.bytes, key=lambda bucket: bucket.low.bytes
            )
            low, high, prefix = pending[target] = buckets[idx - 1]
            nearest = (
                low if target.bytes - low.bytes <= high.bytes - target.bytes else high
            )
            is_single_row = len(prefix) == len(_KEY_PARTS) * _HEX_DIGITS_PER_PART
            is_small_group = (
                len(prefix) >= _HEX_DIGITS_PER_PART
                and high.bytes - low.bytes <= target.whole
            )
            if (
                is_single_row
                or is_small_group
                or abs(nearest.bytes - target.bytes) <= target.slack
            ):
                splits_by_target[target] = nearest
                del pending[target]
    return splits_by_target


def _compute_histogram(
    sizes_df: DataFrame, parent_buckets: Collection[_Bucket]
) -> list[_Bucket]:
    """Subdivide the buckets by their next few key digits, skipping digits all their keys share."""
    prefix_len = min(len(parent.common) for parent in parent_buckets)
    depth = prefix_len + max(
        1, int(math.log2(_PROBES_PER_PASS / len(parent_buckets))) // 4
    )
    if prefix_len < _HEX_DIGITS_PER_PART:
        depth = min(depth, _HEX_DIGITS_PER_PART)
    lower_bounds = {parent.common[:prefix_len]: parent.low for parent in parent_buckets}

    hex_key = _key_to_hex(F.col("key"))
    key_parts = [F.col("key")[part] for part in _KEY_PARTS]
    # A bucket's keys share a digit exactly where their bitwise AND and bitwise OR agree.
    bitwise_aggs = (
        F.concat(*map(_to_padded_hex, map(agg_fn, key_parts)))
        for agg_fn in (F.bit_and, F.bit_or)
    )
    histogram_df = (
        sizes_df.filter(F.left(hex_key, F.lit(prefix_len)).isin(list(lower_bounds)))
        .groupBy(F.left(hex_key, F.lit(depth)))
        .agg(F.sum("bytes"), F.count("*"), *bitwise_aggs)
    )
    buckets = []
    for parent_prefix, child_rows in groupby(
        sorted(histogram_df.collect()), lambda row: row[0][:prefix_len]
    ):
        high = lower_bounds[parent_prefix]
        for prefix, num_bytes, num_rows, *key_bounds in child_rows:
            low = high._replace(key=prefix)
            high = _SplitPoint(f"{prefix}~", low.bytes + num_bytes, low.rows + num_rows)
            buckets.append(_Bucket(low, high, commonprefix(key_bounds)))
    return buckets
