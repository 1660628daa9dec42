"""Top-N, ranking and share-of-total helpers. Ties are broken by label for deterministic results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.numbers import ratio, sum_preceding
from shelfline.operators.joins import join_lookups
from shelfline.operators.sizing import is_small
from shelfline.sources.scratch import Scratch


def get_top_n(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the top ``n`` rows, numbered in ``list_position``. Tasks emit only their local top N."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(position.alias("list_position"), "*")


def with_ranks(df: DataFrame, master: DataFrame, **sort_keys: Column) -> DataFrame:
    """Add a rank column for each of ``sort_keys``: one plus the number of rows with a smaller value.

    ``df`` must have at most one row per row of ``master``. Rows are sorted in a single partition
    only when ``master`` is small.
    """
    if is_small(master):
        ranks = {
            name: F.rank().over(Window.orderBy(order))
            for name, order in sort_keys.items()
        }
        return df.withColumns(ranks)

    scratch = Scratch(df.sparkSession)
    materialized = ranked = scratch.keep(df)
    for name, order in sort_keys.items():
        ranks = _rank_values(
            materialized.groupBy(order.alias("_value")).count(), name, scratch
        )
        ranked = join_lookups(ranked.withColumn("_value", order), ranks)
    return ranked.select(*df.columns, *sort_keys)


def _rank_values(value_counts: DataFrame, rank_col: str, scratch: Scratch) -> DataFrame:
    """Rank each distinct ``_value`` in its range partition, offset by earlier partitions' row counts."""
    # Spark samples to pick the range boundaries, so materialize them before anything relies on them.
    partitioned = value_counts.repartitionByRange("_value")
    partitioned = scratch.keep(partitioned.withColumn("range", F.spark_partition_id()))
    partition_sizes = partitioned.groupBy("range").agg(F.sum("count").alias("count"))
    offsets = scratch.keep(
        partition_sizes.select("range", sum_preceding("count", "range").alias("start"))
    )
    rank = 1 + F.col("start") + sum_preceding("count", "_value", "range")
    return join_lookups(partitioned, offsets).select(
        "_value", rank.cast("int").alias(rank_col)
    )


def top_member(member_col: str, value: Column, *, lowest: bool = False) -> Column:
    """Aggregate to a struct with the ``member`` and ``value`` of the highest- or lowest-valued row.

    Null values are ignored, and ties go to the smallest member.
    """
    sort_key = value if lowest else -value
    entry = F.struct(
        sort_key.alias("rank"), F.col(member_col).alias("member"), value.alias("value")
    )
    return F.min(F.when(value.isNotNull(), entry))


def share(value_col: str, *partition_cols: str) -> Column:
    """Return each row's share of the total. Meant for aggregated data, e.g. one row per region."""
    return ratio(value_col, F.sum(value_col).over(Window.partitionBy(*partition_cols)))
