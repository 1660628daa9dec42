"""Helpers for adding rows and columns to DataFrames without a join."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_scalar_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row. Inputs are computed concurrently."""
    unioned = union_by_name(dfs)
    agg_exprs = (f"first({name}) IGNORE NULLS AS {name}" for name in unioned.columns)
    return unioned.selectExpr(*agg_exprs)


def with_scalars(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row using a scalar subquery."""
    subquery = scalars_df.select(F.struct(*scalars_df.columns)).scalar()
    return df.withColumn("_scalars", subquery).select(*df.columns, "_scalars.*")


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that can be filtered on without recomputing expensive upstream expressions.

    Predicate pushdown inlines a regular column's expression into a filter once per reference.
    Spark does not inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))
