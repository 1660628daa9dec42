"""Deduplication and validation of raw string rows.

Exact duplicates are harmless and count once. Rows that share a key but differ in content are
flagged as ``contested`` and all rejected, since there is no way to tell which is correct.

A *validated* DataFrame has one row per distinct input row, containing:

- the raw columns, with missing values normalized to null;
- ``copies``: the number of times the row occurs in the input;
- ``parsed``: a struct of the typed values that differ from the raw strings;
- ``broken``: a struct with one violation flag per rule;
- ``reason``: the first violated rule, or null if the row is accepted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfline.functions.cells import MISSING_MARKERS
from shelfline.model import Table
from shelfline.operators.combine import with_pushdown_barrier
from shelfline.operators.joins import join_lookups, key_hash, split_by_keys
from shelfline.operators.rules import Rules, first_violated_rule
from shelfline.operators.sizing import (
    is_small,
    repartition_small_input,
    materialize_for_size_stats,
)
from shelfline.sources.csv_files import is_malformed_row
from shelfline.sources.scratch import Scratch

_HOT_KEY_ROWS = 10_000


def normalize_nulls(raw_df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    exprs = (
        f"if({name} IN ({markers}), NULL, {name}) AS {name}" for name in raw_df.columns
    )
    return raw_df.selectExpr(*exprs)


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return the ``key_hash`` and ``count`` of each duplicate key. Only hashes are shuffled."""
    return scratch.keep(df.groupBy(key_hash(key)).count().filter(F.col("count") > 1))


def deduplicate_rows(
    raw_df: DataFrame, key: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return the distinct rows of a raw table with a ``copies`` count and a ``contested`` flag.

    Nearly all keys are unique, so only potential duplicates are shuffled. If there are too many
    duplicate keys to broadcast, all but the hot keys are handled in a single shuffle by key.
    """
    normalized = normalize_nulls(raw_df)
    duplicate_keys = find_duplicate_keys(normalized, key, scratch)
    skew_candidates, unique_rows = split_by_keys(normalized, key, duplicate_keys)
    unique_rows = repartition_small_input(unique_rows, *key, source=raw_df)
    deduplicated = unique_rows.withColumns(
        {"copies": F.lit(1), "contested": F.lit(False)}
    )
    if not is_small(duplicate_keys):
        hot_keys = scratch.keep(duplicate_keys.filter(F.col("count") > _HOT_KEY_ROWS))
        skew_candidates, non_skewed = split_by_keys(skew_candidates, key, hot_keys)
        version_count = F.count("*").over(Window.partitionBy(*key))
        counted = count_copies(non_skewed.repartition(*key)).withColumn(
            "contested", version_count > 1
        )
        deduplicated = deduplicated.union(counted)
    return _deduplicate_skewed_rows(skew_candidates, key, scratch).union(deduplicated)


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _deduplicate_skewed_rows(
    df: DataFrame, key: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Implement ``deduplicate_rows`` for potentially skewed keys, such as a null ID.

    Exact duplicates are pre-aggregated before the shuffle, distinct rows are partitioned by all
    columns, and only partial counts are shuffled by key.
    """
    versions = scratch.keep(count_copies(df))
    # Wrap the join key in a struct to make the comparison null-safe.
    keyed = versions.withColumn("key", F.struct(*key))
    conflicting_keys = materialize_for_size_stats(
        keyed.groupBy("key").count().filter(F.col("count") > 1), scratch
    )
    flagged = join_lookups(keyed, conflicting_keys, how="left")
    return flagged.select(*versions.columns, F.isnotnull("count").alias("contested"))


def validate_rows(
    df: DataFrame,
    raw_table: Table,
    typed_table: Table,
    parse_exprs: Mapping[str, str],
    rules: Rules,
) -> DataFrame:
    """Build a validated DataFrame from deduplicated rows, applying ``rules`` in precedence order.

    ``parse_exprs`` maps each column of ``typed_table`` that needs parsing to a SQL expression.
    """
    casts = (
        f"CAST({expr} AS {typed_table.types[name]}) AS {name}"
        for name, expr in parse_exprs.items()
    )
    violations = F.struct(
        *(is_violated.alias(name) for name, is_violated in rules.items())
    )
    df = with_pushdown_barrier(df, "broken", violations)
    return df.select(
        *raw_table.columns,
        "copies",
        F.expr(f"struct({', '.join(casts)}) AS parsed"),
        "broken",
        first_violated_rule(
            {"ragged_line": is_malformed_row(raw_table), **get_recorded_rules(df)}
        ).alias("reason"),
    )


def materialize_validated(validated: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize validated rows so that parsing and validation run only once.

    For accepted rows, ``broken`` and raw values parsed to non-string types are set to null.
    """
    cast_columns = {
        f.name
        for f in validated.schema["parsed"].dataType
        if f.dataType != StringType()
    }
    diagnostic_columns = ["broken", *cast_columns.intersection(validated.columns)]
    rejected_only = {
        name: F.expr(f"if(reason IS NULL, NULL, {name})") for name in diagnostic_columns
    }
    return scratch.keep_facts(validated.withColumns(rejected_only))


def pack_validation_results(validated: DataFrame, typed_table: Table) -> DataFrame:
    """Select the columns of ``typed_table`` and pack the validation details into ``findings``.

    Accepted rows retain only the raw values that may be formatted differently in the typed columns.
    The other raw values and the violation flags go into two arrays, because every extra column adds
    overhead even when it is null.
    """
    raw_columns = _recoverable_columns(validated, typed_table)
    is_rejected = F.isnotnull("reason")
    findings = F.struct(
        *validated.drop("parsed", "broken", *raw_columns).columns,
        F.when(is_rejected, F.array(*raw_columns)).alias("cells"),
        F.when(is_rejected, F.array(*get_recorded_rules(validated).values())).alias(
            "broken"
        ),
    )
    return validated.select(
        *_typed_columns(validated, typed_table), findings.alias("findings")
    )


def unpack_validation_results(
    packed: DataFrame, validated: DataFrame, typed_table: Table
) -> DataFrame:
    """Rebuild a validated DataFrame from the ``pack_validation_results`` output for ``validated``."""
    raw_values = {
        name: F.col("cells")[i]
        for i, name in enumerate(_recoverable_columns(validated, typed_table))
    }
    flags = (
        F.col("broken")[i].alias(name)
        for i, name in enumerate(get_recorded_rules(validated))
    )
    violations = F.when(F.isnotnull("broken"), F.struct(*flags))
    extra_columns = packed.drop("findings", *typed_table.columns).columns
    unpacked = packed.select(
        "findings.*", F.struct(*typed_table.columns).alias("parsed"), *extra_columns
    )
    return unpacked.withColumns(raw_values | {"broken": violations}).drop("cells")


def _recoverable_columns(validated: DataFrame, typed_table: Table) -> list[str]:
    parsed_schema = validated.schema["parsed"].dataType
    reformatted = {
        field.name for field in parsed_schema if field.dataType == StringType()
    }
    return [
        name
        for name in validated.columns
        if name in typed_table.columns and name not in reformatted
    ]


def get_recorded_rules(validated: DataFrame) -> dict[str, Column]:
    """Map each rule recorded in a validated DataFrame to its violation flag."""
    return {
        name: F.col(f"broken.{name}")
        for name in validated.schema["broken"].dataType.names
    }


def accepted(validated: DataFrame, typed_table: Table) -> DataFrame:
    """Return the accepted rows with the columns of ``typed_table``."""
    return validated.filter(F.isnull("reason")).select(
        *_typed_columns(validated, typed_table)
    )


def _typed_columns(validated: DataFrame, typed_table: Table) -> list[str]:
    parsed_columns = validated.schema["parsed"].dataType.names
    return [
        f"parsed.{name}" if name in parsed_columns else name
        for name in typed_table.columns
    ]


def get_rejected_rows(validated: DataFrame, raw_table: Table) -> DataFrame:
    """Return the rejected rows with their raw columns, ``reason`` and ``copies``."""
    return validated.filter(F.isnotnull("reason")).select(
        *raw_table.columns, "reason", "copies"
    )
