"""Data quality checks that jobs run before publishing.

Each returns a small, fixed number of rows: ``check_name``, ``actual``, ``expected`` and ``passed``.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfline.errors import CheckFailedError
from shelfline.operators.combine import combine_scalar_rows
from shelfline.operators.joins import row_hash
from shelfline.operators.rules import Rules, any_null, audit_table

CHECK_SCHEMA = "check_name string, actual bigint, expected bigint, passed boolean"

log = logging.getLogger(__name__)


def describe_failures(results: Iterable[Row]) -> str:
    """Return a message describing the failed checks, or an empty string if all passed."""
    return "; ".join(
        f"{result.check_name} is {result.actual}, expected {result.expected}"
        for result in results
        if not result.passed
    )


def enforce_checks(checks: DataFrame, *, strict: bool) -> None:
    """Evaluate checks eagerly. On failure, raise if ``strict`` and log a warning otherwise."""
    failures = describe_failures(checks.collect())
    if failures and strict:
        raise CheckFailedError(failures)
    if failures:
        log.warning("%s", failures)


def _outcomes(df: DataFrame, name: str, actual: str, expected: str = "0") -> DataFrame:
    """Build check results from SQL expressions for the name, actual value and expected value."""
    return df.selectExpr(
        f"{name} AS check_name",
        f"CAST({actual} AS bigint) AS actual",
        f"CAST({expected} AS bigint) AS expected",
        f"{actual} <=> {expected} AS passed",
    )


def expect_equal_columns(
    metrics_df: DataFrame, column_pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Build one equality check per (actual, expected) column pair of a single-row DataFrame."""
    values = ", ".join(
        f"'{name}', {actual}, {expected}"
        for name, (actual, expected) in column_pairs.items()
    )
    unpivoted = metrics_df.selectExpr(
        f"stack({len(column_pairs)}, {values}) AS (name, actual, expected)"
    )
    return _outcomes(unpivoted, "name", "actual", "expected")


def expect_clean_audit(audit: DataFrame) -> DataFrame:
    """Expect no violations in any row of an audit."""
    return _outcomes(audit, "source_table || '.' || rule", "violations")


def expect_no_violations(
    subject: str, df: DataFrame, rules: Rules, weight: str | None = None
) -> DataFrame:
    """Expect no row to violate any of the rules."""
    return expect_clean_audit(audit_table(subject, df, rules, weight))


def expect_all_zero(subject: str, counts: DataFrame) -> DataFrame:
    """Expect every column of the single-row ``counts`` DataFrame to be 0."""
    counts_by_rule = counts.unpivot([], counts.columns, "rule", "violations")
    return _outcomes(counts_by_rule, f"'{subject}.' || rule", "violations")


def expect_no_rows(name: str, df: DataFrame) -> DataFrame:
    """Expect a DataFrame of invalid rows to be empty."""
    return _outcomes(df, f"'{name}'", "count(*)")


def expect_unique_key(
    subject: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Expect the key to be unique, with no nulls in any of its columns."""
    rules = {"null_key": any_null(key_cols), "duplicate_key": F.col("count") > 1}
    return expect_no_violations(
        subject, df.groupBy(*key_cols).count(), rules, weight="count"
    )


def expect_equal_totals(
    actuals: Mapping[str, DataFrame], expected: DataFrame
) -> DataFrame:
    """Expect the bigint columns of each single-row DataFrame to match ``expected`` by name."""
    prefixed_dfs = (
        df.toDF(*(f"{subject}_{name}" for name in df.columns))
        for subject, df in {**actuals, "expected": expected}.items()
    )
    column_pairs = {
        f"{subject}.{name}": (f"{subject}_{name}", f"expected_{name}")
        for subject, df in actuals.items()
        for name in df.columns
    }
    return expect_equal_columns(combine_scalar_rows(*prefixed_dfs), column_pairs)


def same_rows(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Expect identical rows, including duplicate counts. Columns are matched by position."""
    signed = left.withColumn("_side", F.lit(1)).union(
        right.withColumn("_side", F.lit(-1))
    )
    count_diffs = signed.groupBy(*left.columns).agg(F.sum("_side").alias("_surplus"))
    return expect_no_rows(name, count_diffs.filter(F.col("_surplus") != 0))


def same_checksum(subject: str, actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Expect equal row counts and checksums. Avoids the ``same_rows`` shuffle on fact tables."""
    return expect_equal_totals(
        {subject: _checksum(actual)}, _checksum(expected.select(*actual.columns))
    )


def _checksum(df: DataFrame) -> DataFrame:
    # Sum the hashes, because duplicate rows would cancel out under XOR.
    hashes = df.select(row_hash(df.columns).alias("hash"))
    # Sum the 63 bits in three 21-bit chunks to avoid both overflow and per-row decimal arithmetic.
    sum_expr = " + ".join(
        f"CAST(sum(shiftright(hash, {shift}) & {2**21 - 1}) AS decimal(19,0)) * {2**shift}BD"
        for shift in (0, 21, 42)
    )
    checksum = f"CAST(pmod(coalesce({sum_expr}, 0), {2**63}) AS bigint)"
    return hashes.selectExpr("count(*) AS rows", f"{checksum} AS checksum")
