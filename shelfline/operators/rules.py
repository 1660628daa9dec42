"""Data quality rules. Each rule maps a name to a condition that is true for violating rows."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


def is_not_true(condition: Column) -> Column:
    """Return true where ``condition`` is false or null, so nulls also count as violations."""
    return ~F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    """Return true where any of the given columns is null."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def build_foreign_key_rules(*entities: str) -> dict[str, Column]:
    """Build an ``unknown_ENTITY`` rule for each master table joined with ``join_master``."""
    return {f"unknown_{entity}": F.isnull(f"{entity}_listed") for entity in entities}


def first_violated_rule(rules: Rules) -> Column:
    """Return the name of the first rule a row violates, or null if it passes all rules."""
    return F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )


def all_violated_rules(rules: Rules, separator: str = ",") -> Column:
    """Return the names of all rules a row violates as a delimited string."""
    return F.concat_ws(
        separator, *(F.when(is_violated, name) for name, is_violated in rules.items())
    )


def count_violations(
    df: DataFrame, rules: Rules, weight: str | None = None
) -> DataFrame:
    """Return one row per rule with ``rows_checked`` and ``violations``, computed in a single pass.

    For pre-aggregated input, ``weight`` names the column holding the original row count.
    """
    results = df.select(weight or F.lit(1), *rules.values()).toDF("weight", *rules)
    stack_args = ", ".join(
        f"'{name}', coalesce(sum(weight), 0), coalesce(sum(weight) FILTER (WHERE {name}), 0)"
        for name in rules
    )
    return results.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (rule, rows_checked, violations)"
    )


def audit_table(
    table_name: str, df: DataFrame, rules: Rules, weight: str | None = None
) -> DataFrame:
    """Run ``count_violations`` and prepend ``source_table`` so that audits can be unioned."""
    return count_violations(df, rules, weight).selectExpr(
        f"'{table_name}' AS source_table", "*"
    )
