"""Tests for the shared operators: quartiles and data quality checks."""

import random

import numpy as np
import pytest

from shelfline.errors import CheckFailedError
from shelfline.operators import checks
from shelfline.session import literal_frame
from tests.support import collect_as_dict


@pytest.mark.parametrize(
    ("other", "equal"),
    [
        ([("b", "c"), ("a", None), ("b", "c")], True),
        ([(None, "a"), ("b", "c"), ("b", "c")], False),
        ([("a", None), ("x", "y"), ("x", "y")], False),
        ([("a", None), ("b", "c")], False),
    ],
)
def test_row_comparisons_ignore_order_but_not_nulls_or_duplicates(spark, other, equal):
    left_df = literal_frame(
        spark, [("a", None), ("b", "c"), ("b", "c")], "x string, y string"
    )
    right_df = literal_frame(spark, other, "x string, y string")
    for compare in (checks.same_rows, checks.same_checksum):
        assert (
            all(row.passed for row in compare("rows", left_df, right_df).collect())
            == equal
        )


def test_key_check_counts_null_and_duplicate_keys(spark):
    df = literal_frame(
        spark, [("a", 1), ("a", 1), ("a", 2), (None, 3)], "x string, y int"
    )
    results_df = checks.expect_unique_key("t", df, ["x", "y"])
    assert collect_as_dict(results_df, "check_name", "actual") == {
        "t.null_key": 1,
        "t.duplicate_key": 2,
    }


def test_failed_check_warns_or_raises_in_strict_mode(spark, caplog):
    failed_check_df = checks.expect_no_rows("strays", spark.range(2))
    checks.enforce_checks(failed_check_df, strict=False)
    assert "strays is 2, expected 0" in caplog.text
    with pytest.raises(CheckFailedError, match="strays is 2"):
        checks.enforce_checks(failed_check_df, strict=True)
