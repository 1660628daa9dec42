"""Tests that per-row load optimizations preserve validation results and checksums."""

from pyspark.sql import functions as F

from shelfline.model import ORDERS_RAW, SALES_ORDERS
from shelfline.operators import checks, screening
from shelfline.operators.joins import row_hash
from shelfline.quality.orders import screen_orders
from shelfline.sources.scratch import Scratch
from tests.support import as_text, collect_as_dict, order, make_tables


def test_validation_results_pack_into_four_fields_and_round_trip_rejected_row(
    spark, tmp_path
):
    # The second order is synthetic and deliberately malformed.
    raw_orders = [
        as_text(order("T1")),
        as_text(order("T2"), quantity="x", revenue=None),
    ]
    validated_df = screen_orders(
        make_tables(spark, tmp_path, orders_raw=raw_orders), Scratch(spark)
    )
    packed_df = Scratch(spark).keep(
        screening.pack_validation_results(validated_df, SALES_ORDERS)
    )
    assert packed_df.select("findings.*").columns == [
        "copies",
        "reason",
        "cells",
        "broken",
    ]

    def collect_rejected_rows(df):
        columns = [*ORDERS_RAW.columns, "copies", "broken", "reason"]
        return df.filter(F.isnotnull("reason")).select(*columns).collect()

    (rejected_row,) = collect_rejected_rows(
        screening.unpack_validation_results(packed_df, validated_df, SALES_ORDERS)
    )
    assert [rejected_row] == collect_rejected_rows(
        validated_df
    ) and rejected_row.reason == "bad_quantity"


def test_checksum_is_sum_of_row_hashes(spark):
    df = spark.range(5000)
    hash_sum = sum(
        hash_value for (hash_value,) in df.select(row_hash(["id"])).collect()
    )
    actual = collect_as_dict(
        checks.same_checksum("ids", df, df), "check_name", "actual"
    )
    assert actual == {"ids.rows": 5000, "ids.checksum": hash_sum % 2**63}
