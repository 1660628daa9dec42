"""Tests for business questions, KPI reconciliation and supplier delivery volume."""

from decimal import Decimal

import pytest

from shelfline.cli import main
from shelfline.kpis.queries import kpi_question_reconciliation
from shelfline.plans.queries import business_questions_publish
from shelfline.reports.queries import supplier_delivery_volume
from shelfline.sources.publishing import Output
from tests.support import (
    assert_same_rows,
    order,
    product,
    record,
    supplier,
    write_dataset,
)


def test_unanswered_question_is_reported_and_previous_release_is_kept(
    spark, tmp_path, caplog
):
    valid_dir = write_dataset(
        tmp_path / "good",
        suppliers=[supplier(), supplier("V2")],
        inventory=[record(0), record(5, closing_stock=6)],
        sales_orders=[order("T1", 0), order("T2", 5)],
    )
    summary = business_questions_publish(spark, valid_dir, str(tmp_path)).collect()
    sizes = {
        row.question: (row.answer_rows, row.units) for row in summary if row.passed
    }
    assert sorted(sizes) == [f"Q{number:02d}" for number in range(1, 19)]
    expected = {
        "Q01": (2, None),
        "Q03": (2, 4),
        "Q08": (1, 6),
        "Q10": (1, 6),
        "Q11": (0, 0),
    }
    assert sizes.items() >= (expected | {"Q15": (2, None), "Q18": (1, None)}).items()

    orphan_orders = [order(store_id="closed")]
    invalid_dir = write_dataset(
        tmp_path / "bad", inventory=[record()], sales_orders=orphan_orders
    )
    summary = business_questions_publish(spark, invalid_dir, str(tmp_path)).collect()
    assert len(summary) == 18
    assert [row.question for row in summary if not row.passed] == ["Q06"]
    assert main(["questions", invalid_dir, str(tmp_path)]) == 1
    assert "Q06.unanswered" in caplog.text

    release = Output(spark, str(tmp_path), "business_questions_publish").current()
    assert release.number == 1
    assert release.read("q06_region_ranking").first().member == "North"


def collect_metrics(df) -> dict:
    return {(row.member, row.measure): tuple(row)[3:] for row in df.collect()}


def test_reconciliation_tolerates_rounding_but_flags_unknown_ids_and_inactive_members(
    spark, tmp_path
):
    data_dir = write_dataset(
        tmp_path,
        products=[product(), product("idle")],
        inventory=[
            record(number, stockout_flag=int(number == 0)) for number in range(14)
        ],
        sales_orders=[
            order("february", 5, revenue=Decimal("800.00")),
            order("march", 9, revenue=Decimal("801.00")),
            order("january", 0, store_id="closed"),
        ],
    )
    actual = collect_metrics(kpi_question_reconciliation(spark, data_dir))
    # Growth is 0.125%: the KPI rounds half to even, while the question rounds half away from zero.
    assert actual["2025-03", "growth_pct"] == (0.12, 0.13, "agrees")
    assert actual["2025-02", "growth_pct"] == (None, None, "agrees")
    assert actual["all", "stockout_rate_pct"] == (
        pytest.approx(100 / 14),
        7.14,
        "agrees",
    )
    assert actual["P1", "revenue_cents"] == (160100, 162060, "differs")
    assert actual["2025-01", "units_sold"] == (None, 2, "only_question")
    assert actual["idle", "units_sold"] == (0, None, "only_kpi")


def test_missing_receipt_is_inferred_only_from_week_over_week_stock_increase(
    spark, tmp_path
):
    missing_receipt = {"units_received_clean": None}
    inventory = [
        record(0, **missing_receipt),
        record(1, opening_stock=99),
        record(2, opening_stock=27, **missing_receipt),
        record(3, opening_stock=26, **missing_receipt),
        record(4, opening_stock=32, supplier_id="gone", **missing_receipt),
        record(6, supplier_id="gone", **missing_receipt),
        record(7, supplier_id="gone", units_received_clean=0),
    ]
    volume = supplier_delivery_volume(
        spark, write_dataset(tmp_path, inventory=inventory)
    )
    expected = [
        ("V1", "2025-01", "Supplier V1", 4, 3, 1, 3, 0, 0, 2),
        ("gone", "2025-02", None, 3, 0, 0, 2, 5, 1, 1),
    ]
    assert_same_rows(volume.collect(), expected)
