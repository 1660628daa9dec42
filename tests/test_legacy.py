"""Tests for the legacy analysis's less strict cleaning and its published files."""

from shelfline.legacy.queries import legacy_flat_export, legacy_summary
from shelfline.model import LEDGER_RAW
from shelfline.sources.publishing import Output
from tests.support import as_text, read_csv_lines, record, write_dataset


def test_rows_are_deduplicated_after_casting_but_before_normalization(spark, tmp_path):
    # The formatting variants and invalid values in these rows are synthetic.
    rows = [
        as_text(record(0)),
        as_text(record(0), units_sold="2.0"),
        as_text(record(0), category=" dAIRY"),
        as_text(record(1), units_received="NA", closing_stock="-4"),
        as_text(record(2), units_received="some"),
    ]
    flat_df = legacy_flat_export(
        spark, write_dataset(tmp_path / "in", ledger_raw=rows), str(tmp_path)
    )
    release = Output(spark, str(tmp_path), "legacy_flat_export").current()

    expected_counts = {
        "raw_rows": 5,
        "dropped_rows": 1,
        "repeated_rows": 1,
        "kept_rows": 3,
    }
    assert release.read("row_counts").first().asDict() == expected_counts
    ledger_df = release.read("ledger")
    assert ledger_df.columns == LEDGER_RAW.columns
    cleaned_rows = ledger_df.select(
        "category", "units_received", "closing_stock"
    ).collect()
    assert sorted(cleaned_rows) == [
        ("Dairy", 0, -4),
        ("Dairy", 3, 27),
        ("Dairy", 3, 27),
    ]

    header, *lines = read_csv_lines(release, "flat_csv")
    assert header.split(",") == flat_df.columns
    assert len([line for line in lines if line != header]) == 3


def test_summary_is_published_as_metric_value_rows(spark, tmp_path):
    rows = [
        as_text(record(week_index, stockout_flag=int(week_index == 0)))
        for week_index in range(16)
    ]
    summary_df = legacy_summary(
        spark, write_dataset(tmp_path / "in", ledger_raw=rows), str(tmp_path)
    )
    lines = read_csv_lines(
        Output(spark, str(tmp_path), "legacy_summary").current(), "summary_csv"
    )
    metrics = dict(line.split(",") for line in lines)
    assert list(metrics) == ["metric", *summary_df.columns]
    assert metrics["overall_stockout_rate_pct"] == "6.2"
    assert metrics["overall_fill_rate_pct"] == "93.8"
    assert metrics["lead_time_stockout_corr"] == ""
