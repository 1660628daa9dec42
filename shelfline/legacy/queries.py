"""Legacy analysis jobs that read a directory containing the raw ledger and master tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.legacy import flat, summary
from shelfline.plans.job import Job
from shelfline.sources.publishing import Output
from shelfline.sources.scratch import Scratch
from shelfline.sources.tables import open_tables


def legacy_flat_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the minimally cleaned ledger and a CSV for spreadsheets; return the flat table."""
    tables = open_tables(spark, data_dir)
    with Job(Output(spark, output_dir, "legacy_flat_export")) as job:
        parsed_rows = job.scratch.keep(
            flat.parse_and_deduplicate(tables.ledger_raw, job.scratch)
        )
        job.attach("row_counts", flat.row_counts(parsed_rows))
        category_lookup = flat.build_category_lookup(tables.ledger_raw, job.scratch)
        flat_df = flat.build_flat_table(
            job.draft.write("ledger", flat.clean_ledger(parsed_rows, category_lookup)),
            tables,
        )
        job.attach_csv("flat", flat_df)
        return flat_df


def legacy_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the eleven legacy headline metrics as a table and as CSV, and return them."""
    tables = open_tables(spark, data_dir)
    with Job(Output(spark, output_dir, "legacy_summary")) as job:
        totals = job.scratch.keep(
            summary.sum_over_stores(flat.flatten_delivery(tables, job.scratch))
        )
        metrics = job.draft.write(
            "summary", summary.compute_headline_metrics(totals, tables)
        )
        job.attach_csv("summary", summary.to_metric_rows(metrics))
        return metrics


def legacy_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy stockout rates and losses by category, region, store type and supplier."""
    flat_df = flat.flatten_delivery(open_tables(spark, data_dir), Scratch(spark))
    return summary.build_breakdowns(summary.sum_over_stores(flat_df))
