"""Ingestion of raw tables as CSV files, verified against the source by checksum."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.model import RAW_TABLES, Table
from shelfline.operators import checks
from shelfline.operators.combine import union_by_name
from shelfline.operators.sizing import repartition_small_input
from shelfline.plans.job import Job
from shelfline.quality.profiles import profile_text_columns
from shelfline.session import run_concurrently
from shelfline.sources.tables import Tables, read_table


def ingest_as_csv(job: Job, source_tables: Tables) -> DataFrame:
    """Write each raw table as ``NAME.csv``, read it back with the standard reader, and profile it.

    The release directory can be used directly as input to other jobs.
    """

    def round_trip_and_profile(table: Table) -> DataFrame:
        job.draft.write_csv(
            f"{table.name}.csv", repartition_small_input(source_tables[table])
        )
        reloaded = read_table(job.spark, str(job.draft.path), table, job.scratch)
        # CSV does not distinguish nulls from empty strings, and both mean a missing value.
        job.require(
            checks.same_checksum(
                table.name, reloaded, source_tables[table].replace("", None)
            )
        )
        return profile_text_columns(reloaded).select(
            F.lit(table.name).alias("source_table"), "*"
        )

    profiles = run_concurrently(job.spark, round_trip_and_profile, RAW_TABLES)
    return job.draft.write("profile", union_by_name(profiles))
