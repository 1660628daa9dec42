"""Backfill a streaming job from stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import functions as F

from shelfline.errors import PublishConflictError
from shelfline.model import Table
from shelfline.session import run_concurrently
from shelfline.sources.parquet_files import write_parquet
from shelfline.sources.publishing import Output, Release
from shelfline.sources.scratch import create_temporary_folder
from shelfline.sources.tables import Tables
from shelfline.streaming.runner import Feed, open_streaming_tables

WAVES = 3


def replay(
    source: Tables,
    tables: Sequence[Table],
    make_feed: Callable[[Tables], Feed],
    output: Output,
    num_batches: int = WAVES,
) -> Release:
    """Replay all rows of ``tables`` through a feed into a new output; return the final release.

    Rows are randomly split into batches of landing files, regardless of their dates. The stream is
    restarted from its checkpoint for each batch, as it would be in scheduled runs.
    """
    if output.path.exists():
        raise PublishConflictError(
            f"{output.path} is in use; a replay would count its rows twice"
        )
    spark = output.spark
    work_dir = create_temporary_folder(spark)

    def stage_table(table: Table) -> None:
        (work_dir / "landing" / table.name).make_folder()
        df = source[table].withColumn("wave", F.floor(F.rand(seed=0) * num_batches))
        write_parquet(df, f"{work_dir}/staged/{table.name}", by="wave")

    try:
        run_concurrently(spark, stage_table, tables)
        feed = make_feed(open_streaming_tables(spark, f"{work_dir}/landing"))
        for batch_index in range(num_batches):
            for table in tables:
                staged_path = work_dir / f"staged/{table.name}/wave={batch_index}"
                landing_path = work_dir / f"landing/{table.name}/{batch_index}"
                if staged_path.exists():
                    staged_path.move_to(landing_path)
                else:
                    source[table].limit(0).write.parquet(str(landing_path))
            feed.start(output).awaitTermination()
    finally:
        work_dir.remove()
    return output.current()
