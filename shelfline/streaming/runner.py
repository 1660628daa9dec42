"""Streaming file sources, and exactly-once application of micro-batches to a published output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfline.errors import PublishConflictError
from shelfline.model import Table
from shelfline.plans.job import Job
from shelfline.sources import csv_files
from shelfline.sources.publishing import Output
from shelfline.sources.tables import Tables


def open_streaming_tables(
    spark: SparkSession, landing_dir: str, file_format: str = "parquet", **options: str
) -> Tables:
    """Open each ``landing_dir/TABLE/`` directory as a file stream with the table's declared schema.

    ``options`` are passed to Spark's file source; use ``maxBytesPerTrigger`` to limit batch size.
    """
    format_options = (
        csv_files.get_raw_read_options(spark) if file_format == "csv" else {}
    )

    def read_stream(table: Table) -> DataFrame:
        reader = spark.readStream.options(
            recursiveFileLookup=True, **{**format_options, **options}
        )
        table_dir = f"{landing_dir}/{table.name}"
        if file_format == "csv":
            return csv_files.load_csv(reader, table_dir, table, table.columns)
        return reader.load(table_dir, file_format, table.schema)

    return Tables(read_stream)


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame and the function that applies each micro-batch to a job's tables."""

    stream: DataFrame
    apply_batch: Callable[[Job, DataFrame], object]
    output_mode: str = "append"

    def start(
        self, output: Output, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or run at a trigger interval like ``"5 minutes"``.

        Each micro-batch publishes one release that records its batch ID. If the query stops between
        publishing and Spark's checkpoint commit, the replayed batch is detected by ID and skipped.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(output.path / "_checkpoint"))
            .foreachBatch(
                lambda batch, batch_id: self._apply_once(output, batch, batch_id)
            )
            .trigger(**trigger)
            .start()
        )

    def _apply_once(self, output: Output, batch: DataFrame, batch_id: int) -> None:
        stream_id = output.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        latest_release = output.latest()
        if latest_release and latest_release.notes.get("stream_id") != stream_id:
            raise PublishConflictError(
                f"{output.path} was not built from this checkpoint; rows would be lost or doubled"
            )
        if latest_release and latest_release.notes["batch_id"] >= batch_id:
            # A stateful query commits its state only if the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with Job(output, amend=True) as job:
            job.draft.notes.update(stream_id=stream_id, batch_id=batch_id)
            job.draft.compact()
            self.apply_batch(job, batch)
