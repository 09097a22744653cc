"""Shared streaming utilities: restartable sinks and processing-time or available-now triggers.

Each job stores its checkpoint alongside its table. Restarting with the same output directory
resumes from that checkpoint, and replaying a micro-batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridlark.sources.records import from_records
from gridlark.sources.tables import VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a ``read`` function that returns its output."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        return self.writer.trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def viewed_as(self, transform: Callable[[DataFrame], DataFrame]) -> StreamJob:
        """Return a copy of this job that applies ``transform`` to the result of ``read``."""
        return replace(self, read=lambda: transform(self.read()))


def _checkpointed_writer(
    stream_df: DataFrame, output: str, name: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output}/checkpoints/{name}"
    )


def append_to_table(
    stream_df: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Build a job that appends each row exactly once to the Parquet table ``name``."""
    path = f"{output}/{name}"
    writer = (
        _checkpointed_writer(stream_df, output, name)
        .format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return StreamJob(
        writer,
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
    )


def upsert_to_table(
    stream_df: DataFrame,
    output: str,
    name: str,
    keys: Sequence[str],
    transform_batch: Callable[
        [DataFrame, VersionedTable], DataFrame
    ] = lambda batch_df, table: batch_df,
) -> StreamJob:
    """Build a job that applies ``transform_batch`` to each micro-batch and upserts it into the table ``name``."""
    spark = stream_df.sparkSession
    table = VersionedTable(spark, f"{output}/{name}")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(
            transform_batch(batch_df, table), keys, token=f"batch{batch_id}"
        ):
            # Spark commits aggregation state only when the batch is consumed, so consume replayed batches too.
            batch_df.write.format("noop").mode("append").save()

    def read() -> DataFrame:
        return (
            table.read()
            if table.exists()
            else transform_batch(from_records(spark, [], stream_df.schema), table)
        )

    return StreamJob(
        _checkpointed_writer(stream_df, output, name)
        .outputMode("update")
        .foreachBatch(write_batch),
        read,
    )
