"""Stream files from input directories and commit each micro-batch to the job output exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseloom.schema import Table
from caseloom.sources.parquet import file_name
from caseloom.sources.store import Draft, SourceChangePolicy, Snapshot


@dataclass(frozen=True)
class StreamSetup:
    """Input, output and trigger settings for a streaming job.

    ``source`` holds the initial tables. New files arrive in ``<feeds>/<table>.parquet``.
    ``every_seconds`` is the trigger interval; if unset, the stream processes all available files and stops.
    """

    spark: SparkSession
    source: str
    feeds: str
    output: str
    every_seconds: int | None = None
    files_per_batch: int | None = None

    def arrivals(self, table: Table) -> DataFrame:
        """Read the table's incoming files as a stream.

        ``maxFileAge`` is raised because, by default, Spark skips files over a week older than the newest one.
        """
        reader = self.spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob so that the path can match either a single file or a directory.
        return reader.parquet(f"{self.feeds}/{{{file_name(table)}}}")

    def current(self) -> Snapshot:
        """Return the snapshot that the next batch will read."""
        return Snapshot.current(self.spark, self.source, self.output)

    def start(
        self,
        job_name: str,
        stream_df: DataFrame,
        process_batch: Callable[[Draft, DataFrame], None],
        source_change_policy: SourceChangePolicy = SourceChangePolicy.REFUSE,
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch of ``stream_df`` and commit its writes with the batch ID.

        Spark replays a batch if the query stopped before checkpointing it. The stored batch ID makes this
        idempotent: a batch that is already committed is skipped.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            draft = Draft(
                self.spark, self.source, self.output, new_input=source_change_policy
            )
            last_committed_id = draft.base.manifest.batches.get(job_name, -1)
            if batch_id == last_committed_id + 1:
                process_batch(draft, batch_df)
                draft.commit(**{job_name: batch_id})
            elif batch_id != last_committed_id:
                raise RuntimeError(
                    f"{self.output} has batch {last_committed_id} of {job_name}, but its checkpoint offers {batch_id}"
                )

        trigger_options = (
            {"processingTime": f"{self.every_seconds} seconds"}
            if self.every_seconds
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(commit_batch)
            .option("checkpointLocation", f"{self.output}/streams/{job_name}")
            .trigger(**trigger_options)
            .start()
        )
