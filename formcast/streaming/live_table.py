"""Base for all streaming jobs: a stored table that applies each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from formcast.sources.scratch import scratch_scope
from formcast.sources.stored_table import StoredTable
from formcast.sources.tables import create_local_table


def create_checkpointed_writer(
    stream_df: DataFrame, base_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that stores its checkpoints under ``base_dir``.

    With a ``trigger_interval`` such as ``'1 minute'``, it uses a processing-time trigger.
    Otherwise it processes the available input and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return stream_df.writeStream.option(
        "checkpointLocation", f"{base_dir}/progress"
    ).trigger(**trigger)


class VersionedStreamTable(ABC):
    """A keyed table in ``base_dir``, maintained by upserts from a stream.

    Batch *n* is stored as version *n + 1* of the table. Spark may replay its last batch after a
    restart, so the version is used to detect batches that were already applied. There is no
    watermark, because results arrive decades late and must still be included.

    Each batch reads only the affected partitions and releases its scratch tables.
    ``storage_options`` are passed to ``StoredTable``; long-running jobs should set ``retire=True``.
    """

    key: list[str]
    part_by: list[str] | None = None
    output_mode = "append"

    def __init__(self, spark: SparkSession, base_dir: str, **storage_options):
        self.folder = base_dir
        self.table = StoredTable(
            spark, f"{base_dir}/table", self.key, self.part_by, **storage_options
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. See ``create_checkpointed_writer`` for ``trigger_interval``."""
        prepared_df = self.prepare(stream_df)
        if self.table.version is None:
            empty_df = create_local_table(
                stream_df.sparkSession, prepared_df.schema, []
            )
            with scratch_scope(self.table.spark):
                self.table.upsert(self.initial(empty_df), version=0)
        writer = create_checkpointed_writer(
            prepared_df, self.folder, trigger_interval
        ).outputMode(self.output_mode)
        return writer.foreachBatch(self.apply).start()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the changes from a micro-batch, unless it has already been applied."""
        if batch_id >= self.table.version:
            with scratch_scope(self.table.spark):
                self.table.upsert(self.changes(batch_df), version=batch_id + 1)
        else:
            # Consume the replayed batch, or Spark will not commit its aggregation state.
            batch_df.write.format("noop").mode("append").save()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    def initial(self, empty_batch_df: DataFrame) -> DataFrame:
        """Return the table's initial contents, before any batch is processed."""
        return self.changes(empty_batch_df)

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a micro-batch."""

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self.table.read()
